"""DuckDB reference implementations of some corpus queries, used by tests to check results. Not designed to scale."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.weights, v.weights)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 75 * (x.n_shingles + y.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

BENCHMARK_OVERLAP = rf"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(first_word, first_word + width)) AS word
    FROM runs JOIN windows USING (phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        nullif(max(page_id) OVER (PARTITION BY html), page_id) AS latest
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    IF(payload_bytes >= 1000 AND latest IS NOT NULL, 'revisit', 'response') AS record_type,
    IF(payload_bytes >= 1000, latest, NULL) AS refers_to
FROM payloads
"""
