"""Entry points that run each corpus operator with production settings, given a SparkSession and a data directory.

The input tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from cardwarden.llm import (
    decontamination,
    html_extraction,
    lm_scoring,
    mixing,
    search,
    secret_scan,
    toxicity,
)
from cardwarden.llm.frames import join_lookup, sample_distinct_rows
from cardwarden.llm.jaccard import jaccard_join
from cardwarden.llm.secret_rules import RULES
from cardwarden.llm.token_counts import UnigramVocabulary, count_tokens
from cardwarden.llm.warc import Collection
from cardwarden.plans.scratch import materialize, create_scratch_folder

TOKENIZER_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.SeverityModel:
    """Train a three-grade severity model (clean, mild, severe) on the documents and their binary toxicity labels."""
    grades = table(spark, sf_dir, "labels").selectExpr("doc_id", "int(toxic) AS grade")
    return toxicity.fit_severity(
        table(spark, sf_dir, "documents"), grades, split_top_grade=True
    )


def plan_source_mix(docs: DataFrame) -> tuple[mixing.Mix, DataFrame]:
    """Plan a corpus-sized mix with source weights cycling through 1, 2 and 3. Return it with the document sizes."""
    doc_sizes = materialize(
        mixing.add_word_counts(
            docs.select("doc_id", "source", "text"), keep_text=False
        ),
        "sizes",
    )
    return (
        mixing.Mix.plan(
            doc_sizes,
            mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
            max_epochs=MAX_EPOCHS,
        ),
        doc_sizes,
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product of every 50th embedding, quantized with a scale of 256."""
    vectors = search.quantize(table(spark, sf_dir, "embeddings"))
    return search.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document by the cross-entropy difference between models of the high-quality subset and the corpus."""
    target_ids = (
        table(spark, sf_dir, "labels")
        .filter("quality = 1")
        .selectExpr("doc_id", "true AS in_target")
        .distinct()
    )
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return lm_scoring.cross_entropy_difference(
        join_lookup(docs, materialize(target_ids, "good"), ["doc_id"], "text", "left")
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and a digest of the rule matches."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")

    def format_spans_expr(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    rule_spans_expr = f"filter(spans, span -> span.kind != '{secret_scan.TAGGED_KIND}')"
    return secret_scan.find_secrets(
        docs, secret_scan.train_tagger(docs), whole_matches=True
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in RULES
        ),
        f"sha2({format_spans_expr(rule_spans_expr)}, 256) AS base_sha256",
        f"{format_spans_expr('spans')} AS spans",
        f"bigint(size(spans) - size({rule_spans_expr})) AS n_tagged",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return jaccard_join(table(spark, sf_dir, "documents"), count_links=False).drop(
        "n_rows"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return decontamination.find_contamination(
        docs, table(spark, sf_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected severity, from 0 to 2, and whether it is toxic."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return toxicity.score_severity(
        docs, train_toxicity_model(spark, sf_dir)
    ).selectExpr(
        "doc_id",
        "expected_severity",
        "1 - grade_probabilities[0] AS toxic_probability",
        "grade",
        "toxic",
    )


def document_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document with a public 32k SentencePiece vocabulary, read from ``TOKENIZER_DIR`` by default."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return count_tokens(docs, UnigramVocabulary.from_sentencepiece(path)).drop("text")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC collection, then look up each URL in the index and return its record metadata."""
    pages = table(spark, sf_dir, "pages")
    records = Collection.write(pages, create_scratch_folder(spark, "warc")).fetch(pages)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with each source capped at three epochs."""
    mix, doc_sizes = plan_source_mix(table(spark, sf_dir, "documents"))
    sampled_words_expr = "size * copies AS taken"
    return mix.with_copies(doc_sizes).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words_expr,
        "source",
        "copies",
    )


def main_texts(
    spark: SparkSession, sf_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Extract each page's main text with a model trained on markup-derived labels and any ``labelled`` pages."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url", "html")
    sampled_pages = sample_distinct_rows(
        pages.select("html"), "html", html_extraction.MAX_TRAINING_PAGES // 4, seed=0
    )
    auto_labelled = materialize(
        html_extraction.label_by_markup(sampled_pages), "marked-pages"
    )
    model = html_extraction.train_extractor(
        auto_labelled if labelled is None else auto_labelled.unionByName(labelled)
    )
    extracted = html_extraction.extract_main_text(pages, model)
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_kept",
    )
