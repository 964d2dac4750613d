"""Test secret scanning against reference regexes and the tagger on held-out text. All credentials are fake."""

import hashlib
import re
from random import Random

import pytest

from cardwarden.llm import queries
from cardwarden.llm.crf import ChainModel
from cardwarden.llm.secret_examples import augment
from cardwarden.llm.secret_scan import (
    BEGIN,
    TAGGED_KIND,
    find_secrets,
    redact_secrets,
    train_tagger,
)
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

HEX = "0123456789abcdef01234567"
PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def brute_force_secret_spans(text: str | None, group: int = 1) -> list[tuple]:
    matches = (
        (kind, match, min_length)
        for kind, pattern, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
    )
    spans = [
        (kind, *match.span(group))
        for kind, match, min_length in matches
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(0)
    return train_tagger(
        make_documents_df(
            spark,
            [
                f"{generate_text(rng, 30)}.\n{generate_text(rng, 30)}, ka."
                for _ in range(200)
            ],
        )
    )


def test_rule_spans_equal_regex_matches(spark, tagger):
    texts = [
        *BLANK_TEXTS,
        f'é😀 TOKEN" : "{HEX}" and {HEX[1:]} or x{HEX}g',
        "password=short api_key='sixsix' ApiKey:token=abcdef passwd\t=abcdef",
        "secret=token: abcdefgh",
        "paſſword=abcdefgh toKen=abcdefgh",
        "AKIA" + "A" * 15 + " secret=AKIA" + "B" * 16,
        generate_text(Random(1), 60_000) + " password=atthe_end",
    ]
    results = collect_by_id(
        find_secrets(
            add_conflicting_columns(make_documents_df(spark, texts), "spans", "kind"),
            tagger,
        )
    )
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span) for span in results[doc_id].spans if span.kind != TAGGED_KIND
        ] == brute_force_secret_spans(text)
    assert results[0].spans == [] and results[0].kind == "kind"


def test_tagger_finds_complete_secrets_missed_by_rules(spark, tagger):
    secrets = {
        "ka lo {} mi ne": "ghp_x7Qm2LpZ9aRt4VbN8cKd1WfY6hJs3EuG",
        "é ka\nAuthorization: Bearer {}\nmi": "Zx81KqPw0sLm7TyV2nBd5RfH",
        "ka pwd = {} lo": "Tr0ub4dor77",
        "ru postgres://admin:{}@db.example.com/main": "s3Cr3tPa55w0",
    }
    benign_text = "ka 10.2.33.4 lo +1 (555) 555-0100 mi.7@mail2.example.com 4000123412341234 the password is ne, v2.0"
    texts = [template.format(secret) for template, secret in secrets.items()]
    results = collect_by_id(
        find_secrets(make_documents_df(spark, [*texts, benign_text]), tagger)
    )
    for doc_id, secret in enumerate(secrets.values()):
        assert [
            (span.kind, texts[doc_id][span.start : span.end])
            for span in results[doc_id].spans
        ] == [(TAGGED_KIND, secret)]
    assert results[len(texts)].spans == []


def test_held_out_precision_and_recall(spark, tagger):
    rng = Random(99)
    examples = [augment(generate_text(rng, 200), [], 3, rng) for _ in range(300)]
    results = collect_by_id(
        find_secrets(make_documents_df(spark, [text for text, _ in examples]), tagger)
    )
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    spans = [(row.doc_id, span) for row in results.values() for span in row.spans]
    tagged = {
        (doc_id, span.start, span.end)
        for doc_id, span in spans
        if span.kind == TAGGED_KIND
    }
    assert len(tagged & expected) / len(tagged) > 0.9
    assert (
        len({(doc_id, span.start, span.end) for doc_id, span in spans} & expected)
        / len(expected)
        > 0.9
    )


def test_tagger_learns_from_labels_without_augmentation(spark):
    rng, rows = Random(2), []
    for _ in range(60):
        prefix = f"{generate_text(rng, 5)} {rng.randint(1000, 9999)} {generate_text(rng, 3)} pin "
        rows.append(
            (
                f"{prefix}{rng.randint(1000, 9999)} {generate_text(rng, 4)}",
                [(len(prefix), len(prefix) + 4)],
            )
        )
    labelled_df = spark.createDataFrame(
        [*rows, ("ka", None)], "text string, spans array<struct<start: int, end: int>>"
    )
    pin_tagger = train_tagger(labelled_df, has_labels=True, augmented_lines=0)
    assert find_secrets(
        make_documents_df(spark, ["ka 1234 lo mi pin 5678 ne"]), pin_tagger
    ).first().spans == [(TAGGED_KIND, 18, 22)]


def make_trailing_pin_texts(spark, n_texts: int, n_pins: int):
    """Build a DataFrame of labelled texts in which fake PINs follow 100 scattered non-secret numbers."""
    rng, rows = Random(3), []
    for _ in range(n_texts):
        text = "".join(
            f"{generate_text(rng, 9)} {rng.randint(1000, 9999)} " for _ in range(100)
        )
        spans = []
        for _ in range(n_pins):
            text += f"{generate_text(rng, 9)} pin {rng.randint(1000, 9999)} "
            spans.append((len(text) - 5, len(text) - 1))
        rows.append((text + generate_text(rng, 4), spans))
    return spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int>>"
    )


def test_tagger_learns_secrets_that_follow_many_numbers(spark):
    pin_tagger = train_tagger(
        make_trailing_pin_texts(spark, 60, 1), has_labels=True, augmented_lines=0
    )
    assert find_secrets(
        make_documents_df(spark, ["ka 1234 lo mi pin 5678 ne"]), pin_tagger
    ).first().spans == [(TAGGED_KIND, 18, 22)]


def test_max_tokens_downsamples_benign_text_and_keeps_all_secrets(spark, monkeypatch):
    monkeypatch.setattr(
        ChainModel,
        "fit",
        lambda examples, **_: b"".join(row.labels for row in examples.collect()),
    )
    docs_df = make_trailing_pin_texts(spark, 1, 70)
    small_sample, large_sample = (
        train_tagger(docs_df, has_labels=True, augmented_lines=0, max_tokens=n)
        for n in (10, 900)
    )
    assert (
        small_sample.count(BEGIN) == large_sample.count(BEGIN) == 70
        and len(small_sample) < len(large_sample) == 900
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, tagger):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [f'é token = "{HEX}" ka', None, "ka lo"] * 2),
        "spans",
        "doc",
    )
    redacted_df = redact_secrets(docs_df, tagger)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in sorted(redacted_df.collect())] == [
        'é token = "[SECRET]" ka',
        None,
        "ka lo",
    ] * 2


def test_untrained_tagger_returns_only_rule_spans(spark):
    docs_df = make_documents_df(spark, [HEX])
    untrained_tagger = train_tagger(docs_df.limit(0))
    assert find_secrets(docs_df, untrained_tagger).first().spans == [("hex", 0, 24)]
    assert find_secrets(docs_df.limit(0), untrained_tagger).count() == 0


def test_query_hashes_rule_spans_and_rarely_tags_prose(spark, sample_data):
    results = collect_by_id(queries.document_secrets(spark, sample_data))
    for doc in queries.table(spark, sample_data, "documents").collect():
        spans, row = brute_force_secret_spans(doc.text, group=0), results[doc.doc_id]
        serialized_spans, kinds = ",".join(
            "{}:{}:{}".format(*span) for span in spans
        ), [span[0] for span in spans]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [
            kinds.count(kind) for kind, _, _ in PATTERNS
        ]
    assert sum(row.n_hex for row in results.values()) > 0
    assert sum(row.n_tagged > 0 for row in results.values()) < 0.01 * len(results)


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    # Fake credentials.
    expected = {
        f'é😀 TOKEN = "{HEX}"': (1, 0, 1, "assign:3:36,hex:12:36"),
        "my_api_key:AKIA" + "B" * 16: (1, 1, 0, "assign:3:31,access:11:31"),
        f"{HEX}apikey=sixsix": (1, 0, 1, "hex:0:25,assign:24:37"),
        "password=short secret=token: abcdefgh": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    make_documents_df(spark, list(expected)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = collect_by_id(queries.document_secrets(spark, str(tmp_path)))
    for doc_id, (*counts, serialized_spans) in enumerate(expected.values()):
        row = results[doc_id]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert (
            ",".join(
                span
                for span in row.spans.split(",")
                if not span.startswith(TAGGED_KIND)
            )
            == serialized_spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
