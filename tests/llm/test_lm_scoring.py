"""Test cross-entropy differences against leave-one-out n-gram models rebuilt for each document."""

import math
from collections import Counter
from random import Random

import pytest

from cardwarden.llm import queries
from cardwarden.llm.frames import BROADCAST_BYTES_SETTING
from cardwarden.llm.lm_scoring import NgramSettings, cross_entropy_difference
from tests import builders
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)


def brute_force_loss_differences(
    texts: list, in_target: list[bool], settings: NgramSettings
) -> list[list[float]]:
    """Return the per-token loss differences (target minus background) for each document."""
    word_lists = [(text or "").lower().split() for text in texts]
    word_counts = Counter(
        word
        for words, is_target in zip(word_lists, in_target)
        if is_target
        for word in words
    )
    vocabulary = {word for word, n in word_counts.items() if n >= settings.min_count}
    token_lists = [
        [word if word in vocabulary else "?" for word in words] + ["."] * bool(words)
        for words in word_lists
    ]

    def build_ngrams(tokens: list[str], order: int) -> list[tuple]:
        padded = ["."] * (order - 1) + tokens
        return [tuple(padded[i : i + order]) for i in range(len(tokens))]

    def compute_losses(
        tokens: list[str], training_docs: list[list[str]], scale: float
    ) -> list[float]:
        probs, prior = [1 / (len(vocabulary) + 2)] * len(tokens), len(vocabulary) + 2
        for order in range(1, settings.order + 1):
            ngram_counts = Counter(
                ngram for other in training_docs for ngram in build_ngrams(other, order)
            )
            context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
            probs = [
                (scale * ngram_counts[ngram] + prior * lower_order_prob)
                / (scale * context_counts[ngram[:-1]] + prior)
                for ngram, lower_order_prob in zip(build_ngrams(tokens, order), probs)
            ]
            prior = settings.prior
        return [-math.log2(prob) for prob in probs]

    scale = sum(
        len(tokens) for tokens, is_target in zip(token_lists, in_target) if is_target
    ) / sum(map(len, token_lists))
    differences = []
    for doc_id, tokens in enumerate(token_lists):
        target_losses = compute_losses(
            tokens,
            [
                other
                for i, other in enumerate(token_lists)
                if i != doc_id and in_target[i]
            ],
            1.0,
        )
        background_losses = compute_losses(
            tokens, token_lists[:doc_id] + token_lists[doc_id + 1 :], scale
        )
        differences.append([a - b for a, b in zip(target_losses, background_losses)])
    return differences


@pytest.mark.parametrize("order", [1, 2, 3])
def test_token_scores_match_leave_one_out_models(spark, order):
    rng = Random(order)
    texts = [
        *BLANK_TEXTS,
        "ka",
        "KA lo",
        "ka lo",
        generate_text(rng, 3000),
        *(generate_text(rng, 25) for _ in range(25)),
    ]
    docs_df = make_documents_df(spark, texts).selectExpr(
        "*", "IF(doc_id % 3 = 2, NULL, doc_id % 3 = 0) AS in_target"
    )
    settings = NgramSettings(order, min_count=4, prior=5.0)
    docs_df = add_conflicting_columns(docs_df, "score", "shard", "n_tokens")
    scored_by_id = collect_by_id(
        cross_entropy_difference(docs_df, settings, per_token=True, shard_bytes=400)
    )
    for doc_id, expected in enumerate(
        brute_force_loss_differences(
            texts, [i % 3 == 0 for i in range(len(texts))], settings
        )
    ):
        row = scored_by_id[doc_id]
        assert row.n_tokens == len(expected) and row.token_scores == pytest.approx(
            expected
        )
        assert row.score == (
            pytest.approx(sum(expected) / len(expected)) if expected else None
        )


def test_word_seen_twice_is_in_vocabulary_regardless_of_target_size(spark):
    filler_df = spark.range(1, 43).selectExpr(
        "id AS doc_id", "repeat('ka ', 100000) AS text"
    )
    docs_df = (
        make_documents_df(spark, ["lo lo mi"])
        .union(filler_df)
        .selectExpr("*", "true AS in_target")
    )
    assert collect_by_id(cross_entropy_difference(docs_df))[0].n_unknown == 1


def test_scores_do_not_depend_on_broadcast_limit(spark):
    rng = Random(4)
    texts = [
        *BLANK_TEXTS,
        generate_text(rng, 1500),
        "ka " * 200,
        "unheard",
        *(generate_text(rng, 25) for _ in range(15)),
    ]
    docs_df = make_documents_df(spark, texts).selectExpr(
        "*", "doc_id % 3 = 0 AS in_target"
    )
    results = []
    for n_bytes in (0, 1_000, 1 << 20):
        with builders.settings(spark, {BROADCAST_BYTES_SETTING: str(n_bytes)}):
            results.append(
                collect_by_id(
                    cross_entropy_difference(docs_df, per_token=True, shard_bytes=1)
                )
            )
    assert results[0] == results[1] == results[2]
    for doc_id, expected in enumerate(
        brute_force_loss_differences(
            texts, [i % 3 == 0 for i in range(len(texts))], NgramSettings()
        )
    ):
        assert results[0][doc_id].token_scores == pytest.approx(expected)


def test_ngrams_too_wide_to_pack_into_one_integer_are_counted_exactly(spark):
    rng = Random(5)
    settings = NgramSettings(order=9, prior=5.0)
    phrases = [generate_text(rng, 4) for _ in range(3)]
    texts = [
        generate_text(rng, 3000),
        None,
        *(" ".join(rng.choices(phrases, k=8)) for _ in range(10)),
    ]
    docs_df = make_documents_df(spark, texts).selectExpr(
        "*", "doc_id % 2 = 0 AS in_target"
    )
    scored_by_id = collect_by_id(
        cross_entropy_difference(docs_df, settings, per_token=True, shard_bytes=1)
    )
    for doc_id, expected in enumerate(
        brute_force_loss_differences(
            texts, [i % 2 == 0 for i in range(len(texts))], settings
        )
    ):
        assert scored_by_id[doc_id].token_scores == pytest.approx(expected)


def test_scores_are_zero_without_target_documents(spark):
    docs_df = make_documents_df(
        spark, ["ka lo", "ka lo", "mi"], ids=[1, 1, None]
    ).selectExpr("*", "false AS in_target")
    assert [row.score for row in cross_entropy_difference(docs_df).collect()] == [
        0,
        0,
        0,
    ]
    assert cross_entropy_difference(docs_df.limit(0)).count() == 0


def test_high_quality_documents_score_lower_than_low_quality(spark, sample_data):
    scored_df = queries.quality_scores(spark, sample_data).join(
        queries.table(spark, sample_data, "labels"), "doc_id"
    )
    rows = scored_df.collect()
    good_scores, bad_scores = (
        [row.score for row in rows if row.quality == quality] for quality in (1, 0)
    )
    assert (
        sum(a < b for a in good_scores for b in bad_scores)
        / (len(good_scores) * len(bad_scores))
        > 0.75
    )
