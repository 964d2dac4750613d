"""Grade document toxicity with cumulative-link ordinal regression (McCullagh, 1980).

One weight vector maps a document's sparse word counts to a score, and ordered thresholds map the score to grades:
``P(grade > g) = sigmoid(score - thresholds[g])``. Grade 0 is clean. The features are the negative log document length
and the log counts of *markers*, terms selected in Spark for being far more frequent in toxic examples than in clean
ones. Weights are non-negative, so harmless padding can dilute an insult but not cancel it.

A marker is a word or a stem. Stems pool the inflected forms of an insult, each of which may be too rare in the
labelled data to be learned on its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, lit, xxhash64

from cardwarden.functions.columns import aliased_columns
from cardwarden.llm.arrays import (
    HashSet,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    segment_sums,
)
from cardwarden.llm.fitting import minimize
from cardwarden.llm.frames import annotate, chunk_batches, wrap_in_struct
from cardwarden.llm.texts import ALPHANUMERIC_TRANSLATION, Texts, Words, hash_ranges
from cardwarden.plans.scratch import BatchScratch

# Maximum number of labelled documents to train on, sampled by a seeded hash of their ids.
MAX_EXAMPLES = 20_000
# Maximum number of markers. Each must pass a likelihood-ratio test (G-test) at p = 0.001.
MAX_MARKERS = 2_000
MIN_G_STATISTIC = 10.83
# A stem is a word prefix of this many bytes, regardless of language. Shorter words have no stem.
STEM_BYTES = 6

_L1_PENALTY = 0.5
_THRESHOLD_PENALTY = 1e-3
_SCORES_SCHEMA = "expected_severity double, grade_probabilities array<double>, grade int, toxic boolean"


@dataclass(frozen=True)
class SeverityModel:
    """Model parameters: sorted marker hashes, a weight per marker plus one for length, and ascending thresholds."""

    markers: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances_above(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade > g)`` for each text and each grade ``g`` except the highest."""
        features, values, offsets = _build_features(
            texts, HashSet(self.markers), len(self.markers)
        )
        probs = _sigmoid(
            segment_sums(self.weights[features] * values, offsets)[:, None]
            - self.thresholds
        )
        return probs * (np.diff(offsets) > 0)[:, None]


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    split_top_grade: bool = False,
    max_examples: int = MAX_EXAMPLES,
    max_markers: int = MAX_MARKERS,
    seed: int = 0,
) -> SeverityModel:
    """Fit a model to ``labels``, which has ``doc_id`` and an ordinal ``grade`` starting at 0 for clean.

    For binary clean/toxic labels, ``split_top_grade`` adds a grade for toxic examples whose marker score is above
    their median. Null and negative grades are ignored, and a document with several grades takes the highest.
    Examples are deduplicated by text. Without toxic examples, the model predicts clean for every document.
    """
    doc_grades = (
        labels.filter("grade >= 0 AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(*aliased_columns(grade="int(max(grade))"))
    )
    sampled = doc_grades.orderBy(xxhash64(lit(seed), "doc_id")).limit(max_examples)
    examples = docs.selectExpr("doc_id", "make_valid_utf8(string(text)) AS text").join(
        broadcast(sampled), "doc_id"
    )
    with BatchScratch() as scratch:
        examples = scratch.materialize(
            examples.groupBy("text").agg(*aliased_columns(grade="max(grade)")),
            "examples",
        )
        markers = _select_markers(examples, max_markers)

        def featurize(texts: pa.Array) -> list[pa.ListArray]:
            features, values, offsets = _build_features(
                texts, HashSet(markers), len(markers)
            )
            return [to_list_array(features, offsets), to_list_array(values, offsets)]

        featurized = annotate(
            examples,
            ["text"],
            "features array<bigint>, values array<double>",
            featurize,
        )
        table = featurized.selectExpr(
            "xxhash64(text) AS position", "grade", "features", "values"
        ).toArrow()

    table = table.sort_by("position")
    features, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
    )
    grades = table["grade"].to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(table["features"]).to_numpy())
    if not grades.any():
        return SeverityModel(markers, np.zeros(len(markers) + 1), np.empty(0))
    model = SeverityModel(
        markers,
        *fit_cumulative_link(features, values, offsets, grades, len(markers) + 1),
    )
    if split_top_grade:
        marker_scores = segment_sums(
            np.where(features < len(markers), model.weights[features] * values, 0),
            offsets,
        )
        is_top_grade = grades == grades.max()
        grades = grades + (
            is_top_grade & (marker_scores > np.median(marker_scores[is_top_grade]))
        )
        model = SeverityModel(
            markers,
            *fit_cumulative_link(features, values, offsets, grades, len(markers) + 1),
        )
    return model


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``expected_severity``, ``grade_probabilities``, the median ``grade``, and ``toxic`` (grade above 0).

    Scores the full text without a shuffle. Text that is null or has no words is clean with probability 1. Returns
    one row per input row, including duplicates.
    """

    def score_batch(texts: pa.Array) -> list:
        probs_above = model.chances_above(texts)
        grade_probs = -np.diff(probs_above, axis=1, prepend=1, append=0)
        prob_lists = to_list_array(
            grade_probs.ravel() + 0.0, np.arange(len(texts) + 1) * grade_probs.shape[1]
        )
        median_grades = (probs_above > 0.5).sum(axis=1)
        return [probs_above.sum(axis=1), prob_lists, median_grades, median_grades > 0]

    return annotate(docs, ["text"], _SCORES_SCHEMA, score_batch)


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Drop documents that are more likely toxic than clean, and return the rest unchanged."""
    return (
        score_severity(wrap_in_struct(docs, "text"), model)
        .filter("NOT toxic")
        .select("doc.*")
    )


def fit_cumulative_link(
    features: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
    grades: np.ndarray,
    n_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood, given examples as sparse (CSR) rows.

    Weights are parameterised as squares, which keeps them non-negative and makes their L1 penalty smooth. Thresholds
    are parameterised as the first threshold and the log gaps, which keeps them ordered.
    """
    row_ids = parent_indices(offsets)
    n_thresholds = grades.max()

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features] ** 2, np.cumsum(
            [params[n_features], *np.exp(params[n_features + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = segment_sums(weights[features] * values, offsets)
        cutoffs = np.array([-np.inf, *thresholds, np.inf])
        margin_lo = scores - cutoffs[grades]
        margin_hi = cutoffs[grades + 1] - scores
        gap = np.diff(cutoffs)[grades]
        losses = (
            np.logaddexp(0, -margin_lo)
            + np.logaddexp(0, -margin_hi)
            - np.log(-np.expm1(-gap))
        )
        lo_grad = _sigmoid(-margin_lo)
        hi_grad = _sigmoid(-margin_hi)
        gap_grad = 1 / np.expm1(gap)

        weight_grad = (
            np.bincount(features, (hi_grad - lo_grad)[row_ids] * values, n_features)
            + _L1_PENALTY
        )
        cutoff_grad = np.bincount(
            grades, lo_grad + gap_grad, len(cutoffs)
        ) - np.bincount(grades + 1, hi_grad + gap_grad)
        cumulative_grad = np.cumsum(
            (cutoff_grad[1:-1] + _THRESHOLD_PENALTY * thresholds)[::-1]
        )[::-1]
        gradient = [
            2 * params[:n_features] * weight_grad,
            cumulative_grad * [1, *np.diff(thresholds)],
        ]
        penalty = (
            _L1_PENALTY * weights.sum()
            + _THRESHOLD_PENALTY * (thresholds @ thresholds) / 2
        )
        return losses.sum() + penalty, np.concatenate(gradient)

    return unpack_params(
        minimize(
            objective, np.ones(n_features + n_thresholds), max_steps=500, tolerance=1e-8
        )
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term hashes (words, then bit-inverted stems), each term's text index, and each text's word count."""
    words = Words.of(Texts.of(pc.utf8_lower(texts)), ALPHANUMERIC_TRANSLATION)
    row_ids = parent_indices(words.bounds)
    stemmed = np.flatnonzero(words.ends - words.starts >= STEM_BYTES)
    stems = ~hash_ranges(
        words.data, words.starts[stemmed], words.starts[stemmed] + STEM_BYTES
    )
    return (
        np.concatenate([words.hashes(), stems]),
        np.concatenate([row_ids, row_ids[stemmed]]),
        np.diff(words.bounds),
    )


def _build_features(
    texts: pa.Array, markers: HashSet, n_markers: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (CSR) feature indices, values and row offsets. Document length is the last feature."""
    terms, term_row_ids, n_words = _extract_terms(texts)
    match_indices, marker_ids = markers.find(terms)
    row_ids = term_row_ids[match_indices]
    keys = np.concatenate(
        [
            row_ids * (n_markers + 1) + marker_ids,
            np.flatnonzero(n_words) * (n_markers + 1) + n_markers,
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    row_ids, features = np.divmod(keys, n_markers + 1)
    values = np.where(
        features == n_markers, -np.log(n_words[row_ids]), np.log1p(counts)
    )
    return features, values, np.searchsorted(row_ids, np.arange(len(texts) + 1))


def _select_markers(examples: DataFrame, max_markers: int) -> np.ndarray:
    """Return the sorted hashes of the terms most overrepresented in toxic examples, as measured by the G statistic."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", 2 << 20):
            terms, row_ids, _ = _extract_terms(chunk["text"])
            pairs = pa.table({"term": terms.view(np.int64), "text": row_ids})
            pairs = pairs.group_by(["term", "text"], use_threads=False).aggregate([])
            unique_terms, inverse, n_docs = np.unique(
                pairs["term"].to_numpy(), return_inverse=True, return_counts=True
            )
            is_toxic = chunk["grade"].to_numpy()[pairs["text"].to_numpy()] > 0
            n_toxic = np.bincount(inverse[is_toxic], minlength=len(unique_terms))
            yield pa.record_batch(
                {"term": unique_terms, "toxic": n_toxic, "clean": n_docs - n_toxic}
            )

    n_toxic, n_clean = examples.selectExpr(
        "count_if(grade > 0)", "count_if(grade = 0)"
    ).first()
    counts = examples.mapInArrow(
        count_doc_frequencies, "term bigint, toxic bigint, clean bigint"
    )
    counts = counts.groupBy("term").agg(
        *aliased_columns(toxic="sum(toxic)", clean="sum(clean)")
    )
    alt_loglik = f"{_log_likelihood_expr('toxic', 'clean')} + {_log_likelihood_expr(f'{n_toxic} - toxic', f'{n_clean} - clean')}"
    g_statistic = f"2 * ({alt_loglik} - {_log_likelihood_expr(str(n_toxic), str(n_clean))}) AS evidence"
    candidates = counts.filter(f"toxic * {n_clean}L > clean * {n_toxic}L").selectExpr(
        "term", g_statistic
    )
    markers = (
        candidates.filter(f"evidence >= {MIN_G_STATISTIC}")
        .orderBy(desc("evidence"), "term")
        .limit(max_markers)
    )
    return np.sort(markers.toArrow()["term"].to_numpy().view(np.uint64))


def _log_likelihood_expr(count_a: str, count_b: str) -> str:
    """Build SQL for the log-likelihood of two counts under their observed proportions."""
    terms = (
        f"IF({n} > 0, ({n}) * ln(({n}) / ({count_a} + {count_b})), 0)"
        for n in (count_a, count_b)
    )
    return f"({' + '.join(terms)})"


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
