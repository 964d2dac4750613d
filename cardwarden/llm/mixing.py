"""Mix sources to target weights by capped water-filling.

A word budget is allocated across sources by weight. A source that would be repeated more than ``max_epochs`` times is
clamped to that limit, and the excess is redistributed to the others by weight until no source exceeds it. Each document
is then included once per whole epoch of its source, and a seeded sample fills the remaining partial epoch.

The number and size of sources are unbounded: the sources table stays in Spark, and only aggregates reach the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.llm.frames import annotate, join_lookup, wrap_in_struct
from cardwarden.llm.texts import Texts
from cardwarden.plans.scratch import materialize
from cardwarden.plans.sequences import Sequences

# Approximate size of a random sampling bucket (``lot``). Only the bucket that reaches the target is sampled per document.
DOCUMENTS_PER_BUCKET = 256

# Null-safe join key for a source. Preserves the sources' string order, with nulls last.
_SOURCE_KEY = "coalesce(concat('0', string(source)), '1') AS source_key"
_SAMPLE_BUCKET = "pmod(draw, n_lots)"

# Greedily select the documents that fit, in sample key order, then add one more if that gets closer to the target.
_FILL_BUCKET_SQL = """aggregate(
    documents,
    named_struct('room', room, 'draws', CAST(array() AS array<bigint>),
                 'spare', CAST(NULL AS struct<size: bigint, draw: bigint>)),
    (state, next) -> IF(
        next.size <= state.room,
        named_struct('room', state.room - next.size, 'draws', state.draws || array(next.draw), 'spare', state.spare),
        named_struct('room', state.room, 'draws', state.draws,
                     'spare', least(state.spare, named_struct('size', next.size, 'draw', next.draw)))),
    state -> IF(state.spare.size < 2 * state.room, state.draws || array(state.spare.draw), state.draws))"""


def add_word_counts(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add ``size``, the number of words separated by ASCII whitespace, or 0 for a null text.

    Disabling ``keep_text`` drops ``text`` from the result, which avoids copying the whole corpus back from Python.
    """
    drop_cols = [] if keep_text else ["text"]
    return annotate(
        docs,
        ["text"],
        "size bigint",
        lambda texts: [Texts.of(texts).word_counts()],
        drop=drop_cols,
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = materialize(
        docs.select("source").distinct().selectExpr("source", _SOURCE_KEY), "sources"
    )
    ranked = (
        Sequences.whole(sources, ["source_key"]).with_running("sum", position="1").rows
    )
    weights = ", ".join(f"{float(weight)!r}D" for weight in cycle)
    return ranked.selectExpr(
        "source", f"array({weights})[int((position - 1) % {len(cycle)})] AS weight"
    )


def allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count to a materialized table of ``source_size`` and ``weight``.

    If every source with a positive weight is clamped, the targets sum to less than the budget.
    """
    cap = f"{float(max_epochs)!r}D * source_size"
    level = 0.0
    n_clamped = -1
    while True:
        is_clamped = f"(weight > 0 AND {level!r}D * weight >= {cap})"
        new_n_clamped, clamped_total, unclamped_weight = sources.selectExpr(
            f"count_if({is_clamped})",
            f"sum(IF({is_clamped}, {cap}, 0))",
            f"sum(IF({is_clamped}, 0, weight))",
        ).first()
        if new_n_clamped == n_clamped or not unclamped_weight:
            return extend(sources, target=f"least({level!r}D * weight, {cap})")
        level = max(level, (budget - clamped_total) / unclamped_weight)
        n_clamped = new_n_clamped


@dataclass(frozen=True)
class Mix:
    """A sampling plan. ``sources`` has one row per source, with its size, weight, target and partial-epoch sample."""

    sources: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        doc_sizes: DataFrame,
        weights: DataFrame,
        budget: float | None = None,
        max_epochs: float = 3,
        seed: int = 0,
    ) -> "Mix":
        """Plan a mix of ``budget`` words (default: the corpus size) from a materialized table of document sizes.

        ``doc_sizes`` has ``doc_id``, ``source`` and ``size``, and ``weights`` has ``source`` and ``weight``. Null is a
        valid source, and a null size counts as 0. Sources without a positive weight are excluded, and multiple weights
        for a source are summed. Each source's sampled word count is within half a document of its target. Sampling
        depends only on the seed and the ids, so rows of a source that share an id, or have a null id, are sampled as
        one document.
        """
        keyed_docs = doc_sizes.selectExpr(
            "source",
            _SOURCE_KEY,
            _sample_key_sql(seed),
            "coalesce(bigint(size), 0) AS size",
        )
        totals = keyed_docs.groupBy("source_key", "source").agg(
            *aliased_columns(
                source_size="sum(size)",
                n_lots=f"ceil(count(*) / {DOCUMENTS_PER_BUCKET})",
            )
        )
        valid_weights = weights.filter(
            "weight > 0 AND double(weight) < double('Infinity')"
        ).selectExpr(_SOURCE_KEY, "weight")
        valid_weights = valid_weights.groupBy("source_key").agg(
            *aliased_columns(weight="double(sum(weight))")
        )
        sources = materialize(
            totals.join(valid_weights, "source_key", "left").fillna(0.0, ["weight"]),
            "sources",
        )

        if budget is None:
            budget = sources.selectExpr("coalesce(sum(source_size), 0)").first()[0]
        sources = extend(
            allocate_budget(sources, budget, max_epochs),
            whole_epochs="nvl(floor(try_divide(target, source_size)), 0)",
        )
        sources = extend(
            sources, remainder="bigint(round(target)) - whole_epochs * source_size"
        )
        return cls(
            materialize(
                sources.join(
                    _sample_partial_epochs(keyed_docs, sources), "source_key", "left"
                ),
                "mix",
            ),
            seed,
        )

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add each document's number of ``copies`` in the mix, and its source's ``source_size`` and ``target``.

        Documents whose source is not in the plan get 0 copies and nulls in the other two columns.
        """
        keyed_docs = wrap_in_struct(
            docs.drop("copies", "source_size", "target"),
            _SOURCE_KEY,
            _sample_key_sql(self.seed),
        )
        joined = join_lookup(
            keyed_docs, self.sources, ["source_key"], spread_by="draw", how="left"
        )
        is_sampled = f"{_SAMPLE_BUCKET} < last_lot OR {_SAMPLE_BUCKET} = last_lot AND array_contains(last_draws, draw)"
        copies = f"coalesce(whole_epochs, 0) + IF({is_sampled}, 1, 0) AS copies"
        return joined.selectExpr("doc.*", copies, "source_size", "target")

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per document copy and a 1-based ``epoch``."""
        copies = self.with_copies(
            wrap_in_struct(docs.drop("epoch"), "doc_id", "source")
        ).filter("copies > 0")
        return copies.selectExpr("doc.*", "explode(sequence(1, int(copies))) AS epoch")


def _sample_key_sql(seed: int) -> str:
    return f"xxhash64({seed}L, bigint(doc_id)) AS draw"


def _sample_partial_epochs(keyed_docs: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source with a partial epoch, return the cutoff bucket and the sample keys selected from it."""
    partial_sources = sources.filter("remainder > 0").select(
        "source_key", "n_lots", "remainder"
    )
    keyed_docs = extend(
        join_lookup(
            keyed_docs.drop("source"), partial_sources, ["source_key"], spread_by="draw"
        ),
        lot=_SAMPLE_BUCKET,
    )
    buckets = materialize(
        keyed_docs.groupBy("source_key", "lot", "remainder").agg(
            *aliased_columns(lot_size="sum(size)")
        ),
        "lots",
    )
    running_totals = (
        Sequences.per_key(buckets, ["source_key"], ["lot"])
        .with_running("sum", reached="lot_size")
        .rows
    )
    bucket_budgets = running_totals.selectExpr(
        "source_key", "lot", "lot_size", "remainder - (reached - lot_size) AS room"
    )
    cutoff_buckets = materialize(
        bucket_budgets.filter("room > 0 AND room <= lot_size").drop("lot_size"),
        "last-lots",
    )

    candidates = join_lookup(
        keyed_docs, cutoff_buckets, ["source_key", "lot"], spread_by="draw"
    )
    doc_sizes = candidates.groupBy("source_key", "lot", "room", "draw").agg(
        *aliased_columns(size="sum(size)")
    )
    docs_by_bucket = doc_sizes.groupBy("source_key", "lot", "room").agg(
        *aliased_columns(documents="sort_array(collect_list(struct(draw, size)))")
    )
    return docs_by_bucket.selectExpr(
        "source_key", "lot AS last_lot", f"{_FILL_BUCKET_SQL} AS last_draws"
    )
