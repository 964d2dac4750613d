"""Exact Jaccard similarity self-join of documents on their word shingles, using count-vector R-trees.

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Spark partitions the representatives with ``assign_neighbourhoods`` and splits large neighbourhoods into blocks of
   bounded size.
3. Each pair of blocks forms a tile, in which an R-tree finds the candidate pairs to verify (``tile_join``).
4. The tiles' spanning forests are merged into connected components.

Counting every link requires comparing all pairs of blocks in a neighbourhood. Finding only the components is cheaper.
The first pass compares each block with itself and a few pivots, which connects most of a large near-duplicate cluster.
The second pass compares only the documents outside the neighbourhood's largest component with all others. This keeps
the cost linear in the size of such a cluster.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.llm.arrays import pack
from cardwarden.llm.frames import (
    annotate,
    join_lookup,
    filter_by_ids,
    exclude_ids,
    wrap_in_struct,
)
from cardwarden.llm.neighbourhoods import SAMPLE_RATE, assign_neighbourhoods
from cardwarden.llm.shingles import compute_fingerprints, build_shingle_sets
from cardwarden.llm.tile_join import FOREST_SCHEMA, join_tile
from cardwarden.plans.components import connected_components
from cardwarden.plans.scratch import BatchScratch, materialize
from cardwarden.plans.sizes import get_shuffle_partitions

SHINGLE_WORDS = 5
THRESHOLD = Fraction(3, 4)

# The block size is half the average number of member shingles per task, clamped to these bounds.
MIN_BLOCK_SHINGLES = 16_000
MAX_BLOCK_SHINGLES = 300_000
# Ratio of the size of a block to the size of the pivot sample.
_PIVOT_SETS_PER_BLOCK = 4

# Shingle count plus a fixed overhead, because each set also takes a row in each of a tile's arrays.
_WEIGHT = "sum(n_shingles + 200)"
_SUMMARY_SCHEMA = "n_shingles bigint, fingerprint binary"


def jaccard_join(
    docs: DataFrame,
    threshold: Fraction | float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = True,
    block_shingles: int = MAX_BLOCK_SHINGLES,
    sample_rate: float = SAMPLE_RATE,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the minimum id in its connected component),
    ``n_links`` (the number of other documents linked to it, including exact duplicates) and ``n_rows``. Disabling
    ``count_links`` gives the same components but omits ``n_links``, whose cost is quadratic in the size of a
    near-duplicate cluster. ``block_shingles`` and ``sample_rate`` only affect how the work is partitioned.

    A text with fewer than ``shingle_words`` words is a single shingle. A text that is null or has no words has an empty
    set and no links. Rows that share an id are treated as one document, using the largest of their sets, and are
    counted in ``n_rows``. Rows with a null id are dropped. Shingles are compared by their 64-bit hashes.
    """
    threshold = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(string(text)) AS text"
    )
    texts = texts.filter("doc_id IS NOT NULL")

    with BatchScratch() as scratch:
        summaries = annotate(
            texts, ["text"], _SUMMARY_SCHEMA, partial(_summarize, shingle_words)
        )
        documents = summaries.groupBy("doc_id").agg(
            *aliased_columns(
                own="max(struct(n_shingles, fingerprint))",
                n_rows="count(*)",
                n_postings="sum(n_shingles)",
            )
        )
        documents = materialize(
            documents.select("doc_id", "own.*", "n_rows", "n_postings"), "documents"
        )
        n_postings = documents.selectExpr("coalesce(sum(n_postings), 0)").first()[0]
        sets = documents.filter("n_shingles > 0").groupBy("fingerprint", "n_shingles")
        sets = scratch.materialize(
            sets.agg(*aliased_columns(doc_id="min(doc_id)", n_copies="count(*)")),
            "sets",
        )

        assignments = assign_neighbourhoods(
            texts, sets, n_postings, shingle_words, threshold, sample_rate
        )
        assignments = scratch.materialize(assignments, "neighbourhoods")
        weight_per_task = assignments.selectExpr(f"coalesce({_WEIGHT}, 0)").first()[
            0
        ] // get_shuffle_partitions(docs.sparkSession)
        block_shingles = min(
            block_shingles, max(MIN_BLOCK_SHINGLES, weight_per_task // 2)
        )
        linker = _SimilarityLinker(
            texts, shingle_words, threshold, block_shingles, scratch
        )
        members = linker.members(assignments)
        components = (
            linker.with_all_links(members)
            if count_links
            else linker.with_enough_links(members)
        )
        groups = sets.join(components, "doc_id", "left").filter(
            "n_copies > 1 OR component IS NOT NULL"
        )
        groups = groups.select(
            "fingerprint",
            *aliased_columns(
                component_id="coalesce(component, doc_id)",
                n_links="n_copies - 1 + nvl(n_near, 0)",
            ),
        )
        groups = materialize(groups, "groups")

    joined = join_lookup(
        documents, groups, ["fingerprint"], spread_by="doc_id", how="left"
    )
    link_cols = ["coalesce(n_links, 0) AS n_links"] if count_links else []
    return joined.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        *link_cols,
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: Fraction | float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum id in each component unchanged.

    Rows with no words or a null id are not treated as near duplicates. Among rows that share an id, the one that
    ``jaccard_join`` chose to represent the document is kept.
    """
    components = jaccard_join(docs, threshold, shingle_words, count_links=False)
    duplicates = materialize(
        components.filter("component_id != doc_id OR n_rows > 1"), "duplicates"
    )
    unique_docs = exclude_ids(docs, duplicates)
    repeated_ids = duplicates.filter("component_id = doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    candidates = wrap_in_struct(filter_by_ids(docs, repeated_ids), "doc_id", "text")
    candidates = annotate(
        candidates, ["text"], _SUMMARY_SCHEMA, partial(_summarize, shingle_words)
    )
    deduplicated = candidates.groupBy("doc_id").agg(
        *aliased_columns(
            doc="max_by(doc, struct(n_shingles, fingerprint, to_json(doc)))"
        )
    )
    return unique_docs.union(deduplicated.select("doc.*"))


@dataclass(frozen=True)
class _SimilarityLinker:
    """Computes the ``component``, and optionally the link count ``n_near``, of each ``doc_id`` with a near duplicate.

    Each neighbourhood has ``n_loose`` blocks that are compared with all of its blocks, and ``n_settled`` blocks that
    are not compared with each other.
    """

    texts: DataFrame
    width: int
    threshold: Fraction
    block_shingles: int
    scratch: BatchScratch

    def members(self, assignments: DataFrame) -> DataFrame:
        """Return the members of neighbourhoods with at least two sets, adding ``n_blocks`` and ``earlier_anchors``."""
        sizes = assignments.groupBy("anchor").agg(
            *aliased_columns(n_members="count(*)", n_blocks=self._blocks_for(_WEIGHT))
        )
        sizes = self.scratch.materialize(
            sizes.filter("n_members > 1").drop("n_members"), "neighbourhood-sizes"
        )
        preceding_window = "PARTITION BY doc_id ORDER BY anchor ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        with_sizes = join_lookup(assignments, sizes, ["anchor"], spread_by="doc_id")
        members = extend(
            with_sizes,
            earlier_anchors=f"collect_list(anchor) OVER ({preceding_window})",
        )
        return self.scratch.materialize(members, "members")

    def with_all_links(self, members: DataFrame) -> DataFrame:
        """Compute components and link counts by comparing all pairs of blocks in each neighbourhood."""
        forests = self._forests(
            extend(members, is_loose="true", n_loose="n_blocks", n_settled="0"),
            count_links=True,
        )
        link_counts = forests.groupBy("doc_id").agg(
            *aliased_columns(n_near="sum(n_near)")
        )
        return _components(forests).join(link_counts, "doc_id")

    def with_enough_links(self, members: DataFrame) -> DataFrame:
        """Compute components only, using a pivot pass to avoid comparing documents that are already connected."""
        is_pivot = f"n_blocks = 1 OR pmod(xxhash64(doc_id, anchor), n_blocks * {_PIVOT_SETS_PER_BLOCK}) = 0"
        first_pass = extend(
            members,
            is_loose=is_pivot,
            n_loose="1L",
            n_settled="IF(n_blocks = 1, 0, n_blocks)",
        )
        components = _components(self._forests(first_pass, meets_own_block=True))
        multi_block = members.filter("n_blocks > 1")
        if (
            not multi_block.isEmpty()
            and not (
                second_pass := self._around_largest_component(multi_block, components)
            ).isEmpty()
        ):
            components = _components(
                self._forests(second_pass).select("doc_id", "root").union(components)
            )
        return extend(components, n_near="0")

    def _around_largest_component(
        self, members: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Return members of multi-component neighbourhoods, flagging those outside the largest one as ``is_loose``."""
        members = extend(
            members.join(components, "doc_id", "left"),
            component="coalesce(component, doc_id)",
        )
        members = self.scratch.materialize(members, "connected-members")
        component_weights = members.groupBy("anchor", "component").agg(
            *aliased_columns(weight=_WEIGHT)
        )
        block_plans = component_weights.groupBy("anchor").agg(
            *aliased_columns(
                largest="max_by(component, weight)",
                n_settled=self._blocks_for("max(weight)"),
            ),
            *aliased_columns(n_loose=self._blocks_for("sum(weight) - max(weight)")),
        )
        block_plans = self.scratch.materialize(
            block_plans.filter("n_loose > 0"), "largest-components"
        )
        return extend(
            join_lookup(members, block_plans, ["anchor"], spread_by="doc_id"),
            is_loose="component != largest",
        )

    def _forests(
        self,
        members: DataFrame,
        count_links: bool = False,
        meets_own_block: bool = False,
    ) -> DataFrame:
        """Replicate each member's shingle set to its block's tiles and compute each tile's spanning forest."""
        block = "IF(is_loose, pmod(xxhash64(doc_id), n_loose), n_loose + pmod(xxhash64(doc_id), n_settled))"
        paired_blocks = "sequence(0L, n_loose + IF(is_loose, n_settled, 0) - 1)"
        paired_blocks = (
            f"array_union({paired_blocks}, array({block}))"
            if meets_own_block
            else paired_blocks
        )
        assignment = (
            f"struct(anchor, earlier_anchors, {block} AS block, {paired_blocks} AS met)"
        )
        assignments = members.groupBy("fingerprint", "doc_id", "n_copies").agg(
            *aliased_columns(places=f"collect_list({assignment})")
        )

        member_ids = self.scratch.materialize(
            members.select("doc_id").distinct(), "member-ids"
        )
        shingle_fn = partial(_with_shingles, self.width)
        sets = annotate(
            filter_by_ids(self.texts, member_ids),
            ["text"],
            "fingerprint binary, shingles binary",
            shingle_fn,
        )
        sets = (
            sets.select("fingerprint", "shingles")
            .dropDuplicates(["fingerprint"])
            .join(assignments, "fingerprint")
        )
        tile_rows = extend(
            sets.selectExpr("doc_id", "n_copies", "shingles", "inline(places)"),
            other="explode(met)",
        )
        tile_rows = extend(
            tile_rows,
            first_block="least(block, other)",
            second_block="greatest(block, other)",
        ).drop("met")

        tile_keys = ("anchor", "first_block", "second_block")
        threshold = self.threshold
        tiles = tile_rows.repartition(
            get_shuffle_partitions(tile_rows.sparkSession), *tile_keys
        ).groupBy(*tile_keys)
        forests = tiles.applyInArrow(
            lambda tile: join_tile(tile, threshold, count_links), FOREST_SCHEMA
        )
        return self.scratch.materialize(forests, "forests")

    def _blocks_for(self, weight_expr: str) -> str:
        return f"ceil(({weight_expr}) / {self.block_shingles})"


def _components(forests: DataFrame) -> DataFrame:
    return connected_components(
        forests.selectExpr("doc_id AS a", "root AS b")
    ).withColumnRenamed("node", "doc_id")


def _summarize(width: int, texts: pa.Array) -> list:
    hashes, offsets = build_shingle_sets(texts, width)
    return [np.diff(offsets), compute_fingerprints(hashes, offsets)]


def _with_shingles(width: int, texts: pa.Array) -> list:
    hashes, offsets = build_shingle_sets(texts, width)
    return [compute_fingerprints(hashes, offsets), pack(hashes, offsets)]
