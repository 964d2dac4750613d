"""Partition a corpus into small, overlapping neighbourhoods so that any two similar documents share at least one.

A single R-tree over the whole corpus would not fit in a task, and in hundreds of dimensions every query would scan most
of it. Spark therefore partitions the corpus first by prefix filtering, which has no false negatives. Each shingle has a
*rank*, made up of its frequency level and its *anchor*, the minimum id of the documents that contain it. At a similarity
of 0.75, the first shared shingle of two similar sets, by rank, must be in the rarest quarter of each (Chaudhuri, Ganti
and Kaushik, 2006). A document is assigned to the neighbourhood of every anchor in that prefix. Most documents have no
shared shingle in their prefix and are assigned to none, and a common passage only groups together documents that
consist mostly of such passages.

The guarantee holds for any ranking that all documents share. Truncated hash keys and sampling only affect the cost.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.llm import arrays
from cardwarden.llm.frames import bucket_count, chunk_batches
from cardwarden.llm.shingles import build_shingle_sets

# Hot shingles are detected and ranked from a sample. Their postings are partitioned by document to avoid skew.
SAMPLE_RATE = 1 / 256
HOT_MIN_OCCURRENCES = 4
MAX_HOT_SHINGLES = 1_000_000

_POSTING_CHUNK_BYTES = 4 << 20
_FIRST_HOT_LEVEL = 64
_RANK_COUNT_SCHEMA = "doc_id bigint, level bigint, anchor bigint, n_ranked bigint"


def assign_neighbourhoods(
    texts: DataFrame,
    sets: DataFrame,
    n_postings: int,
    width: int,
    threshold: Fraction,
    sample_rate: float = SAMPLE_RATE,
) -> DataFrame:
    """Return each row of ``sets`` once per neighbourhood it is assigned to, identified by ``anchor``.

    ``sets`` is keyed by ``doc_id`` and has ``n_shingles``. ``texts`` has the ``doc_id`` and ``text`` of all documents,
    and ``n_postings`` is the total size of their shingle sets.
    """
    hot = texts.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(texts.sample(sample_rate, seed=0), width)
    )
    partition_fn = partial(_partition_postings, hot, width, bucket_count(n_postings))
    postings = texts.mapInArrow(
        partition_fn, "bucket bigint, is_hot boolean, keys binary, doc_ids binary"
    )
    counts = postings.groupBy("bucket", "is_hot").applyInArrow(
        lambda bucket: _count_shingles_by_rank(hot, bucket), _RANK_COUNT_SCHEMA
    )

    ranks = (
        counts.repartition("doc_id")
        .groupBy("doc_id", "level", "anchor")
        .agg(*aliased_columns(n_ranked="sum(n_ranked)"))
    )
    ranks = extend(
        ranks,
        from_here_on="sum(n_ranked) OVER (PARTITION BY doc_id ORDER BY level DESC, anchor DESC)",
    )
    prefix_filter = (
        f"from_here_on * {threshold.denominator} >= n_shingles * {threshold.numerator}"
    )
    return (
        ranks.join(sets, "doc_id")
        .filter(prefix_filter)
        .select(*sets.columns, "anchor")
        .distinct()
    )


def _find_hot_shingles(
    sample: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, levels and anchors of the sample's most frequent shingles, sorted by hash."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            hashes, offsets = build_shingle_sets(chunk["text"], width)
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))
            yield pa.record_batch({"shingle": hashes.view(np.int64), "doc_id": doc_ids})

    postings = sample.mapInArrow(explode_shingles, "shingle bigint, doc_id bigint")
    counts = postings.groupBy("shingle").agg(
        *aliased_columns(n_seen="count(*)", anchor="min(doc_id)")
    )
    hot = (
        counts.filter(f"n_seen >= {HOT_MIN_OCCURRENCES}")
        .orderBy(desc("n_seen"))
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    hashes = hot["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return (
        hashes[order],
        _FIRST_HOT_LEVEL + _frequency_level(hot["n_seen"].to_numpy()[order]),
        hot["anchor"].to_numpy()[order],
    )


def _partition_postings(
    hot: Broadcast, width: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack postings by bucket. Each key is the low 32 bits of the shingle's hash, or its index in the hot list."""
    hot_set = arrays.HashSet(hot.value[0])
    for chunk in chunk_batches(batches, "text", _POSTING_CHUNK_BYTES):
        hashes, offsets = build_shingle_sets(chunk["text"], width)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))
        keys = hashes.astype(np.uint32)
        buckets = (hashes >> 32) % n_buckets
        salted, hot_indices = hot_set.find(hashes)
        keys[salted], buckets[salted] = (
            hot_indices,
            n_buckets + arrays.mix64(doc_ids[salted]) % n_buckets,
        )
        order, buckets, offsets = arrays.group_by_bucket(buckets)
        packed = {
            "keys": arrays.pack(keys[order], offsets),
            "doc_ids": arrays.pack(doc_ids[order], offsets),
        }
        yield pa.record_batch(
            {"bucket": buckets, "is_hot": buckets >= n_buckets, **packed}
        )


def _count_shingles_by_rank(hot: Broadcast, bucket: pa.Table) -> pa.Table:
    """Count shingles per document and rank, excluding those that occur in only one document."""
    keys = arrays.unpack(bucket["keys"], np.uint32)[0]
    doc_ids = arrays.unpack(bucket["doc_ids"], np.int64)[0]
    if bucket["is_hot"][0].as_py():
        levels = hot.value[1][keys]
        anchors = hot.value[2][keys]
    else:
        key_and_index = np.sort(
            keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
        )
        run_offsets = arrays.run_offsets(key_and_index >> 32)
        shared_runs = np.flatnonzero(np.diff(run_offsets) > 1)
        n_docs = run_offsets[shared_runs + 1] - run_offsets[shared_runs]
        doc_ids = doc_ids[
            key_and_index[
                arrays.concat_ranges(run_offsets[shared_runs], n_docs)
            ].astype(np.uint32)
        ]
        min_doc_ids = np.minimum.reduceat(
            doc_ids, arrays.lengths_to_offsets(n_docs)[:-1]
        )
        levels = np.repeat(_frequency_level(n_docs), n_docs)
        anchors = np.repeat(min_doc_ids, n_docs)
    ranks = pa.table({"doc_id": doc_ids, "level": levels, "anchor": anchors})
    counts = ranks.group_by(ranks.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "n_ranked"})


def _frequency_level(n_docs: np.ndarray) -> np.ndarray:
    return np.log2(n_docs).astype(np.int64)
