"""Write web pages as WARC archives, and read them back through a capture index.

Each record is a separate gzip member, so it can be read by byte range. Payloads are deduplicated: duplicates become
revisit records. Tasks read and write the files directly, on any file system that PyArrow supports. The index alone
determines which files belong to a collection, so orphan files from failed task attempts are harmless.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import tee
from operator import itemgetter
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.llm.capture_index import BLOCK_LINES, CaptureIndex, url_key
from cardwarden.llm.files import MemberWriter, read_members
from cardwarden.llm.frames import join_lookup, map_rows
from cardwarden.llm.warc_records import RECORD_SCHEMA, format_record, parse_record
from cardwarden.plans.hot_keys import salted_lookup_join
from cardwarden.plans.scratch import BatchScratch, materialize
from cardwarden.plans.sizes import get_shuffle_partitions
from cardwarden.sources.folders import Folder

# Minimum payload size to deduplicate. Below this, a revisit record saves almost no space.
MIN_REVISIT_BYTES = 1_000
# File rollover size recommended by the WARC standard.
TARGET_FILE_BYTES = 1_000_000_000
# Reads are partitioned by file and by byte ranges of this size.
_CHUNK_BYTES = 1 << 20

_RECORD_LOCATION_SCHEMA = (
    "page_id bigint, url string, file string, offset bigint, length bigint"
)


@dataclass(frozen=True)
class Collection:
    """A folder with WARC files in ``archives`` and their capture index in ``index``."""

    archives_uri: str
    index: CaptureIndex

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        file_bytes: int = TARGET_FILE_BYTES,
        block_lines: int = BLOCK_LINES,
    ) -> Self:
        """Write a new collection with one record per row of ``page_id``, ``url`` and ``html``, dated now by default.

        The payload is the UTF-8 encoded HTML, or empty if null. Among duplicate payloads of at least
        ``min_revisit_bytes``, the largest ``page_id`` gets the response record and other ids get revisit records; null
        ids sort lowest. Duplicate rows produce duplicate records. Pages are shuffled only if the lookup table of
        duplicate payloads is too large to broadcast. Raises FileExistsError if ``path`` already holds a collection.
        """
        spark = pages.sparkSession
        archives = Folder(spark, f"{path}/archives")
        if Folder(spark, f"{path}/index").has("shards"):
            raise FileExistsError(path)
        archives.create()
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        text_exprs = (
            f"make_valid_utf8(string({name})) AS {name}" for name in ("url", "html")
        )
        payload_hash = f"IF(octet_length(html) >= {max(1, min_revisit_bytes)}, unhex(sha2(html, 256)), NULL)"
        pages = extend(
            pages.selectExpr("bigint(page_id) AS page_id", *text_exprs),
            identity=payload_hash,
        )
        with BatchScratch() as scratch:
            joined = join_lookup(
                pages,
                scratch.materialize(_find_original_pages(pages), "originals"),
                ["identity"],
                "page_id",
                "left",
            )
            is_revisit = "original_id IS NOT NULL AND NOT page_id <=> original_id"
            original = f"IF({is_revisit}, named_struct('page_id', original_id, 'url', original_url), NULL) AS original"
            records = joined.selectExpr(
                "page_id", "url", "binary(coalesce(html, '')) AS payload", original
            )
            captures = map_rows(
                records,
                partial(_write_records, archives.uri, date, file_bytes),
                _RECORD_LOCATION_SCHEMA,
            )
            captures = scratch.materialize(
                extend(captures, url_key=url_key("url")), "captures"
            )
            return cls(
                archives.uri, CaptureIndex.build(captures, f"{path}/index", block_lines)
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the existing collection at ``path``."""
        return cls(
            Folder(spark, f"{path}/archives").uri,
            CaptureIndex.open(spark, f"{path}/index"),
        )

    def read(self, captures: DataFrame) -> DataFrame:
        """Read the record for each index entry by byte range, returning ``url`` and the ``RECORD_SCHEMA`` columns."""
        ranges = captures.selectExpr(
            "url", "file", "offset", "length", f"offset DIV {_CHUNK_BYTES} AS stretch"
        )
        ranges = ranges.repartition(
            get_shuffle_partitions(captures.sparkSession), "file", "stretch"
        )
        read = partial(_read_records, self.archives_uri)
        return map_rows(
            ranges.sortWithinPartitions("file", "offset"),
            read,
            f"url string, {RECORD_SCHEMA}",
            "payload",
        )

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Fetch the records for all captures of the URLs in the ``url`` column."""
        return self.read(self.index.look_up(urls))

    def restore(self, urls: DataFrame) -> DataFrame:
        """Return the captures of ``urls`` as ``page_id``, ``url`` and ``html``, resolving revisits to originals."""
        records = materialize(self.fetch(urls), "records")
        responses = records.filter("payload IS NOT NULL")
        revisits = records.filter("payload IS NULL").drop("payload")
        originals = self.fetch(revisits.selectExpr("refers_to_url AS url")).filter(
            "payload IS NOT NULL"
        )
        originals = originals.selectExpr(
            "page_id AS refers_to", "payload_digest", "payload"
        )
        join_keys = ["refers_to", "payload_digest"]
        resolved = salted_lookup_join(
            revisits,
            originals.dropDuplicates(join_keys),
            join_keys,
            spread_by="page_id",
            how="left",
        )
        return responses.unionByName(resolved).selectExpr(
            "page_id", "url", "string(payload) AS html"
        )


def _find_original_pages(pages: DataFrame) -> DataFrame:
    """Return the id and URL of the page that stores each duplicated payload, keyed by payload hash (``identity``)."""
    by_hash = pages.filter("identity IS NOT NULL").groupBy("identity")
    duplicates = by_hash.agg(
        *aliased_columns(original="max(struct(page_id, url))", n_pages="count(*)")
    ).filter("n_pages > 1")
    return duplicates.select(
        "identity",
        *aliased_columns(original_id="original.page_id", original_url="original.url"),
    )


def _write_records(
    folder_uri: str, date: str, file_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    writer = None
    for page in pages:
        writer = writer or MemberWriter(folder_uri, ".warc.gz")
        offset, length = writer.append(format_record(**page, date=date))
        yield {
            "page_id": page["page_id"],
            "url": page["url"],
            "file": writer.name,
            "offset": offset,
            "length": length,
        }
        if writer.size >= file_bytes:
            writer.publish()
            writer = None
    if writer:
        writer.publish()


def _read_records(folder_uri: str, captures: Iterator[dict]) -> Iterator[dict]:
    captures, ranges = tee(captures)
    for capture, record in zip(
        captures,
        read_members(folder_uri, map(itemgetter("file", "offset", "length"), ranges)),
    ):
        yield {"url": capture["url"], **parse_record(record)}
