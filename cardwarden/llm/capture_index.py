"""A two-level index from URLs to the archive records that captured them.

Captures are sorted by a key with the host reversed, so that a site and its subdomains are adjacent. The sorted
lines are compressed in blocks, and a sparse directory stores the first and last key of each block. A lookup
binary-searches the directory, reads only the byte ranges of the blocks that may contain the key, and binary-searches
those. Spark range-partitions the keys into shards, each a single file with its directory as a footer, so that neither
building nor searching needs the whole directory in one place.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from cardwarden.llm.files import MemberWriter, read_members
from cardwarden.llm.frames import map_rows
from cardwarden.plans.sizes import get_shuffle_partitions
from cardwarden.sources.folders import Folder

BLOCK_LINES = 1_000

CAPTURE_SCHEMA = "url_key string, page_id bigint, url string, file string, offset bigint, length bigint"
_CAPTURE_COLUMNS = [field.split()[0] for field in CAPTURE_SCHEMA.split(", ")]
_EXTENT_SCHEMA = (
    "first_key string, last_key string, file string, offset bigint, length bigint"
)
_RANGE_SCHEMA = "low string, high string"


class Extent(NamedTuple):
    """The key range and compressed byte range of a block, or of a shard's block directory."""

    first_key: str
    last_key: str
    file: str
    offset: int
    length: int


def url_key(url: str) -> str:
    """SQL for an address's sort key: ``https://www.Example.com:443/a?y=1&x=2#top`` is ``com,example)/a?x=2&y=1``.

    Case, scheme, user, a leading ``www``, default ports, the order of parameters, the fragment, and blanks and control
    characters, escaped or not, make no difference. Null and the empty address have the key of ``about:blank``.
    """
    strip_pattern = (
        r"r'^[a-z][a-z0-9+.-]*://([^/?#@]*@)?|(?s)#.*|[\x00-\x20]|%[01][0-9a-f]|%20'"
    )
    stripped_url = f"regexp_replace(lower(coalesce(nullif({url}, ''), 'about:blank')), {strip_pattern}, '')"
    host = rf"regexp_extract({stripped_url}, r'^(?:www\d*\.)?([^/?:]*)', 1)"
    port = f"regexp_extract({stripped_url}, r'^[^/?:]*(?::80(?![^/?])|:443(?![^/?]))?([^/?]*)', 1)"
    path = f"regexp_extract({stripped_url}, r'^[^/?]*/?([^?]*)', 1)"
    query = rf"array_join(sort_array(split(regexp_extract({stripped_url}, r'(?s)\?(.*)', 1), '&')), '&')"
    location = (
        f"concat(array_join(reverse(split({host}, '[.]')), ','), {port}, ')/', {path})"
    )
    return f"concat_ws('?', {location}, nullif({query}, ''))"


@dataclass(frozen=True)
class CaptureIndex:
    """An index stored in a shared folder, with one shard per shuffle partition used to build it."""

    folder_uri: str
    shards: list[Extent]

    @classmethod
    def build(
        cls, captures: DataFrame, path: str, block_lines: int = BLOCK_LINES
    ) -> Self:
        """Index a stored table with ``CAPTURE_SCHEMA``. A frequently captured URL can span blocks and shards."""
        spark = captures.sparkSession
        sort_keys = ["url_key", "page_id", "file", "offset"]
        folder = Folder(spark, path)
        folder.create()
        lines = captures.repartitionByRange(
            get_shuffle_partitions(spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        lines = lines.selectExpr(
            "url_key", f"to_json(struct({', '.join(_CAPTURE_COLUMNS[1:])})) AS fields"
        )
        folder.publish(
            "shards",
            map_rows(
                lines, partial(_write_shard, folder.uri, block_lines), _EXTENT_SCHEMA
            ),
        )
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load an existing index from a folder."""
        shards = spark.read.schema(_EXTENT_SCHEMA).parquet(f"{path}/shards").collect()
        return cls(Folder(spark, path).uri, sorted(map(Extent._make, shards)))

    def look_up(self, urls: DataFrame) -> DataFrame:
        """Return the captures matching the key of any ``url``, once each. URLs that were never captured yield no rows."""
        keys = urls.selectExpr(f"{url_key('url')} AS low")
        return self._search(keys.selectExpr("low", "concat(low, ' ') AS high"))

    def under_domains(self, domains: DataFrame) -> DataFrame:
        """Return the captures of each ``domain`` and its subdomains, once per matching domain."""
        hosts = domains.selectExpr(f"split_part({url_key('domain')}, ')', 1) AS host")
        ranges_expr = "stack(3, host || ')', host || '*', host || ',', host || '-', host || ':', host || ';') AS (low, high)"
        return self._search(hosts.selectExpr(ranges_expr))

    def _search(self, ranges: DataFrame) -> DataFrame:
        """Find captures with ``low <= url_key < high``. Ranges are grouped by extent, so each extent is read once."""

        def rebalance_and_sort(df: DataFrame, *keys: str) -> DataFrame:
            return df.hint("rebalance", *keys).sortWithinPartitions("file", "offset")

        request_schema = f"{_RANGE_SCHEMA}, file string, offset bigint, length bigint"
        shard_requests = map_rows(
            ranges.distinct(),
            partial(_find_overlapping_extents, self.shards),
            request_schema,
        )
        block_requests = map_rows(
            rebalance_and_sort(shard_requests, "file"),
            partial(_search_directories, self.folder_uri),
            request_schema,
        )
        return map_rows(
            rebalance_and_sort(block_requests, "file", "offset"),
            partial(_search_blocks, self.folder_uri),
            CAPTURE_SCHEMA,
        )


def _write_shard(
    folder_uri: str, block_lines: int, lines: Iterator[dict]
) -> Iterator[dict]:
    writer, directory = None, []
    for block in batched(lines, block_lines):
        writer = writer or MemberWriter(folder_uri, ".cdxj.gz")
        byte_range = writer.append(
            "".join(f"{line['url_key']} {line['fields']}\n" for line in block).encode()
        )
        directory.append(
            Extent(block[0]["url_key"], block[-1]["url_key"], writer.name, *byte_range)
        )
    if writer:
        byte_range = writer.append(json.dumps(directory).encode())
        writer.publish()
        yield Extent(
            directory[0].first_key, directory[-1].last_key, writer.name, *byte_range
        )._asdict()


def _find_overlapping_extents(
    extents: list[Extent], ranges: Iterable[dict]
) -> Iterator[dict]:
    """Yield each key range with the file and byte range of every extent it overlaps. ``extents`` must be sorted."""
    first_keys = [extent.first_key for extent in extents]
    last_keys = [extent.last_key for extent in extents]
    for key_range in ranges:
        for extent in extents[
            bisect_left(last_keys, key_range["low"]) : bisect_left(
                first_keys, key_range["high"]
            )
        ]:
            yield {
                **key_range,
                "file": extent.file,
                "offset": extent.offset,
                "length": extent.length,
            }


def _read_extents(
    folder_uri: str, ranges: Iterator[dict]
) -> Iterator[tuple[bytes, Iterator[dict]]]:
    for location, key_ranges in groupby(
        ranges, key=itemgetter("file", "offset", "length")
    ):
        yield b"".join(read_members(folder_uri, [location])), key_ranges


def _search_directories(folder_uri: str, ranges: Iterator[dict]) -> Iterator[dict]:
    for directory, key_ranges in _read_extents(folder_uri, ranges):
        yield from _find_overlapping_extents(
            list(map(Extent._make, json.loads(directory))), key_ranges
        )


def _search_blocks(folder_uri: str, ranges: Iterator[dict]) -> Iterator[dict]:
    for block, key_ranges in _read_extents(folder_uri, ranges):
        keys, fields = zip(
            *(line.split(" ", 1) for line in block.decode().split("\n")[:-1])
        )
        for key_range in key_ranges:
            for i in range(
                bisect_left(keys, key_range["low"]),
                bisect_left(keys, key_range["high"]),
            ):
                yield {"url_key": keys[i], **json.loads(fields[i])}
