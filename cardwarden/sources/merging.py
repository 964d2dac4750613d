"""Compact a streaming table's small batch folders, so that months of batches stay fast to list and read.

A compacted folder is named after its first and last batch. It is published before its source folders are removed, and
readers skip any folder covered by a wider batch range, so a failure in between neither loses nor duplicates rows.
"""

import math
import re
from typing import NamedTuple, Self

from cardwarden.schemas import Schema, to_ddl
from cardwarden.sources.folders import Folder

MERGE_EVERY_SETTING = "spark.cardwarden.mergeEvery"
# With a batch every ten seconds, the compaction levels run roughly every ten minutes, eleven hours and month.
MERGE_EVERY = 64
# Skip compaction above this total size: the folders are already large enough, and rewriting them would stall the stream.
MAX_MERGED_BYTES = 1 << 30
MERGED_FOLDER_GLOB = "batch=*.*-*"

_TARGET_FILE_BYTES = 128 << 20
_BATCH_FOLDER_PATTERN = re.compile(r"batch=(\w+)\.(\d{10})(?:-(\d{10}))?")


class BatchRange(NamedTuple):
    """The batches of one stream from ``first`` to ``last``, inclusive."""

    stream: str
    first: int
    last: int

    @classmethod
    def parse(cls, name: str) -> Self | None:
        """Parse a folder name into a batch range, or return None if it is not a streaming batch folder."""
        match = _BATCH_FOLDER_PATTERN.fullmatch(name)
        return match and cls(match[1], int(match[2]), int(match[3] or match[2]))

    @property
    def name(self) -> str:
        """The folder name for this range."""
        return f"batch={self.stream}.{self.first:010d}" + (
            f"-{self.last:010d}" if self.last > self.first else ""
        )

    def covers(self, other: Self) -> bool:
        """Return whether this range fully contains ``other``."""
        return (
            self.stream == other.stream
            and self.first <= other.first
            and other.last <= self.last
        )


def get_active_folders(names: list[str]) -> list[str]:
    """Return the folders not covered by a wider batch range. Together they contain every row exactly once."""
    active: list[BatchRange] = []
    for batch_range in sorted(
        filter(None, map(BatchRange.parse, names)),
        key=lambda r: (r.stream, r.first, -r.last),
    ):
        if not (active and active[-1].covers(batch_range)):
            active.append(batch_range)
    return [batch_range.name for batch_range in active] + [
        name for name in names if not BatchRange.parse(name)
    ]


class BatchCompactor:
    """Compact completed batches in levels: groups of ``merge_every`` batches, then groups of those, and so on.

    Compaction starts at the first batch passed to ``note_added``, so batches from earlier runs are not compacted.
    """

    def __init__(self, folder: Folder, schema: Schema, merge_every: int) -> None:
        if merge_every < 2:
            raise ValueError(
                f"it takes at least two batches to merge, not {merge_every}"
            )
        self._folder = folder
        self._schema = schema
        self._every = merge_every
        self._added: dict[str, BatchRange] = {}

    def has_merged(self, name: str) -> bool:
        """Return whether a batch folder has already been compacted into a wider range."""
        batch = BatchRange.parse(name)
        compacted = filter(
            None, map(BatchRange.parse, self._folder.names(MERGED_FOLDER_GLOB))
        )
        return batch is not None and any(
            batch_range.covers(batch) for batch_range in compacted
        )

    def note_added(self, name: str) -> None:
        """Record a new batch and compact the widest range it closes. The batch is excluded so a retry can find it."""
        if not (batch := BatchRange.parse(name)):
            return
        previous = self._added.get(batch.stream)
        self._added[batch.stream] = batch._replace(first=(previous or batch).first)
        if previous is None:
            self._retire_covered()
            return
        range_size = 1
        while previous.last // (range_size * self._every) < batch.last // (
            range_size * self._every
        ):
            range_size *= self._every
        if range_size > 1:
            self._merge(
                previous._replace(
                    first=max(
                        previous.first, previous.last - previous.last % range_size
                    )
                )
            )

    def _merge(self, closed_range: BatchRange) -> None:
        active_ranges = filter(
            None, map(BatchRange.parse, get_active_folders(self._folder.names()))
        )
        parts = list(filter(closed_range.covers, active_ranges))
        n_bytes = sum(self._folder.size_of(part.name) for part in parts)
        if len(parts) > 1 and n_bytes <= MAX_MERGED_BYTES:
            reader = self._folder.spark.read.schema(to_ddl(self._schema))
            df = reader.parquet(
                *(f"{self._folder.path}/{part.name}" for part in parts),
                recursiveFileLookup=True,
            )
            compacted_range = parts[0]._replace(last=parts[-1].last)
            self._folder.publish(
                compacted_range.name,
                df.coalesce(max(1, math.ceil(n_bytes / _TARGET_FILE_BYTES))),
            )
            self._retire_covered()

    def _retire_covered(self) -> None:
        names = self._folder.names()
        for name in set(names) - set(get_active_folders(names)):
            self._folder.retire(name)
