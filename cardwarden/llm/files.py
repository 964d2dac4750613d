"""Files of gzip members that tasks write to a shared folder and read by byte range."""

import gzip
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow.fs

# Archives are written once and read seldom, but the higher levels triple the work for a tenth less space.
GZIP_LEVEL = 1
# Ranges that follow each other are fetched in one request, up to this size.
_REQUEST_BYTES = 4 << 20


def to_arrow_uri(uri: str) -> str:
    """A Hadoop address as PyArrow spells it. They differ only in what they call S3."""
    return re.sub("^s3[an]://", "s3://", uri)


class MemberWriter:
    """Writes one new file, which appears under its ``name`` only when it is complete.

    The name is random, so a task that runs twice never touches the file of its other attempt.
    """

    def __init__(self, folder_uri: str, suffix: str) -> None:
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._files, self._folder = pyarrow.fs.FileSystem.from_uri(
            to_arrow_uri(folder_uri)
        )
        self._stream = self._files.open_output_stream(
            f"{self._folder}/_{self.name}", None, _REQUEST_BYTES
        )

    def append(self, content: bytes) -> tuple[int, int]:
        """Compress the content on its own, and return the offset and length at which it can be read."""
        offset = self.size
        self.size += self._stream.write(gzip.compress(content, GZIP_LEVEL, mtime=0))
        return offset, self.size - offset

    def publish(self) -> None:
        """Close the file and give it its name."""
        self._stream.close()
        self._files.move(f"{self._folder}/_{self.name}", f"{self._folder}/{self.name}")


def read_members(
    folder_uri: str, ranges: Iterable[tuple[str, int, int]]
) -> Iterator[bytes]:
    """The content at each file name, offset and length, in that order. Nothing outside the ranges is read."""
    files, folder = pyarrow.fs.FileSystem.from_uri(to_arrow_uri(folder_uri))
    for name, places in groupby(ranges, key=lambda place: place[0]):
        with files.open_input_file(f"{folder}/{name}") as file:
            for start, lengths in _coalesce_reads(places):
                fetched = memoryview(file.read_at(sum(lengths), start))
                for length in lengths:
                    yield gzip.decompress(fetched[:length])
                    fetched = fetched[length:]


def _coalesce_reads(
    places: Iterable[tuple[str, int, int]],
) -> Iterator[tuple[int, list[int]]]:
    start, end, lengths = 0, 0, []
    for _, offset, length in places:
        if lengths and (offset != end or end - start >= _REQUEST_BYTES):
            yield start, lengths
            lengths = []
        start = start if lengths else offset
        end = offset + length
        lengths.append(length)
    yield start, lengths
