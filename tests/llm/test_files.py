"""Test multi-member gzip files. The remote URIs are placeholders and are never opened."""

import pytest

from cardwarden.llm.files import MemberWriter, to_arrow_uri, read_members
from cardwarden.sources.folders import Folder


@pytest.mark.parametrize(
    "uri, spelt",
    [
        ("s3a://example/crawl", "s3://example/crawl"),
        ("s3n://example/crawl", "s3://example/crawl"),
        ("hdfs://example:8020/s3a://crawl", "hdfs://example:8020/s3a://crawl"),
    ],
)
def test_converts_hadoop_uris_for_pyarrow(uri, spelt):
    assert to_arrow_uri(uri) == spelt


def test_atomic_publish_and_range_reads_with_special_characters_in_path(
    spark, tmp_path
):
    folder = Folder(spark, f"{tmp_path}/a b#1%20+c")
    folder.create()
    writer = MemberWriter(folder.uri, ".gz")
    locations = [
        (writer.name, *writer.append(content)) for content in (b"first", b"", b"third")
    ]
    assert folder.names() == []
    writer.publish()
    assert folder.names() == [writer.name]
    assert list(read_members(folder.uri, [locations[2], *locations])) == [
        b"third",
        b"first",
        b"",
        b"third",
    ]
