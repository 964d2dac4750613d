"""Test WARC archives and their index with exact round trips. The pages and the corrupt record are synthetic."""

import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime

import pytest

from cardwarden.llm import plain_sql, queries
from cardwarden.llm.capture_index import url_key
from cardwarden.llm.warc import Collection
from cardwarden.llm.warc_records import format_record, parse_record
from tests.builders import settings
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    collect_by_id,
    add_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "é" * 499 + "e"
PAGE_ROWS = [
    (1, "http://a.example.com/1", LARGE),
    (2, None, LARGE),
    (3, "http://b.example.com/two words\r\nWARC-Type: revisit", LARGE),
    (None, "http://example.com/none", LARGE),
    (4, "https://example.com/4", SMALL),
    (5, "https://example.com:8080/5", SMALL),
    (6, "http://example.org/6", None),
    (7, "", ""),
    (8, "http://examples.com/é ", "WARC/1.1\r\n\r\n" + "long " * 400_000),
    *[(9, "http://example.org/twice", "x" * 1000)] * 2,
    *(
        (page_id, "http://hot.example.net/", f"visit {page_id}")
        for page_id in range(100, 140)
    ),
]


def make_urls_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


@pytest.fixture(scope="module")
def pages(spark):
    return add_conflicting_columns(
        spark.createDataFrame(PAGE_ROWS, PAGE_SCHEMA), "identity", "payload", "file"
    )


@pytest.fixture(scope="module")
def folder(pages, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "a collection"
    Collection.write(
        pages,
        str(path),
        datetime(2025, 3, 1, tzinfo=UTC),
        file_bytes=2000,
        block_lines=3,
    )
    return path


def test_pages_round_trip_exactly(spark, pages, folder):
    restored_df = Collection.open(spark, str(folder)).restore(pages)
    assert Counter(map(tuple, restored_df.collect())) == Counter(
        (page_id, url, html or "") for page_id, url, html in PAGE_ROWS
    )


@pytest.mark.parametrize(
    "limits", [{}, NO_BROADCAST_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_large_duplicate_payloads_become_revisits_of_max_page_id(
    spark, pages, tmp_path, limits
):
    with settings(spark, limits):
        records = collect_by_id(
            Collection.write(pages, str(tmp_path)).fetch(pages), "page_id"
        )
    revisits = {
        page_id: row.refers_to
        for page_id, row in records.items()
        if row.record_type == "revisit"
    }
    assert revisits == {1: 3, 2: 3, None: 3}
    for page_id, _, html in PAGE_ROWS:
        payload = (html or "").encode()
        assert records[page_id].payload_bytes == len(payload)
        assert records[page_id].payload_digest == hashlib.sha1(payload).hexdigest()


def test_files_are_standard_gzipped_warc(folder):
    contents = [
        gzip.decompress(path.read_bytes())
        for path in (folder / "archives").glob("*.warc.gz")
    ]
    n_records = 0
    for remaining in contents:
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(header.rpartition(b"Content-Length: ")[2])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and header.count(b"\r\nWARC-Type:") == 1
            )
            assert (
                b"WARC-Date: 2025-03-01T00:00:00Z" in header
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
            n_records = n_records + 1
    assert n_records == len(PAGE_ROWS) and len(contents) > 4


def test_lookup_by_url_and_domain(spark, folder):
    index = Collection.open(spark, str(folder)).index
    urls_df = make_urls_df(
        spark,
        "HTTPS://www.hot.example.net#top",
        "http://hot.example.net/",
        "http://a.a/",
        "http://zz.zz/",
    )
    assert sorted(row.page_id for row in index.look_up(urls_df).collect()) == list(
        range(100, 140)
    )
    domain_matches_df = index.under_domains(
        spark.createDataFrame([("example.com",)], "domain string")
    )
    assert Counter(row.page_id for row in domain_matches_df.collect()) == Counter(
        [1, 3, None, 4, 5]
    )


def test_lookup_reads_only_matching_block_and_record(spark, tmp_path):
    rows = [
        (page_id, f"http://example.com/{page_id:03d}", f"page {page_id}")
        for page_id in range(200)
    ]
    collection = Collection.write(
        spark.createDataFrame(rows, PAGE_SCHEMA), str(tmp_path), block_lines=5
    )
    for path in [*tmp_path.glob("archives/*.gz"), *tmp_path.glob("index/*.gz")]:
        path.write_bytes(bytes(20) + path.read_bytes()[20:])
    assert [
        row.payload
        for row in collection.fetch(
            make_urls_df(spark, "http://example.com/199")
        ).collect()
    ] == [b"page 199"]


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "https://me@www.Example.com:443/A?y=1&x=2#top": "com,example)/a?x=2&y=1",
        "http://blog.example.co.uk:8080?q": "uk,co,example,blog:8080)/?q",
        "example.com/a b": "com,example)/ab",
        None: "about:blank)/",
    }
    assert (
        dict(
            make_urls_df(spark, *expected_keys)
            .selectExpr("url", url_key("url"))
            .collect()
        )
        == expected_keys
    )


def test_rejects_corrupt_payload():
    record = format_record(
        1, "http://example.com/", b"sound", "2025-03-01T00:00:00Z", None
    )
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record.replace(b"sound", b"wound"))


def test_empty_collection_returns_no_rows_and_cannot_be_overwritten(pages, tmp_path):
    assert Collection.write(pages.limit(0), str(tmp_path)).fetch(pages).count() == 0
    with pytest.raises(FileExistsError):
        Collection.write(pages, str(tmp_path))


def test_query_matches_plain_sql(spark, sample_data):
    assert_matches_sql(
        queries.archived_pages(spark, sample_data),
        sample_data,
        plain_sql.ARCHIVED_PAGES,
    )
