"""Round-trip tests for WARC archives and their capture index. All pages are synthetic."""

import gzip
import hashlib
from unittest.mock import patch

import pytest

from channelhouse.llm import capture_index, queries, tables
from channelhouse.llm.capture_index import find_captures, search_shard, url_key
from channelhouse.llm.warc import fetch_pages, fetch_records, write_archive
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    collect_multiset,
    create_df,
    disable_partition_coalescing,
    rows,
)

SCHEMA = "page_id bigint, url string, html string"


def create_urls_df(spark, *urls):
    return create_df(spark, "url string", [(url,) for url in urls])


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://www.Example.com/A?z=1&b=2#top", "com,example)/a?b=2&z=1"),
        ("http://someone@news.example.org:80", "org,example,news)/"),
        ("http://example.org:8080/a b/é", "org,example:8080)/a%20b/%c3%a9"),
        (None, ")/"),
    ],
)
def test_url_key(url, key):
    assert url_key(url) == key


def test_round_trip_preserves_edge_case_rows(spark, tmp_path):
    html_100_bytes = "é" * 50
    fake_header = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n\x00"
    pages = [
        *[
            (5, "http://a.example/", html_100_bytes),
            (3, "http://b.example/", html_100_bytes),
        ],
        *[
            (None, "http://a.example/", html_100_bytes),
            (6, None, "x" * 99),
            (7, None, "x" * 99),
        ],
        *[
            (8, "no-url", None),
            (9, "no-url", ""),
            (10, "http://c.example/", fake_header),
        ],
        *[(11, "http://d.example/", "long " * 1_000_000)] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, SCHEMA, pages).repartition(3), "payload", "original"
    )
    write_archive(pages_df, str(tmp_path), file_bytes=1000, block_lines=2)
    records_df = fetch_records(pages_df, str(tmp_path))
    assert collect_multiset(
        records_df, "page_id", "payload_bytes", "record_type", "refers_to"
    ) == {
        **{
            (3, 100, "response", None): 1,
            (5, 100, "revisit", 3): 1,
            (None, 100, "revisit", 3): 1,
        },
        **{(6, 99, "response", None): 1, (7, 99, "response", None): 1},
        **{(8, 0, "response", None): 1, (9, 0, "response", None): 1},
        **{
            (10, len(fake_header), "response", None): 1,
            (11, 5_000_000, "response", None): 2,
        },
    }
    expected_df = create_df(spark, SCHEMA, pages).fillna("", "html")
    assert collect_multiset(fetch_pages(pages_df, str(tmp_path))) == collect_multiset(
        expected_df
    )
    revisits_df = fetch_pages(
        create_urls_df(spark, "https://www.a.example"), str(tmp_path)
    )
    assert collect_multiset(revisits_df, "page_id", "html") == {
        (5, html_100_bytes): 1,
        (None, html_100_bytes): 1,
    }


def test_record_is_gzipped_warc_with_url_escaped_in_header(spark, tmp_path):
    write_archive(
        create_df(spark, SCHEMA, [(1, "http://a.example/\r\nX: 1", "hi")]),
        str(tmp_path),
    )
    (warc_file,) = (tmp_path / "records").iterdir()
    header, block = gzip.decompress(warc_file.read_bytes()).split(b"\r\n\r\n", 1)
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"WARC-Target-URI: http://a.example/%0D%0AX:%201\r\n" in header
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.endswith(b"\r\n\r\nhi\r\n\r\n")


def test_hot_url_spans_shards_and_lookup_reads_one_block(spark, tmp_path):
    root = str(tmp_path / "an archive")
    pages = [
        (n, f"http://site{n if n % 3 else 0}.example/", f"page {n}") for n in range(900)
    ]
    with disable_partition_coalescing(spark):
        write_archive(create_df(spark, SCHEMA, pages), root, block_lines=10)
    urls_df = create_urls_df(
        spark, "site0.example", "http://site0.example/#again", "site3.example", "~"
    )
    assert find_captures(urls_df, root).count() == 300

    shards = sorted(spark.read.parquet(f"{root}/shards").collect())
    assert sum(shard.first_key == url_key("site0.example") for shard in shards) > 1
    key, _, shard_name, directory_bytes = shards[-1]
    with patch.object(
        capture_index, "read_member", wraps=capture_index.read_member
    ) as read_spy:
        assert len(list(search_shard(root, shard_name, directory_bytes, [key]))) == 1
    assert read_spy.call_count == 2


def test_empty_table(spark, tmp_path):
    write_archive(create_df(spark, SCHEMA, []), str(tmp_path))
    assert (
        rows(fetch_records(create_urls_df(spark, "http://a.example/"), str(tmp_path)))
        == []
    )


def test_round_trip_query_on_sample_tables(spark, sample_dir):
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(
        rows(tables.read_pages(spark, sample_dir), "page_id", "html")
    ):
        payload = html.encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert sorted(rows(queries.warc_round_trip(spark, sample_dir))) == expected
