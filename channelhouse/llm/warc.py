"""Write web pages to WARC 1.1 files and read them back through their capture index.

An *archive* is a directory accessible to both Spark and ``pyarrow.fs`` from every executor::

    <root>/records/*.warc.gz     one gzip member per record
    <root>/index/, shards/       see ``capture_index``

Identical payloads are deduplicated: the page with the smallest ``page_id`` gets a ``response``
record, and the others get ``revisit`` records that refer to it and contain only HTTP headers.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.llm.archive_files import (
    generate_unique_filename,
    open_file,
    read_member,
    write_members,
)
from channelhouse.llm.capture_index import (
    CAPTURE_SCHEMA,
    build_index,
    find_captures,
    percent_encode_url,
    url_key,
)
from channelhouse.llm.columns import id_sort_key, text_or_empty
from channelhouse.llm.workers import map_rows
from channelhouse.operators.bloom import BloomFilter
from channelhouse.operators.joins import lookup
from channelhouse.session import get_shuffle_partitions
from channelhouse.sources.scratch import qualify_path, staged_table

RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, refers_to_url string, payload binary"
)
# The profile defined by the WARC 1.1 standard for revisits with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:invalid"
READ_SPAN_BYTES = 2**20


def write_archive(
    pages: DataFrame,
    root: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    file_bytes: int = 2**28,
    block_lines: int = 1000,
) -> None:
    """Write one record per ``page_id, url, html`` row to a new archive and build its index.

    The payload is the UTF-8 encoded html, or empty if it is null. Payloads smaller than
    ``min_revisit_bytes`` are always written as responses. Null ids sort last, and rows that tie
    with a response on id and URL are also written as responses. Other columns are ignored. Files
    roll over after ``file_bytes`` of records.

    Only pages whose payload may be a duplicate are shuffled.
    """
    root = qualify_path(pages.sparkSession, root)
    payload = text_or_empty("html").cast("binary")
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    page_key = F.struct(id_sort_key("page_id").alias("rank"), "page_id", "url")
    payloads = rows.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    payloads = payloads.agg(
        F.min(page_key).alias("original"), F.count("*").alias("copies")
    )
    originals = staged_table(payloads.filter(F.col("copies") > 1).drop("copies"))

    digest_hash = F.xxhash64("digest")
    candidates, unique_rows = BloomFilter.of_keys(originals, digest_hash).split(
        rows, digest_hash
    )
    joined = lookup(candidates, originals, ["digest"], "left")
    joined = joined.withColumn(
        "original", F.when(F.col("original") != page_key, F.col("original"))
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_warc_files, root=root, date=date, file_bytes=file_bytes
    )
    captures = map_rows(
        joined.unionByName(unique_rows, True), write_partition, CAPTURE_SCHEMA
    )
    build_index(staged_table(captures), root, block_lines)


def fetch_records(urls: DataFrame, root: str) -> DataFrame:
    """Return each record matching any of the ``url`` values once, as a ``RECORD_SCHEMA`` row.

    URLs are matched on their ``url_key`` and returned percent-encoded; null and empty URLs are
    returned as null. A revisit has a null ``payload`` but the size and digest of the full payload.
    """
    spark = urls.sparkSession
    offset_bucket = F.floor(F.col("offset") / READ_SPAN_BYTES)
    captures = find_captures(urls, root).select("filename", "offset", "length")
    partitioned = captures.repartition(
        get_shuffle_partitions(spark), "filename", offset_bucket
    )
    sorted_captures = partitioned.sortWithinPartitions("filename", "offset")
    return map_rows(
        sorted_captures,
        partial(_read_records, root=qualify_path(spark, root)),
        RECORD_SCHEMA,
    )


def fetch_pages(urls: DataFrame, root: str) -> DataFrame:
    """Return ``page_id, url, html`` for ``urls``, resolving revisits to their original payloads."""
    records = staged_table(fetch_records(urls, root))
    is_revisit = F.col("record_type") == "revisit"
    revisits = records.filter(is_revisit).drop("payload")
    referenced = fetch_records(
        revisits.select(F.col("refers_to_url").alias("url")), root
    )
    payloads = (
        referenced.filter(~is_revisit).select("payload_digest", "payload").distinct()
    )
    resolved = records.filter(~is_revisit).unionByName(
        lookup(revisits, payloads, ["payload_digest"])
    )
    return resolved.select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def _write_warc_files(
    pages: Iterator[dict], root: str, date: str, file_bytes: int
) -> Iterator[dict]:
    def iter_file_records(first_page: dict, keys: list[str]) -> Iterator[bytes]:
        size = 0
        for page in chain([first_page], pages):
            keys.append(url_key(page["url"]))
            yield (record := _serialize_record(page, date))
            if (size := size + len(record)) >= file_bytes:
                return

    for first_page in pages:
        filename, keys = generate_unique_filename("records", "warc.gz"), []
        byte_ranges = write_members(root, filename, iter_file_records(first_page, keys))
        for key, (offset, length) in zip(keys, byte_ranges):
            yield {"key": key, "filename": filename, "offset": offset, "length": length}


def _serialize_record(page: dict, date: str) -> bytes:
    def build_record_id(row: dict) -> str:
        name = f"{row['page_id']} {row['url']} {date} {page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    original = page["original"]
    payload = page["payload"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": percent_encode_url(page["url"] or PLACEHOLDER_URL),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": percent_encode_url(
                original["url"] or PLACEHOLDER_URL
            ),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return _format_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"{start_line}\r\n{''.join(lines)}\r\n".encode()


def _read_records(captures: Iterator[dict], root: str) -> Iterator[dict]:
    for filename, file_captures in groupby(captures, itemgetter("filename")):
        with open_file(root, filename) as file:
            for capture in file_captures:
                yield _parse_record(
                    read_member(file, capture["offset"], capture["length"])
                )


def _parse_record(record: bytes) -> dict:
    fields, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )

    def get_int(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    def get_url(name: str) -> str | None:
        return None if fields.get(name) == PLACEHOLDER_URL else fields.get(name)

    return {
        "page_id": get_int("Page-ID"),
        "url": get_url("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "refers_to": get_int("Refers-To-Page-ID"),
        "refers_to_url": get_url("WARC-Refers-To-Target-URI"),
        "payload": payload if is_response else None,
    }


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
