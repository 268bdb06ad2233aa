"""A two-level index from URLs to the byte ranges of their records in WARC files.

Index lines are sorted by a URL key whose host is reversed, so that a site's pages are adjacent.
They are split into *shards*, one per task, made up of separately compressed *blocks*. Each shard
has a sparse *block index* with one line per block. A lookup finds the shard and the block by binary
search, reads only that block's byte range, and binary searches within it.
"""

import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.llm.archive_files import (
    generate_unique_filename,
    open_file,
    read_member,
    write_members,
)
from channelhouse.llm.workers import chunk_by_size, map_rows
from channelhouse.sources.scratch import qualify_path

CAPTURE_SCHEMA = "key string, filename string, offset bigint, length bigint"
SHARD_SCHEMA = "first_key string, last_key string, shard string, directory_bytes bigint"
URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?(?P<host>[^/?#:]*)(?P<port>[^/?#]*)"
    r"(?P<path>[^?#]*)\??(?P<query>[^#]*)"
)
# Visible ASCII characters, which are left unescaped in a URI.
VISIBLE_ASCII = bytes(range(0x21, 0x7F))


def percent_encode_url(url: str) -> str:
    """Percent-encode whitespace, control characters and non-ASCII characters in a URL."""
    return quote(url, VISIBLE_ASCII)


def url_key(url: str | None) -> str:
    """Return the sort key of a URL. Accepts any string; null is treated as the empty URL.

    ``https://www.Example.com/a?z=1&b=2#c`` gives ``com,example)/a?b=2&z=1``.
    """
    parts = URL_PATTERN.match(percent_encode_url(url or "").lower())
    host = ",".join(reversed(parts["host"].strip(".").split(".")))
    port = "" if parts["port"] in (":80", ":443") else parts["port"]
    query = "&".join(sorted(parts["query"].split("&")))
    return f"{host}{port}){parts['path'] or '/'}{'?' if query else ''}{query}"


def build_index(captures: DataFrame, root: str, block_lines: int = 1000) -> None:
    """Index ``CAPTURE_SCHEMA`` rows under ``root``. The ``shards`` table is committed last.

    Shards are range partitioned by key, filename and offset, so a hot URL spans multiple shards.
    """
    root = qualify_path(captures.sparkSession, root)
    sort_columns = ["key", "filename", "offset"]
    sorted_captures = captures.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    write_shard = partial(_write_shard, root=root, block_lines=block_lines)
    map_rows(sorted_captures, write_shard, SHARD_SCHEMA).write.parquet(f"{root}/shards")


def find_captures(urls: DataFrame, root: str) -> DataFrame:
    """Look up any number of ``url`` values and return each capture once, as ``CAPTURE_SCHEMA``."""
    spark = urls.sparkSession
    # Small enough to collect: there is one shard per task that built the index.
    shards = sorted(
        map(tuple, spark.read.schema(SHARD_SCHEMA).parquet(f"{root}/shards").collect())
    )

    def route_to_shards(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            key = url_key(row["url"])
            for *_, shard, directory_bytes in _find_covering_ranges(shards, key):
                yield {"shard": shard, "directory_bytes": directory_bytes, "key": key}

    distinct_urls = urls.select(F.col("url").cast("string")).distinct()
    routed = map_rows(
        distinct_urls,
        route_to_shards,
        "shard string, directory_bytes bigint, key string",
    )
    lookup_keys = (
        routed.repartition("shard").distinct().sortWithinPartitions("shard", "key")
    )
    return map_rows(
        lookup_keys,
        partial(_search_shards, root=qualify_path(spark, root)),
        CAPTURE_SCHEMA,
    )


def search_shard(
    root: str, shard: str, directory_bytes: int, keys: Iterator[str]
) -> Iterator[dict]:
    """Yield a shard's captures for sorted keys, reading only the required blocks, once each."""
    with open_file(root, _get_block_index_name(shard)) as file:
        block_index = [
            line.split(" ") for line in _read_block_lines(file, 0, directory_bytes)
        ]
    with open_file(root, shard) as file:
        read_block = lru_cache(maxsize=1)(partial(_read_block_lines, file))
        for key in keys:
            for *_, offset, length in _find_covering_ranges(block_index, key):
                block = read_block(int(offset), int(length))
                for line in block[
                    bisect_left(block, f"{key} ") : bisect_left(block, f"{key}!")
                ]:
                    yield {"key": key, **json.loads(line[len(key) :])}


def _search_shards(rows: Iterator[dict], root: str) -> Iterator[dict]:
    for shard, shard_rows in groupby(rows, itemgetter("shard", "directory_bytes")):
        yield from search_shard(root, *shard, map(itemgetter("key"), shard_rows))


def _find_covering_ranges(ranges: Sequence[Sequence], key: str) -> Sequence[Sequence]:
    """Return the sorted ``(first_key, last_key, ...)`` entries whose range contains ``key``."""
    start = bisect_left(ranges, key, key=itemgetter(1))
    return ranges[start : bisect_right(ranges, key, key=itemgetter(0))]


def _write_shard(
    captures: Iterator[dict], root: str, block_lines: int
) -> Iterator[dict]:
    blocks = chunk_by_size(captures, lambda _: 1, block_lines)
    key_ranges = []
    if (first_block := next(blocks, None)) is None:
        return

    def serialize_block(block: list[dict]) -> bytes:
        key_ranges.append((block[0]["key"], block[-1]["key"]))
        return (
            "\n".join(f"{row.pop('key')} {json.dumps(row)}" for row in block).encode()
            + b"\n"
        )

    shard = generate_unique_filename("index", "cdx.gz")
    byte_ranges = write_members(
        root, shard, map(serialize_block, chain([first_block], blocks))
    )
    block_index = "".join(
        "{} {} {} {}\n".format(*keys, *span)
        for keys, span in zip(key_ranges, byte_ranges)
    )
    ((_, index_size),) = write_members(
        root, _get_block_index_name(shard), [block_index.encode()]
    )
    (first_key, _), (_, last_key) = key_ranges[0], key_ranges[-1]
    yield {
        "first_key": first_key,
        "last_key": last_key,
        "shard": shard,
        "directory_bytes": index_size,
    }


def _get_block_index_name(shard: str) -> str:
    return shard.replace(".cdx.gz", ".idx.gz")


def _read_block_lines(file, offset: int, length: int) -> list[str]:
    return read_member(file, offset, length).decode().splitlines()
