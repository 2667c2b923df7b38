"""A two-level index of captures by URL.

Captures are sorted by a key that starts with the reversed host, which co-locates pages from a site and its
subdomains. Keys are range-partitioned into shards. Each shard is a file of compressed blocks of lines, followed by
a sparse block index with the first key of each block. A lookup binary-searches the shard manifest and then the
block index, and issues range reads only for blocks that may contain the key.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.llm.member_files import MemberReader, MemberWriter
from featureyard.llm.tables import count_partitions, shuffle_partitions
from featureyard.sources.files import Folder

# The shard manifest is sent to every task, so it stores only a prefix of each first key. Blocks store full keys.
MAX_SHARDS = 20_000
KEY_PREFIX_CHARS = 1024

_SHARD_SCHEMA = "shard int, first_key string, file string, offset bigint, length bigint"
# Skips the scheme, user info and "www.", and captures host, port, path and query.
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*:(?=//))?/*(?:[^/?#]*@)?(?:www\d*\.)?"
    r"(\[[^\]]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
)
_MAX_UNICODE_CHAR = "\U0010ffff"


def url_key(url: Column | str) -> Column:
    """``org,example,blog)/a?x=1&y=2`` for ``https://www.Blog.example.org:443/a?y=2&x=1#top``. Null is empty."""
    normalized_url = F.lower(F.trim(F.coalesce(F.make_valid_utf8(url), F.lit(""))))
    host, port, path, query = (
        F.regexp_extract(normalized_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )


class CaptureIndex:
    """A capture index stored in ``folder``. Writing the shard manifest commits the index."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)

    def write(
        self,
        entries_df: DataFrame,
        block_lines: int = 1000,
        shard_lines: int = 1_000_000,
    ) -> None:
        """Index the ``(key, entry)`` rows of a materialised table. Duplicate keys may span blocks and shards."""
        uri = self._folder.uri()
        n_lines = entries_df.count()
        n_shards = max(
            count_partitions(n_lines, shard_lines),
            min(count_partitions(n_lines, block_lines), shuffle_partitions(entries_df)),
        )

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for first_row in rows:
                block_index = []
                with MemberWriter(uri, ".index.gz") as writer:
                    for block in batched(chain([first_row], rows), block_lines):
                        byte_range = writer.append(
                            _to_json_lines([line[:2] for line in block])
                        )
                        block_index.append(
                            (block[0][0][:KEY_PREFIX_CHARS], *byte_range)
                        )
                    offset, length = writer.append(_to_json_lines(block_index))
                yield pa.record_batch(
                    {
                        "shard": pa.array([first_row[2]], pa.int32()),
                        "first_key": [first_row[0][:KEY_PREFIX_CHARS]],
                        "file": [writer.name],
                        "offset": [offset],
                        "length": [length],
                    }
                )

        partitioned_df = entries_df.repartitionByRange(
            min(n_shards, MAX_SHARDS), "key", "entry"
        )
        sorted_df = partitioned_df.sortWithinPartitions("key", "entry")
        manifest_df = sorted_df.select(
            "key", "entry", F.spark_partition_id().alias("shard")
        ).mapInArrow(write_shard, _SHARD_SCHEMA)
        manifest_df.write.parquet(self._folder / "shards")

    def find(self, keys_df: DataFrame, as_prefixes: bool = False) -> DataFrame:
        """Return the ``(key, entry)`` rows for each distinct ``key``, matching by prefix if ``as_prefixes`` is set.

        Each lookup fans out to every shard that may contain matches, so a hot key is read by multiple tasks.
        """
        uri = self._folder.uri()
        upper_bound_suffix = _MAX_UNICODE_CHAR if as_prefixes else "\0"
        shards = sorted(
            map(
                tuple,
                self._spark.read.schema(_SHARD_SCHEMA)
                .parquet(self._folder / "shards")
                .collect(),
            )
        )
        first_keys = [shard[1] for shard in shards]

        def find_shard_ids(keys: pa.Array) -> pa.Array:
            shard_ids = [
                list(_find_overlapping_parts(first_keys, key, key + upper_bound_suffix))
                for key in keys.to_pylist()
            ]
            return pa.array(shard_ids, pa.list_(pa.int32()))

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with MemberReader(uri) as reader:
                requests = (
                    row for batch in batches for row in zip(*batch.to_pydict().values())
                )
                matches = _scan_key_ranges(
                    reader,
                    (
                        (shards[shard_id][2:], key, key + upper_bound_suffix)
                        for key, shard_id in requests
                    ),
                )
                for lines in batched(matches, 10_000):
                    yield pa.record_batch(list(zip(*lines)), names=["key", "entry"])

        requests_df = keys_df.select("key").dropna().distinct()
        requests_df = requests_df.select(
            "key",
            F.explode(F.arrow_udf(find_shard_ids, "array<int>")("key")).alias("shard"),
        )
        partitioned_df = requests_df.repartitionById(
            max(len(shards), 1), "shard"
        ).sortWithinPartitions("shard", "key")
        return partitioned_df.mapInArrow(read_blocks, "key string, entry string")


def _to_json_lines(rows: Sequence[Sequence]) -> bytes:
    return "".join(f"{json.dumps(row)}\n" for row in rows).encode()


def _find_overlapping_parts(first_keys: Sequence[str], low: str, high: str) -> range:
    """Return the indices of the shards or blocks that may contain keys in ``[low, high)``.

    ``first_keys`` holds their first keys in sorted order, truncated to ``KEY_PREFIX_CHARS``.
    """
    return range(
        max(bisect_left(first_keys, low[:KEY_PREFIX_CHARS]) - 1, 0),
        bisect_left(first_keys, high),
    )


def _scan_key_ranges(
    reader: MemberReader, requests: Iterator[tuple[tuple, str, str]]
) -> Iterator[tuple[str, str]]:
    """Yield the ``(key, entry)`` pairs for each request, given as a block index location and a key range.

    Sort the requests so that cached blocks are reused instead of read again.
    """

    @lru_cache(maxsize=4)
    def read_columns(file: str, offset: int, length: int) -> list[tuple]:
        return list(
            zip(*map(json.loads, reader.read(file, offset, length).splitlines()))
        )

    for (file, *index_byte_range), low, high in requests:
        first_keys, offsets, lengths = read_columns(file, *index_byte_range)
        for block_id in _find_overlapping_parts(first_keys, low, high):
            keys, entries = read_columns(file, offsets[block_id], lengths[block_id])
            match_slice = slice(bisect_left(keys, low), bisect_left(keys, high))
            yield from zip(keys[match_slice], entries[match_slice])
