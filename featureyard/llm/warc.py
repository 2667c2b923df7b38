"""WARC 1.1 archives of web pages, with payload deduplication and an index for lookups by URL."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureyard.llm.arrays import use_small_batches
from featureyard.llm.capture_index import CaptureIndex, url_key
from featureyard.llm.member_files import MemberReader, MemberWriter, move_file
from featureyard.llm.scratch import ScratchSpace
from featureyard.llm.tables import deduplicate_by_id, shuffle_partitions
from featureyard.operators.joins import lookup
from featureyard.sources.files import Folder, TemporaryFolder

# Standard WARC profile URI for a revisit record whose payload is identical to another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LOCATION_SCHEMA = "struct<file: string, offset: bigint, length: bigint>"
_WRITTEN_RECORD_SCHEMA = (
    f"page_id bigint, url string, refers_to bigint, place {_LOCATION_SCHEMA}"
)
_CAPTURE_SCHEMA = f"url string, place {_LOCATION_SCHEMA}, original {_LOCATION_SCHEMA}"
_RECORD_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, captured_at string, payload binary"
_BLANK_LINE = b"\r\n\r\n"
# Files are divided into byte ranges of this size. Records that start in the same range are read by the same task.
_READ_RANGE_BYTES = 1 << 20


class CorruptRecordError(ValueError):
    """Raised when a record's content does not match its header."""


class Archive:
    """A folder of WARC files, with one gzip member per record, and their capture index."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._files = Folder(spark, f"{folder}/warc").uri()
        self._index = CaptureIndex(spark, f"{folder}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 1000,
        file_bytes: int = 1 << 30,
        block_lines: int = 1000,
    ) -> None:
        """Write one record per page ``(page_id, url, html)``. Archives are write-once.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a
        response record and the others become revisits of it. Null html is stored as an empty payload, and a null URL
        is indexed as the empty URL. Duplicate and null ids are handled by ``deduplicate_by_id``, and other columns
        are ignored. Payloads and URLs are never truncated, and empty input produces an archive with no files.

        Tasks write to a staging folder. Only files from task attempts that Spark committed are moved into the archive.
        """
        staging = TemporaryFolder(self._spark, self._folder)
        staging_uri = staging.uri()
        date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
        pages = deduplicate_by_id(
            pages.select("page_id", "url", "html"), "page_id"
        ).select(
            F.col("page_id").cast("bigint"),
            F.make_valid_utf8("url").alias("url"),
            payload.alias("payload"),
        )
        schema = to_arrow_schema(StructType.fromDDL(_WRITTEN_RECORD_SCHEMA))

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batched(
                _write_records(_rows(batches), staging_uri, date, file_bytes), 10_000
            ):
                yield pa.RecordBatch.from_pylist(rows, schema)

        use_small_batches(self._spark)
        with ScratchSpace(self._spark) as scratch, staging:
            dedup_candidates = pages.where(F.length("payload") >= min_revisit_bytes)
            digests = scratch.table(
                dedup_candidates.select(
                    "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
                )
            )
            # Materialize the revisits so Spark knows their size and, if small enough, avoids shuffling the payloads.
            revisits = scratch.table(_find_revisits(digests))
            written = scratch.table(
                pages.join(revisits, "page_id", "left").mapInArrow(
                    write_files, _WRITTEN_RECORD_SCHEMA
                )
            )
            _commit_files(
                written.select("place.file").distinct(), staging_uri, self._files
            )
            self._index.write(scratch.table(_index_entries(written)), block_lines)

    def read_urls(self, urls: DataFrame) -> DataFrame:
        """Read all captures whose URL key matches that of a given ``url``, without duplicates; see ``read_prefixes``."""
        return self._read(self._index.find(urls.select(url_key("url").alias("key"))))

    def read_prefixes(self, prefixes: DataFrame) -> DataFrame:
        """The captures under each ``key`` prefix: ``org,example)`` for a host, or ``org,example,`` for its subdomains.

        Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page of a revisit's response),
        ``captured_at`` and the full ``payload``. Payloads are checked against the digests in the records.
        """
        return self._read(self._index.find(prefixes, as_prefixes=True))

    def _read(self, found: DataFrame) -> DataFrame:
        archive_uri = self._files
        schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with MemberReader(archive_uri) as record_reader, MemberReader(
                archive_uri
            ) as original_reader:
                for rows in batched(_rows(batches), 256):
                    yield pa.RecordBatch.from_pylist(
                        [
                            _read_page(row, record_reader, original_reader)
                            for row in rows
                        ],
                        schema,
                    )

        captures = found.select(
            F.from_json("entry", _CAPTURE_SCHEMA).alias("capture")
        ).select("capture.*")
        offset_bucket = F.floor(F.col("place.offset") / _READ_RANGE_BYTES)
        repartitioned = captures.repartition(
            shuffle_partitions(found), "place.file", offset_bucket
        )
        return repartitioned.sortWithinPartitions("place").mapInArrow(
            read_records, _RECORD_SCHEMA
        )


def _commit_files(files: DataFrame, staging_uri: str, archive_uri: str) -> None:
    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file"].to_pylist():
                move_file(name, staging_uri, archive_uri)
            yield batch

    files.mapInArrow(move_files, files.schema).write.format("noop").mode(
        "append"
    ).save()


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return the pages to store as revisits, with the id and URL of the response that holds their payload."""
    digest_groups = digests.groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("response"), F.count("*").alias("n")
    )
    joined = lookup(
        digests.drop("url"),
        digest_groups.where(F.col("n") > 1),
        ["digest"],
        keys_like=digests,
    )
    return joined.where(F.col("page_id") != F.col("response.page_id")).select(
        "page_id",
        F.col("response.page_id").alias("refers_to"),
        F.col("response.url").alias("refers_to_url"),
    )


def _index_entries(written: DataFrame) -> DataFrame:
    """Build the index entries. A revisit's entry includes its response's location to avoid a second lookup on read."""
    responses = written.where(F.col("refers_to").isNull())
    revisits = written.where(F.col("refers_to").isNotNull())
    originals = responses.select(
        F.col("page_id").alias("refers_to"), F.col("place").alias("original")
    )
    resolved = lookup(revisits, originals, ["refers_to"], keys_like=revisits)
    resolved = resolved.unionByName(responses, allowMissingColumns=True)
    return resolved.select(
        url_key("url").alias("key"),
        F.to_json(F.struct("url", "place", "original")).alias("entry"),
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _write_records(
    pages: Iterator[dict], folder: str, date: str, file_bytes: int
) -> Iterator[dict]:
    """Write the pages, rolling over to a new file at ``file_bytes``, and yield each record's location."""
    for first_page in pages:
        with MemberWriter(folder, ".warc.gz") as writer:
            for page in chain([first_page], pages):
                location = (writer.name, *writer.append(_format_record(page, date)))
                yield {
                    "page_id": page["page_id"],
                    "url": page["url"],
                    "refers_to": page["refers_to"],
                    "place": location,
                }
                if writer.size >= file_bytes:
                    break


def _format_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if is_revisit else http_header + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": _digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["refers_to"], page["refers_to_url"], date
            ),
            "WARC-Refers-To-Target-URI": _escape_target_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
        }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and HTTP message body."""
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or fields.get("Content-Length") != str(
        len(rest) - len(_BLANK_LINE)
    ):
        raise CorruptRecordError(f"Not one whole WARC record: {header[:200]!r}")
    return fields, rest[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]


def _read_page(
    capture: dict, records: MemberReader, original_reader: MemberReader
) -> dict:
    fields, payload = parse_record(records.read(*capture["place"].values()))
    refers_to = None
    if fields["WARC-Type"] == "revisit":
        response_fields, payload = parse_record(
            original_reader.read(*capture["original"].values())
        )
        refers_to = int(response_fields["Page-ID"])
    if _digest(payload) != fields["WARC-Payload-Digest"]:
        raise CorruptRecordError(
            f"The payload of {fields['WARC-Record-ID']} does not have its digest"
        )
    return {
        "page_id": int(fields["Page-ID"]),
        "url": capture["url"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "captured_at": fields["WARC-Date"],
        "payload": payload,
    }


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *[f"{name}: {value}" for name, value in fields.items()]]
        ).encode()
        + _BLANK_LINE
    )


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so the URL cannot corrupt the header."""
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(page_id: int, url: str | None, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_escape_target_uri(url)} {date} {page_id}').urn}>"


def _digest(payload: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
