import gzip
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from featureyard.llm import jobs, statements, warc
from featureyard.llm.capture_index import CaptureIndex, url_key
from featureyard.llm.warc import Archive, CorruptRecordError, parse_record
from featureyard.session import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, assert_matches_sql, table, very_long_text
from tests.support import collect_column, rows

# Synthetic URL and payload that mimic WARC record headers and delimiters.
HEADER_INJECTION_PAYLOADS = (
    "http://evil.example/\r\nWARC-Type: revisit\r\n\r\n",
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
)
PAGES = [
    *[(page_id, "https://hot.example.org/", "é" * 500) for page_id in range(40)],
    *[
        (page_id, f"http://s{page_id % 3}.example.org/{page_id}", "x" * 999)
        for page_id in range(40, 60)
    ],
    *[(page_id, text, text) for page_id, text in enumerate(EDGE_CASE_TEXTS, 60)],
    (90, "http://example.org/é", "top"),
    (91, "http://examples.org/", "other"),
    (-92, *HEADER_INJECTION_PAYLOADS),
]


def create_pages_df(spark, records):
    return table(spark, records, "page_id bigint, url string, html string")


def keys(spark, *values, name="key"):
    return create_local_df(spark, zip(values), f"{name} string")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("an archive")
    pages_df = create_pages_df(spark, [*PAGES, PAGES[0], (None, "http://no.id/", "")])
    Archive(spark, str(path)).write(
        pages_df, datetime(2024, 5, 6, tzinfo=UTC), file_bytes=3000, block_lines=4
    )
    return path


def test_job_matches_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.archive_pages(spark, medium_dir), statements.ARCHIVED_PAGES, medium_dir
    )


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, folder):
    actual_df = Archive(spark, str(folder)).read_urls(create_pages_df(spark, PAGES))
    revisits = dict.fromkeys(range(39), ("revisit", 39))
    assert rows(actual_df) == sorted(
        (
            page_id,
            url,
            *revisits.get(page_id, ("response", None)),
            "2024-05-06T00:00:00Z",
            (html or "").encode(),
        )
        for page_id, url, html in PAGES
    )


def test_writes_standard_gzipped_warc_with_deduplicated_payloads(folder):
    contents = [
        gzip.decompress(path.read_bytes())
        for path in (folder / "warc").glob("*.warc.gz")
    ]
    assert len(contents) > 5 and all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: ") for content in contents
    )
    assert sum(
        content.count(b"\r\nWARC-Record-ID: <urn:uuid:") for content in contents
    ) == len(PAGES)
    assert sum(content.count("é".encode() * 500) for content in contents) == 1


def test_lookups_by_url_host_and_domain(spark, folder):
    archive = Archive(spark, str(folder))
    urls_df = keys(
        spark,
        "HTTPS://www.s1.example.org:443/43#top",
        "http://absent.example/",
        name="url",
    )
    assert collect_column(archive.read_urls(urls_df), "page_id") == [43]
    assert collect_column(
        archive.read_prefixes(keys(spark, "org,example)", "zzz", None)), "page_id"
    ) == [90]
    assert collect_column(
        archive.read_prefixes(keys(spark, "org,example,")), "page_id"
    ) == list(range(60))


def test_lookup_reads_only_blocks_for_requested_keys(spark, tmp_path):
    index = CaptureIndex(spark, str(tmp_path))
    index.write(
        spark.range(1000, 2000).selectExpr("string(id) AS key", "string(-id) AS entry"),
        block_lines=10,
    )
    # Simulate corruption by overwriting the start of the first block in the first shard.
    (shard,) = (
        path
        for path in tmp_path.glob("*.gz")
        if gzip.decompress(path.read_bytes()).startswith(b'["1000"')
    )
    shard.write_bytes(b"?" * 20 + shard.read_bytes()[20:])
    assert rows(index.find(keys(spark, "1015", "1999", "0"))) == [
        ("1015", "-1015"),
        ("1999", "-1999"),
    ]
    with pytest.raises(PythonException):
        index.find(keys(spark, "1005")).collect()


@pytest.mark.parametrize("as_prefixes", [False, True])
def test_index_lookup_matches_linear_scan(spark, tmp_path, as_prefixes):
    rng = random.Random(0)
    suffixes = [
        "".join(rng.choices("ab🙂\uffff", k=rng.randint(0, 4))) for _ in range(460)
    ]
    random_keys = [rng.choice(["", "b" * 1022]) + suffix for suffix in suffixes]
    entries = [(key, str(i)) for i, key in enumerate(random_keys[60:])]
    lookup_keys = random_keys[:60]
    index = CaptureIndex(spark, str(tmp_path))
    index.write(
        create_local_df(spark, entries, "key string, entry string"), block_lines=7
    )
    matches = str.startswith if as_prefixes else str.__eq__
    expected = sorted(
        entry
        for lookup_key in set(lookup_keys)
        for entry in entries
        if matches(entry[0], lookup_key)
    )
    assert rows(index.find(keys(spark, *lookup_keys), as_prefixes)) == expected


def test_distinguishes_long_urls_and_round_trips_large_page(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    url = "http://example.org/" + "x" * 2000
    archive.write(
        create_pages_df(
            spark, [(1, f"{url}/a", "short"), (2, f"{url}/b", very_long_text())]
        )
    )
    actual_df = archive.read_urls(keys(spark, f"{url}/b", name="url"))
    assert rows(actual_df, "page_id", "payload") == [(2, very_long_text().encode())]


def test_archive_excludes_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    write_records = warc._write_records

    def write_with_simulated_retry(records, *args):
        records = list(records)
        list(write_records(iter(records), *args))
        return write_records(iter(records), *args)

    monkeypatch.setattr(warc, "_write_records", write_with_simulated_retry)
    Archive(spark, str(tmp_path)).write(create_pages_df(spark, PAGES))
    contents = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    ]
    assert sum(
        content.count(b"\r\nWARC-Record-ID: <urn:uuid:") for content in contents
    ) == len(PAGES)


def test_url_key_canonicalizes_urls(spark):
    expected_keys_by_url = {
        "https://user@www2.Blog.Example.org:443/A?y=2&x=1#top": "org,example,blog)/a?x=1&y=2",
        "example.org:8080": "org,example:8080)/",
        "http://[::1]:81?q": "[::1]:81)/?q",
        None: ")/",
    }
    assert (
        dict(
            keys(spark, *expected_keys_by_url, name="url")
            .select("url", url_key("url"))
            .collect()
        )
        == expected_keys_by_url
    )


def test_rejects_truncated_record():
    with pytest.raises(CorruptRecordError):
        parse_record(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort\r\n\r\n")


def test_empty_archive_returns_no_rows(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(create_pages_df(spark, []))
    assert archive.read_urls(create_pages_df(spark, PAGES)).isEmpty()
