"""Helpers for building small input tables and comparing results. All rows, pages and names are synthetic."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureyard.sources.tables import SCHEMAS
from featureyard.statements import build_statement

BASE_TIME = datetime(2023, 1, 10, 12)

# Default column values, which tests can override. ID columns auto-increment.
DEFAULT_ROWS = {
    "raw_sales": dict(
        file_no=1,
        link="0-/a",
        area="North",
        street_name="Elm",
        street_no="2",
        sqm="50",
        rooms="2",
        price="3500000",
        sold_date="2019-07-15",
        floor_text="3 tr",
        year_built="1950",
    ),
    "search_pages": dict(
        district="north/1", page_no=1, fetched_at=BASE_TIME, http_status=200
    ),
    "listing_pages": dict(listing_path="/a", fetched_at=BASE_TIME, http_status=200),
    "gazetteer": dict(street_name="Elm", street_no=2, lat=59.5, lon=18.3),
    "valuation_requests": dict(
        requested_at=BASE_TIME,
        street_name="Elm",
        street_no=2,
        sqm=50,
        rooms=2,
        monthly_fee=3000,
        monthly_cost=300,
        floor_no=3,
        year_built=1950,
    ),
    "passengers": dict(
        survived=0, pclass=3, sex="male", age=30, sibsp=0, parch=0, fare=8, embarked="S"
    ),
    "prediction_log": dict(
        model_version=1,
        prediction=1,
        label_text="1",
        logged_text="01/10/2023, 12:00:00",
    ),
    "flowers": dict(
        measured_at=BASE_TIME,
        feed="daily",
        sepal_length=5,
        sepal_width=3,
        petal_length=2,
        petal_width=1,
    ),
    "speech_clips": dict(
        split_name="train",
        sentence="hej du",
        audio=dict(samples=[0.5], sampling_rate=16000),
    ),
    "voice_clips": dict(
        split_name="test", sentence="a", audio=dict(samples=[0.5], sampling_rate=16000)
    ),
    "speech_models": dict(
        model_name="always a",
        symbols=["a", "b"],
        hidden_weights=[0] * 80,
        hidden_bias=[1],
        output_weights=[1, 0],
        output_bias=[0, 0],
    ),
    "speech_evals": dict(run_name="a", train_step=1000, clip_id=1),
    "guess_rounds": dict(played_at=BASE_TIME),
}


class InputTables:
    """A directory of initially empty input tables. Each ``add`` writes a new Parquet file with a later mtime."""

    def __init__(self, data_dir: Path) -> None:
        self.dir = str(data_dir)
        self._rows = dict.fromkeys(SCHEMAS, 0)
        self._files = 0
        for name in SCHEMAS:
            (data_dir / f"{name}.parquet").mkdir(parents=True)

    def add(self, name: str, *rows: Mapping) -> None:
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        ids = range(self._rows[name] + 1, self._rows[name] + 1 + len(rows))
        records = [
            {schema.names[0]: row_id, **DEFAULT_ROWS.get(name, {}), **row}
            for row_id, row in zip(ids, rows)
        ]
        self.add_file(name, pa.Table.from_pylist(records, schema))

    def add_file(self, name: str, table: pa.Table) -> None:
        self._rows[name] += len(table)
        self._files += 1
        path = f"{self.dir}/{name}.parquet/{self._files:04d}.parquet"
        pq.write_table(table, path)
        mtime = BASE_TIME.timestamp() + self._files
        os.utime(path, (mtime, mtime))

    def copy(self, data_dir: str, *names: str) -> None:
        for name in names:
            self.add_file(name, read_arrow(data_dir, name))


def read_arrow(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def minutes_after_base(minutes: int) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def build_search_html(
    links: Iterable[str] = (), dates: Iterable[str] = (), hits: str | None = None
) -> str:
    hits_html = "" if hits is None else f'<span class="hits">{hits}</span>'
    anchors = "".join(f'<a class="hit" href="{link}"></a>' for link in links)
    return (
        hits_html
        + anchors
        + "".join(f'<p class="sold">{sold_date}</p>' for sold_date in dates)
    )


def build_listing_html(
    prices: Iterable[str] = ("3 000 000 kr",),
    facts: Iterable[tuple[str, str]] | None = (("Våning", "2 tr"), ("Byggår", "1960")),
    address: str | None = "Elm 2",
    subheads: Iterable[str] = ("50 m², 2 rum", "Lägenhet, North"),
) -> str:
    parts = [] if address is None else [f'<h1 class="address">{address}</h1>']
    parts += [f'<h4 class="sub">{text}</h4>' for text in subheads]
    if facts is not None:
        fact_template = '<div class="fact"><div class="name">{}</div><div class="val">{}</div></div>'
        parts += [
            '<div class="facts">',
            *[fact_template.format(*fact) for fact in facts],
            "</div>",
        ]
    sale_template = '<div class="sale"><span class="price">{}</span><span class="day">2022-11-01</span></div>'
    return "".join([*parts, *map(sale_template.format, prices)])


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_column(df: DataFrame, name: str, by: str | None = None) -> list:
    """Collect a column's values, sorted by the ``by`` column (default: the first column)."""
    return [value for _, value in rows(df, by or df.columns[0], name)]


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first so that floating-point error does not reorder rows."""

    def sort_key(record: tuple) -> tuple:
        exact_key = [
            (
                (2, 0)
                if isinstance(value, float)
                else (0, 0) if value is None else (1, value)
            )
            for value in record
        ]
        return exact_key, [
            float(f"{value:.9g}") for value in record if isinstance(value, float)
        ]

    return sorted(records, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def count_jobs(spark: SparkSession, action: Callable, *args, **kwargs) -> int:
    """Call ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action(*args, **kwargs)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def run_statement(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name, schema in SCHEMAS.items():
            table = pq.read_table(
                f"{data_dir}/{table_name}.parquet",
                schema=to_arrow_schema(StructType.fromDDL(schema)),
            )
            conn.register(table_name, table)
        return pa.table(conn.sql(build_statement(name)))


def assert_matches_statement(df: DataFrame, name: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_statement(name, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )
