"""Tests for ingesting external delimited files, using synthetic data."""

import csv
import gzip
import random

import pytest
from pyspark.sql import functions as F

from featureyard.jobs import flowers, housing, sales
from featureyard.jobs.exchange import read_source_files
from featureyard.sources import records
from featureyard.sources.deliveries import UnknownLayout, inspect_files, read_by_header
from featureyard.sources.economy_files import SeriesFiles
from featureyard.sources.layouts import COMMA_DELIMITED, SEMICOLON_DELIMITED
from featureyard.sources.records import POSITION_COLUMNS, UnterminatedQuoteError
from featureyard.sources.sale_files import SCRAPER_LABELS, read_sale_files
from featureyard.sources.tables import SALE_FIELDS, SALE_FILE_SCHEMA
from tests.support import assert_matches_statement, collect_column, read_arrow, rows


def write_sales(path, links, header=SCRAPER_LABELS) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join([";".join(header), *[link + ";" * 20 for link in links]]),
        encoding="utf-8",
    )
    return str(path)


def test_features_from_merged_output_match_direct_build(spark, small_dir, workspace):
    sales.merge_sale_files(spark, small_dir, workspace.root)
    (merged_path,) = workspace.table("merged_sales").paths()
    features_df = housing.build_housing_features(
        spark, small_dir, sales_csv=merged_path
    )
    assert_matches_statement(features_df, "build_housing_features", small_dir)


@pytest.mark.parametrize(
    "header", [("row_id", "note", *SALE_FIELDS), ("row_id", "file_no", *SALE_FIELDS)]
)
def test_unknown_header_in_one_file_fails_job(
    spark, small_dir, workspace, tmp_path, header
):
    write_sales(tmp_path / "in" / "1.csv", ["0-/a"])
    write_sales(tmp_path / "in" / "2.csv", ["0-/b"], header)
    with pytest.raises(UnknownLayout, match="2.csv"):
        housing.features_from_sale_files(
            spark, small_dir, workspace.root, sale_files=str(tmp_path / "in")
        )
    assert (
        not workspace.table("merged_sales").exists()
        and not housing.get_feature_table(workspace).exists()
    )


@pytest.fixture
def small_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session


def read_ordered_pairs(session, path, layout=COMMA_DELIMITED) -> list[tuple]:
    pairs_df = read_by_header(session, str(path), layout, ["a string, b string"])
    return [row[-2:] for row in rows(pairs_df, *POSITION_COLUMNS, "a", "b")]


@pytest.mark.parametrize("quoted", ['a;""b', "two\nlines"])
def test_large_file_is_partitioned_and_preserves_row_numbers(
    small_blocks, tmp_path, quoted
):
    links = [f"0-/{i}" for i in range(3000)]
    path = write_sales(tmp_path / "sales.csv", [f'"{quoted}"', *links, f'"{quoted}"'])
    column_mapping = dict(zip(SCRAPER_LABELS, SALE_FIELDS))
    records_df = read_by_header(
        small_blocks, path, SEMICOLON_DELIMITED, [SALE_FILE_SCHEMA], column_mapping
    )
    assert (
        max(
            collect_column(
                records_df.groupBy(F.spark_partition_id().alias("task")).count(),
                "count",
            )
        )
        < 400
    )
    expected = [quoted.replace('""', '"'), *links, quoted.replace('""', '"')]
    assert rows(read_sale_files(small_blocks, path), "row_id", "link") == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_values_are_preserved_across_block_boundaries(small_blocks, tmp_path, line_end):
    rng = random.Random(line_end)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        " ",
        "\\",
        "a,b",
        "å",
        "x" * 40,
    ]
    files = [
        [
            tuple("".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in "ab")
            for _ in range(600)
        ]
        for _ in "12"
    ]
    files[1].insert(300, ("longer than\nthree blocks\n" * 1200, "end"))
    for i, pairs in enumerate(files):
        with open(
            tmp_path / f"part [{i}] 5%.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [(), ("a", "b"), *pairs[:50], (), *pairs[50:]]
            )
    assert read_ordered_pairs(small_blocks, tmp_path) == files[0] + files[1]


def test_raw_sales_from_single_csv_match_table(small_blocks, small_dir, tmp_path):
    raw_sales = read_arrow(small_dir, "raw_sales").to_pydict()
    assert any("\n" in (value or "") for value in raw_sales["brf"])
    with open(tmp_path / "all.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, delimiter=";").writerows(
            zip(*[(name, *raw_sales[name]) for name in sorted(raw_sales)])
        )
    typed_df = sales.read_sales_csv(
        small_blocks, small_dir, sales_csv=str(tmp_path / "all.csv")
    )
    assert_matches_statement(typed_df, "read_sales_csv", small_dir)


def test_unescaped_and_unterminated_quotes_do_not_drop_rows(small_blocks, tmp_path):
    text = (
        'a,b\n5" pipe,1\n'
        + "x,2\n" * 3000
        + '"two\nlines",6" pipe\n"",\nlast,"cut off\ny,3\n'
    )
    (tmp_path / "1.csv").write_text(text)
    (tmp_path / "2.csv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "3.csv").write_text("")
    trailing_rows = [
        ("two\nlines", '6" pipe'),
        ("", None),
        ("last", "cut off"),
        ("y", "3"),
    ]
    assert (
        read_ordered_pairs(small_blocks, tmp_path)
        == [('5" pipe', "1"), *[("x", "2")] * 3000, *trailing_rows] * 2
    )


def test_oversized_quoted_record_is_rejected_before_reassembly(
    small_blocks, tmp_path, monkeypatch
):
    monkeypatch.setattr(records, "MAX_RECORD_BYTES", 20_000)
    file, lines = tmp_path / "cut.csv", "x,2\n" * 5000
    file.write_text(f'a,b\n{lines}1,"{lines}"\n{lines}3,"cut off\n{lines * 3}')
    assert len(read_ordered_pairs(small_blocks, tmp_path)) == 25_002

    file.write_text(file.read_text() + '4,"quoted"\n')
    with pytest.raises(
        UnterminatedQuoteError, match="cut.csv .* from about byte 65536 to 114688"
    ):
        read_ordered_pairs(small_blocks, tmp_path)


def test_multiline_field_is_detected_when_every_line_has_even_quote_count(
    spark, tmp_path
):
    (tmp_path / "1.csv").write_text('a,b,c\n5","two\nlines",6"\n')
    records_df = read_by_header(
        spark, str(tmp_path), COMMA_DELIMITED, ["a string, b string, c string"]
    )
    assert rows(records_df, "a", "b", "c") == [('5"', "two\nlines", '6"')]


def test_column_order_can_differ_between_files(spark, tmp_path):
    for i, text in enumerate(
        ["a,b\n1,2\n", '"B", A\r\n4,3\r\n', 'b,a\n"6\n",5', "b,a"]
    ):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    assert read_ordered_pairs(spark, tmp_path) == [("1", "2"), ("3", "4"), ("5", "6\n")]


@pytest.mark.parametrize(
    "text", ["a\n1", "a,b,c\n1,2,3", "a,b,a\n1,2,3", "1,2\n", "a;b\n", "a,b\r1,2\r"]
)
def test_header_not_matching_schema_is_rejected(spark, tmp_path, text):
    (tmp_path / "odd.csv").write_bytes(text.encode())
    with pytest.raises(UnknownLayout, match="odd.csv"):
        read_ordered_pairs(spark, tmp_path)


def test_passenger_and_flower_columns_are_resolved_by_name(
    spark, tables, workspace, tmp_path
):
    passengers_csv = tmp_path / "people.csv"
    iris_csv = tmp_path / "iris.csv"
    passengers_csv.write_text(
        "fare,age,passenger_id,survived,pclass,full_name,sex,sibsp,parch,ticket,cabin,embarked\n7.5,22,1"
    )
    assert rows(
        read_source_files(
            workspace, tables.dir, "passengers", COMMA_DELIMITED, str(passengers_csv)
        ),
        "age",
        "fare",
    ) == [(22, 7.5)]
    iris_csv.write_text(
        "variety,petal_width,petal_length,sepal_width,sepal_length,feed,measured_at,reading_id\n"
        "Setosa,1,2,3,4,backfill,2023-01-01 00:00:00,7\n"
    )
    assert rows(
        flowers.load_flower_features(spark, tables.dir, backfill_csv=str(iris_csv))
    ) == [(4, 3, 2, 1, "Setosa", 7)]


def test_inspect_files_query_plan_has_no_sort(spark, tmp_path, capsys):
    inspect_files(spark, write_sales(tmp_path / "sales.csv", ["0-/a"]), ";").explain()
    assert "Sort" not in capsys.readouterr().out


def test_macro_series_can_be_read_from_separate_files(spark, tables, tmp_path):
    tables.add("raw_sales", dict(sold_date="2019-07-15"))
    (tmp_path / "gdp.csv").write_text(
        "date;value;change\n2020-01-01;630.14;0\n2019-01-01;630.14;\n"
    )
    (tmp_path / "rate.csv").write_text("date;value\n2019-07-03;1.07\nsoon;?\n")
    files = SeriesFiles(
        gdp_csv=str(tmp_path / "gdp.csv"), interest_rate_csv=str(tmp_path / "rate.csv")
    )
    features_df = housing.build_housing_features(spark, tables.dir, series_files=files)
    assert rows(features_df, "gdp", "unemployment") == [(1, None)]
    assert collect_column(features_df, "interest_rate") == pytest.approx([0.5])
