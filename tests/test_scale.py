"""Tests for query plan properties that matter at cluster scale, checked on small tables."""

import re

import pytest
from pyspark.sql import functions as F

from featureyard.cli import get_all_jobs
from featureyard.jobs import housing, monitoring, sales, speech
from featureyard.operators.joins import lookup, with_match, without_match
from featureyard.operators.ordering import number_rows
from featureyard.plans import listings
from featureyard.plans.housing import housing_features
from featureyard.plans.sales import clean_raw_sales
from featureyard.sources.stored import StoredTable
from featureyard.sources.tables import read_table
from tests.support import assert_matches_statement, rows

# These jobs are fully lazy, so the query plan of the result covers all of their work.
JVM_JOBS = (
    "clean_sales",
    "cleaning_audit",
    "monthly_economy",
    "sales_with_economy",
    "geocode_addresses",
    "coordinate_audit",
    "latest_sale_dates",
    "approx_sales_profile",
    "approx_address_counts",
    "top_agencies",
    "street_monthly_prices",
    "asking_price_errors",
    "validate_requests",
    "scenario_price_changes",
    "attach_survival_labels",
    "prediction_report",
    "latest_predictions",
    "daily_monitor_history",
    "judge_guess_rounds",
)
PAGE_JOBS = (
    "search_page_results",
    "district_page_plan",
    "pending_links",
    "listing_headers",
    "listing_facts",
    "listing_amounts",
    "unknown_fact_names",
    "unusable_listing_pages",
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def session_with(spark):
    def create_session(settings: dict[str, str]):
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    return create_session


@pytest.mark.parametrize("name", JVM_JOBS + PAGE_JOBS)
def test_plan_avoids_cross_joins_and_global_windows_and_parses_pages_once(
    spark, small_dir, plan_of, name
):
    plan = plan_of(get_all_jobs()[name](spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*SinglePartition", plan)
    assert plan.count("MapInArrow") == (name in PAGE_JOBS)


@pytest.mark.parametrize("name", [*PAGE_JOBS, "selector_coverage"])
def test_html_from_many_files_is_not_sorted_or_shuffled(spark, tables, plan_of, name):
    for _ in range(spark.sparkContext.defaultParallelism):
        tables.add("search_pages", {})
        tables.add("listing_pages", {})
    nodes = re.split(
        r"\n\(\d+\) ", plan_of(get_all_jobs()[name](spark, tables.dir), "formatted")
    )[1:]
    html_nodes = {node.split()[0] for node in nodes if "html#" in node}
    assert "MapInArrow" in html_nodes and not any(
        re.search("Exchange|Sort|Aggregate", node) for node in html_nodes
    )


def get_shuffled_column_types(df) -> str:
    """Return the schemas of all shuffle exchanges in the physical plan as one string."""
    schemas = []
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            schemas.append(node.schema().catalogString())
    return " ".join(schemas)


def test_facts_are_shuffled_as_columns_not_name_value_pairs(spark, small_dir):
    records_df = listings.sale_records(
        listings.parse_current(read_table(spark, small_dir, "listing_pages"))
    )
    shuffled_types = get_shuffled_column_types(records_df)
    assert (
        "monthly_fee:string" in shuffled_types
        and "name:string,value:string" not in shuffled_types
    )


def test_reading_updated_table_with_hot_key_prunes_unused_columns(
    session_with, tmp_path, plan_of
):
    session = session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = StoredTable(session, str(tmp_path), key=["key"])
    wide_df = session.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id AS wanted", "string(id) AS ballast"
    )
    table.publish(wide_df)
    table.add(wide_df.filter("wanted = 1"))
    plan = plan_of(table.read().select("wanted"), "formatted")
    assert "_lane" in plan and "ballast" not in plan


def test_join_is_not_salted_without_hot_key(session_with, plan_of):
    uniform_df = session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"}).range(
        50_000
    )
    assert "_lane" not in plan_of(
        with_match(uniform_df, uniform_df, ["id"], keys_like=uniform_df)
    )


def test_cleaning_avoids_shuffle_and_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(sales.clean_sales(spark, small_dir).select("agency"), "formatted")
    assert (
        "Exchange" not in plan
        and "agency" in plan
        and not re.search("brf|monthly_fee|energy_class", plan)
    )


def test_transcript_jobs_do_not_read_audio_samples(spark, small_dir, plan_of):
    assert "samples" not in plan_of(
        speech.clip_word_errors(spark, small_dir), "formatted"
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(monitoring.latest_predictions(spark, small_dir)),
    )


@pytest.mark.parametrize("join", [lookup, with_match, without_match])
def test_skew_join_is_used_when_lookup_table_is_too_large_to_broadcast(
    session_with, plan_of, join
):
    session = session_with(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = session.range(60_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    lookup_df = session.range(3000).groupBy((F.col("id") % 1000).alias("key")).count()
    totals_df = join(facts_df, lookup_df, ["key"]).groupBy().sum()
    totals_df.collect()
    assert "skew=true" in plan_of(totals_df)


@pytest.mark.parametrize("join", [lookup, with_match, without_match])
def test_salting_balances_partitions_without_changing_results(session_with, join):
    session = session_with(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN int(id) END")
    facts_df = session.range(30_000, numPartitions=8).withColumn("key", skewed_key)
    lookup_df = session.range(20_000).selectExpr("id AS key", "-id AS value")
    salted_df = join(facts_df, lookup_df, ["key"], keys_like=facts_df)
    partition_sizes = [
        count
        for _, count in salted_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert rows(salted_df) == rows(join(facts_df, lookup_df, ["key"]))


@pytest.mark.parametrize(
    "name",
    [
        "daily_housing_features",
        "daily_sales_refresh",
        "validate_requests",
        "attach_survival_labels",
    ],
)
def test_results_are_unchanged_with_auto_broadcast_disabled(
    session_with, medium_dir, name
):
    session = session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_statement(
        get_all_jobs()[name](session, medium_dir), name, medium_dir
    )


def test_row_numbering_spreads_skewed_group_across_partitions(spark):
    numbered_df = number_rows(
        spark.range(40_000).withColumn("split", F.lit("train")),
        ["id"],
        "n",
        within="split",
    )
    assert (
        max(
            count
            for _, count in numbered_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 10_000
    )


def test_codegen_methods_stay_below_jit_size_limit(session_with, small_dir, plan_of):
    session = session_with({"spark.sql.adaptive.enabled": "false"})
    lookup_dfs = housing.read_macro_indicators(
        session, small_dir
    ), housing.read_gazetteer_points(session, small_dir)
    records_df = listings.sale_records(
        listings.parse_current(read_table(session, small_dir, "listing_pages"))
    )
    for raw_df in (read_table(session, small_dir, "raw_sales"), records_df):
        sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            plan_of(housing_features(raw_df, *lookup_dfs), "codegen"),
        )
        assert max(map(int, sizes)) < 8000


def test_cleaning_with_read_whole_shrinks_codegen_methods_without_changing_results(
    spark, small_dir, plan_of
):
    raw_df = read_table(spark, small_dir, "raw_sales")
    baseline_df, whole_df = (
        clean_raw_sales(raw_df, "row_id", "has_number", read_whole=read_whole)
        for read_whole in (False, True)
    )
    sizes = [
        int(re.search(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))[1])
        for df in (baseline_df, whole_df)
    ]
    assert sizes[1] < 0.8 * sizes[0]
    assert (
        whole_df.dtypes == baseline_df.dtypes
        and rows(whole_df) == rows(baseline_df) != []
    )
    assert "brf_link" not in plan_of(whole_df, "formatted")
