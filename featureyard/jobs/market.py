"""Profiling and summary reports for the sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.jobs.sales import clean_sales
from featureyard.operators import profiles
from featureyard.operators.metrics import regression_metrics
from featureyard.operators.ordering import top_categories
from featureyard.operators.timeseries import monthly_series
from featureyard.plans import addresses, sales
from featureyard.sources.tables import read_table

# Magnitudes below these thresholds are floating-point noise and are reported as 0.
MIN_DENSITY = 1e-12
MIN_PRICE_CHANGE = 0.001


def latest_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sale date high-water mark from which the next scrape starts, per area and overall."""
    dates = sales.sale_dates(read_table(spark, data_dir, "raw_sales")).fillna(
        {"area": ""}
    )
    by_area = dates.groupBy("area").agg(
        F.count("sold_date").alias("dated_rows"),
        sales.high_water_mark("sold_date").alias("latest_date"),
    )
    overall = by_area.agg(
        F.lit("all").alias("scope_name"),
        F.lit("").alias("area"),
        F.coalesce(F.sum("dated_rows"), F.lit(0)).alias("dated_rows"),
        sales.high_water_mark("latest_date").alias("latest_date"),
    )
    return overall.unionByName(by_area.withColumn("scope_name", F.lit("area")))


def profile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the cleaned sales, with exact quartiles."""
    return profiles.profile_table(clean_sales(spark, data_dir).drop("row_id"))


def approx_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile price, size and fee per area in one pass, with approximate quartiles."""
    sales_df = clean_sales(spark, data_dir).fillna({"area": ""})
    return profiles.approximate_profile(
        sales_df, ["area"], ["price", "sqm", "monthly_fee"]
    )


def approx_address_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct street and address counts per sale year, to size the geocoding workload in advance."""
    sales_df = addresses.with_house_no(
        clean_sales(spark, data_dir).dropna(subset=["street_name", "sold_date"])
    )
    return sales_df.groupBy(F.year("sold_date").alias("sale_year")).agg(
        F.count("*").alias("sale_count"),
        profiles.approximate_distinct(F.xxhash64("street_name")).alias("streets"),
        profiles.approximate_distinct(F.xxhash64(*addresses.ADDRESS_KEY)).alias(
            "addresses"
        ),
    )


def year_built_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned sales per year of construction."""
    return profiles.value_counts(
        clean_sales(spark, data_dir), "year_built"
    ).withColumnRenamed("count", "sale_count")


def year_built_distribution(
    spark: SparkSession, data_dir: str, *, bins: int = 40
) -> DataFrame:
    """Compute the histogram and kernel density estimate of the year of construction."""
    histogram = profiles.distribution(clean_sales(spark, data_dir), "year_built", bins)
    density = F.when(F.col("density") < MIN_DENSITY, 0.0).otherwise(F.col("density"))
    return histogram.withColumnRenamed("count", "sale_count").withColumn(
        "density", density
    )


def top_agencies(spark: SparkSession, data_dir: str, *, places: int = 20) -> DataFrame:
    """Rank the top agencies by number of cleaned sales."""
    return top_categories(
        clean_sales(spark, data_dir), "agency", places
    ).withColumnRenamed("count", "sale_count")


def street_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each street's monthly price per square metre, interpolating months with no sales."""
    sales_df = (
        clean_sales(spark, data_dir)
        .dropna(subset=["street_name", "sold_date", "price"])
        .filter(F.col("sqm") > 0)
    )
    series = monthly_series(
        sales_df, ["street_name"], "sold_date", F.col("price") / F.col("sqm")
    )
    change = F.when(F.abs("month_change") < MIN_PRICE_CHANGE, 0.0).otherwise(
        F.col("month_change")
    )
    monthly_prices = series.withColumnsRenamed(
        {"observations": "sale_count", "month_value": "price_per_sqm"}
    )
    return monthly_prices.withColumn("month_change", change)


def asking_price_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics per agency, treating the asking price as a prediction of the final price."""
    sales_df = sales.parse_sales(read_table(spark, data_dir, "raw_sales")).fillna(
        {"agency": sales.NO_AGENCY}
    )
    return regression_metrics(sales_df, "price", "asking_price", by=["agency"])


JOBS = (
    latest_sale_dates,
    profile_sales,
    approx_sales_profile,
    approx_address_counts,
    year_built_counts,
    year_built_distribution,
    top_agencies,
    street_monthly_prices,
    asking_price_errors,
)
