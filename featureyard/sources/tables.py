"""Input tables and their schemas. Each is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureyard.session import get_session_with_settings

# Columns of a sales file, in file order. All are strings.
SALE_FIELDS = (
    "link",
    "area",
    "street_name",
    "street_no",
    "sqm",
    "rooms",
    "price",
    "asking_price",
    "price_change",
    "sold_date",
    "price_per_sqm",
    "days_listed",
    "monthly_fee",
    "dwelling_type",
    "monthly_cost",
    "floor_text",
    "year_built",
    "brf",
    "brf_link",
    "energy_class",
    "agency",
)
SALE_FILE_SCHEMA = ", ".join(f"{name} string" for name in SALE_FIELDS)

SCHEMAS = {
    "raw_sales": f"row_id bigint, file_no int, {SALE_FILE_SCHEMA}",
    "search_pages": (
        "fetch_id bigint, district string, page_no int, fetched_at timestamp_ntz, http_status int, html string"
    ),
    "listing_pages": (
        "fetch_id bigint, listing_path string, fetched_at timestamp_ntz, http_status int, html string"
    ),
    "gazetteer": "place_id bigint, street_name string, street_no int, lat double, lon double",
    "macro_series": "series_name string, obs_date date, obs_value double, noted_change double",
    "valuation_requests": (
        "request_id bigint, requested_at timestamp_ntz, street_name string, street_no double, sqm double, "
        "rooms double, monthly_fee double, monthly_cost double, floor_no double, year_built double, "
        "agency string, use_stack boolean"
    ),
    "passengers": (
        "passenger_id bigint, survived int, pclass int, full_name string, sex string, age double, sibsp int, "
        "parch int, ticket string, fare double, cabin string, embarked string"
    ),
    "prediction_log": (
        "log_id bigint, passenger_id bigint, model_version int, prediction int, label_text string, "
        "logged_text string"
    ),
    "flowers": (
        "reading_id bigint, measured_at timestamp_ntz, feed string, sepal_length double, sepal_width double, "
        "petal_length double, petal_width double, variety string"
    ),
    "speech_clips": (
        "clip_id bigint, split_name string, audio struct<samples: array<float>, sampling_rate: int>, "
        "sentence string, speaker string, clip_path string, up_votes int, down_votes int, age_band string, "
        "gender string, accent string, locale_code string, segment_name string"
    ),
    "voice_clips": (
        "clip_id bigint, split_name string, audio struct<samples: array<float>, sampling_rate: int>, sentence string"
    ),
    "speech_models": (
        "model_id bigint, model_name string, symbols array<string>, hidden_weights array<double>, "
        "hidden_bias array<double>, output_weights array<double>, output_bias array<double>"
    ),
    "speech_evals": "eval_id bigint, run_name string, train_step int, clip_id bigint, pred_ids array<int>",
    "guess_rounds": (
        "round_id bigint, played_at timestamp_ntz, video string, actual_text string, guess_1 string, "
        "guess_2 string"
    ),
}

# A clip can be several megabytes. By default, each task decodes 4,096 rows at once and sends 64 MB batches to Python.
_AUDIO_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_audio_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an audio table in small batches, so a task holds only a few clips regardless of row group size.

    Batch sizes are session-level settings, so the returned DataFrame belongs to a separate SparkSession.
    """
    return read_table(
        get_session_with_settings(spark, _AUDIO_BATCH_SETTINGS), data_dir, name
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Return a streaming DataFrame that reads the table's files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source accepts a single file only if the path is a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
