"""Read the semicolon-delimited sales files produced by scrapers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.operators.columns import conform_to_schema, pack_texts, unpack_texts
from featureyard.operators.encoding import ordinal_encode
from featureyard.operators.ordering import renumber_rows, number_rows
from featureyard.session import checkpoint
from featureyard.sources.deliveries import read_by_header
from featureyard.sources.layouts import SEMICOLON_DELIMITED
from featureyard.sources.records import POSITION_COLUMNS
from featureyard.sources.tables import SALE_FIELDS, SALE_FILE_SCHEMA, SCHEMAS

# Column headers of a scraped sales file, in file order.
SCRAPER_LABELS = (
    "link",
    "area",
    "streetName",
    "number",
    "sqm",
    "rooms",
    "Slutpris",
    "Utropspris",
    "Prisutveckling",
    "Såld eller borttagen",
    "Slutpris/m²",
    "Dagar till salu",
    "Avgift",
    "Bostadstyp",
    "Driftskostnad",
    "Våning",
    "Byggår",
    "BRF",
    "brfLink",
    "Energiklass",
    "agency",
)
MERGED_FIELDS = ("row_id", "line_no", "file_no", *SALE_FIELDS)
MERGED_SORT_COLUMNS = ("file_no", "row_id")

_SCHEMAS = (
    SCHEMAS["raw_sales"],
    f"row_id bigint, line_no bigint, file_no int, {SALE_FILE_SCHEMA}",
    SALE_FILE_SCHEMA,
)


def read_sale_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as the raw sales table. Unexpected columns raise ``UnknownLayout``.

    Table exports and merged files already include ``row_id`` and ``file_no``. For raw scraper output, these are
    assigned in order of file path and, for rows, position within the file.
    """
    return _to_raw_sales(_read_lines(spark, path))


def read_merged_sale_files(
    spark: SparkSession, path: str, condition: Column
) -> DataFrame:
    """Return the rows of ``read_sale_files`` that match ``condition``, with a ``line_no`` in file and row order.

    Raw scraper output is already in that order once ``row_id`` is assigned, so it is not sorted again.
    """
    lines = _read_lines(spark, path)
    filtered = _to_raw_sales(lines).filter(condition)
    return (
        number_rows(filtered, MERGED_SORT_COLUMNS, "line_no")
        if "row_id" in lines.columns
        else renumber_rows(filtered, "line_no")
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_by_header(
        spark,
        path,
        SEMICOLON_DELIMITED,
        _SCHEMAS,
        dict(zip(SCRAPER_LABELS, SALE_FIELDS)),
    )


def _to_raw_sales(lines: DataFrame) -> DataFrame:
    if "row_id" in lines.columns:
        return conform_to_schema(lines, SCHEMAS["raw_sales"])
    numbered = number_rows(pack_texts(lines, SALE_FIELDS), POSITION_COLUMNS, "row_id")
    # Small enough to broadcast: one row per file, like the file listing Spark already keeps on the driver.
    file_numbers = ordinal_encode(
        checkpoint(numbered.select("_file").distinct()), {"_file": "file_no"}
    )
    sales = unpack_texts(numbered.join(F.broadcast(file_numbers), "_file"), SALE_FIELDS)
    return conform_to_schema(
        sales.withColumn("file_no", F.col("file_no") + 1), SCHEMAS["raw_sales"]
    )
