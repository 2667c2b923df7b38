"""File layouts for writing a table to a new directory and reading it back with a known schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureyard.sources.bucketed import Bucketed, compute_bucket_count


@dataclass(frozen=True)
class Parquet:
    partition_by: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str) -> None:
        df.write.options(**self.options).partitionBy(*self.partition_by).parquet(path)

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType | str
    ) -> DataFrame:
        return spark.read.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class Delimited:
    """UTF-8 CSV that preserves strings exactly, with minimal quoting and no trimming. Empty fields are null.

    With ``keep_empty_text``, a field written as ``""`` is read as an empty string instead.

    With ``line_breaks``, values may span lines, so ``read`` cannot split files; ``rows_per_file`` keeps output
    files small enough for one task. Use ``deliveries`` for external files, which can be arbitrarily large.
    """

    sep: str = ","
    header: bool = True
    keep_empty_text: bool = False
    partition_by: tuple[str, ...] = ()
    rows_per_file: int = 250_000
    line_breaks: bool = True

    def _options(self) -> dict[str, str | bool]:
        return {
            "sep": self.sep,
            "header": self.header,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
        }

    def write(self, df: DataFrame, path: str) -> None:
        writer = df.write.options(
            maxRecordsPerFile=self.rows_per_file, **self._options()
        )
        writer.partitionBy(*self.partition_by).csv(path)

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType | str
    ) -> DataFrame:
        reader = spark.read.options(multiLine=self.line_breaks, **self._read_options())
        return reader.schema(schema).csv(list(paths))

    def parse(self, record: Column, schema: StructType) -> Column:
        """Parse a complete CSV record into a struct, using the same options as ``read``."""
        return F.from_csv(record, schema.toDDL(), self._read_options())

    def _read_options(self) -> dict[str, str | bool]:
        # The reader substitutes ``nullValue`` for unquoted empty fields, then converts all matching values to null.
        return {
            "nullValue": "\0null\0" if self.keep_empty_text else "",
            **self._options(),
        }


type Layout = Parquet | Delimited | Bucketed

LAYOUTS = {"Parquet": Parquet, "Delimited": Delimited, "Bucketed": Bucketed}
PARQUET = Parquet()
COMMA_DELIMITED = Delimited(",", keep_empty_text=True)
SEMICOLON_DELIMITED = Delimited(";")
# One key per line.
KEY_LIST_LAYOUT = Delimited(";", keep_empty_text=True)


def serialize_layout(layout: Layout) -> dict:
    return {"layout": type(layout).__name__, "layout_settings": asdict(layout)}


def deserialize_layout(config: Mapping) -> Layout:
    return LAYOUTS[config["layout"]](**config["layout_settings"])


def choose_layout(
    spark: SparkSession,
    layout: Layout,
    key: Sequence[str],
    get_table_bytes: Callable[[], int],
) -> Layout:
    """Choose the layout for a full table. Keyed plain Parquet becomes ``Bucketed`` once large enough to benefit."""
    num_buckets = (
        compute_bucket_count(spark, get_table_bytes())
        if key and layout == PARQUET
        else 0
    )
    return Bucketed(list(key), num_buckets) if num_buckets else layout


def get_bucket_count(layout: Layout) -> int:
    return layout.buckets if isinstance(layout, Bucketed) else 0
