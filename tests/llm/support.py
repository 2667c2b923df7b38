"""Small test corpora and helpers. All words, texts and addresses are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.llm.tables import SCHEMAS
from featureyard.session import create_local_df
from tests.support import assert_same_rows, read_arrow

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "a b c d",
    "nul\0byte no\xa0break\x85 \x1c",
    "Éé İß 語 🙂 é",
    "x" * 30_000,
    "la " * 10_000,
    "same line\nsame line\n\n \nsame line\r\n<b>#1 & 5% | $*</b>",
]
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "kept",
    "quality",
    "label",
    "n_words",
    "n_tokens",
    "n_removed",
    "component_id",
    "spans",
    "cut",
    "row",
    "document",
    "count",
    "bucket",
    "ids",
    "key",
    "payload",
    "place",
    "rank",
    "findings",
    "shard",
    "_lane",
    "node",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, num_words: int, alphabet: str = "aeioutnsrl") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


@cache
def very_long_text() -> str:
    """Return over 2 MB of text, which exceeds a task's batch size."""
    return "\n".join(generate_text(seed, 100) for seed in range(1000, 5000))


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"w{rng.randrange(5)}"
    return " ".join(words)


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for every potentially conflicting name."""
    df = create_local_df(spark, rows, schema).coalesce(3)
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str | None = None, **tables: pa.Table
) -> None:
    """Assert that the leading columns of ``df`` match ``sql``, run in DuckDB over ``data_dir`` and ``tables``."""
    stored_tables = {name: read_arrow(data_dir, name) for name in SCHEMAS if data_dir}
    with duckdb.connect() as conn:
        for name, arrow_table in (stored_tables | tables).items():
            conn.register(name, arrow_table)
        expected = pa.table(conn.sql(sql))
    actual = df.select(*expected.schema.names).toArrow()
    assert (
        df.columns[: expected.num_columns] == expected.schema.names
        and actual.schema.types == expected.schema.types
    )
    assert_same_rows(
        *(zip(*result.to_pydict().values()) for result in (actual, expected))
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
