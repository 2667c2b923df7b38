import hashlib
import re

import pytest
from pyspark.sql import functions as F

from featureyard.llm import jobs, statements
from featureyard.llm.infilling import Sentinels, fill_in_middle, restore
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
    get_query_plan,
    table,
    very_long_text,
)
from tests.support import sort_rows, rows


def reference_token_infill(doc_id, text, sentinels=("<P>", "<M>", "<S>")):
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    hash_values = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or any(sentinel in text for sentinel in sentinels)
        or hash_values[2] % 100 >= 90
    ):
        return doc_id, len(tokens), "plain", text, text
    middle_start, middle_end = sorted(
        value % (len(tokens) + 1) for value in hash_values[:2]
    )
    parts = tokens[:middle_start], tokens[middle_start:middle_end], tokens[middle_end:]
    prefix, middle, suffix = (
        sentinel + "".join(part) for sentinel, part in zip(sentinels, parts)
    )
    if hash_values[3] % 100 < 20:
        return doc_id, len(tokens), "spm", suffix + prefix + middle, text
    return doc_id, len(tokens), "psm", prefix + suffix + middle, text


def infill_and_restore(docs, sentinels=Sentinels()):
    infilled_df = fill_in_middle(docs, sentinels=sentinels)
    return infilled_df.withColumn(
        "restored", restore(F.col("output"), F.col("form"), sentinels)
    )


def test_job_matches_sql_without_python_udf_or_shuffle(spark, medium_dir, capsys):
    assert_matches_sql(
        jobs.rearrange_for_infilling(spark, medium_dir),
        statements.INFILLING_TEXTS,
        medium_dir,
    )
    plan = get_query_plan(
        infill_and_restore(spark.read.parquet(f"{medium_dir}/documents.parquet")),
        capsys,
    )
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("regexp_extract_all") == 1
    )


def test_edge_case_texts_and_partial_sentinels_round_trip(spark):
    adversarial_texts = [
        "<P",
        "S>",
        "<<>>",
        "<p><M <S\n>",
        "a<M>b",
        "$1 \\ %s",
        "🙂a🙂🙂b\U0010ffff",
        "end\n",
        "\r\n\u2028x",
    ]
    records = [
        *enumerate([*EDGE_CASE_TEXTS, *adversarial_texts] * 12, -100),
        (7, "one two"),
        (7, "one two"),
        (None, "no id"),
    ]
    assert rows(infill_and_restore(table(spark, records))) == sort_rows(
        reference_token_infill(*record) for record in records
    )


def test_very_long_text_does_not_overflow_stack(spark):
    assert reference_token_infill(1, very_long_text())[2] != "plain"
    assert rows(infill_and_restore(table(spark, [(1, very_long_text())]))) == [
        reference_token_infill(1, very_long_text())
    ]


def test_supports_custom_sentinels(spark):
    sentinels = ("[$1)", "[\\m)", "<|suffix|>")
    texts = ["def f(x):\n    return <P>"] * 20
    expected = [
        reference_token_infill(doc_id, text, sentinels)
        for doc_id, text in enumerate(texts)
    ]
    assert (
        rows(
            infill_and_restore(create_documents_df(spark, texts), Sentinels(*sentinels))
        )
        == expected
    )


@pytest.mark.parametrize(
    "marks", [("<P>", "<P>", "<S>"), ("", "<M>", "<S>"), ("|p|", "|m|", "|s|")]
)
def test_rejects_sentinels_that_can_overlap(marks):
    with pytest.raises(ValueError):
        Sentinels(*marks)


def test_handles_empty_input(spark):
    assert infill_and_restore(create_documents_df(spark, [])).isEmpty()
