import pytest

import corpus_pipeline
from featureyard.llm.tables import SCHEMAS, read_table
from featureyard.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    mutate_text,
    generate_text,
    table,
    very_long_text,
    words_of,
)
from tests.support import collect_column, rows

PASSAGE = generate_text(1000, 60)
# Synthetic corpus: clean documents, followed by examples of each defect the stages must detect.
CLEAN_DOCS = {doc_id: generate_text(doc_id, 120) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 120).replace(" ", "$$$ ")
    for doc_id in range(100, 130)
}
EDGE_CASE_DOCS = {
    200: generate_text(200, 120, "абвгд"),
    201: "12345 67890",
    202: generate_text(202, 10),
    203: CLEAN_DOCS[3],
    204: mutate_text(CLEAN_DOCS[4], 0, 1),
    205: f"{generate_text(205, 70)}\n{PASSAGE}",
    206: f"{generate_text(206, 70)}\n{PASSAGE}",
    207: PASSAGE,
    208: None,
}


def create_corpus_df(spark, id_text_pairs):
    records = [
        (doc_id, text, None if doc_id == 200 else "xx", None, text and len(text) or 0)
        for doc_id, text in id_text_pairs
    ]
    return table(spark, records, SCHEMAS["documents"])


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_corpus_df(
        spark, (CLEAN_DOCS | LOW_QUALITY_DOCS | EDGE_CASE_DOCS).items()
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), 0)
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        if doc_id % 3
    ]
    create_local_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(
    spark, data_dir, tmp_path
):
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    docs = read_table(spark, data_dir, "documents")
    dropped_ids = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        output_df = read_table(spark, str(tmp_path), name)
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            set(collect_column(docs, "doc_id"))
            - set(collect_column(output_df, "doc_id"))
        )
        docs = output_df
    assert dropped_ids == [{200, 201, 208}, {*LOW_QUALITY_DOCS, 202}, {203, 204}, {207}]

    expected = CLEAN_DOCS | {205: EDGE_CASE_DOCS[205], 206: generate_text(206, 70)}
    assert rows(docs) == rows(create_corpus_df(spark, expected.items()))
    assert rows(packed_df, "doc_id", "n_tokens") == [
        (doc_id, len(words_of(text))) for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize(
    ("name", "doc_ids"),
    [
        ("language_id", [None, 50, 50]),
        ("quality_rules", [None, 50, 50]),
        ("near_duplicates", [0, 1, 2, 50]),
        ("substring_dedup", [0, 1, 2, 50]),
        ("best_fit_packing", [0, 1, 2] + [50] * 49),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, doc_ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    long_text = very_long_text()
    edge_case_df = create_corpus_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS[:3]),
            (50, long_text),
            (50, long_text),
            (None, long_text),
        ],
    )
    assert collect_column(stage(spark, edge_case_df, data_dir), "doc_id") == doc_ids
    assert stage(spark, create_corpus_df(spark, []), data_dir).isEmpty()


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, data_dir
):
    docs = create_corpus_df(spark, [(200, "words"), (200, "123"), (200, None)])
    assert collect_column(
        corpus_pipeline.keep_known_languages(spark, docs, data_dir), "text"
    ) == ["words"]
