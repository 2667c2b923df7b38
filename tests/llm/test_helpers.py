"""Tests for shared operator helpers: word arrays, packed shuffles, connected components, deduplication and sampling."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from featureyard.llm.arrays import iter_chunk_slices
from featureyard.llm.components import connected_components
from featureyard.llm.key_filter import BloomFilter
from featureyard.llm.parcels import PackedShuffle
from featureyard.llm.scratch import (
    _SHUFFLE_CLEANUP_CONF,
    ScratchSpace,
    _shuffle_cleanup,
)
from featureyard.llm.shared_windows import select_and_salt_windows
from featureyard.llm.tables import bounded_sample, deduplicate_by_id, read_repartitioned
from featureyard.llm.words import Words, hash_slices
from featureyard.session import get_shared_dir, create_local_df
from tests.llm.support import (
    create_documents_df,
    get_query_plan,
    generate_text,
    table,
    words_of,
)
from tests.support import rows


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("abé語\0 \t\n\x0b\x1c\xa0", max_size=40),
        min_size=2,
        max_size=6,
    )
)
def test_word_and_window_hashes_match_iff_contents_match(texts):
    words = Words(pa.array(texts, pa.string())[1:])
    expected = list(map(words_of, texts[1:]))
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        words.hashes().tolist()
        == hash_slices(words.data, words.starts, words.ends).tolist()
    )
    windows = [
        tuple(tokens[i : i + 3])
        for tokens in expected
        if tokens
        for i in range(max(len(tokens) - 2, 1))
    ]
    hashes = words.windows(3, whole_if_short=True).hashes.tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_chunk_slices_cover_column_in_order():
    texts = pa.array(["abc", None, "x" * 50, "", "defg", "hi"])
    assert [texts[chunk].to_pylist() for chunk in iter_chunk_slices(texts, 8)] == [
        ["abc", None, "x" * 50],
        ["", "defg"],
        ["hi"],
    ]
    assert not list(iter_chunk_slices(texts[:0]))


@pytest.mark.parametrize("fan_out", [4, 1024])
def test_packed_shuffle_routes_entries_to_buckets_for_any_fan_out(spark, fan_out):
    def build_entries(doc_ids, _):
        return np.stack(
            [np.repeat(doc_ids, 3) * -77, np.tile([0, -1, 2**62], len(doc_ids))]
        )

    def to_arrow_table(entries):
        return pa.table(
            {
                "key": entries[0],
                "value": entries[1],
                "together": np.full(entries.shape[1], entries.size),
            }
        )

    shuffle = PackedShuffle.from_documents(
        create_documents_df(spark, [""] * 128), build_entries, 32, fan_out
    )
    expected = sorted(
        (doc_id * -77, value, 24) for doc_id in range(128) for value in (0, -1, 2**62)
    )
    assert (
        rows(
            shuffle.receive(to_arrow_table, "key bigint, value bigint, together bigint")
        )
        == expected
    )


@pytest.mark.parametrize("fan_out", [2, 1024])
def test_hot_key_is_split_into_bounded_chunks_across_tasks(spark, fan_out):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    skewed_df = session.range(80_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 6, id) AS key", "xxhash64(id) AS load"
    )

    def compute_chunk_stats(entries):
        buckets = np.unique(entries[0] & 7)
        return np.array(
            [
                [buckets[0]],
                [len(buckets)],
                [entries.shape[1]],
                [TaskContext.get().partitionId()],
            ]
        )

    def to_arrow_table(entries):
        return pa.table(list(entries), ["bucket", "buckets", "size", "task"])

    shuffle = PackedShuffle.from_rows(
        skewed_df, lambda batch: np.stack(batch.columns), 8, fan_out
    )
    stats_shuffle = shuffle.forward_in_shares(compute_chunk_stats, most=3000)
    stats = stats_shuffle.receive(
        to_arrow_table, "bucket bigint, buckets bigint, size bigint, task bigint"
    ).toPandas()
    assert stats.groupby("bucket")["size"].sum().to_dict() == {
        1: 10_000,
        3: 10_000,
        5: 10_000,
        6: 40_000,
        7: 10_000,
    }
    assert (
        stats["size"].max() <= 3000
        and stats.buckets.max() == 1
        and stats[stats.bucket == 6].task.nunique() > 1
    )


def test_shared_window_is_emitted_unsalted_once_per_chunk():
    windows = Words(
        pa.array([f"the common phrase own{i}" for i in range(100)])
    ).windows(3)
    selected, salt = select_and_salt_windows(windows, np.arange(100))
    assert windows.owners[
        selected[(salt == 0) & (windows.places[selected] == 0)]
    ].tolist() == [0]
    assert np.count_nonzero(salt) == 100 and len(selected) == 201


def test_bloom_filter_has_no_false_negatives_and_respects_size_limit(spark):
    hashes = spark.range(20_000).selectExpr("id", "xxhash64(id) AS key")
    present_keys, absent_keys = np.split(
        hashes.toArrow().sort_by("id")["key"].to_numpy(), 2
    )
    default_filter = BloomFilter.of(hashes.where("id < 10000"))
    capped_filter = BloomFilter.of(hashes.where("id < 10000"), 800)
    assert (
        default_filter.passes(present_keys).all()
        and default_filter.passes(absent_keys).mean() < 0.03
    )
    assert (
        capped_filter.passes(present_keys).all() and capped_filter.cells.nbytes == 800
    )
    assert not BloomFilter.of(hashes.where("id < 0")).passes(present_keys).any()


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (500, leaf) for leaf in range(100, 200)
    ]
    components = connected_components(
        create_local_df(spark, edges, "node bigint, parent bigint")
    )
    assert rows(components) == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 200), 500)
    ]


def test_deduplicate_by_id_keeps_max_row(spark):
    docs = table(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d"), (3, None)],
    )
    assert deduplicate_by_id(docs).columns == docs.columns
    assert rows(deduplicate_by_id(docs), "doc_id", "text") == [
        (1, "b"),
        (2, "c"),
        (3, None),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = create_documents_df(spark, [generate_text(seed, 3) for seed in range(50)])
    assert len(rows(bounded_sample(docs, 7))) == 7
    assert rows(bounded_sample(docs.union(docs).repartition(5), 7)) == rows(
        bounded_sample(docs, 7)
    )


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    before = set(os.listdir(get_shared_dir(spark)))
    with pytest.raises(KeyError), ScratchSpace(spark) as scratch:
        assert scratch.table(spark.range(5)).count() == 5
        raise KeyError
    assert set(os.listdir(get_shared_dir(spark))) == before


@pytest.mark.parametrize(
    ("count", "files", "is_dealt"),
    [(60_000, 1, True), (60_000, 8, False), (0, 1, False)],
)
def test_repartitions_only_tables_with_too_few_files(
    spark, tmp_path, capsys, count, files, is_dealt
):
    texts = spark.range(count, numPartitions=files).selectExpr(
        "sha2(string(id), 256) AS text"
    )
    texts.write.parquet(f"{tmp_path}/documents.parquet")
    docs = read_repartitioned(spark, str(tmp_path), "documents")
    assert ("Exchange" in get_query_plan(docs, capsys)) == (
        is_dealt and spark.sparkContext.defaultParallelism > 1
    )
    assert docs.count() == count


@pytest.mark.parametrize("setting", ["false", "true"])
def test_overlapping_writes_restore_shuffle_cleanup_config(spark, setting):
    session = spark.newSession()
    session.conf.set(_SHUFFLE_CLEANUP_CONF, setting)
    contexts = [_shuffle_cleanup(session), _shuffle_cleanup(session)]
    for context in contexts:
        context.__enter__()
    for context in contexts:
        context.__exit__(None, None, None)
    assert session.conf.get(_SHUFFLE_CLEANUP_CONF) == setting
