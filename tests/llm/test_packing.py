from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureyard.llm import jobs
from featureyard.llm.packing import SEQUENCE_LENGTHS, pack_best_fit, pack_sequences
from tests.llm.support import table, words_of
from tests.support import read_arrow, rows

COSTS = {4: 6.0, 10: 10.0, 16: 20.0}


def create_lengths_df(spark, records):
    return table(spark, records, "doc_id bigint, n_tokens bigint")


def assert_valid_packing(chunks, token_counts, capacities):
    """Assert that documents and bins have no gaps or overlaps, and each bin uses the smallest capacity that fits."""
    by_document = defaultdict(list)
    by_bin = defaultdict(list)
    for chunk in chunks:
        by_document[chunk.doc_id].append((chunk.token_start, chunk.n_tokens))
        if chunk.n_tokens:
            by_bin[chunk.bin_id, chunk.capacity].append(
                (chunk.bin_offset, chunk.n_tokens)
            )

    def get_contiguous_length(spans):
        starts, sizes = zip(*sorted(spans))
        assert list(starts) == [0, *accumulate(sizes[:-1])]
        return sum(sizes)

    assert {
        doc_id: get_contiguous_length(spans) for doc_id, spans in by_document.items()
    } == token_counts
    assert all(
        size == min(c for c in capacities if c >= get_contiguous_length(spans))
        for (_, size), spans in by_bin.items()
    )
    return sum(token_counts.values()) / sum(size for _, size in by_bin)


def test_job_packs_all_tokens_with_little_padding(spark, medium_dir):
    token_counts = {
        row["doc_id"]: len(words_of(row["text"]))
        for row in read_arrow(medium_dir, "documents").to_pylist()
    }
    assert (
        assert_valid_packing(
            jobs.pack_documents(spark, medium_dir).collect(),
            token_counts,
            SEQUENCE_LENGTHS,
        )
        > 0.99
    )


def test_bins_start_at_cheapest_capacity_and_are_downsized():
    bins, offsets, capacities = pack_best_fit([12, 8, 8, 4, 3, 2, 2], COSTS)
    assert (bins.tolist(), offsets.tolist()) == (
        [0, 1, 2, 0, 3, 1, 2],
        [0, 0, 0, 12, 0, 8, 8],
    )
    assert capacities.tolist() == [16, 10, 10, 4]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_best_fit_matches_brute_force(sizes):
    free_space, expected = [], []
    for i, size in enumerate(sizes):
        if all(free < size for free in free_space):
            free_space.append(
                min(
                    (c for c in COSTS if c >= size),
                    key=lambda c: COSTS[c] / min(c, sum(sizes[i:])),
                )
            )
        expected.append(
            free_space.index(min(free for free in free_space if free >= size))
        )
        free_space[expected[-1]] -= size
    assert pack_best_fit(sizes, COSTS)[0].tolist() == expected


def test_handles_edge_case_rows_across_shards(spark):
    edge_cases = [
        (100, None),
        (101, 0),
        (102, -4),
        (103, 16),
        (104, 17),
        (105, 5000),
        (105, 5000),
        (None, 3),
    ]
    lengths_df = create_lengths_df(
        spark, [(doc_id, 5) for doc_id in range(100)] + edge_cases
    )
    packed_df = pack_sequences(lengths_df, COSTS, shard_pieces=60)
    token_counts = dict.fromkeys(range(100), 5) | {
        100: 0,
        101: 0,
        102: 0,
        103: 16,
        104: 17,
        105: 5000,
    }
    assert_valid_packing(packed_df.collect(), token_counts, COSTS)
    assert rows(packed_df.filter("doc_id = 100")) == [(100, 0, 0, 0, None, None, None)]
    assert rows(
        pack_sequences(lengths_df.repartition(7), COSTS, shard_pieces=60)
    ) == rows(packed_df)


def test_empty_input_zero_tokens_and_missing_sequence_lengths(spark):
    assert pack_sequences(create_lengths_df(spark, [])).isEmpty()
    assert rows(pack_sequences(create_lengths_df(spark, [(1, 0)]))) == [
        (1, 0, 0, 0, None, None, None)
    ]
    with pytest.raises(ValueError, match="sequence length"):
        pack_sequences(create_lengths_df(spark, []), {})
