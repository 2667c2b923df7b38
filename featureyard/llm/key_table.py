"""A large lookup table of numeric values keyed by hash, for documents that each look up many keys.

The table is partitioned by key and written to storage once. Lookup keys are shuffled to their partition in packed
batches, and the matched values are shuffled back as one partial sum per document and partition. This avoids creating
a Spark row per lookup.

Any task can read any partition, so requests for a hot key are spread over as many tasks as needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.llm.arrays import flatten, mix64, factorize
from featureyard.llm.parcels import FAN_OUT, PackedShuffle, next_power_of_two
from featureyard.llm.tables import count_partitions, iter_parquet_files
from featureyard.sources.files import Folder

_ROWS_PER_BUCKET = 1_000_000


class KeyTable:
    """Stores the double columns ``values`` of a table with one row per ``key``, in at least ``buckets`` partitions."""

    def __init__(
        self, table: DataFrame, values: Sequence[str], path: str, buckets: int
    ) -> None:
        self._values = values
        self._buckets = next_power_of_two(
            max(buckets, count_partitions(table.count(), _ROWS_PER_BUCKET))
        )
        bucketed = table.select(
            "key", *values, F.pmod("key", F.lit(self._buckets)).alias("bucket")
        )
        bucketed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        folder = Folder(table.sparkSession, path)
        self._uri, self._is_filled = folder.uri().rstrip("/"), np.zeros(
            self._buckets, bool
        )
        self._is_filled[
            [
                int(name.removeprefix("bucket="))
                for name in folder.names()
                if "=" in name
            ]
        ] = True

    def sums(self, requests: DataFrame, fan_out: int = FAN_OUT) -> DataFrame:
        """Look up the materialised ``(doc_id, keys)`` rows and sum the matched values per document.

        Documents with no matching key are omitted.
        """
        uri = self._uri
        values = self._values
        buckets = self._buckets
        is_populated = self._is_filled

        def emit_requests(batch: pa.RecordBatch) -> np.ndarray:
            keys, counts = flatten(batch["keys"])
            entries = np.stack(
                [keys.to_numpy(), np.repeat(batch["doc_id"].to_numpy(), counts)]
            )
            return entries.compress(is_populated[entries[0] & buckets - 1], axis=1)

        def lookup_partial_sums(entries: np.ndarray) -> np.ndarray:
            keys, doc_ids = entries
            partition = pa.concat_tables(
                iter_parquet_files(f"{uri}/bucket={keys[0] & buckets - 1}")
            )
            row_indices = pc.index_in(keys, partition["key"]).fill_null(-1).to_numpy()
            matched_indices = row_indices[row_indices >= 0]
            unique_doc_ids, sums = _sum_by_document(
                doc_ids[row_indices >= 0],
                (partition[name].to_numpy()[matched_indices] for name in values),
            )
            return np.vstack(
                [
                    mix64(unique_doc_ids) & buckets - 1,
                    unique_doc_ids,
                    sums.view(np.int64),
                ]
            )

        def merge_partial_sums(entries: np.ndarray) -> pa.Table:
            unique_doc_ids, sums = _sum_by_document(entries[1], entries[2:].view(float))
            return pa.table([unique_doc_ids, *sums], ["doc_id", *values])

        schema = ", ".join(["doc_id bigint", *[f"{name} double" for name in values]])
        return (
            PackedShuffle.from_rows(requests, emit_requests, buckets, fan_out)
            .forward_in_shares(lookup_partial_sums)
            .receive(merge_partial_sums, schema)
        )


def _sum_by_document(
    doc_ids: np.ndarray, columns: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    unique_doc_ids, codes = factorize(doc_ids)
    return unique_doc_ids, np.array(
        [np.bincount(codes, column, len(unique_doc_ids)) for column in columns], float
    )
