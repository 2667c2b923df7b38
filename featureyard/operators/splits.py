"""Deterministic train/test splits."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.functions.choices import uniform

SEED = 42
FOLDS = 5


def random_split(keys: Sequence[str], test_fraction: float, seed: int = SEED) -> Column:
    """Label about ``test_fraction`` of the keys 'test' and the rest 'train', independently of other rows."""
    return F.when(uniform(seed, *keys) < test_fraction, "test").otherwise("train")


@dataclass(frozen=True)
class OrderedSplit:
    """An unshuffled split: the last rows are the test set, and the rest form consecutive folds.

    Only the last ``order_by`` value of each fold is stored, so assigning rows needs no join or shuffle.
    """

    order_by: str
    fold_ends: tuple[int, ...]

    @classmethod
    def of(
        cls,
        numbered_df: DataFrame,
        order_by: str,
        test_fraction: Fraction = Fraction(1, 5),
        num_folds: int = FOLDS,
    ) -> OrderedSplit:
        """Compute fold boundaries from rows with a 1-based ``row_no`` ordered by ``order_by``.

        The size of the test set is rounded up. Fold sizes differ by at most one, larger folds first.
        """
        row_count = numbered_df.count()
        fold_size, remainder = divmod(
            row_count - math.ceil(row_count * test_fraction), num_folds
        )
        end_row_numbers = list(
            accumulate(fold_size + (fold < remainder) for fold in range(num_folds))
        )
        boundary_rows = (
            numbered_df.filter(F.col("row_no").isin(end_row_numbers))
            .select(order_by)
            .collect()
        )
        return cls(order_by, tuple(sorted(end for (end,) in boundary_rows)))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``split_name`` and ``fold`` columns. ``fold`` is null for test rows."""
        cases = [
            F.when(F.col(self.order_by) <= end, fold)
            for fold, end in enumerate(self.fold_ends)
        ]
        fold = F.coalesce(*cases, F.lit(None).cast("int"))
        return df.withColumns(
            {
                "split_name": F.when(fold.isNull(), "test").otherwise("train"),
                "fold": fold,
            }
        )
