"""A k-nearest-neighbour classifier.

Training examples remain in a DataFrame regardless of their number, and are saved by index cell.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.operators.neighbours import NeighbourIndex, majority_vote
from featureyard.sources.files import Folder


@dataclass(frozen=True)
class KnnClassifier:
    """Classifies by majority vote of the ``k`` nearest examples, using unscaled Euclidean distance.

    Ties resolve to the lower example ID.
    """

    index: NeighbourIndex
    input_schema: str

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        example_id: Column,
        k: int = 5,
    ) -> KnnClassifier:
        index = NeighbourIndex.build(
            train_df.withColumn("example_id", example_id),
            feature_cols,
            "example_id",
            label_col,
            k,
        )
        return cls(index, train_df.select(*feature_cols).schema.simpleString())

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``votes`` columns, which are null and 0 if there are no training examples."""
        scored_df = self.index.search(df).withColumn(
            "_vote", majority_vote(F.col("neighbours"))
        )
        votes = F.coalesce("_vote.votes", F.lit(0))
        return scored_df.select(
            *df.columns, F.col("_vote.label").alias("prediction"), votes.alias("votes")
        )

    @property
    def output_schema(self) -> str:
        return f"struct<prediction:{self.index.label_type},votes:int>"

    def save(self, folder: Folder) -> None:
        self.index.save(folder)
        folder.write_json("model.json", {"input_schema": self.input_schema})

    @classmethod
    def load(cls, folder: Folder) -> KnnClassifier:
        return cls(NeighbourIndex.load(folder), **folder.read_json("model.json"))
