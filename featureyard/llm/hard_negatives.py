"""Hard negative mining for contrastive training, using exact R-tree search.

The highest-scoring rows with a different label from the anchor are often mislabelled positives. Negatives are therefore
taken from a score window below each positive's score, which keeps them hard while avoiding false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.llm import rtree
from featureyard.llm.scratch import ScratchSpace, materialize
from featureyard.llm.shards import ShardedIndex


def hard_negatives(
    candidates: DataFrame | ShardedIndex,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Both inputs need a ``label`` and come from ``quantise``, which handles nulls and duplicate rows. ``candidates``
    may also be an index previously written by ``rtree.build_index``. Other columns are ignored.

    Candidates are ranked by descending inner product with the anchor, with ties broken by the smaller id. An anchor's
    positives are the top-ranked other rows with its label. Each positive is paired with the top-ranked rows of other
    labels that score between ``low_percent`` and ``high_percent`` of its score, inclusive. If too few rows qualify,
    all of them are returned, so a positive with a negative score, an anchor with a unique label and an empty input
    produce no rows. Vectors of different lengths are treated as zero-padded. An error is raised if a positive's score
    overflows 64 bits.
    """
    if min(positives, negatives) < 1:
        raise ValueError("positives and negatives must be at least 1")
    anchors = anchors.select("vec_id", "label", "components")
    with ScratchSpace(anchors.sparkSession) as scratch:
        index = (
            candidates
            if isinstance(candidates, ShardedIndex)
            else rtree.build_index(candidates, scratch.path())
        )
        unbounded_window = F.array(
            _make_score_window(F.lit(0), F.lit(None), F.lit(None))
        )
        positive_matches = rtree.search(
            index,
            anchors.withColumn("windows", unbounded_window),
            positives,
            same_label=True,
        )
        positive_pairs = scratch.table(
            positive_matches.selectExpr(
                "query_id", "vec_id AS window_id", "score AS positive_score"
            )
        )

        one_percent = F.col("positive_score").cast("decimal(19, 0)") / 100
        negative_window = _make_score_window(
            F.col("window_id"),
            F.ceil(one_percent * low_percent),
            F.floor(one_percent * high_percent),
        )
        windows = positive_pairs.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.collect_list(negative_window).alias("windows")
        )
        negative_matches = rtree.search(
            index, anchors.join(windows, "vec_id"), negatives, same_label=False
        )
        return materialize(
            negative_matches.join(positive_pairs, ["query_id", "window_id"]).selectExpr(
                "query_id AS anchor_id",
                "window_id AS positive_id",
                "rank",
                "vec_id AS negative_id",
                "positive_score",
                "score AS negative_score",
            )
        )


def _make_score_window(window_id: Column, low: Column, high: Column) -> Column:
    return F.struct(window_id, low, high).cast(
        "struct<window_id: bigint, low: bigint, high: bigint>"
    )
