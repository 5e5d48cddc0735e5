"""Scoring rows against a small model: all distances, or the nearest centroid.

The model is inlined into the expression (see :mod:`sparkmeans.functions.distance`), so both
operators are narrow: no join, no shuffle, one pipelined stage with the scan and the parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmeans.functions.distance import distance_expr, with_nearest


def assign_nearest(df: DataFrame, features: Sequence[str], centers, metric: str = "sum_diff",
                   ties: str = "lowest", cluster_col: str = "cluster_id",
                   distance_col: str | None = None) -> DataFrame:
    """Add the nearest centroid's id (and optionally its distance) to every row."""
    return with_nearest(df, features, centers, metric, ties, cluster_col, distance_col)


def all_distances(df: DataFrame, features: Sequence[str], centers, metric: str = "sum_diff") -> DataFrame:
    """One row per input row and centroid, with ``cluster_id`` and ``distance``."""
    xs = [F.col(f) for f in features]
    pairs = F.array(
        *[
            F.struct(F.lit(int(cid)).alias("cluster_id"), distance_expr(xs, c, metric).alias("distance"))
            for cid, c in centers
        ]
    )
    return df.select("*", F.inline(pairs))
