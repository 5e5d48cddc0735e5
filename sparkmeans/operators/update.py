"""Centroid updates and the stop test.

``cluster_means`` is the update of one round: the mean of the rows each cluster received.
Spark's partial aggregation carries ``(sum, count)`` pairs from every task, so the result is
the true mean whatever the partitioning.  ``shard_means`` is the two-level variant on request:
the mean per shard and cluster, then the plain, unweighted average of those means.

The stop test compares grand totals: the sum of every coordinate of every old centroid against
the same sum for the new ones.  Opposite moves cancel, and a cluster that vanished still counts
in the old total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_means(df: DataFrame, features: Sequence[str], cluster_col: str = "cluster_id",
                  count_col: str = "points") -> DataFrame:
    """Per cluster: element-wise mean of the features and the number of rows."""
    return df.groupBy(cluster_col).agg(
        *[F.avg(f).alias(f) for f in features],
        F.count(F.lit(1)).alias(count_col),
    )


def shard_means(df: DataFrame, features: Sequence[str], shard: str, cluster_col: str = "cluster_id",
                count_col: str = "shards") -> DataFrame:
    """Per cluster: the unweighted average over shards of each shard's mean."""
    per_shard = df.groupBy(shard, cluster_col).agg(*[F.avg(f).alias(f) for f in features])
    return per_shard.groupBy(cluster_col).agg(
        *[F.avg(f).alias(f) for f in features],
        F.count(F.lit(1)).alias(count_col),
    )


def total_of(centers) -> float:
    """Sum of every coordinate of every centroid, ids ascending, coordinates in order."""
    total = 0.0
    for _, c in sorted(centers, key=lambda ic: ic[0]):
        for v in c:
            total += float(v)
    return total


def centroid_shift(old_centers, new_centers) -> float:
    return abs(total_of(old_centers) - total_of(new_centers))


def model_totals(store: DataFrame) -> DataFrame:
    """Per model: the sum of all coordinates of its distinct rows (``model_id``, ``total``)."""
    distinct_rows = store.select("model_id", "cluster_id", "center").distinct()
    return distinct_rows.groupBy("model_id").agg(
        F.sum(F.aggregate("center", F.lit(0.0), lambda s, v: s + v)).alias("total")
    )
