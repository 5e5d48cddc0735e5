"""One independent fit per group (per station, per country, ...), all groups at once.

Every group follows the fit rules of :mod:`sparkmeans.plans.fit`: its own seeds (first k
distinct points in input order), its own rounds, and its own stop test.  The groups are fitted
together by DataFrame operations, so the number of groups and their sizes are not limited by
the driver:

* Points are reduced to one row per (group, point) with a multiplicity, pre-aggregated in every
  task, and given a salt bucket from a hash of the point.  They are hash-partitioned by
  (group, salt), checkpointed and cached: a group holding a third of all rows is spread over
  ``salt_buckets`` partitions instead of landing in one task.
* Seeds are a two-level top-k: the first k distinct points per (group, salt), then per group,
  so no window ever holds more than k * salt_buckets rows of one group.
* The model state is a table ``(group, cluster_id, center, rounds, converged, active)``.  Each
  round packs the active groups' centroids into one row per group (at most k entries), copies it
  to every salt bucket and joins it to the points on (group, salt); the points keep their
  partitioning and only the small model side moves.  The nearest centroid is picked inside the
  row, new centroids are aggregated per (group, cluster) with partial aggregation, and the new
  state is checkpointed to cut the lineage.  Groups leave the loop once their stop test passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmeans.session import checkpoint_dir

STATE_COLUMNS = ["cluster_id", "center", "rounds", "converged", "active"]


def _total(center: Column) -> Column:
    return F.aggregate(center, F.lit(0.0), lambda s, v: s + v)


def _sum_diff(center: Column, xs: list[Column]) -> Column:
    total = None
    for i, x in enumerate(xs):
        term = F.get(center, F.lit(i)) - x
        total = term if total is None else total + term
    return F.abs(total)


def fit_per_group(
    points: DataFrame,
    groups: Sequence[str],
    features: Sequence[str],
    k: int,
    order_by: Sequence[str],
    *,
    train_ties: str = "highest",
    tol: float = 0.1,
    max_iter: int = 300,
    salt_buckets: int | None = None,
) -> DataFrame:
    """Fit every group; returns ``(<groups>, cluster_id, center ARRAY<DOUBLE>, rounds, converged)``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = points.sparkSession
    checkpoint_dir(spark)
    groups, features = list(groups), list(features)
    buckets = salt_buckets or max(spark.sparkContext.defaultParallelism, 1)
    xs = [F.col(f) for f in features]

    reduced = points.groupBy(*groups, *features).agg(
        F.count(F.lit(1)).alias("_w"), F.min(F.struct(*order_by)).alias("_first")
    ).withColumn("_salt", F.pmod(F.xxhash64(*features), F.lit(buckets)).cast("int"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = reduced.repartition(parts, *groups, "_salt").persist(StorageLevel.MEMORY_AND_DISK)
    pts = staged.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
    staged.unpersist()
    try:
        by_salt = Window.partitionBy(*groups, "_salt").orderBy("_first")
        by_group = Window.partitionBy(*groups).orderBy("_first")
        firsts = pts.select(*groups, *features, "_first", F.row_number().over(by_salt).alias("_r"))
        firsts = firsts.filter(F.col("_r") <= k).drop("_r")
        seeds = firsts.select(*groups, *features, (F.row_number().over(by_group) - 1).alias("cluster_id"))
        state = seeds.filter(F.col("cluster_id") < k).select(
            *groups,
            F.col("cluster_id").cast("int"),
            F.array(*xs).alias("center"),
            F.lit(0).alias("rounds"),
            F.lit(False).alias("converged"),
            F.lit(True).alias("active"),
        ).checkpoint(eager=True)

        sign = -1 if train_ties == "highest" else 1
        for _ in range(max_iter):
            if state.filter("active").limit(1).count() == 0:
                break
            active = state.filter("active")
            packed = active.groupBy(*groups).agg(
                F.collect_list(F.struct(F.col("cluster_id"), F.col("center"))).alias("_model"),
                F.sum(_total(F.col("center"))).alias("_old_total"),
                F.max("rounds").alias("_rounds"),
            )
            salted = packed.select("*", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_salt"))
            joined = pts.join(salted.select(*groups, "_salt", "_model"), [*groups, "_salt"])
            best = F.array_min(F.transform(
                F.col("_model"),
                lambda m: F.struct(_sum_diff(m["center"], xs).alias("d"), (m["cluster_id"] * sign).alias("key")),
            ))
            assigned = joined.select(*groups, *xs, "_w", (best["key"] * sign).cast("int").alias("cluster_id"))
            w = F.col("_w")
            new = assigned.groupBy(*groups, "cluster_id").agg(
                F.array(*[(F.sum(x * w) / F.sum(w)) for x in xs]).alias("center")
            )
            new_tot = new.groupBy(*groups).agg(F.sum(_total(F.col("center"))).alias("_new_total"))
            done = packed.select(*groups, "_old_total", "_rounds").join(new_tot, groups)
            done = done.select(
                *groups,
                (F.col("_rounds") + 1).alias("rounds"),
                (F.abs(F.col("_old_total") - F.col("_new_total")) <= F.lit(tol)).alias("converged"),
            ).withColumn("active", ~F.col("converged") & (F.col("rounds") < F.lit(max_iter)))
            updated = new.join(done, groups).select(*groups, *STATE_COLUMNS)
            state = state.filter(~F.col("active")).select(*groups, *STATE_COLUMNS).unionByName(updated)
            state = state.checkpoint(eager=True)
        return state.select(*groups, "cluster_id", "center", "rounds", "converged")
    finally:
        pts.unpersist()
