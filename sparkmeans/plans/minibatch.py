"""Mini-batch fit: centroids move towards the means of successive small batches of rows.

The update is Sculley's web-scale k-means: each step assigns the batch's rows to the nearest
centroid and moves every centroid towards its batch mean with a per-centroid rate of
1 / (rows it has taken so far).  Seeds follow the project's rule (first k distinct points in
input order); the stop test compares coordinate totals as in the full fit.

Plan.  One pass deals the valid rows into ``batches`` groups by a hash of the row and a seed,
and writes them as a table partitioned by batch.  Each step then reads one partition only
(partition pruning), so a step costs a fraction of a full pass, and the batches together cover
every row once per cycle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmeans.functions.distance import nearest_expr
from sparkmeans.operators.seeding import first_k_distinct
from sparkmeans.operators.update import centroid_shift
from sparkmeans.plans.fit import ClusterModel, Round


def deal_batches(points: DataFrame, features: Sequence[str], key: Sequence[str], batches: int, seed: int,
                 path: str) -> None:
    """Write ``points`` partitioned into ``batches`` pseudo-random groups, replacing ``path``."""
    batch = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(batches)).cast("int")
    points.select(*features, batch.alias("batch")).write.mode("overwrite").partitionBy("batch").parquet(path)


def fit_minibatch(points: DataFrame, features: Sequence[str], k: int, order_by: Sequence[str], work_dir: str,
                  *, batches: int = 20, steps: int = 30, seed: int = 17, tol: float = 0.1,
                  metric: str = "sum_diff") -> tuple[ClusterModel, dict[int, int]]:
    """Fit by mini-batches; returns the model and, per cluster id, the rows it has taken."""
    features = list(features)
    seeds = first_k_distinct(points, features, k, order_by).collect()
    centers = {int(r["cluster_id"]): [float(r[f]) for f in features] for r in seeds}
    seen = {cid: 0 for cid in centers}
    model = ClusterModel(sorted(centers.items()), 0, False, [Round(0, sorted(centers.items()), None)])
    if not centers:
        return model, seen
    deal_batches(points, features, order_by, batches, seed, work_dir)
    dealt = points.sparkSession.read.parquet(work_dir)
    xs = [F.col(f) for f in features]
    for step in range(1, steps + 1):
        batch = dealt.filter(F.col("batch") == (step - 1) % batches)
        cid = nearest_expr(xs, sorted(centers.items()), metric, "lowest")["cluster_id"]
        rows = batch.select(cid.alias("_cid"), *xs).groupBy("_cid").agg(
            F.count(F.lit(1)).alias("_n"), *[F.sum(f).alias(f) for f in features]
        ).collect()
        old = sorted(centers.items())
        for r in rows:
            c, n = int(r["_cid"]), int(r["_n"])
            seen[c] += n
            rate = n / seen[c]
            centers[c] = [v + rate * (r[f] / n - v) for v, f in zip(centers[c], features)]
        shift = centroid_shift(old, sorted(centers.items()))
        model.centers, model.rounds = sorted(centers.items()), step
        model.history.append(Round(step, model.centers, shift))
        if shift <= tol:
            model.converged = True
            break
    return model, seen
