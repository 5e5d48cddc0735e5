"""The iterative fit.

1. Seeds are the first k distinct points in input order, numbered by first appearance.
2. Each round assigns every valid row to its nearest centroid and replaces each centroid by
   the mean of its rows.  A centroid that receives no row vanishes; ids keep their gaps.
3. The fit stops after the first round whose old and new coordinate totals differ by at most
   ``tol`` (0.1 by default, inclusive), or after ``max_iter`` rounds.

Plan.  The valid points are first reduced to one row per distinct point (per shard, when the
two-level mean is asked for) with its multiplicity and first position.  That table is
checkpointed into the session's checkpoint folder, which cuts the scan's lineage so that a lost
executor costs a re-read, not a re-scan, and it is cached for the rounds.  Every round is then
one narrow pass over it (the model is inlined in the expression) and one aggregation with at
most k groups, whose k rows are the only data collected to the driver.  Seeding reads the same
table.  Weighted sums give the same means as summing the repeated rows.

Rules that differ between 1D and nD fits are parameters: ``train_ties`` decides
which id wins equal distances while training (``"highest"`` for 1D fits, ``"lowest"`` for nD
fits); labelling always lets the lowest id win.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field as dc_field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.functions.distance import Metric, nearest_expr, with_nearest
from sparkmeans.operators.update import centroid_shift
from sparkmeans.session import checkpoint_dir

Centers = list[tuple[int, list[float]]]


@dataclass(frozen=True)
class Round:
    """Centroids after one round (round 0 holds the seeds) and the stop-test shift."""

    round: int
    centers: Centers
    shift: float | None


@dataclass
class ClusterModel:
    """A fitted model: centroids by id, rounds run, whether the stop test passed, and history."""

    centers: Centers
    rounds: int = 0
    converged: bool = False
    history: list[Round] = dc_field(default_factory=list)

    @property
    def dim(self) -> int:
        return len(self.centers[0][1]) if self.centers else 0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """``(cluster_id INT, center ARRAY<DOUBLE>, rounds INT, converged BOOLEAN)``."""
        rows = [(cid, list(c), self.rounds, self.converged) for cid, c in self.centers]
        return spark.createDataFrame(rows, "cluster_id int, center array<double>, rounds int, converged boolean")

    def history_frame(self, spark: SparkSession) -> DataFrame:
        """``(round INT, cluster_id INT, center ARRAY<DOUBLE>, shift DOUBLE)``, seeds in round 0."""
        rows = [(h.round, cid, list(c), h.shift) for h in self.history for cid, c in h.centers]
        return spark.createDataFrame(rows, "round int, cluster_id int, center array<double>, shift double")

    def moves_frame(self, spark: SparkSession) -> DataFrame:
        """Per round and centroid its place before and after, the latter NULL where it got no row, and the round's shift."""
        rows = [
            (new.round, cid, list(old_center), dict(new.centers).get(cid), new.shift)
            for old, new in zip(self.history, self.history[1:]) for cid, old_center in old.centers
        ]
        return spark.createDataFrame(rows, "round int, cluster_id int, old_center array<double>, new_center array<double>, shift double")


ROWS_PER_TASK = 100_000


def materialize(df: DataFrame, spread: bool = True, rows_per_task: int | None = None,
                together: Sequence[str] = ()) -> tuple[DataFrame, Callable[[], None]]:
    """Checkpoint ``df`` into the shared checkpoint folder and cache the result.

    With ``spread`` the rows are dealt round-robin into one partition per ``rows_per_task``
    rows, so each round's tasks are sized by the data alone, however large it is.  With ``together``
    the partitions are ranges of those columns instead, so that groups of the first one can be summed
    within tasks.  Returns the new DataFrame and a function that releases the cache.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    if spread:
        rows = staged.count()
        parts = max(1, -(-rows // (rows_per_task or ROWS_PER_TASK)))
        source = staged.repartitionByRange(parts, *together) if together else staged.repartition(parts)
    else:
        source = staged
    cut = source.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
    staged.unpersist()

    def release() -> None:
        cut.unpersist()

    return cut, release


def compress_points(points: DataFrame, features: Sequence[str], order_by: Sequence[str] | None,
                    shard: str | None = None) -> DataFrame:
    """One row per distinct point (and shard): ``_w`` = multiplicity, ``_first`` = first position."""
    keys = list(features) + ([shard] if shard else [])
    aggs = [F.count(F.lit(1)).alias("_w")]
    if order_by:
        aggs.append(F.min(F.struct(*order_by)).alias("_first"))
    return points.groupBy(*keys).agg(*aggs)


def seeds_from_compressed(compressed: DataFrame, features: Sequence[str], k: int, shard: str | None) -> Centers:
    by_point = compressed
    if shard:
        by_point = compressed.groupBy(*features).agg(F.min("_first").alias("_first"))
    rows = by_point.orderBy("_first").limit(k).select(*features).collect()
    return [(i, [float(r[f]) for f in features]) for i, r in enumerate(rows)]


def fit(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    order_by: Sequence[str] | None,
    *,
    metric: Metric = "sum_diff",
    train_ties: str = "lowest",
    tol: float = 0.1,
    max_iter: int = 300,
    shard: str | None = None,
    init: Centers | None = None,
    on_round: Callable[[Round], None] | None = None,
    done: Sequence[Round] = (),
) -> ClusterModel:
    """Fit centroids to the valid ``points`` (every feature column non-NULL and finite).

    ``init`` starts from given centroids instead of seeding (resuming a stopped fit).
    ``on_round`` is called with the first centroids and after every round, e.g. to save them, and
    ``done`` holds the rounds that an earlier, stopped run has saved: the fit goes on after the last.
    """
    features = list(features)
    if not features:
        raise ValueError("at least one feature is required")
    if init is None and (k is None or k < 1):
        raise ValueError("k must be at least 1")
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    if init is None and not order_by:
        raise ValueError("order_by is required for seeding")

    compressed, release = materialize(compress_points(points, features, order_by if init is None else None, shard),
                                      together=[shard, *features] if shard else ())
    try:
        return fit_reduced(compressed, features, k, metric=metric, train_ties=train_ties, tol=tol,
                           max_iter=max_iter, shard=shard, init=init, on_round=on_round, done=done)
    finally:
        release()


def fit_reduced(
    compressed: DataFrame,
    features: Sequence[str],
    k: int | None,
    *,
    metric: Metric = "sum_diff",
    train_ties: str = "lowest",
    tol: float = 0.1,
    max_iter: int = 300,
    shard: str | None = None,
    init: Centers | None = None,
    on_round: Callable[[Round], None] | None = None,
    done: Sequence[Round] = (),
) -> ClusterModel:
    """The fit over a table made by :func:`compress_points` (reusable across several fits)."""
    features = list(features)
    if done:
        centers = done[-1].centers
    elif init is not None:
        centers = [(int(i), [float(v) for v in c]) for i, c in init]
    else:
        if k is None or k < 1:
            raise ValueError("k must be at least 1")
        centers = seeds_from_compressed(compressed, features, k, shard)
    history = list(done) or [Round(0, centers, None)]
    if on_round is not None and not done:
        on_round(history[0])
    if not centers:
        return ClusterModel([], 0, False, history)
    xs = [F.col(f) for f in features]
    w = F.col("_w")
    rounds = history[-1].round
    converged = history[-1].shift is not None and history[-1].shift <= tol
    for r in range(rounds + 1, 0 if converged else max_iter + 1):
        new_centers = _update(compressed, xs, features, centers, metric, train_ties, w, shard)
        shift = centroid_shift(centers, new_centers)
        centers = new_centers
        rounds = r
        step = Round(r, centers, shift)
        history.append(step)
        if on_round is not None:
            on_round(step)
        if shift <= tol:
            converged = True
            break
    return ClusterModel(centers, rounds, converged, history)


def fit_reduced_many(
    compressed: DataFrame,
    features: Sequence[str],
    ks: Sequence[int],
    *,
    metric: Metric = "sum_diff",
    train_ties: str = "lowest",
    tol: float = 0.1,
    max_iter: int = 300,
) -> list[ClusterModel]:
    """Several fits (one per k) over one reduced table, sharing one job per round.

    Every round scores each row against every fit still running, tags the assignment with the
    fit's index (a row becomes one row per running fit) and aggregates per (fit, cluster), so a
    sweep over k costs as many jobs as its longest fit, not the sum of all fits.
    """
    features = list(features)
    if len(ks) == 1:
        return [fit_reduced(compressed, features, ks[0], metric=metric, train_ties=train_ties, tol=tol,
                            max_iter=max_iter)]
    xs = [F.col(f) for f in features]
    w = F.col("_w")
    models = []
    for k in ks:
        seeds = seeds_from_compressed(compressed, features, k, None)
        models.append(ClusterModel(seeds, 0, False, [Round(0, seeds, None)]))
    running = [i for i, m in enumerate(models) if m.centers]
    for r in range(1, max_iter + 1):
        if not running:
            break
        tags = F.array(*[
            F.struct(F.lit(i).alias("_fit"),
                     nearest_expr(xs, models[i].centers, metric, train_ties)["cluster_id"].alias("_cid"))
            for i in running
        ])
        tagged = compressed.select(w, *xs, F.inline(tags))
        rows = tagged.groupBy("_fit", "_cid").agg(
            F.sum(w).alias("_n"), *[F.sum(F.col(f) * w).alias(f) for f in features]
        ).collect()
        new_centers: dict[int, list] = {i: [] for i in running}
        for row in rows:
            new_centers[int(row["_fit"])].append((int(row["_cid"]), [row[f] / row["_n"] for f in features]))
        still = []
        for i in running:
            m = models[i]
            centers = sorted(new_centers[i])
            shift = centroid_shift(m.centers, centers)
            m.centers, m.rounds = centers, r
            m.history.append(Round(r, centers, shift))
            if shift <= tol:
                m.converged = True
            else:
                still.append(i)
        running = still
    return models


def labelling_costs(compressed: DataFrame, features: Sequence[str], models: Sequence[Centers],
                    metric: Metric = "sum_diff") -> list[float]:
    """For each model, the sum over all rows (repeats counted) of the least distance; one job."""
    xs = [F.col(f) for f in features]
    sums = [
        F.sum(nearest_expr(xs, centers, metric, "lowest")["distance"] * F.col("_w")).alias(f"_c{i}")
        for i, centers in enumerate(models)
    ]
    row = compressed.agg(*sums).collect()[0]
    return [float(row[f"_c{i}"] or 0.0) for i in range(len(models))]


def labelling_cost(compressed: DataFrame, features: Sequence[str], centers: Centers,
                   metric: Metric = "sum_diff") -> float:
    """Sum over all rows (repeats counted) of the least distance to the centroids."""
    if not centers:
        return 0.0
    best = nearest_expr([F.col(f) for f in features], centers, metric, "lowest")["distance"]
    row = compressed.agg(F.sum(best * F.col("_w")).alias("cost")).collect()[0]
    return float(row["cost"] or 0.0)


def _update(compressed: DataFrame, xs, features, centers, metric, ties, w, shard) -> Centers:
    keep = ["_w", *features] + ([shard] if shard else [])
    assigned = with_nearest(compressed.select(*keep), features, centers, metric, ties, cluster_col="_cid")
    if shard is None:
        agg = assigned.groupBy("_cid").agg(
            F.sum(w).alias("_n"), *[F.sum(F.col(f) * w).alias(f) for f in features]
        )
        rows = agg.collect()
        return sorted((int(r["_cid"]), [r[f] / r["_n"] for f in features]) for r in rows)
    per_shard = assigned.groupBy(shard, "_cid").agg(
        *[(F.sum(F.col(f) * w) / F.sum(w)).alias(f) for f in features]
    )
    agg = per_shard.groupBy("_cid").agg(*[F.avg(f).alias(f) for f in features])
    rows = agg.collect()
    return sorted((int(r["_cid"]), [float(r[f]) for f in features]) for r in rows)


def label(df: DataFrame, features: Sequence[str], model: ClusterModel | Centers,
          cluster_col: str = "cluster_id", metric: Metric = "sum_diff", distance_col: str | None = None) -> DataFrame:
    """Label rows with the nearest final centroid; the lowest id wins ties."""
    centers = model.centers if isinstance(model, ClusterModel) else model
    return with_nearest(df, features, centers, metric, "lowest", cluster_col, distance_col)
