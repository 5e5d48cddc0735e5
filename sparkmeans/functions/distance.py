"""Distances between a row's features and a small, known set of centroids.

Four distances are offered:

``sum_diff``
    ``|sum_i (c_i - x_i)|``, summed left to right.  This is the clustering distance of the
    project.  It is *not* Euclidean: points whose coordinates have equal sums are at distance 0,
    so ``(0, 10)`` and ``(10, 0)`` coincide.  In one dimension it is ``|c - x|``.
``sq_euclidean``
    ``sum_i (c_i - x_i)^2``, ordinary squared Euclidean distance, for comparison.
``known_diff``
    ``sum_diff`` over the features that are not NULL, for rows with gaps.
``ScaledDifference(scales)``
    ``|sum_i (c_i - x_i) / s_i|``, for features in different units; one with ``s_i = 0`` adds nothing.

The nearest centroid is chosen inside the row with ``array_min`` over ``(distance, key)``
structs, so assignment needs no join and no shuffle.  ``ties="lowest"`` lets the lowest
cluster id win equal distances (labelling and nD training); ``ties="highest"`` lets the highest
id win (1D training).

For models of up to ``UNROLL_LIMIT`` coordinates the expression is unrolled into literals and
compiles into whole-stage code.  Plans would grow with larger models: those are searched by their
coordinate sums (see :mod:`sparkmeans.functions.search`), which takes logarithmic time a row, with equal
results.  For the other distances they are scanned as one literal array.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmeans.functions.search import nearest_by_search

METRICS = ("sum_diff", "sq_euclidean", "known_diff")
UNROLL_LIMIT = 64

Centers = Sequence[tuple[int, Sequence[float]]]


@dataclass(frozen=True)
class ScaledDifference:
    """The summed difference with each feature divided by its own scale, e.g. its standard deviation."""

    scales: tuple[float, ...]


Metric = str | ScaledDifference


def distance_expr(features: Sequence[Column], center: Sequence[float], metric: Metric = "sum_diff") -> Column:
    """Distance from the row's features to one literal centroid."""
    _check_metric(metric)
    if not usable(center, len(features)):
        return F.lit(None).cast("double")
    terms = [F.lit(float(c)) - x for c, x in zip(center, features)]
    if metric == "known_diff":
        terms = [F.coalesce(t, F.lit(0.0)) for t in terms]
    if isinstance(metric, ScaledDifference):
        terms = [t / F.lit(s) if s else F.lit(0.0) for t, s in zip(terms, metric.scales)]
    if metric != "sq_euclidean":
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return F.abs(total)
    total = terms[0] * terms[0]
    for t in terms[1:]:
        total = total + t * t
    return total


def nearest_expr(
    features: Sequence[Column],
    centers: Centers,
    metric: Metric = "sum_diff",
    ties: str = "lowest",
) -> Column:
    """Struct ``(distance DOUBLE, cluster_id INT)`` of the nearest centroid; NULL for no centroids.

    Centroids may share an id (a damaged store); the nearest row's id is returned either way.
    """
    _check_metric(metric)
    if ties not in ("lowest", "highest"):
        raise ValueError("ties must be 'lowest' or 'highest'")
    if not centers:
        return F.lit(None).cast("struct<distance:double,cluster_id:int>")
    d = len(features)
    centers = [(cid, list(c)[:d]) for cid, c in centers if usable(c, d)]
    if not centers:
        return F.lit(None).cast("struct<distance:double,cluster_id:int>")
    sign = 1 if ties == "lowest" else -1
    if len(centers) * len(features) <= UNROLL_LIMIT:
        return _nearest_unrolled(features, centers, metric, ties)
    if metric == "sum_diff":
        return nearest_by_search(features, centers, ties)
    best = _nearest_by_scan(features, centers, sign, metric)
    return F.struct(
        best["distance"].alias("distance"),
        (best["key"] * F.lit(sign)).cast("int").alias("cluster_id"),
    )


def _nearest_unrolled(features: Sequence[Column], centers: Centers, metric: Metric, ties: str) -> Column:
    """``least`` of the k distances, then the first id (in tie order) whose distance equals it.

    Only primitive arithmetic: no per-row arrays or structs, and the repeated distance terms
    are computed once by common-subexpression elimination in the generated code.  When the
    features are plain columns the expression is written as one SQL text, so building it costs
    one call into the JVM instead of one per term (this matters once per fit round).
    """
    ordered = sorted(centers, key=lambda ic: int(ic[0]), reverse=(ties == "highest"))
    names = [_column_name(f) for f in features]
    if all(names):
        dists = [(int(cid), _distance_sql(names, c, metric)) for cid, c in ordered]
        if len(dists) == 1:
            best, cluster = dists[0][1], str(dists[0][0])
        else:
            best = "least(" + ", ".join(d for _, d in dists) + ")"
            cluster = "CASE " + " ".join(f"WHEN {d} = {best} THEN {cid}" for cid, d in dists) + " END"
        return F.expr(f"named_struct('distance', {best}, 'cluster_id', CAST({cluster} AS INT))")
    dist_cols = [(int(cid), distance_expr(features, c, metric)) for cid, c in ordered]
    if len(dist_cols) == 1:
        best_col, cluster_col = dist_cols[0][1], F.lit(dist_cols[0][0])
    else:
        best_col = F.least(*[d for _, d in dist_cols])
        cluster_col = None
        for cid, d in dist_cols:
            hit = F.when(d == best_col, F.lit(cid))
            cluster_col = hit if cluster_col is None else cluster_col.when(d == best_col, F.lit(cid))
    return F.struct(best_col.alias("distance"), cluster_col.cast("int").alias("cluster_id"))


def _double_sql(v: float) -> str:
    """An exact double literal: the shortest round-trip text, cast in the JVM."""
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def _distance_sql(names: Sequence[str], center: Sequence[float], metric: Metric) -> str:
    terms = [f"({_double_sql(c)} - `{n}`)" for c, n in zip(center, names)]
    if metric == "known_diff":
        terms = [f"coalesce({t}, 0D)" for t in terms]
    if isinstance(metric, ScaledDifference):
        terms = [f"({t} / {_double_sql(s)})" if s else "0D" for t, s in zip(terms, metric.scales)]
    if metric != "sq_euclidean":
        total = terms[0]
        for t in terms[1:]:
            total = f"({total} + {t})"
        return f"abs({total})"
    total = f"({terms[0]} * {terms[0]})"
    for t in terms[1:]:
        total = f"({total} + ({t} * {t}))"
    return total


def _column_name(c: Column) -> str | None:
    """The name of a plain column reference, or None for any other expression."""
    text = str(c)
    if text.startswith("Column<'") and text.endswith("'>"):
        inner = text[len("Column<'"):-2]
        if inner and all(ch.isalnum() or ch == "_" for ch in inner):
            return inner
    return None


def with_nearest(
    df: DataFrame,
    features: Sequence[str],
    centers: Centers,
    metric: Metric = "sum_diff",
    ties: str = "lowest",
    cluster_col: str = "cluster_id",
    distance_col: str | None = None,
) -> DataFrame:
    """``df`` plus the nearest centroid's id (and optionally its distance).

    For unrolled models the k distances are first added as columns and the choice is made in a
    second projection, so the expression tree grows with k * d rather than k * k * d (each
    branch of the choice refers to the computed distances instead of repeating them).  Both
    projections stay in one whole-stage-codegen stage.
    """
    d = len(features)
    usable_centers = [(cid, list(c)[:d]) for cid, c in centers if usable(c, d)]
    names = list(df.columns)
    if not usable_centers or len(usable_centers) * d > UNROLL_LIMIT:
        # The pair is a column of its own, so that no search runs once for each of its fields.
        best = df.select("*", nearest_expr([F.col(f) for f in features], centers, metric, ties).alias("_nearest"))
        cols = [F.col("_nearest.cluster_id").alias(cluster_col)]
        if distance_col:
            cols.append(F.col("_nearest.distance").alias(distance_col))
        return best.select(*[F.col(n) for n in names], *cols)
    ordered = sorted(usable_centers, key=lambda ic: int(ic[0]), reverse=(ties == "highest"))
    dist_names = [f"_dist{j}" for j in range(len(ordered))]
    exprs = [
        F.expr(_distance_sql(list(features), c, metric)).alias(n) for (_, c), n in zip(ordered, dist_names)
    ]
    staged = df.select("*", *exprs)
    if len(ordered) == 1:
        best_sql = dist_names[0]
        cluster_sql = str(int(ordered[0][0]))
    else:
        best_sql = "least(" + ", ".join(dist_names) + ")"
        cluster_sql = "CASE " + " ".join(
            f"WHEN {n} = {best_sql} THEN {int(cid)}" for (cid, _), n in zip(ordered, dist_names)
        ) + " END"
    cols = [F.expr(f"CAST({cluster_sql} AS INT)").alias(cluster_col)]
    if distance_col:
        cols.append(F.expr(best_sql).alias(distance_col))
    return staged.select(*[F.col(n) for n in names], *cols)


def _nearest_by_scan(features: Sequence[Column], centers: Centers, sign: int, metric: Metric) -> Column:
    model = F.array(
        *[
            F.struct(
                F.lit(sign * int(cid)).alias("key"),
                F.array(*[F.lit(float(v)) for v in c]).alias("center"),
            )
            for cid, c in centers
        ]
    )
    x = F.array(*features)

    def dist(m: Column) -> Column:
        diffs = F.zip_with(m["center"], x, lambda a, b: a - b)
        if metric == "sq_euclidean":
            return F.aggregate(diffs, F.lit(0.0), lambda s, v: s + v * v)
        if isinstance(metric, ScaledDifference):
            scales = F.array(*[F.lit(float(s)) for s in metric.scales])
            diffs = F.zip_with(diffs, scales, lambda v, s: F.when(s != 0, v / s))
        return F.abs(F.aggregate(diffs, F.lit(0.0), lambda s, v: s + F.coalesce(v, F.lit(0.0))))

    return F.array_min(F.transform(model, lambda m: F.struct(dist(m).alias("distance"), m["key"].alias("key"))))


def usable(center: Sequence[float], dim: int) -> bool:
    """A stored centroid can score ``dim`` features when its first ``dim`` coordinates exist.

    Extra coordinates are ignored; a centroid with missing coordinates has no distance (NULL)
    and can never be the nearest.
    """
    return len(center) >= dim and all(v is not None for v in list(center)[:dim])


def _check_metric(metric: Metric) -> None:
    if not isinstance(metric, ScaledDifference) and metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
