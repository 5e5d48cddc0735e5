"""How far a clustering depends on the order of its input, whose first distinct points become the seeds."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from math import comb

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.functions.distance import with_nearest
from sparkmeans.jobs.common import ORDER, WEATHER, lines
from sparkmeans.operators.features import valid_line_points
from sparkmeans.plans.fit import fit_reduced, materialize

SCHEMA = "seed_order string, clusters int, rounds int, converged boolean, total_distance double, agreement double"


def adjusted_rand(pairs: Counter) -> float:
    """Adjusted Rand index of two labellings, given how many rows have each pair of labels; 1 where it is 0/0."""
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    both, one, other = (sum(comb(n, 2) for n in c.values()) for c in (pairs, first, second))
    everything = comb(pairs.total(), 2)
    largest = (one + other) * everything - 2 * one * other
    return 2 * (both * everything - one * other) / largest if largest else 1.0


def compare_seed_orders(points: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Fit the same points with seeds by file name, in reverse, by arrival and by value, and compare the labels.

    The points are reduced to distinct ones once, with their first place in each order.  All labellings
    are compared in one aggregation, of at most ``k ** 4`` groups.
    """
    spark = points.sparkSession
    place = F.struct(*ORDER)
    reduced, release = materialize(points.groupBy(*features).agg(
        F.count(F.lit(1)).alias("_w"), F.min(place).alias("_first"), F.max(place).alias("_last"),
        F.min(F.struct("arrived_at", *ORDER)).alias("_arrival"),
    ))
    orders = {"name": [F.asc("_first")], "reverse": [F.desc("_last")], "arrival": [F.asc("_arrival")], "value": [F.asc(f) for f in features]}
    try:
        models, labelled = {}, reduced.select("_w", *features)
        for name, order in orders.items():
            seeds = [(i, list(row)) for i, row in enumerate(reduced.orderBy(*order).limit(k).select(*features).collect())]
            if not seeds:
                return spark.createDataFrame([], SCHEMA)
            models[name] = fit_reduced(reduced, features, None, init=seeds)
            labelled = with_nearest(labelled, features, models[name].centers, cluster_col=name, distance_col=f"{name}_distance")
        distances = [F.sum(F.col(f"{name}_distance") * F.col("_w")).alias(f"{name}_distance") for name in orders]
        groups = labelled.groupBy(*orders).agg(F.sum("_w").alias("rows"), *distances).collect()
    finally:
        release()
    found = []
    for name, model in models.items():
        pairs = Counter()
        for group in groups:
            pairs[group["name"], group[name]] += group["rows"]
        total = sum(group[f"{name}_distance"] for group in groups)
        found.append((name, len(model.centers), model.rounds, model.converged, total, adjusted_rand(pairs)))
    return spark.createDataFrame(found, SCHEMA)


def seed_order_sensitivity_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main weather clustering (k = 5) with its seeds taken in four input orders."""
    points, names = valid_line_points(lines(spark, tables_dir), WEATHER)
    return compare_seed_orders(points, names, 5)
