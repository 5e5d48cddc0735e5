"""Large models are searched with the results of a full scan; seeds leave the points where they are."""

import numpy as np
import pytest

from sparkmeans.functions import distance
from sparkmeans.functions.search import nearest_finder
from sparkmeans.operators.seeding import first_k_distinct, first_k_per_task


def scan(points, ids, centers, highest):
    """Every distance, its terms added left to right; equal ones go to the lowest or highest id."""
    for x in points:
        total = centers[:, 0] - x[0]
        for i in range(1, centers.shape[1]):
            total = total + (centers[:, i] - x[i])
        least = np.abs(total).min()
        tied = ids[np.abs(total) == least]
        yield least, tied.max() if highest else tied.min()


@pytest.mark.parametrize("highest", [False, True])
@pytest.mark.parametrize("digits", [1, 12])
def test_search_in_200000_centroids_equals_a_scan(highest, digits):
    random = np.random.default_rng(digits)
    centers = random.uniform(-1000, 1000, (200_000, 3)).round(digits)
    ids = random.permutation(400_000)[: len(centers)]
    points = np.concatenate((random.uniform(-1100, 1100, (150, 3)).round(digits), centers[:50, ::-1], [[1e9, 0, 0], [-1e9, 1, 1]]))
    distances, nearest = nearest_finder(ids, centers, highest)(points)
    assert list(zip(distances, nearest)) == list(scan(points, ids, centers, highest))


def test_many_centroids_with_one_sum():
    centers = np.array([(i / 7, 10 - i / 7) for i in range(5_000)])
    points = np.array([(3.3, 6.7), (0.1, 0.2), (10.0, 0.0)] * 300)
    distances, nearest = nearest_finder(np.arange(5_000), centers, False)(points)
    assert list(zip(distances, nearest)) == list(scan(points, np.arange(5_000), centers, False))


@pytest.mark.parametrize("ties", ["lowest", "highest"])
def test_labels_don_t_depend_on_the_size_at_which_search_begins(spark, monkeypatch, ties):
    centers = [(3, [0.0, 10.0]), (7, [10.0, 0.0]), (9, [0.1, 0.2]), (4, [float("nan"), 1.0]), (12, [-4.0, 4.3])]
    rows = [(0.0, 10.0), (5.0, 5.0), (0.3, 0.0), (None, 1.0), (2.5, 2.65), (0.15, 0.15), (-9.0, 2.0)]
    table = spark.createDataFrame(rows, "a double, b double")
    label = lambda: sorted(distance.with_nearest(table, ["a", "b"], centers, ties=ties, distance_col="d").collect(), key=repr)
    unrolled = label()
    monkeypatch.setattr(distance, "UNROLL_LIMIT", 0)
    assert label() == unrolled


def test_labels_by_a_model_of_200000_centroids(spark):
    centers = [(i, [float(i), 0.5]) for i in range(200_000)]
    table = spark.range(0, 200_000, 997).selectExpr("id", "id + 0.25D AS a", "0.5D AS b")
    rows = distance.with_nearest(table, ["a", "b"], centers).collect()
    assert len(rows) == 201 and all(r["cluster_id"] == r["id"] for r in rows)


def test_seeds_are_exact_and_tasks_send_k_rows_at_most(spark):
    random = np.random.default_rng(4)
    rows = [(f"f{i % 7}", i, float(random.integers(40)), float(random.integers(3))) for i in range(4_000)]
    random.shuffle(rows)
    points = spark.createDataFrame([(f, int(o), float(a), float(b)) for f, o, a, b in rows], "file string, at long, a double, b double").repartition(6)
    firsts = {}
    for f, o, a, b in sorted((f, int(o), float(a), float(b)) for f, o, a, b in rows):
        firsts.setdefault((a, b), (f, o))
    expected = [(i, *point, *first) for i, (point, first) in enumerate(list(firsts.items())[:9])]
    assert sorted(map(tuple, first_k_distinct(points, ["a", "b"], 9, ["file", "at"]).collect())) == expected
    sent = first_k_per_task(points, ["a", "b"], 9, ["file", "at"])
    assert max(r["count"] for r in sent.groupBy(spark_partition()).count().collect()) <= 9
    plan = first_k_distinct(points, ["a", "b"], 9, ["file", "at"])._jdf.queryExecution().executedPlan().toString()
    assert plan.index("hashpartitioning(a") < plan.index("MapInArrow")  # plans read from the end: points meet their task first
    assert first_k_distinct(points.limit(0), ["a", "b"], 9, ["file", "at"]).count() == 0
    assert len(first_k_distinct(points, ["b"], 9, ["file", "at"]).collect()) == 3


def spark_partition():
    from pyspark.sql import functions as F

    return F.spark_partition_id()
