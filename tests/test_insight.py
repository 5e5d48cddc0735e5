"""Descriptions of clusterings against plain Python, with one group that holds most rows."""

import random
from collections import defaultdict
from itertools import groupby

from sparkmeans.jobs.insight import convergence, describe_clusters
from sparkmeans.operators.episodes import episodes
from sparkmeans.operators.percentiles import exact_percentiles
from sparkmeans.plans.fit import ClusterModel, Round


def test_episodes_cross_days_and_tasks(spark):
    random.seed(2)
    rows, state = [], 0
    for name, n in (("busy", 3000), ("quiet", 40), ("once", 1)):
        for i in range(n):
            state = random.choice([state] * 30 + [0, 1, 2])
            rows.append((name, i * 1700 + (i // 90) * 200_000, state))
    expected = []
    for name, own in groupby(rows, lambda r: r[0]):
        for state, run in groupby(own, lambda r: r[2]):
            times = [r[1] for r in run]
            expected.append((name, times[0], times[-1], state, len(times)))
    table = spark.createDataFrame(rows, "name string, s long, state int").selectExpr("name", "timestamp_seconds(s) AS at", "state").repartition(7)
    found = episodes(table, "name", "at", "state").selectExpr("name", "unix_seconds(started_at)", "unix_seconds(ended_at)", "state", "readings")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_percentiles_equal_sorted_lists(spark):
    random.seed(3)
    rows = [("big" if i % 20 else f"g{i % 3}", round(random.gauss(0, 50), 1)) for i in range(6000)] + [("one", 4.0)]
    lists = defaultdict(list)
    for group, value in rows:
        lists[group].append(value)
    counts = spark.createDataFrame(rows, "g string, v double").groupBy("g", "v").count()
    found = {r["g"]: tuple(r)[1:] for r in exact_percentiles(counts, ["g"], "v", "count", [10, 50, 90]).collect()}
    assert found == {g: (len(v), *[sorted(v)[-(-len(v) * p // 100) - 1] for p in (10, 50, 90)]) for g, v in lists.items()}


def test_clusters_are_described_field_by_field(spark):
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(["1,a", "2,5", "3,7", "9,NaN", "10,-1"])], "file_name string, byte_offset long, line string")
    from sparkmeans.operators.features import valid_line_points

    points, names = valid_line_points(lines, [0])
    rows = describe_clusters(points, names, ClusterModel([(0, [2.0]), (3, [10.0]), (5, [99.0])]), [0, 1]).collect()
    assert sorted(map(tuple, rows)) == [
        (0, 0, 3, 3, 1.0, 2.0, 3.0, 3.0), (0, 1, 3, 2, 5.0, 5.0, 7.0, 5.0), (3, 0, 2, 2, 9.0, 9.0, 10.0, 3.0),
        (3, 1, 2, 1, -1.0, -1.0, -1.0, 5.0), (5, 0, 0, 0, None, None, None, 3.0), (5, 1, 0, 0, None, None, None, 5.0),
    ]


def test_opposite_moves_are_told_apart():
    rounds = [Round(0, [(0, [1.0]), (1, [5.0])], None), Round(1, [(0, [2.0]), (1, [4.0])], 0.0), Round(2, [(0, [2.0])], 4.0)]
    assert convergence("f", ClusterModel([], history=rounds)) == [("f", 1, 0.0, 2.0, True), ("f", 2, 4.0, 4.0, False)]
