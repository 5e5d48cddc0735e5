"""Fit rules on small hand-made inputs with known answers, and against a plain-Python fit."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from sparkmeans.jobs import fitting
from sparkmeans.jobs.readings import VALID_TEMPERATURE_LINES_SQL, VALID_WEATHER_LINES_SQL
from sparkmeans.operators.features import valid_line_points
from sparkmeans.plans.fit import fit, label, materialize
from tests import brute


def lines_df(spark, values):
    rows = [("f.csv", i, f"r{i},{v}" if not isinstance(v, tuple) else f"r{i}," + ",".join(str(x) for x in v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, byte_offset long, line string")


def run(spark, values, k, **kw):
    positions = [1] if not isinstance(values[0], tuple) else list(range(1, 1 + len(values[0])))
    pts, names = valid_line_points(lines_df(spark, values), positions)
    ties = "highest" if len(names) == 1 else "lowest"
    model = fit(pts, names, k, ["file_name", "byte_offset"], train_ties=ties, **kw)
    labels = [r["cluster_id"] for r in label(pts, names, model).orderBy("byte_offset").collect()]
    centers = {cid: (c[0] if len(c) == 1 else tuple(c)) for cid, c in model.centers}
    return model, centers, labels


CASES = [
    # name, points, k, rounds, centers, labels
    ("basic_1d", [1, 2, 3, 10, 11, 12], 2, 3, {0: 2, 1: 11}, [0, 0, 0, 1, 1, 1]),
    ("basic_nd", [(1, 1), (2, 2), (9, 9), (10, 10)], 2, 3, {0: (1.5, 1.5), 1: (9.5, 9.5)}, [0, 0, 1, 1]),
    ("equal_sums", [(0, 10), (10, 0), (1, 9), (9, 1)], 2, 2, {0: (5, 5)}, [0, 0, 0, 0]),
    ("tie_1d", [0, 4, 2, 6], 2, 1, {0: 0, 1: 4}, [0, 1, 0, 1]),
    ("tie_nd", [(0, 0), (2, 2), (1, 1)], 2, 2, {0: (0.5, 0.5), 1: (2, 2)}, [0, 1, 0]),
    ("cancelling_moves", [0, 1, -10, 11], 2, 1, {0: -5, 1: 6}, [0, 1, 0, 1]),
    ("id_gap", [(0, 2), (2, 0), (10, 10), (12, 12)], 3, 1, {0: (1, 1), 2: (11, 11)}, [0, 0, 2, 2]),
    ("few_distinct", [5, 5, 7], 3, 1, {0: 5, 1: 7}, [0, 0, 1]),
]


def close(a, b):
    if isinstance(a, tuple):
        return all(math.isclose(x, y, abs_tol=1e-9) for x, y in zip(a, b))
    return math.isclose(a, b, abs_tol=1e-9)


@pytest.mark.parametrize("name,points,k,rounds,centers,labels", CASES, ids=[c[0] for c in CASES])
def test_small_fits(spark, name, points, k, rounds, centers, labels):
    model, got, got_labels = run(spark, points, k)
    assert model.rounds == rounds
    assert model.converged
    assert set(got) == set(centers)
    assert all(close(got[i], centers[i]) for i in centers)
    assert got_labels == labels


def test_max_iter_reports_not_converged(spark):
    model, got, _ = run(spark, [1, 2, 3, 10, 11, 12], 2, max_iter=1)
    assert model.rounds == 1 and not model.converged
    assert close(got[0], 1.0) and close(got[1], 7.6)


def test_dirty_values_are_skipped(spark):
    # Made-up dirty lines: header, text, empty and quoted values, a short line, a blank line.
    raw = ["name,score", "a,1", "b,abc", "c,1", "d, 5", "e", "f,", "", 'g,"4"', "h,1e1,extra", "i,NaN", "j,Infinity"]
    df = spark.createDataFrame([("f.csv", i, t) for i, t in enumerate(raw)], "file_name string, byte_offset long, line string")
    pts, names = valid_line_points(df, [1])
    model = fit(pts, names, 2, ["file_name", "byte_offset"], train_ties="highest")
    assert [c for _, c in model.centers] == [[1.0], [7.5]]
    kept = [r["line"] for r in pts.orderBy("byte_offset").collect()]
    assert kept == ["a,1", "c,1", "d, 5", "h,1e1,extra"]


def test_negative_zero_is_one_seed(spark):
    model, got, _ = run(spark, [0.0, "-0", 3.0], 2, max_iter=1)
    assert sorted(got.values()) == [0.0, 3.0]


def test_shard_means_are_unweighted(spark):
    rows = [("A", i, f"x,{v}") for i, v in enumerate([1, 2, 3])] + [("B", 10, "x,10")]
    df = spark.createDataFrame(rows, "file_name string, byte_offset long, line string")
    pts, names = valid_line_points(df, [1])
    plain = fit(pts, names, 1, ["file_name", "byte_offset"], max_iter=1)
    two_level = fit(pts, names, 1, ["file_name", "byte_offset"], max_iter=1, shard="file_name")
    assert close(plain.centers[0][1][0], 4.0)
    assert close(two_level.centers[0][1][0], 6.0)


def test_bad_arguments_raise(spark):
    pts, names = valid_line_points(lines_df(spark, [1, 2]), [1])
    with pytest.raises(ValueError):
        fit(pts, names, 0, ["file_name", "byte_offset"])
    with pytest.raises(ValueError):
        valid_line_points(lines_df(spark, [1, 2]), [])
    with pytest.raises(ValueError):
        valid_line_points(lines_df(spark, [1, 2]), [-1])


def ordered_points(folder, sql, dim):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW reading_lines AS SELECT * FROM read_parquet('{folder}/reading_lines.parquet')")
    rows = con.sql(f"SELECT x FROM ({sql}) ORDER BY file_name, byte_offset").fetchall()
    return [(r[0],) if dim == 1 else tuple(r[0]) for r in rows]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_temperature_fit_matches_plain_python(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    centers, rounds, converged, _ = brute.fit(ordered_points(folder, VALID_TEMPERATURE_LINES_SQL, 1), 4, "highest")
    got = fitting.kmeans_fit_1d(spark, folder).collect()
    assert {r["cluster_id"] for r in got} == set(centers)
    for r in got:
        assert r["rounds"] == rounds and r["converged"] == converged
        assert math.isclose(r["center"][0], centers[r["cluster_id"]][0], rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("dataset", ["sf0.001"])
def test_weather_fit_matches_plain_python(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    centers, rounds, converged, history = brute.fit(ordered_points(folder, VALID_WEATHER_LINES_SQL, 3), 5, "lowest")
    got = fitting.kmeans_fit_nd(spark, folder).collect()
    assert {r["cluster_id"] for r in got} == set(centers)
    for r in got:
        assert r["rounds"] == rounds and r["converged"] == converged
        for a, b in zip(r["center"], centers[r["cluster_id"]]):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    hist = fitting.fit_history_nd(spark, folder).collect()
    assert max(r["round"] for r in hist) == rounds
    assert len([r for r in hist if r["round"] == 0]) == len(history[0])


def test_k_sweep_matches_single_fits(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    points = ordered_points(folder, VALID_TEMPERATURE_LINES_SQL, 1)
    rows = {r["k"]: r for r in fitting.k_sweep_1d(spark, folder).collect()}
    for k in range(2, 9):
        centers, rounds, converged, _ = brute.fit(points, k, "highest")
        assert rows[k]["rounds"] == rounds and rows[k]["converged"] == converged
        assert rows[k]["clusters"] == len(centers)
        cost = sum(min(abs(c[0] - x[0]) for c in centers.values()) for x in points)
        assert math.isclose(rows[k]["cost"], cost, rel_tol=1e-9)


def test_minibatch_cycle_reaches_exact_means(spark, scratch_dir):
    from sparkmeans.plans.minibatch import fit_minibatch

    values = [1, 10, 2, 11, 3, 12, 1.5, 10.5]
    pts, names = valid_line_points(lines_df(spark, values), [1])
    model, seen = fit_minibatch(pts, names, 2, ["file_name", "byte_offset"], scratch_dir + "/batches",
                                batches=3, steps=3, tol=-1.0)
    centers = dict(model.centers)
    assert seen == {0: 4, 1: 4}
    assert math.isclose(centers[0][0], 1.875) and math.isclose(centers[1][0], 10.875)
    again, _ = fit_minibatch(pts, names, 2, ["file_name", "byte_offset"], scratch_dir + "/batches",
                             batches=3, steps=3, tol=-1.0)
    assert again.centers == model.centers


def test_rows_of_a_shard_lie_together(spark):
    """Each round sums per shard within tasks, so a shard's rows may not be spread over all of them."""
    rows = spark.range(2000).select((F.col("id") % 50).alias("shard"), F.col("id").cast("double").alias("x"))
    spread, release = materialize(rows, rows_per_task=200, together=["shard", "x"])
    pieces = spread.select("shard", F.spark_partition_id().alias("part")).distinct().count()
    assert spread.count() == 2000 and 1 < spread.rdd.getNumPartitions() <= 10
    assert pieces <= 50 + 10
    release()
