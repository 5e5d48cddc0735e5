"""Jobs checked against plain-Python statements of their rules."""

import math
from collections import defaultdict

import duckdb

from sparkmeans.jobs import fitting, models
from sparkmeans.jobs.sqltext import fld, num
from tests import brute


def temperature_rows(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{folder}/reading_lines.parquet')")
    return con.sql(f"SELECT file_name, byte_offset, {num(fld(2))} AS x FROM t "
                   f"WHERE {num(fld(2))} IS NOT NULL ORDER BY file_name, byte_offset").fetchall()


def shard_mean_fit(rows, k, tol=0.1, max_iter=300):
    centers = brute.seeds([(x,) for _, _, x in rows], k)
    rounds = converged = 0
    for r in range(1, max_iter + 1):
        per_file = defaultdict(lambda: [0.0, 0])
        for f, _, x in rows:
            cid, _ = brute.nearest(centers, (x,), "highest")
            acc = per_file[(f, cid)]
            acc[0] += x
            acc[1] += 1
        means = defaultdict(list)
        for (f, cid), (s, n) in per_file.items():
            means[cid].append(s / n)
        new = {cid: [sum(v) / len(v)] for cid, v in means.items()}
        shift = abs(sum(c[0] for c in centers.values()) - sum(c[0] for c in new.values()))
        centers, rounds = new, r
        if shift <= tol:
            converged = True
            break
    return centers, rounds, bool(converged)


def test_shard_mean_fit(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    centers, rounds, converged = shard_mean_fit(temperature_rows(folder), 4)
    got = {r["cluster_id"]: r for r in fitting.kmeans_fit_shard_means_1d(spark, folder).collect()}
    assert set(got) == set(centers)
    for cid, c in centers.items():
        assert got[cid]["rounds"] == rounds and got[cid]["converged"] == converged
        assert math.isclose(got[cid]["center"][0], c[0], rel_tol=1e-9, abs_tol=1e-9)


def test_cluster_sizes(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = temperature_rows(folder)
    centers, _, _, _ = brute.fit([(x,) for _, _, x in rows], 4, "highest")
    counts = defaultdict(int)
    for _, _, x in rows:
        counts[brute.nearest(centers, (x,), "lowest")[0]] += 1
    got = {r["cluster_id"]: (r["center"], r["lines"]) for r in fitting.cluster_sizes_1d(spark, folder).collect()}
    assert set(got) == set(centers)
    assert sum(n for _, n in got.values()) == len(rows)
    for cid in centers:
        assert got[cid][1] == counts[cid]
        assert math.isclose(got[cid][0], centers[cid][0], rel_tol=1e-9, abs_tol=1e-9)


def test_latest_valid_model_skips_damaged_saves(spark, data_dir):
    for dataset in ("sf0.001", "odd"):
        folder = f"{data_dir}/{dataset}"
        checks = {r["model_id"]: r for r in models.validate_stored_models(spark, folder).collect()}
        candidates = [m for m, r in checks.items() if m.startswith("temp_k4_") and r["valid"] and r["dim"] == 1]
        expected = max(candidates, key=lambda m: (checks[m]["saved_at"], m))
        used = {r["model_id"] for r in models.label_with_latest_valid_model(spark, folder).select("model_id").distinct().collect()}
        assert used == {expected}
        assert "temp_k4_bad" not in used


def test_approximate_answers_are_within_their_bounds(spark, data_dir):
    from sparkmeans.jobs import readings

    for dataset in ("sf0.001", "odd"):
        folder = f"{data_dir}/{dataset}"
        est = readings.approx_distinct_points(spark, folder).collect()[0]
        exact = readings.distinct_points_count(spark, folder).collect()[0]
        assert est["valid_rows"] == exact["valid_rows"]
        assert abs(est["distinct_estimate"] - exact["distinct_points"]) <= 0.05 * exact["distinct_points"]
        xs = sorted(x for _, _, x in temperature_rows(folder))
        n = len(xs)
        values = [r["value"] for r in readings.approx_temperature_quantiles(spark, folder).orderBy("p").collect()]
        assert values == sorted(values)
        for p, v in zip([0.1, 0.25, 0.5, 0.75, 0.9], values):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, v
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_fit_history_round_by_round(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    points = [(x,) for _, _, x in temperature_rows(folder)]
    _, rounds, _, history = brute.fit(points, 4, "highest")
    got = defaultdict(dict)
    shifts = {}
    for r in fitting.fit_history_1d(spark, folder).collect():
        got[r["round"]][r["cluster_id"]] = r["center"][0]
        shifts.setdefault(r["round"], set()).add(r["shift"])
    assert sorted(got) == list(range(rounds + 1))
    assert shifts[0] == {None}
    for rnd, centers in enumerate(history):
        assert set(got[rnd]) == set(centers)
        for cid, c in centers.items():
            assert math.isclose(got[rnd][cid], c[0], rel_tol=1e-9, abs_tol=1e-9)
        if rnd:
            prev = sum(v[0] for v in history[rnd - 1].values())
            now = sum(v[0] for v in centers.values())
            (shift,) = shifts[rnd]
            assert math.isclose(shift, abs(prev - now), rel_tol=1e-9, abs_tol=1e-9)


def test_profile_clustering_labels_every_valid_row_once(spark, data_dir):
    from sparkmeans.jobs import profiles
    from sparkmeans.jobs.sqltext import valid_vector

    folder = f"{data_dir}/odd"
    con = duckdb.connect()
    valid = {r[0] for r in con.sql(
        f"SELECT profile_id FROM read_parquet('{folder}/profile_vectors.parquet') WHERE {valid_vector('features', 8)}"
    ).fetchall()}
    labels = profiles.cluster_profile_vectors(spark, folder).collect()
    ids = {r["cluster_id"] for r in fitting.kmeans_fit_vectors(spark, folder).collect()}
    assert sorted(r["profile_id"] for r in labels) == sorted(valid)
    assert {r["cluster_id"] for r in labels} <= ids


def test_three_round_cap(spark, data_dir):
    from sparkmeans.jobs.readings import VALID_WEATHER_LINES_SQL
    from tests.test_fit_rules import ordered_points

    folder = f"{data_dir}/sf0.001"
    centers, rounds, converged, _ = brute.fit(ordered_points(folder, VALID_WEATHER_LINES_SQL, 3), 5, "lowest",
                                              max_iter=3)
    got = {r["cluster_id"]: r for r in fitting.kmeans_fit_nd_max3(spark, folder).collect()}
    assert set(got) == set(centers)
    for cid, c in centers.items():
        assert got[cid]["rounds"] == rounds == 3 and got[cid]["converged"] == converged
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(got[cid]["center"], c))
