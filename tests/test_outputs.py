"""Written outputs: labelled text order and content, refused targets, model store replacement."""

import glob
import math
import os

import duckdb
import pytest

from sparkmeans.jobs import files, fitting, models
from sparkmeans.jobs.sqltext import fld, num, valid_vector
from sparkmeans.plans.labelled_files import cluster_lines
from sparkmeans.sources.models import read_store, save_model, write_store
from tests import brute


def read_text(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(line.rstrip("\n") for line in fh)
    return out


def test_dirty_file_is_clustered_and_written_in_order(spark, scratch_dir):
    # Made-up dirty lines: header, text and quoted values, short and blank lines.
    raw = ["name,score", "a,1", "b,abc", "c,1", "d, 5", "e", "f,", "", 'g,"4"', "h,1e1,extra"]
    df = spark.createDataFrame([("f.csv", i, t) for i, t in enumerate(raw)],
                               "file_name string, byte_offset long, line string")
    out = os.path.join(scratch_dir, "labelled")
    model, labelled = cluster_lines(spark, df, [1], 2, out, input_path=os.path.join(scratch_dir, "input"))
    assert read_text(out) == ["a,1,0", "c,1,0", "d, 5,1", "h,1e1,extra,1"]
    assert labelled.count() == 4
    assert spark.read.parquet(out + "_model").count() == 2
    # A rerun replaces the output and gives the same text.
    cluster_lines(spark, df, [1], 2, out, input_path=os.path.join(scratch_dir, "input"))
    assert read_text(out) == ["a,1,0", "c,1,0", "d, 5,1", "h,1e1,extra,1"]


@pytest.mark.parametrize("target", ["in", "in/sub"])
def test_output_inside_input_is_refused(spark, scratch_dir, target):
    df = spark.createDataFrame([("f.csv", 0, "a,1")], "file_name string, byte_offset long, line string")
    src = os.path.join(scratch_dir, "in")
    with pytest.raises(ValueError):
        cluster_lines(spark, df, [1], 1, os.path.join(scratch_dir, target), input_path=src)


def test_zero_k_is_refused(spark, scratch_dir):
    df = spark.createDataFrame([("f.csv", 0, "a,1")], "file_name string, byte_offset long, line string")
    with pytest.raises(ValueError):
        cluster_lines(spark, df, [1], 0, os.path.join(scratch_dir, "out"))


def test_save_replaces_only_one_model(spark, data_dir, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    given = spark.read.parquet(f"{data_dir}/sf0.001/centroid_models.parquet")
    write_store(given, store)
    save_model(spark, store, "temp_k4_v2", [(0, [1.0]), (5, [2.0])])
    after = read_store(spark, store)
    others = after.filter("model_id <> 'temp_k4_v2'").count()
    assert others == given.filter("model_id <> 'temp_k4_v2'").count()
    mine = sorted((r["cluster_id"], r["center"]) for r in after.filter("model_id = 'temp_k4_v2'").collect())
    assert mine == [(0, [1.0]), (5, [2.0])]


def test_an_empty_model_replaces_the_earlier_rows(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    save_model(spark, store, "a", [(0, [1.0])])
    save_model(spark, store, "b", [(0, [2.0])])
    save_model(spark, store, "a", [])
    assert [(r["model_id"], r["center"]) for r in read_store(spark, store).collect()] == [("b", [2.0])]


def test_saved_model_gives_the_labels_of_its_own_run(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    keys = ["file_name", "byte_offset", "labeled_line", "cluster_id"]
    first = files.cluster_reading_lines_nd(spark, folder).select(keys)
    later = files.label_lines_with_saved_model(spark, folder).select(keys)
    assert first.count() > 0
    assert first.exceptAll(later).isEmpty() and later.exceptAll(first).isEmpty()


def test_save_model_replacing_job(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    store = models.save_model_replacing(spark, folder)
    fitted = {r["cluster_id"]: r["center"] for r in fitting.kmeans_fit_1d(spark, folder).collect()}
    saved = {r["cluster_id"]: r["center"] for r in store.filter("model_id = 'temp_k4_v2'").collect()}
    assert saved == fitted
    rows = store.count()
    again = models.save_model_replacing(spark, folder)
    assert again.count() == rows


def _ordered(folder, table, sql_x, where, order):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return [tuple(r[0]) for r in con.sql(f"SELECT {sql_x} FROM t WHERE {where} ORDER BY {order}").fetchall()]


def _check(rows, centers, rounds, converged):
    got = {r["cluster_id"]: r for r in rows}
    assert set(got) == set(centers)
    for cid, c in centers.items():
        assert got[cid]["rounds"] == rounds and got[cid]["converged"] == converged
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(got[cid]["center"], c))


def test_coordinate_fit_matches_plain_python(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    pts = _ordered(folder, "place_lines", f"[{num(fld(5))}, {num(fld(6))}]",
                   f"{num(fld(5))} IS NOT NULL AND {num(fld(6))} IS NOT NULL", "file_name, byte_offset")
    centers, rounds, converged, _ = brute.fit(pts, 6, "lowest")
    _check(fitting.kmeans_fit_coordinates_nd(spark, folder).collect(), centers, rounds, converged)


def test_population_fit_matches_plain_python(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    pts = _ordered(folder, "place_lines", f"[{num(fld(4))}]", f"{num(fld(4))} IS NOT NULL", "file_name, byte_offset")
    centers, rounds, converged, _ = brute.fit(pts, 4, "highest")
    _check(fitting.kmeans_fit_population_1d(spark, folder).collect(), centers, rounds, converged)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_vector_fit_matches_plain_python(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    pts = _ordered(folder, "profile_vectors", "features", valid_vector("features", 8), "profile_id")
    centers, rounds, converged, _ = brute.fit(pts, 8, "lowest")
    _check(fitting.kmeans_fit_vectors(spark, folder).collect(), centers, rounds, converged)


def test_euclidean_fit_matches_plain_python(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    pts = _ordered(folder, "reading_lines", f"[{num(fld(2))}, {num(fld(3))}, {num(fld(4))}]",
                   f"{num(fld(2))} IS NOT NULL AND {num(fld(3))} IS NOT NULL AND {num(fld(4))} IS NOT NULL",
                   "file_name, byte_offset")
    centers, rounds, converged, _ = brute.fit(pts, 5, "lowest", metric="sq_euclidean")
    _check(fitting.kmeans_fit_euclidean_nd(spark, folder).collect(), centers, rounds, converged)


def test_resume_matches_plain_python(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    pts = _ordered(folder, "reading_lines", f"[{num(fld(2))}, {num(fld(3))}, {num(fld(4))}]",
                   f"{num(fld(2))} IS NOT NULL AND {num(fld(3))} IS NOT NULL AND {num(fld(4))} IS NOT NULL",
                   "file_name, byte_offset")
    con = duckdb.connect()
    start = {r[0]: list(r[1]) for r in con.sql(
        f"SELECT DISTINCT cluster_id, center FROM read_parquet('{folder}/centroid_models.parquet') "
        "WHERE model_id = 'weather3_k5_v1'").fetchall()}
    centers, rounds, converged, _ = brute.fit(pts, None, "lowest", init=start)
    _check(fitting.resume_fit_from_model_nd(spark, folder).collect(), centers, rounds, converged)


def test_profile_upsert_converges_on_rerun(spark, data_dir, scratch_dir):
    from sparkmeans.jobs.profiles import upsert_current_profiles

    rows = spark.read.parquet(f"{data_dir}/odd/profile_vectors.parquet")
    table = os.path.join(scratch_dir, "current")
    early = rows.filter("profile_id % 2 = 0")
    first = upsert_current_profiles(spark, early, table).count()
    assert first > 0
    once = sorted(tuple(r) for r in upsert_current_profiles(spark, rows, table).select(
        "station_id", "window_start", "profile_id", "versions").collect())
    twice = sorted(tuple(r) for r in upsert_current_profiles(spark, rows, table).select(
        "station_id", "window_start", "profile_id", "versions").collect())
    assert once == twice


def test_positions_follow_written_text(spark, data_dir):
    from sparkmeans.jobs import files
    from sparkmeans.session import job_output

    folder = f"{data_dir}/sf0.001"
    rows = files.write_labeled_lines_1d(spark, folder).orderBy("position").collect()
    target = job_output(spark, "write_labeled_lines_1d", folder) + "/labeled"
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    assert read_text(target) == [r["labeled_line"] for r in rows]
    keys = [(r["cluster_id"], r["file_name"], r["byte_offset"]) for r in rows]
    assert keys == sorted(keys)
