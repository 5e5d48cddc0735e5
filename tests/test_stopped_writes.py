"""Stops at bad moments: stored tables stay whole, and fits go on where they were."""

import pytest

from sparkmeans.plans import fit_log
from sparkmeans.plans.fit import fit
from sparkmeans.jobs.profiles import upsert_current_profiles
from sparkmeans.sources import versions
from sparkmeans.sources.models import read_store, save_model


class Stop(Exception):
    pass


def stop(*_):
    raise Stop


def test_a_stop_before_the_switch_leaves_the_old_store(spark, scratch_dir, monkeypatch):
    save_model(spark, scratch_dir, "a", [(0, [1.0]), (1, [5.0])])
    save_model(spark, scratch_dir, "b", [(3, [2.0])])
    models = lambda: sorted((r["model_id"], r["cluster_id"], r["center"][0]) for r in read_store(spark, scratch_dir).collect())
    before = models()
    assert before == [("a", 0, 1.0), ("a", 1, 5.0), ("b", 3, 2.0)]
    with monkeypatch.context() as patch:
        patch.setattr(versions, "name_version", stop)
        with pytest.raises(Stop):
            save_model(spark, scratch_dir, "a", [(0, [9.0])])
    assert models() == before
    save_model(spark, scratch_dir, "a", [(0, [9.0])])
    assert models() == [("a", 0, 9.0), ("b", 3, 2.0)]


def test_a_stopped_upsert_is_made_good(spark, scratch_dir, monkeypatch):
    schema = "station_id string, window_start timestamp_ntz, computed_at int, profile_id long, features array<double>"
    day = "timestamp_ntz'2026-09-01 00:00:00'"
    row = lambda at, i: spark.sql(f"SELECT 'S1' station_id, {day} window_start, {at} computed_at, {i}L profile_id, array({i}D) features").to(
        spark.createDataFrame([], schema).schema)
    table = lambda frame: [(r["profile_id"], r["versions"]) for r in frame.collect()]
    path = scratch_dir + "/profiles"
    assert table(upsert_current_profiles(spark, row(1, 10), path)) == [(10, 1)]
    calls = []
    name = versions.name_version
    with monkeypatch.context() as patch:
        patch.setattr(versions, "name_version", lambda *a: calls.append(a) or (name(*a) if len(calls) == 1 else stop()))
        with pytest.raises(Stop):
            upsert_current_profiles(spark, row(2, 11), path)
    assert table(versions.read_current(spark, path)) == [(10, 1)]
    assert table(upsert_current_profiles(spark, row(2, 11), path)) == [(11, 2)]


def test_a_fit_goes_on_with_the_next_round(spark, scratch_dir, monkeypatch):
    points = spark.range(400).selectExpr("id", "CAST(id * id % 997 AS DOUBLE) AS x").repartition(3)
    whole = fit(points, ["x"], 4, ["id"])
    assert whole.rounds > 6
    write = fit_log.write_version

    def write_five(rows, path, note=""):
        if rows.first()["round"] == 6:
            raise Stop
        write(rows, path, note)

    with monkeypatch.context() as patch:
        patch.setattr(fit_log, "write_version", write_five)
        with pytest.raises(Stop):
            fit_log.fit_with_log(points, ["x"], 4, ["id"], scratch_dir)
    assert [r.round for r in fit_log.saved_rounds(spark, scratch_dir)] == list(range(6))
    written = []
    monkeypatch.setattr(fit_log, "write_version", lambda rows, *a: written.append(rows.first()["round"]) or write(rows, *a))
    resumed = fit_log.fit_with_log(points, ["x"], 4, ["id"], scratch_dir)
    assert written[0] == 6 and resumed == whole
    assert fit_log.saved_rounds(spark, scratch_dir) == []
