"""Weather jobs against plain Python, on small made-up reading lines."""

import os
import random
from collections import defaultdict
from datetime import datetime, timezone
from statistics import fmean, median, pstdev

import pytest

from sparkmeans.functions import distance
from sparkmeans.functions.distance import ScaledDifference, with_nearest
from sparkmeans.jobs.files import cluster_text_folder
from sparkmeans.jobs.weather import POSSIBLE, cluster_clean_lines, fill_gaps, group_stations, refresh_by_month, sensor_drift
from sparkmeans.jobs.common import WEATHER
from sparkmeans.operators.cleaning import clean_lines
from sparkmeans.operators.features import valid_line_points
from sparkmeans.plans.labelled_files import cluster_lines, label_new_lines
from sparkmeans.plans.refresh import refresh_model
from sparkmeans.sources.versions import read_current
from tests.brute import fit, nearest

SCHEMA = "file_name string, byte_offset long, line string, arrived_at timestamp"


def number(text):
    try:
        return float(text)
    except ValueError:
        return None


def values(line):
    fields = (line.split(",") + [""] * 5)[2:5]
    return [number(f) for f in fields]


@pytest.fixture(scope="module")
def rows():
    """Readings of six stations over three months, one of them without lines, with gaps, sentinels and re-sent lines."""
    random.seed(11)
    made = []
    for i in range(900):
        station = random.choice(["A", "A", "A", "a ", "B", "C", "D", "E", "F"])
        month, day = random.choice([9, 11]), random.randint(1, 28)
        base = "ABCDEF".index(station.strip().upper()) // 2 * 12
        measured = [round(base + random.gauss(0, 3), 1), random.randint(30, 90), round(1000 + base + random.gauss(0, 4), 1)]
        if i % 13 == 0:
            measured[i % 3] = random.choice(["", "x", -999.9, 5000])
        line = f"{station},2026-{month:02d}-{day:02d}T{i % 24:02d}:{i % 60:02d}:{i % 59:02d}Z," + ",".join(map(str, measured))
        made.append((f"f{month}-{i // 50:03d}", i, line, datetime(2026, month, day, tzinfo=timezone.utc)))
    for i in range(40):  # re-sent later, and stored twice
        made.append((f"g{i}", i, made[i * 7][2], made[i * 7][3]))
        made.append(made[i * 5])
    made += [("h", 0, "", made[0][3]), ("h", 1, "station_id,read_at,temp_c", made[0][3])]
    return made


@pytest.fixture(scope="module")
def readings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def possible(xs):
    return [x if x is not None and low <= x <= high else None for x, (low, high) in zip(xs, POSSIBLE)]


def test_cleaned_readings(spark, rows, readings, scratch_dir):
    kept, texts, removed = {}, set(), []
    for name, offset, line, _ in sorted(rows):
        xs = values(line)
        if None in xs:
            removed.append((name, offset, "invalid"))
        elif None in possible(xs):
            removed.append((name, offset, "out of range"))
        elif line in texts:
            removed.append((name, offset, "repeated"))
        else:
            texts.add(line)
            kept[name, offset] = xs
    spread = [pstdev(column) for column in zip(*kept.values())]
    scaled = lambda c, x: abs(sum((a - b) / s for a, b, s in zip(c, x, spread)))
    centers, *_ = fit(list(kept.values()), 5, "lowest", metric=scaled)
    found = cluster_clean_lines(readings, 5, scratch_dir)
    assert {(r[0], r[1]): r[3] for r in found.collect()} == {place: nearest(centers, x, "lowest", scaled)[0] for place, x in kept.items()}
    assert found.count() == len(kept)
    stored = read_current(spark, scratch_dir + "/removed").select("file_name", "byte_offset", "reason")
    assert sorted(map(tuple, stored.collect())) == sorted(removed)
    model = read_current(spark, scratch_dir + "/model").collect()
    assert all(r["deviations"] == pytest.approx(spread) and r["center"] == pytest.approx(centers[r["cluster_id"]]) for r in model)


def test_stations_and_their_drift(rows, readings):
    columns, first = defaultdict(lambda: [[], [], []]), {}
    for name, offset, line, _ in sorted(rows):
        station, xs = line.split(",")[0].strip().upper(), values(line)
        for own, x in zip(columns[station], xs):
            if x is not None:
                own.append(x)
        if possible(xs)[0] is not None:
            first.setdefault((station, line.split(",")[1]), xs[0])
    profiles = {s: [median(c) for c in own] for s, own in sorted(columns.items()) if all(own)}
    centers, *_ = fit(list(profiles.values()), 2, "lowest")
    groups = group_stations(readings, 2)
    labels = {s: nearest(centers, x, "lowest")[0] for s, x in profiles.items()}
    assert {r[0]: (r[1], r[2]) for r in groups.collect()} == {s: (x, labels[s]) for s, x in profiles.items()}

    days = defaultdict(list)
    for (station, time), value in first.items():
        days[station, datetime.fromisoformat(time).toordinal()].append(value)
    offsets = defaultdict(list)
    for (station, day), own in days.items():
        peers = [fmean(v) for (s, d), v in days.items() if d == day and s != station and labels[s] == labels[station]]
        if peers:
            offsets[station].append((day, fmean(own) - fmean(peers)))
    found = {r[0]: tuple(r)[1:] for r in sensor_drift(readings, groups).collect()}
    assert found.keys() == offsets.keys()
    for station, points in offsets.items():
        x, y = fmean(p[0] for p in points), fmean(p[1] for p in points)
        slope = sum((a - x) * (b - y) for a, b in points) / sum((a - x) ** 2 for a, _ in points)
        assert found[station] == (labels[station], len(points), pytest.approx(y), pytest.approx(slope * 30))


def test_months_follow_each_other(spark, rows, readings, scratch_dir):
    expected, centers = {}, None
    for month in (9, 11):
        own = [values(line) for _, _, line, at in sorted(rows) if at.month == month]
        centers, rounds, converged, _ = fit([x for x in own if None not in x], 3, "lowest", init=centers)
        expected |= {(f"2026-{month:02d}", i): (pytest.approx(c), rounds, converged) for i, c in centers.items()}
    found = refresh_by_month(readings, 3, scratch_dir)
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == expected
    points, names = valid_line_points(readings, [2, 3, 4])
    refresh_model(points.limit(0), names, 3, ["file_name", "byte_offset"], scratch_dir, "2026-12")
    assert found.count() == len(expected)  # a month without lines saves nothing
    with pytest.raises(ValueError):
        refresh_model(points, names, 3, ["file_name", "byte_offset"], scratch_dir, "2026-11")


def test_gaps_are_filled(rows, readings):
    known = [(name, offset, possible(values(line))) for name, offset, line, _ in sorted(rows)]
    centers, *_ = fit([x for *_, x in known if None not in x], 4, "lowest")
    over_known = lambda c, x: abs(sum(a - b for a, b in zip(c, x) if b is not None))
    expected = []
    for name, offset, xs in known:
        if any(x is not None for x in xs):
            own, _ = nearest(centers, xs, "lowest", over_known)
            filled = [centers[own][i] if x is None else x for i, x in enumerate(xs)]
            expected.append((name, offset, own, *[round(x, 6) for x in filled], [i + 2 for i, x in enumerate(xs) if x is None]))
    found = [(*r[:3], *[round(x, 6) for x in r[3:6]], r[6]) for r in fill_gaps(readings, 4).collect()]
    assert sorted(found) == sorted(expected)
    assert fill_gaps(readings.where("line = ''"), 4).count() == 0


def test_text_folder_with_any_line_ends(spark, scratch_dir):
    os.mkdir(scratch_dir + "/in")
    for name, text in (("b.csv", "p,9,9\rq,1,2\r\nbad,,\n"), ("a.csv", "r,1,1\r\n\r\ns,10,9\n")):
        with open(f"{scratch_dir}/in/{name}", "w", newline="") as file:
            file.write(text)
    found = cluster_text_folder(spark, scratch_dir + "/in", [1, 2], 2, scratch_dir + "/out")
    assert sorted(map(tuple, found.collect())) == [("p,9,9,1", 1), ("q,1,2,0", 0), ("r,1,1,0", 0), ("s,10,9,1", 1)]
    rounds = spark.read.parquet(scratch_dir + "/out_rounds").where("round = 1").orderBy("cluster_id").collect()
    assert [(r["old_center"], r["new_center"]) for r in rounds] == [([1.0, 1.0], [1.0, 1.5]), ([10.0, 9.0], [9.5, 9.0])]
    with pytest.raises(ValueError):
        cluster_text_folder(spark, scratch_dir + "/in", [1, 2], 2, scratch_dir + "/in/out")


def test_a_saved_model_knows_its_fields(spark, readings, scratch_dir):
    cluster_lines(spark, readings, [2, 4], 3, scratch_dir + "/first")
    again = label_new_lines(spark, readings, None, scratch_dir + "/first_model", scratch_dir + "/later")
    first = spark.read.text(scratch_dir + "/first")
    assert again.select("labeled_line").exceptAll(first).count() == 0 and again.count() == first.count()
    with pytest.raises(ValueError):
        label_new_lines(spark, readings, [4, 2], scratch_dir + "/first_model", scratch_dir + "/later")


@pytest.mark.parametrize("metric", ["known_diff", ScaledDifference((2.0, 0.0, 0.7))])
def test_large_models_give_the_same_labels(spark, monkeypatch, metric):
    random.seed(4)
    draw = lambda: [random.randint(-9, 9) / 2 for _ in range(3)]
    points = [draw() for _ in range(300)]
    if metric == "known_diff":
        points = [[None if random.random() < 0.3 else x for x in p] for p in points]
    table = spark.createDataFrame(points, "a double, b double, c double")
    centers = [(i * 2, draw()) for i in range(9)]
    short = with_nearest(table, ["a", "b", "c"], centers, metric).collect()
    monkeypatch.setattr(distance, "UNROLL_LIMIT", 1)
    assert with_nearest(table, ["a", "b", "c"], centers, metric).collect() == short


def test_cleaning_reads_the_lines_once_for_each_kind_of_removed_line(spark, readings, scratch_dir):
    """Unusable lines take one pass and repeated ones another; what is kept comes from a stored table."""
    readings.write.parquet(scratch_dir + "/readings")
    kept, removed, _ = clean_lines(spark.read.parquet(scratch_dir + "/readings"), WEATHER, POSSIBLE)
    passes = [df._jdf.queryExecution().optimizedPlan().toString().count("arrived_at#") for df in (kept, removed)]
    assert passes == [0, 2]
