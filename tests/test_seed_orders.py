"""Seed orders and peer groups against plain Python."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from sparkmeans.jobs.peers import peer_groups
from sparkmeans.jobs.seed_orders import adjusted_rand, compare_seed_orders
from sparkmeans.operators.features import valid_line_points
from sparkmeans.plans import fit_log
from tests import brute

SCHEMA = "file_name string, byte_offset long, line string, arrived_at timestamp"


def test_agreement_counts_pairs_of_rows():
    random.seed(1)
    rows = [(random.randrange(3), random.randrange(4)) for _ in range(40)]
    pairs = list(combinations(rows, 2))
    both, one, other = (sum(test(a, b) for a, b in pairs) for test in (lambda a, b: a == b, lambda a, b: a[0] == b[0], lambda a, b: a[1] == b[1]))
    expected = one * other / len(pairs)
    assert adjusted_rand(Counter(rows)) == pytest.approx((both - expected) / ((one + other) / 2 - expected))
    assert adjusted_rand(Counter({(0, 5): 1})) == adjusted_rand(Counter({(0, 5): 9})) == 1


def test_seed_orders(spark):
    random.seed(2)
    start = datetime(2026, 9, 1)
    rows = [(f"f{i % 7}", i, f"{random.choice([1, 20, 50]) + random.randrange(9)},{random.randrange(5)}", start + timedelta(hours=random.randrange(50))) for i in range(300)]
    rows += rows[:40] + [("f0", 999, "no number,1", start)]
    points, names = valid_line_points(spark.createDataFrame(rows, SCHEMA).repartition(5), [0, 1])
    found = {r["seed_order"]: r for r in compare_seed_orders(points, names, 4).collect()}
    valid = [(*r, tuple(map(float, r[2].split(",")))) for r in rows if r[1] != 999]
    orders = {"name": sorted(valid), "reverse": sorted(valid, reverse=True), "arrival": sorted(valid, key=lambda r: (r[3], r[:2])), "value": sorted(valid, key=lambda r: r[4])}
    labels = {}
    for name, ordered in orders.items():
        centers, rounds, converged, _ = brute.fit([r[4] for r in ordered], 4, "lowest")
        nearest = [brute.nearest(centers, r[4], "lowest") for r in valid]
        labels[name] = [i for i, _ in nearest]
        row = found.pop(name)
        assert tuple(row)[1:4] == (len(centers), rounds, converged)
        assert row["total_distance"] == pytest.approx(sum(d for _, d in nearest))
        assert row["agreement"] == pytest.approx(adjusted_rand(Counter(zip(labels["name"], labels[name]))))
    assert not found
    assert compare_seed_orders(points.where("false"), names, 4).count() == 0


def test_peer_groups_go_on_after_a_stop(spark, scratch_dir, monkeypatch):
    random.seed(3)
    rows = [("g", i, f"{random.choice([0, -1, 700, *range(1, 2000, 13)])}", None) for i in range(900)] + [("g", 900, "unknown", None)]
    places = spark.createDataFrame(rows, SCHEMA).repartition(5)
    points = [(float(r[2]),) for r in rows[:-1] if int(r[2]) > 0]
    centers = brute.fit(points, -(-len(set(points)) // 10), "highest")[0]
    label = {p: brute.nearest(centers, p, "lowest")[0] for p in points}
    peers = {c: [p for (p,) in points if label[p,] == c] for c in label.values()}

    save, saved = fit_log.write_version, []

    def stops(*args):
        saved.append(args)
        if len(saved) == 3:
            raise RuntimeError("stopped")
        save(*args)

    monkeypatch.setattr(fit_log, "write_version", stops)
    with pytest.raises(RuntimeError):
        peer_groups(places, [0], scratch_dir + "/rounds")
    for row in peer_groups(places, [0], scratch_dir + "/rounds").collect():
        own = peers[label[row["population"],]]
        assert (row["cluster_id"], row["peers"]) == (label[row["population"],], len(own))
        assert row["peer_mean"] == pytest.approx(sum(own) / len(own))
        points.remove((row["population"],))
    assert not points
    assert peer_groups(places.where("byte_offset = 900"), [0], scratch_dir + "/none").count() == 0
