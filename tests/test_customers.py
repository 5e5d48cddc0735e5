"""Customer segments against plain Python."""

import random
from datetime import datetime, timedelta
from statistics import fmean, pstdev

import pytest

from sparkmeans.jobs.customers import segments
from sparkmeans.sources.versions import read_current
from tests.brute import fit, nearest


def test_segments(spark, scratch_dir):
    random.seed(8)
    start = datetime(2026, 1, 1)
    orders = [(random.choice([1] * 9 + list(range(2, 30))), start + timedelta(hours=random.randint(0, 9000)), float(random.randint(1, 900))) for _ in range(400)]
    orders += [(2, None, 5.0), (3, start + timedelta(days=999), float("nan")), (3, start, None), (77, start + timedelta(days=999), 5.0), (None, start, 1.0)]
    own = {i: [(at, price) for key, at, price in orders if key == i and at and price and price == price] for i in range(1, 33)}
    latest = max(at for rows in own.values() for at, _ in rows)
    measures = {i: ((latest - max(r[0] for r in rows)) / timedelta(days=1), len(rows), sum(r[1] for r in rows)) for i, rows in own.items() if rows}
    columns = list(zip(*measures.values()))
    scores = {i: [s * (v - fmean(c)) / pstdev(c) for s, v, c in zip((-1, 1, 1), m, columns)] for i, m in measures.items()}
    centers, *_ = fit(list(scores.values()), 4, "lowest")
    found = segments(
        spark.createDataFrame([(i,) for i in own], "c_custkey long"),
        spark.createDataFrame(orders, "o_custkey long, o_orderdate timestamp, o_totalprice double"), 4, scratch_dir,
    )
    expected = {i: (pytest.approx(measures[i][0]), *measures[i][1:], nearest(centers, scores[i], "lowest")[0]) if i in measures else (None, 0, None, None) for i in own}
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    assert None in [e[-1] for e in expected.values()]
    assert read_current(spark, scratch_dir).first()["means"] == pytest.approx([fmean(c) for c in columns])
