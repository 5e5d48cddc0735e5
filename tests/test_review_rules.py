"""Rules that hold whatever the session's time zone, cluster size or way to write a path."""

import pytest

from sparkmeans.jobs.common import read_at_of
from sparkmeans.plans.fit import materialize
from sparkmeans.session import overlapping


@pytest.mark.parametrize("a, b, expected", [
    ("/data/in", "file:/data/in", True), ("file:///data/in", "/data/in/", True), ("/data/in/x", "file:/data/in", True),
    ("/data", "file:///data/in", True), ("/data/in2", "/data/in", False),
])
def test_overlapping_paths(spark, a, b, expected):
    assert overlapping(spark, a, b) is expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_reading_times_are_utc(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        lines = spark.createDataFrame([("ST1,2026-09-01T00:00:00Z,1",)], "line string")
        assert lines.select(read_at_of("line").cast("long")).first()[0] == 1788220800
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_reduced_tables_are_sized_by_rows(spark):
    table, release = materialize(spark.range(1000), rows_per_task=10)
    assert table.rdd.getNumPartitions() == 100
    release()
