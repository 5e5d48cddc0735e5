"""Per-group fits agree with fitting each group alone by the plain-Python rules."""

import math
from collections import defaultdict

import duckdb
import pytest

from sparkmeans.jobs import grouped
from sparkmeans.jobs.sqltext import fld, num
from tests import brute


def groups_in_order(folder, table, key_sql, position):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    rows = con.sql(
        f"SELECT {key_sql} AS g, {num(fld(position))} AS x FROM t "
        f"WHERE {num(fld(position))} IS NOT NULL ORDER BY file_name, byte_offset"
    ).fetchall()
    out = defaultdict(list)
    for g, x in rows:
        out[g].append((x,))
    return out


def check(result, expected_groups, key):
    got = defaultdict(dict)
    for r in result.collect():
        got[r[key]][r["cluster_id"]] = (r["center"], r["rounds"], r["converged"])
    assert set(got) == set(expected_groups)
    for g, pts in expected_groups.items():
        centers, rounds, converged, _ = brute.fit(pts, 3, "highest")
        assert set(got[g]) == set(centers), g
        for cid, (center, r, conv) in got[g].items():
            assert math.isclose(center, centers[cid][0], rel_tol=1e-9, abs_tol=1e-9), (g, cid)
            assert r == rounds and conv == converged, g


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_per_station(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    expected = groups_in_order(folder, "reading_lines", f"upper(trim({fld(0)}))", 2)
    check(grouped.per_station_fit_1d(spark, folder), expected, "station_id")


def test_per_country(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    expected = groups_in_order(folder, "place_lines", f"lower(trim({fld(0)}))", 4)
    check(grouped.per_country_population_fit(spark, folder), expected, "country")
