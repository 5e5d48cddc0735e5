"""Jobs that scan, parse, validate and profile station reading lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.functions.numbers import decimal_or_null, field, split_fields
from sparkmeans.jobs.common import READINGS, TEMPERATURE, WEATHER, lines, read_at_of, station_of
from sparkmeans.operators.features import (
    all_present,
    line_features,
    quarantine_reasons,
    valid_line_points,
    vector_of,
)
from sparkmeans.operators.rows import keep_where
from sparkmeans.session import job_output
from sparkmeans.jobs.sqltext import fld as _fld, num as _num, points_cte as _points, read_at as _read_at, station as _station
from sparkmeans.sources.lines import scan_lines

BOM = "\ufeff"  # byte-order mark that may start a file


def scan_reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored line with its comma-split fields and their count."""
    return scan_lines(lines(spark, tables_dir, READINGS))


def parse_temperature_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field 2 of every line as a number, NULL where it is not a usable number."""
    df, names = line_features(lines(spark, tables_dir), TEMPERATURE)
    return df.select("file_name", "byte_offset", F.col(names[0]).alias("x"))


def parse_weather_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields 2, 3, 4 of every line as a vector, NULL unless all three are usable."""
    df, names = line_features(lines(spark, tables_dir), WEATHER)
    return df.select("file_name", "byte_offset", F.when(all_present(names), vector_of(names)).alias("x"))


def valid_points_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a usable temperature, and its value; other lines are dropped silently."""
    df, names = valid_line_points(lines(spark, tables_dir), TEMPERATURE)
    return df.select("file_name", "byte_offset", "line", F.col(names[0]).alias("x"))


def valid_points_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose temperature, humidity and pressure are all usable, with the vector."""
    df, names = valid_line_points(lines(spark, tables_dir), WEATHER)
    return df.select("file_name", "byte_offset", "line", vector_of(names).alias("x"))


def rejected_lines(df: DataFrame, positions) -> DataFrame:
    """Lines the clustering on ``positions`` would drop, with the first failing field and why."""
    checked = quarantine_reasons(df, positions)
    return keep_where(checked, F.col("reason").isNotNull())


def quarantine_invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the nD job on fields 2, 3, 4 would drop; also written as a quarantine table."""
    rejected = rejected_lines(lines(spark, tables_dir), WEATHER).select(
        "file_name", "byte_offset", "line", "field_index", "reason"
    )
    target = job_output(spark, "quarantine_invalid_lines", tables_dir) + "/quarantine"
    rejected.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def typed_readings(df: DataFrame) -> DataFrame:
    """Typed readings by the file layout; header and empty lines are skipped."""
    fields = split_fields("line")
    first = F.trim(F.regexp_replace(field(fields, 0), "^" + BOM, ""))
    keep = (F.col("line") != "") & (first != "station_id")
    station = F.upper(F.trim(field(fields, 0)))
    n = F.size(fields)
    note = F.when(n > 8, F.array_join(F.slice(fields, 9, n - 8), ","))
    measures = ["temp_c", "humidity_pct", "pressure_hpa", "wind_ms", "pm25_ugm3", "battery_v"]
    return df.filter(keep).select(
        "file_name",
        "byte_offset",
        F.when(station != "", station).alias("station_id"),
        read_at_of("line").alias("read_at"),
        *[decimal_or_null(field(fields, i + 2)).alias(m) for i, m in enumerate(measures)],
        note.alias("note"),
        "arrived_at",
    )


def parse_readings_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings table, written (replacing the previous one) and read back."""
    target = job_output(spark, "parse_readings_typed", tables_dir) + "/readings"
    typed_readings(lines(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def feature_summary_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field 2..7: lines having it, lines where it is usable, and min, max, mean of those.

    One pass: all 30 aggregates are computed by a single partially aggregated job, then the
    one result row is unpivoted into six.
    """
    positions = list(range(2, 8))
    df = lines(spark, tables_dir)
    fields = split_fields("line")
    cols = []
    for p in positions:
        cols.append(F.when(F.size(fields) > p, F.lit(1)).alias(f"p{p}"))
        cols.append(decimal_or_null(field(fields, p)).alias(f"v{p}"))
    parsed = df.select(*cols)
    aggs = []
    for p in positions:
        aggs += [
            F.count(f"p{p}").alias(f"present{p}"),
            F.count(f"v{p}").alias(f"valid{p}"),
            F.min(f"v{p}").alias(f"min{p}"),
            F.max(f"v{p}").alias(f"max{p}"),
            F.avg(f"v{p}").alias(f"mean{p}"),
        ]
    one = parsed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(p).alias("field_index"),
                F.col(f"present{p}").alias("present"),
                F.col(f"valid{p}").alias("valid"),
                F.col(f"min{p}").alias("min_value"),
                F.col(f"max{p}").alias("max_value"),
                F.col(f"mean{p}").alias("mean_value"),
            )
            for p in positions
        ]
    )
    return one.select(F.inline(rows))


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload file: stored lines, lines valid and invalid for the nD job, arrival time."""
    df, names = line_features(lines(spark, tables_dir), WEATHER)
    ok = all_present(names).cast("long")
    return df.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(ok).alias("valid_lines"),
        F.sum(1 - ok).alias("invalid_lines"),
        F.max("arrived_at").alias("arrived_at"),
    )


def repeated_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts stored in more than one row, with rows, files and positions holding them.

    Three nested aggregations (position, file, text), each pre-aggregated inside tasks, so a
    text repeated in a large share of the rows never lands whole in one task.
    """
    df = lines(spark, tables_dir)
    first = F.trim(F.regexp_replace(field(split_fields("line"), 0), "^" + BOM, ""))
    kept = df.filter((F.col("line") != "") & (first != "station_id"))
    per_position = kept.groupBy("line", "file_name", "byte_offset").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_position.groupBy("line", "file_name").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("positions")
    )
    per_line = per_file.groupBy("line").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("positions").alias("positions"),
    )
    return per_line.filter(F.col("rows") >= 2)


def late_reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that arrived more than 48 hours after the reading time they carry."""
    df = lines(spark, tables_dir).select(
        "file_name", "byte_offset", station_of().alias("station_id"), read_at_of().alias("read_at"), "arrived_at"
    )
    delay = (F.unix_micros("arrived_at") - F.unix_micros("read_at")) / F.lit(3_600_000_000.0)
    timed = df.select("*", delay.alias("delay_hours"))
    return keep_where(timed, F.col("read_at").isNotNull() & (F.col("delay_hours") > 48))


def distinct_points_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows and distinct valid (temperature, humidity, pressure) points."""
    df, names = valid_line_points(lines(spark, tables_dir), WEATHER)
    per_point = df.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
    return per_point.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("valid_rows"),
        F.count(F.lit(1)).alias("distinct_points"),
    )


def approx_distinct_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows, and a HyperLogLog++ estimate (1% relative error) of distinct points."""
    df, names = valid_line_points(lines(spark, tables_dir), WEATHER)
    return df.agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.approx_count_distinct(F.struct(*names), 0.01).cast("double").alias("distinct_estimate"),
    )


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate temperature quantiles (rank error at most n / 10000) in one pass."""
    df, names = valid_line_points(lines(spark, tables_dir), TEMPERATURE)
    q = df.agg(F.percentile_approx(names[0], QUANTILES, 10000).alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"), F.col("values").alias("value"))
    return q.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("value").cast("double"))


# ----------------------------------------------------------------------------- DuckDB restatements

SPLIT_READING_LINES_SQL = """
SELECT file_name, byte_offset, line, string_split(line, ',') AS fields, len(string_split(line, ',')) AS n_fields
FROM reading_lines
"""

TEMPERATURE_FIELD_SQL = f"SELECT file_name, byte_offset, {_num(_fld(2))} AS x FROM reading_lines"

WEATHER_VECTOR_SQL = f"""
WITH v AS (SELECT file_name, byte_offset, {_num(_fld(2))} a, {_num(_fld(3))} b, {_num(_fld(4))} c FROM reading_lines)
SELECT file_name, byte_offset,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL THEN [a, b, c] END AS x
FROM v
"""

VALID_TEMPERATURE_LINES_SQL = f"WITH {_points([2])} SELECT file_name, byte_offset, line, x1 AS x FROM p"

VALID_WEATHER_LINES_SQL = f"WITH {_points([2, 3, 4])} SELECT file_name, byte_offset, line, [x1, x2, x3] AS x FROM p"


def _reason(expr: str) -> str:
    t = f"trim({expr})"
    return (
        f"CASE WHEN {expr} IS NULL THEN 'missing' WHEN {t} = '' THEN 'empty' "
        f"WHEN regexp_full_match(lower({t}), 'nan|[+-]?inf|[+-]?infinity') THEN 'not_finite' "
        f"WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND NOT isfinite(TRY_CAST({t} AS DOUBLE)) THEN 'not_finite' "
        f"WHEN NOT regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_numeric' END"
    )


REJECTED_WEATHER_LINES_SQL = f"""
WITH r AS (SELECT file_name, byte_offset, line,
                  {_reason(_fld(2))} AS r2, {_reason(_fld(3))} AS r3, {_reason(_fld(4))} AS r4 FROM reading_lines)
SELECT file_name, byte_offset, line,
       CASE WHEN r2 IS NOT NULL THEN 2 WHEN r3 IS NOT NULL THEN 3 ELSE 4 END AS field_index,
       coalesce(r2, r3, r4) AS reason
FROM r WHERE coalesce(r2, r3, r4) IS NOT NULL
"""

TYPED_READINGS_SQL = f"""
SELECT file_name, byte_offset,
       CASE WHEN {_station()} <> '' THEN {_station()} END AS station_id,
       {_read_at()} AS read_at,
       {_num(_fld(2))} AS temp_c, {_num(_fld(3))} AS humidity_pct, {_num(_fld(4))} AS pressure_hpa,
       {_num(_fld(5))} AS wind_ms, {_num(_fld(6))} AS pm25_ugm3, {_num(_fld(7))} AS battery_v,
       CASE WHEN len(string_split(line, ',')) > 8 THEN array_to_string(string_split(line, ',')[9:], ',') END AS note,
       arrived_at
FROM reading_lines
WHERE line <> '' AND trim(regexp_replace({_fld(0)}, '^' || chr(65279), '')) <> 'station_id'
"""

FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT {p} AS field_index, count(*) FILTER (WHERE len(string_split(line, ',')) > {p}) AS present,
       count({_num(_fld(p))}) AS valid, min({_num(_fld(p))}) AS min_value, max({_num(_fld(p))}) AS max_value,
       avg({_num(_fld(p))}) AS mean_value FROM reading_lines"""
    for p in range(2, 8)
)

FILE_QUALITY_SQL = f"""
WITH v AS (SELECT file_name, arrived_at,
                  ({_num(_fld(2))} IS NOT NULL AND {_num(_fld(3))} IS NOT NULL AND {_num(_fld(4))} IS NOT NULL) AS ok
           FROM reading_lines)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE ok) AS valid_lines,
       count(*) FILTER (WHERE NOT ok) AS invalid_lines, max(arrived_at) AS arrived_at
FROM v GROUP BY file_name
"""

REPEATED_LINE_TEXTS_SQL = f"""
SELECT line, count(*) AS rows, count(DISTINCT file_name) AS files,
       count(DISTINCT (file_name, byte_offset)) AS positions
FROM reading_lines
WHERE line <> '' AND trim(regexp_replace({_fld(0)}, '^' || chr(65279), '')) <> 'station_id'
GROUP BY line HAVING count(*) >= 2
"""

LATE_LINES_SQL = f"""
WITH t AS (SELECT file_name, byte_offset, {_station()} AS station_id, {_read_at()} AS read_at,
                  CAST(arrived_at AS TIMESTAMP) AS arrived_at FROM reading_lines)
SELECT file_name, byte_offset, station_id, read_at, arrived_at,
       (epoch_us(arrived_at) - epoch_us(read_at)) / 3600000000.0 AS delay_hours
FROM t WHERE read_at IS NOT NULL AND (epoch_us(arrived_at) - epoch_us(read_at)) / 3600000000.0 > 48
"""

DISTINCT_WEATHER_POINTS_SQL = f"""
WITH {_points([2, 3, 4])}
SELECT count(*) AS valid_rows, (SELECT count(*) FROM (SELECT DISTINCT x1, x2, x3 FROM p)) AS distinct_points FROM p
"""

SQL = {
    "scan_reading_lines": SPLIT_READING_LINES_SQL,
    "parse_temperature_feature": TEMPERATURE_FIELD_SQL,
    "parse_weather_vector": WEATHER_VECTOR_SQL,
    "valid_points_1d": VALID_TEMPERATURE_LINES_SQL,
    "valid_points_nd": VALID_WEATHER_LINES_SQL,
    "quarantine_invalid_lines": REJECTED_WEATHER_LINES_SQL,
    "parse_readings_typed": TYPED_READINGS_SQL,
    "feature_summary_by_field": FIELD_PROFILE_SQL,
    "file_quality_report": FILE_QUALITY_SQL,
    "repeated_lines_report": REPEATED_LINE_TEXTS_SQL,
    "late_reading_lines": LATE_LINES_SQL,
    "distinct_points_count": DISTINCT_WEATHER_POINTS_SQL,
}
