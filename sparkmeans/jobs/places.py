"""Jobs over gazetteer extract lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.functions.numbers import decimal_or_null, field, split_fields
from sparkmeans.jobs.common import COORDINATES, PLACES, centers_of, lines
from sparkmeans.operators.assign import assign_nearest
from sparkmeans.operators.features import valid_line_points
from sparkmeans.session import job_output
from sparkmeans.sources.lines import scan_lines
from sparkmeans.jobs.sqltext import fld as _fld, model_cte as _model, nearest_cte as _nearest, num as _num, points_cte as _points


def scan_place_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gazetteer lines with file name, byte offset and comma-split fields."""
    return scan_lines(lines(spark, tables_dir, PLACES))


def _text_or_null(c):
    return F.when(c != "", c)


def typed_places(df: DataFrame) -> DataFrame:
    """Typed places by the extract layout; header lines (field 0 is ``country``) are skipped."""
    fields = split_fields("line")
    pop = field(fields, 4)
    return df.filter(field(fields, 0) != "country").select(
        "file_name",
        "byte_offset",
        F.lower(F.trim(field(fields, 0))).alias("country"),
        _text_or_null(field(fields, 1)).alias("city"),
        _text_or_null(field(fields, 2)).alias("accent_city"),
        _text_or_null(field(fields, 3)).alias("region"),
        F.when(pop.rlike(r"^[0-9]+\z"), pop.try_cast("bigint")).alias("population"),
        decimal_or_null(field(fields, 5)).alias("latitude"),
        decimal_or_null(field(fields, 6)).alias("longitude"),
    )


def parse_places_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed places table, written (replacing the previous one) and read back."""
    target = job_output(spark, "parse_places_typed", tables_dir) + "/places"
    typed_places(lines(spark, tables_dir, PLACES)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def label_place_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid gazetteer line with its geo_k6_v1 cluster on (latitude, longitude).

    Lines whose name holds a comma are scored on the shifted fields when those are numbers,
    exactly as a plain comma split reads them.
    """
    df, names = valid_line_points(lines(spark, tables_dir, PLACES), COORDINATES)
    centers = centers_of(spark, tables_dir, "geo_k6_v1", 2)
    return assign_nearest(df, names, centers).select("file_name", "byte_offset", "line", "cluster_id")


# ----------------------------------------------------------------------------- DuckDB restatements

SPLIT_PLACE_LINES_SQL = """
SELECT file_name, byte_offset, line, string_split(line, ',') AS fields, len(string_split(line, ',')) AS n_fields
FROM place_lines
"""

TYPED_PLACES_SQL = f"""
SELECT file_name, byte_offset, lower(trim({_fld(0)})) AS country,
       nullif({_fld(1)}, '') AS city, nullif({_fld(2)}, '') AS accent_city, nullif({_fld(3)}, '') AS region,
       CASE WHEN regexp_full_match({_fld(4)}, '[0-9]+') THEN TRY_CAST({_fld(4)} AS BIGINT) END AS population,
       {_num(_fld(5))} AS latitude, {_num(_fld(6))} AS longitude
FROM place_lines WHERE {_fld(0)} <> 'country'
"""

PLACE_COORDINATE_LABELS_SQL = f"""
WITH {_points([5, 6], "place_lines")}, {_model("geo_k6_v1")}, {_nearest("p", "m", 2)}
SELECT file_name, byte_offset, line, cluster_id FROM n
"""

SQL = {
    "scan_place_lines": SPLIT_PLACE_LINES_SQL,
    "parse_places_typed": TYPED_PLACES_SQL,
    "label_place_coordinates": PLACE_COORDINATE_LABELS_SQL,
}
