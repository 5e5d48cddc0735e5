"""Shared settings of the jobs: table names, field layouts and small loaders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.functions.numbers import field, split_fields
from sparkmeans.sources.models import load_centers
from sparkmeans.sources.tables import read_table, table_path

READINGS = "reading_lines"
PLACES = "place_lines"
PROFILES = "profile_vectors"
MODELS = "centroid_models"
RUNS = "run_args"

ORDER = ["file_name", "byte_offset"]

# Reading line layout: 0 station_id, 1 read_at, 2 temp_c, 3 humidity_pct, 4 pressure_hpa,
# 5 wind_ms, 6 pm25_ugm3, 7 battery_v, 8.. note.
TEMPERATURE = [2]
WEATHER = [2, 3, 4]
# Gazetteer line layout: 0 country, 1 city, 2 accent_city, 3 region, 4 population,
# 5 latitude, 6 longitude.
POPULATION = [4]
COORDINATES = [5, 6]
PROFILE_DIM = 8

READ_AT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def lines(spark: SparkSession, tables_dir: str, name: str = READINGS) -> DataFrame:
    return read_table(spark, tables_dir, name)


def models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MODELS)


def centers_of(spark: SparkSession, tables_dir: str, model_id: str, dim: int | None = None):
    """Distinct stored rows of a model; ``dim=1`` reads a 1D model's value as ``center[0]``."""
    return load_centers(models(spark, tables_dir), model_id, dim)


def input_path(tables_dir: str, name: str) -> str:
    return table_path(tables_dir, name)


def station_of(line: Column | str = "line") -> Column:
    """Station id: field 0 trimmed of spaces and upper-cased."""
    return F.upper(F.trim(field(split_fields(line), 0)))


def read_at_of(line: Column | str = "line") -> Column:
    """Field 1 read as ``YYYY-MM-DDTHH:MM:SSZ`` in UTC, NULL when it does not match."""
    text = field(split_fields(line), 1)
    return F.when(
        text.rlike(READ_AT_PATTERN),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )
