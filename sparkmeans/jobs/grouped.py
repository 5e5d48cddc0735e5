"""Jobs that fit one model per station or per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.functions.numbers import field, split_fields
from sparkmeans.jobs.common import ORDER, PLACES, POPULATION, TEMPERATURE, lines, station_of
from sparkmeans.operators.features import valid_line_points
from sparkmeans.plans.grouped_fit import fit_per_group


def per_station_fit_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A separate 1D temperature model (k = 3) for every station (field 0, trimmed, upper-cased)."""
    df, names = valid_line_points(lines(spark, tables_dir), TEMPERATURE)
    keyed = df.select(station_of().alias("station_id"), *ORDER, *names)
    fitted = fit_per_group(keyed, ["station_id"], names, 3, ORDER, train_ties="highest")
    return fitted.select("station_id", "cluster_id", F.col("center")[0].alias("center"), "rounds", "converged")


def per_country_population_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A separate 1D population model (k = 3) for every country (field 0, trimmed, lower-cased)."""
    df, names = valid_line_points(lines(spark, tables_dir, PLACES), POPULATION)
    keyed = df.select(F.lower(F.trim(field(split_fields("line"), 0))).alias("country"), *ORDER, *names)
    fitted = fit_per_group(keyed, ["country"], names, 3, ORDER, train_ties="highest")
    return fitted.select("country", "cluster_id", F.col("center")[0].alias("center"), "rounds", "converged")
