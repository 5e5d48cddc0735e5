"""Whole-file jobs: fit, save the model and write every valid line with its cluster appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.jobs.common import PLACES, POPULATION, COORDINATES, READINGS, TEMPERATURE, WEATHER, centers_of, input_path, lines
from sparkmeans.operators.assign import assign_nearest
from sparkmeans.operators.features import valid_line_points
from sparkmeans.plans.labelled_files import (
    check_output,
    cluster_lines,
    label_new_lines,
    labelled_lines,
    sort_for_output,
    with_positions,
    write_text,
)
from sparkmeans.session import job_output
from sparkmeans.sources.lines import read_text_lines
from sparkmeans.jobs.sqltext import model_cte as _model, nearest_cte as _nearest, points_cte as _points


def _cluster(spark: SparkSession, tables_dir: str, table: str, positions, k: int, name: str) -> DataFrame:
    out = job_output(spark, name, tables_dir) + "/labeled"
    _, labelled = cluster_lines(spark, lines(spark, tables_dir, table), positions, k, out,
                                input_path=input_path(tables_dir, table))
    return labelled


def cluster_reading_lines_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster reading lines on temperature (field 2) into k = 4 groups and write labelled lines."""
    return _cluster(spark, tables_dir, READINGS, TEMPERATURE, 4, "cluster_reading_lines_1d")


def cluster_reading_lines_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster reading lines on fields 2, 3, 4 into k = 5 groups and write labelled lines."""
    return _cluster(spark, tables_dir, READINGS, WEATHER, 5, "cluster_reading_lines_nd")


def cluster_place_lines_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster gazetteer lines on population (field 4) into k = 4 groups."""
    return _cluster(spark, tables_dir, PLACES, POPULATION, 4, "cluster_place_lines_1d")


def cluster_place_lines_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster gazetteer lines on latitude and longitude (fields 5, 6) into k = 6 groups."""
    return _cluster(spark, tables_dir, PLACES, COORDINATES, 6, "cluster_place_lines_nd")


def label_lines_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a weather model (fields 2, 3, 4, k = 5), then label all reading lines from the saved copy.

    This is how lines that arrive later get the clusters of an earlier run without a new fit.
    """
    out = job_output(spark, "label_lines_with_saved_model", tables_dir)
    readings, source = lines(spark, tables_dir), input_path(tables_dir, READINGS)
    cluster_lines(spark, readings, WEATHER, 5, out + "/first", input_path=source)
    return label_new_lines(spark, readings, WEATHER, out + "/first_model", out + "/later", input_path=source)


def cluster_text_folder(spark: SparkSession, folder: str, positions, k: int, output: str) -> DataFrame:
    """Cluster a folder of raw comma-separated text files; returns the written text as ``(labeled_line, cluster_id)``."""
    cluster_lines(spark, read_text_lines(spark, folder), positions, k, output, input_path=folder)
    return spark.read.text(output).select(F.col("value").alias("labeled_line"), F.substring_index("value", ",", -1).cast("int").alias("cluster_id"))


def write_labeled_lines(spark: SparkSession, lines_df: DataFrame, positions, centers, target: str,
                        source: str | None = None) -> DataFrame:
    """Label valid lines with a stored model, write them as ordered text and number them.

    Returns ``(file_name, byte_offset, cluster_id, labeled_line, position)`` where position is
    the 1-based rank in (cluster_id, file_name, byte_offset) order, as written.
    """
    check_output(target, source)
    points, names = valid_line_points(lines_df, positions)
    labelled = labelled_lines(assign_nearest(points, names, centers))
    ordered = sort_for_output(labelled.select("file_name", "byte_offset", "cluster_id", "labeled_line"))
    numbered = with_positions(ordered)
    # Parts of the numbered data are already in position order; sort inside each part only.
    write_text(numbered.sortWithinPartitions("position"), target)
    return numbered


def write_labeled_lines_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label reading lines on temperature with temp_k4_v1 and write them ordered by cluster."""
    target = job_output(spark, "write_labeled_lines_1d", tables_dir) + "/labeled"
    return write_labeled_lines(spark, lines(spark, tables_dir), TEMPERATURE,
                               centers_of(spark, tables_dir, "temp_k4_v1", 1), target,
                               input_path(tables_dir, READINGS))


# ----------------------------------------------------------------------------- DuckDB restatements

ORDERED_TEMPERATURE_LABELS_SQL = f"""
WITH {_points([2])}, {_model("temp_k4_v1")}, {_nearest("p", "m", 1)}
SELECT file_name, byte_offset, cluster_id, line || ',' || cluster_id AS labeled_line,
       row_number() OVER (ORDER BY cluster_id, file_name, byte_offset) AS position
FROM n
"""

SQL = {
    "write_labeled_lines_1d": ORDERED_TEMPERATURE_LABELS_SQL,
}
