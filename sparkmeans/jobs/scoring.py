"""Jobs that score lines against stored models: distances, assignment, labels and updates.

Every job here inlines a stored model (a handful of centroids) into the row expression, so the
scan, the parse and the scoring run as one narrow stage; only jobs that aggregate shuffle, and
then only partial aggregates of at most a few rows per task and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmeans.jobs.common import TEMPERATURE, WEATHER, centers_of, lines, models, station_of
from sparkmeans.operators.assign import all_distances, assign_nearest
from sparkmeans.operators.features import valid_line_points, vector_of
from sparkmeans.operators.update import cluster_means, model_totals, shard_means, total_of
from sparkmeans.operators.rows import keep_where
from sparkmeans.sources.models import centers_frame
from sparkmeans.jobs.sqltext import model_cte as _model, nearest_cte as _nearest, points_cte as _points, station as _station, sum_diff as _sum_diff

OUTLIER_THRESHOLD = 8.0
STOP_TOLERANCE = 0.1


def _temperature_points(spark: SparkSession, tables_dir: str):
    return valid_line_points(lines(spark, tables_dir), TEMPERATURE)


def _weather_points(spark: SparkSession, tables_dir: str):
    return valid_line_points(lines(spark, tables_dir), WEATHER)


def distance_abs_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every valid line and every centroid of temp_k4_v1: ``|c - x|`` on temperature."""
    df, names = _temperature_points(spark, tables_dir)
    centers = centers_of(spark, tables_dir, "temp_k4_v1", 1)
    return all_distances(df, names, centers).select("file_name", "byte_offset", "cluster_id", "distance")


def distance_sum_diff_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every valid line and centroid of weather3_k5_v1: ``|sum(c_i - x_i)|``."""
    df, names = _weather_points(spark, tables_dir)
    centers = centers_of(spark, tables_dir, "weather3_k5_v1", 3)
    return all_distances(df, names, centers).select("file_name", "byte_offset", "cluster_id", "distance")


def assign_nearest_1d_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest temp_k4_v1 centroid of every valid line under the training rule (highest id wins ties)."""
    df, names = _temperature_points(spark, tables_dir)
    centers = centers_of(spark, tables_dir, "temp_k4_v1", 1)
    out = assign_nearest(df, names, centers, ties="highest")
    return out.select("file_name", "byte_offset", F.col(names[0]).alias("x"), "cluster_id")


def assign_nearest_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest weather3_k5_v1 centroid of every valid line (lowest id wins ties)."""
    df, names = _weather_points(spark, tables_dir)
    centers = centers_of(spark, tables_dir, "weather3_k5_v1", 3)
    out = assign_nearest(df, names, centers, ties="lowest")
    return out.select("file_name", "byte_offset", vector_of(names).alias("x"), "cluster_id")


def label_reading_lines_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid line, unchanged, with its temp_k4_v2 cluster (lowest id wins ties)."""
    df, names = _temperature_points(spark, tables_dir)
    centers = centers_of(spark, tables_dir, "temp_k4_v2", 1)
    return assign_nearest(df, names, centers).select("file_name", "byte_offset", "line", "cluster_id")


def label_reading_lines_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid line with its weather3_k5_v2 cluster, on the training fields 2, 3, 4.

    Ids are the stored ids, gaps included, never positions in the model.
    """
    df, names = _weather_points(spark, tables_dir)
    centers = centers_of(spark, tables_dir, "weather3_k5_v2", 3)
    return assign_nearest(df, names, centers).select("file_name", "byte_offset", "line", "cluster_id")


def outlier_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines whose temperature lies more than 8 degrees from every temp_k4_v1 centroid."""
    df, names = _temperature_points(spark, tables_dir)
    centers = centers_of(spark, tables_dir, "temp_k4_v1", 1)
    scored = assign_nearest(df, names, centers, distance_col="distance")
    return keep_where(scored, F.col("distance") > OUTLIER_THRESHOLD).select(
        "file_name", "byte_offset", F.col(names[0]).alias("x"), "cluster_id", "distance"
    )


def label_changes_between_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How valid lines move between clusters when temp_k4_v1 is replaced by temp_k4_v2."""
    df, names = _temperature_points(spark, tables_dir)
    old = centers_of(spark, tables_dir, "temp_k4_v1", 1)
    new = centers_of(spark, tables_dir, "temp_k4_v2", 1)
    both = assign_nearest(df, names, old, cluster_col="old_cluster")
    both = assign_nearest(both, names, new, cluster_col="new_cluster")
    return both.groupBy("old_cluster", "new_cluster").agg(F.count(F.lit(1)).alias("lines"))


def station_cluster_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station (field 0, trimmed, upper-cased): valid lines in each temp_k4_v1 cluster."""
    df, names = _temperature_points(spark, tables_dir)
    centers = centers_of(spark, tables_dir, "temp_k4_v1", 1)
    labelled = assign_nearest(df.select(station_of().alias("station_id"), *names), names, centers)
    return labelled.groupBy("station_id", "cluster_id").agg(F.count(F.lit(1)).alias("lines"))


def cluster_cost_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather3_k5_v1 centroid: lines it labels and their total and mean nD distance."""
    df, names = _weather_points(spark, tables_dir)
    centers = centers_of(spark, tables_dir, "weather3_k5_v1", 3)
    scored = assign_nearest(df.select(*names), names, centers, distance_col="distance")
    per = scored.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("distance").alias("total_distance")
    )
    every = centers_frame(spark, centers).select("cluster_id").distinct()
    joined = every.join(F.broadcast(per), "cluster_id", "left")
    lines_ = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    return joined.select(
        "cluster_id",
        lines_.alias("lines"),
        F.coalesce(F.col("total_distance"), F.lit(0.0)).alias("total_distance"),
        F.when(lines_ > 0, F.col("total_distance") / lines_).alias("mean_distance"),
    )


def centroid_mean_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One update step from temp_k4_v1: mean temperature of each cluster's lines (training ties)."""
    df, names = _temperature_points(spark, tables_dir)
    centers = centers_of(spark, tables_dir, "temp_k4_v1", 1)
    assigned = assign_nearest(df.select(*names), names, centers, ties="highest")
    means = cluster_means(assigned, names)
    return means.select("cluster_id", F.col(names[0]).alias("center"), "points")


def centroid_mean_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One update step from weather3_k5_v1: element-wise mean vector of each cluster."""
    df, names = _weather_points(spark, tables_dir)
    centers = centers_of(spark, tables_dir, "weather3_k5_v1", 3)
    assigned = assign_nearest(df.select(*names), names, centers, ties="lowest")
    means = cluster_means(assigned, names)
    return means.select("cluster_id", vector_of(names).alias("center"), "points")


def centroid_mean_of_shard_means_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-level mean from temp_k4_v1: per file and cluster, then unweighted over files."""
    df, names = _temperature_points(spark, tables_dir)
    centers = centers_of(spark, tables_dir, "temp_k4_v1", 1)
    assigned = assign_nearest(df.select("file_name", *names), names, centers, ties="highest")
    means = shard_means(assigned, names, "file_name")
    return means.select("cluster_id", F.col(names[0]).alias("center"), "shards")


def centroid_mean_of_shard_means_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-level element-wise mean from weather3_k5_v1 on fields 2, 3, 4."""
    df, names = _weather_points(spark, tables_dir)
    centers = centers_of(spark, tables_dir, "weather3_k5_v1", 3)
    assigned = assign_nearest(df.select("file_name", *names), names, centers, ties="lowest")
    means = shard_means(assigned, names, "file_name")
    return means.select("cluster_id", vector_of(names).alias("center"), "shards")


MODEL_PAIRS = [
    ("temp_k4_v1", "temp_k4_v2"),
    ("weather3_k5_v1", "weather3_k5_v2"),
    ("profile_k8_v1", "profile_k8_v2"),
]


def centroid_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop test between stored model versions: compare grand sums of all coordinates."""
    totals = model_totals(models(spark, tables_dir))
    pairs = spark.createDataFrame(MODEL_PAIRS, "old_model string, new_model string")
    old = totals.select(F.col("model_id").alias("old_model"), F.col("total").alias("old_total"))
    new = totals.select(F.col("model_id").alias("new_model"), F.col("total").alias("new_total"))
    # One row per stored model: left to Spark's size-checked join choice rather than forced.
    joined = pairs.join(old, "old_model").join(new, "new_model")
    shift = F.abs(F.col("old_total") - F.col("new_total"))
    return joined.select(
        "old_model", "new_model", "old_total", "new_total",
        shift.alias("shift"), (shift <= STOP_TOLERANCE).alias("converged"),
    )


def kmeans_step_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one training round from temp_k4_v1: new centroids and the stop test."""
    df, names = _temperature_points(spark, tables_dir)
    centers = centers_of(spark, tables_dir, "temp_k4_v1", 1)
    assigned = assign_nearest(df.select(*names), names, centers, ties="highest")
    means = cluster_means(assigned, names).select("cluster_id", F.col(names[0]).alias("center"))
    new_total = F.sum("center").over(Window.partitionBy(F.lit(0)))
    shift = F.abs(F.lit(total_of(centers)) - new_total)
    return means.select("cluster_id", "center", shift.alias("shift")).select(
        "cluster_id", "center", "shift", (F.col("shift") <= STOP_TOLERANCE).alias("converged")
    )


FILE_DAY_PATTERN = r"^incoming/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def model_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file day: valid lines and the mean and largest nD distance to the nearest
    weather3_k5_v1 centroid, to see when the stored model stops fitting the arriving data.

    Scoring is narrow (model inlined); the only shuffle carries partial sums per day.
    """
    df, names = _weather_points(spark, tables_dir)
    centers = centers_of(spark, tables_dir, "weather3_k5_v1", 3)
    day = F.try_to_date(F.regexp_extract("file_name", FILE_DAY_PATTERN, 1))
    scored = assign_nearest(df.select(day.alias("day"), *names), names, centers, distance_col="distance")
    return scored.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )

# ----------------------------------------------------------------------------- DuckDB restatements

TEMPERATURE_DISTANCES_SQL = f"""
WITH {_points([2])}, {_model("temp_k4_v1")}
SELECT p.file_name, p.byte_offset, m.cluster_id, abs(m.center[1] - p.x1) AS distance FROM p, m
"""

WEATHER_DISTANCES_SQL = f"""
WITH {_points([2, 3, 4])}, {_model("weather3_k5_v1")}
SELECT p.file_name, p.byte_offset, m.cluster_id, {_sum_diff("m.center", ["p.x1", "p.x2", "p.x3"])} AS distance FROM p, m
"""

TRAINING_ASSIGNMENT_1D_SQL = f"""
WITH {_points([2])}, {_model("temp_k4_v1")}, {_nearest("p", "m", 1, "highest")}
SELECT file_name, byte_offset, x1 AS x, cluster_id FROM n
"""

ASSIGNMENT_ND_SQL = f"""
WITH {_points([2, 3, 4])}, {_model("weather3_k5_v1")}, {_nearest("p", "m", 3)}
SELECT file_name, byte_offset, [x1, x2, x3] AS x, cluster_id FROM n
"""

LABELS_TEMP_K4_V2_SQL = f"""
WITH {_points([2])}, {_model("temp_k4_v2")}, {_nearest("p", "m", 1)}
SELECT file_name, byte_offset, line, cluster_id FROM n
"""

LABELS_WEATHER3_K5_V2_SQL = f"""
WITH {_points([2, 3, 4])}, {_model("weather3_k5_v2")}, {_nearest("p", "m", 3)}
SELECT file_name, byte_offset, line, cluster_id FROM n
"""

FAR_TEMPERATURES_SQL = f"""
WITH {_points([2])}, {_model("temp_k4_v1")}, {_nearest("p", "m", 1)}
SELECT file_name, byte_offset, x1 AS x, cluster_id, dist AS distance FROM n WHERE dist > 8
"""

LABEL_MOVES_SQL = f"""
WITH {_points([2])}, {_model("temp_k4_v1", "m1")}, {_model("temp_k4_v2", "m2")},
{_nearest("p", "m1", 1, name="a")}, {_nearest("p", "m2", 1, name="b")}
SELECT a.cluster_id AS old_cluster, b.cluster_id AS new_cluster, count(*) AS lines
FROM a JOIN b USING (rid) GROUP BY 1, 2
"""

STATION_MIX_SQL = f"""
WITH {_points([2])}, {_model("temp_k4_v1")}, {_nearest("p", "m", 1)}
SELECT {_station()} AS station_id, cluster_id, count(*) AS lines FROM n GROUP BY 1, 2
"""

WEATHER_COST_SQL = f"""
WITH {_points([2, 3, 4])}, {_model("weather3_k5_v1")}, {_nearest("p", "m", 3)},
agg AS (SELECT cluster_id, count(*) AS lines, sum(dist) AS total FROM n GROUP BY cluster_id)
SELECT m.cluster_id, coalesce(agg.lines, 0) AS lines, coalesce(agg.total, 0.0) AS total_distance,
       agg.total / agg.lines AS mean_distance
FROM (SELECT DISTINCT cluster_id FROM m) m LEFT JOIN agg USING (cluster_id)
"""

TEMPERATURE_MEANS_SQL = f"""
WITH {_points([2])}, {_model("temp_k4_v1")}, {_nearest("p", "m", 1, "highest")}
SELECT cluster_id, avg(x1) AS center, count(*) AS points FROM n GROUP BY cluster_id
"""

WEATHER_MEANS_SQL = f"""
WITH {_points([2, 3, 4])}, {_model("weather3_k5_v1")}, {_nearest("p", "m", 3)}
SELECT cluster_id, [avg(x1), avg(x2), avg(x3)] AS center, count(*) AS points FROM n GROUP BY cluster_id
"""

TEMPERATURE_FILE_MEANS_SQL = f"""
WITH {_points([2])}, {_model("temp_k4_v1")}, {_nearest("p", "m", 1, "highest")},
f AS (SELECT file_name, cluster_id, avg(x1) AS x FROM n GROUP BY 1, 2)
SELECT cluster_id, avg(x) AS center, count(*) AS shards FROM f GROUP BY cluster_id
"""

WEATHER_FILE_MEANS_SQL = f"""
WITH {_points([2, 3, 4])}, {_model("weather3_k5_v1")}, {_nearest("p", "m", 3)},
f AS (SELECT file_name, cluster_id, avg(x1) a, avg(x2) b, avg(x3) c FROM n GROUP BY 1, 2)
SELECT cluster_id, [avg(a), avg(b), avg(c)] AS center, count(*) AS shards FROM f GROUP BY cluster_id
"""

MODEL_VERSION_SHIFT_SQL = """
WITH rows AS (SELECT DISTINCT model_id, cluster_id, center FROM centroid_models),
t AS (SELECT model_id, sum(list_sum(center)) AS total FROM rows GROUP BY model_id),
pairs AS (SELECT * FROM (VALUES ('temp_k4_v1', 'temp_k4_v2'), ('weather3_k5_v1', 'weather3_k5_v2'),
                                ('profile_k8_v1', 'profile_k8_v2')) v(old_model, new_model))
SELECT old_model, new_model, o.total AS old_total, n.total AS new_total, abs(o.total - n.total) AS shift,
       abs(o.total - n.total) <= 0.1 AS converged
FROM pairs JOIN t o ON o.model_id = old_model JOIN t n ON n.model_id = new_model
"""

ONE_TRAINING_ROUND_1D_SQL = f"""
WITH {_points([2])}, {_model("temp_k4_v1")}, {_nearest("p", "m", 1, "highest")},
new AS (SELECT cluster_id, avg(x1) AS center FROM n GROUP BY cluster_id),
s AS (SELECT abs((SELECT sum(center[1]) FROM m) - (SELECT sum(center) FROM new)) AS shift)
SELECT cluster_id, center, shift, shift <= 0.1 AS converged FROM new, s
"""

DRIFT_BY_DAY_SQL = f"""
WITH {_points([2, 3, 4])}, {_model("weather3_k5_v1")}, {_nearest("p", "m", 3)}
SELECT CAST(regexp_extract(file_name, '^incoming/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS day,
       count(*) AS lines, avg(dist) AS mean_distance, max(dist) AS max_distance
FROM n GROUP BY 1
"""

SQL = {
    "model_drift_by_day": DRIFT_BY_DAY_SQL,
    "distance_abs_1d": TEMPERATURE_DISTANCES_SQL,
    "distance_sum_diff_nd": WEATHER_DISTANCES_SQL,
    "assign_nearest_1d_training": TRAINING_ASSIGNMENT_1D_SQL,
    "assign_nearest_nd": ASSIGNMENT_ND_SQL,
    "label_reading_lines_1d": LABELS_TEMP_K4_V2_SQL,
    "label_reading_lines_nd": LABELS_WEATHER3_K5_V2_SQL,
    "outlier_temperatures": FAR_TEMPERATURES_SQL,
    "label_changes_between_models": LABEL_MOVES_SQL,
    "station_cluster_mix": STATION_MIX_SQL,
    "cluster_cost_nd": WEATHER_COST_SQL,
    "centroid_mean_1d": TEMPERATURE_MEANS_SQL,
    "centroid_mean_nd": WEATHER_MEANS_SQL,
    "centroid_mean_of_shard_means_1d": TEMPERATURE_FILE_MEANS_SQL,
    "centroid_mean_of_shard_means_nd": WEATHER_FILE_MEANS_SQL,
    "centroid_shift": MODEL_VERSION_SHIFT_SQL,
    "kmeans_step_1d": ONE_TRAINING_ROUND_1D_SQL,
}
