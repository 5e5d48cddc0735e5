"""Jobs that explain a clustering: what its groups stand for, when stations move between them, how fits ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.jobs.common import COORDINATES, ORDER, PLACES, POPULATION, TEMPERATURE, centers_of, lines, read_at_of, station_of
from sparkmeans.jobs.fitting import fit_lines_1d, fit_lines_nd, profile_points, temperature_points, weather_points
from sparkmeans.jobs.sqltext import model_cte, nearest_cte, points_cte, read_at, station
from sparkmeans.operators.assign import assign_nearest
from sparkmeans.operators.episodes import episodes
from sparkmeans.operators.features import line_features, valid_line_points
from sparkmeans.operators.percentiles import exact_percentiles
from sparkmeans.plans.fit import ClusterModel, fit, label
from sparkmeans.session import checkpoint_dir

MEASURED = [2, 3, 4, 5, 6, 7]
TOLERANCE = 0.1


def station_cluster_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each station enters and leaves a temperature cluster of temp_k4_v1; a re-sent reading counts once."""
    points, (temperature,) = valid_line_points(lines(spark, tables_dir), TEMPERATURE)
    timed = points.select(station_of().alias("station_id"), read_at_of().alias("read_at"), *ORDER, temperature).where("read_at IS NOT NULL")
    readings = timed.groupBy("station_id", "read_at").agg(F.min(F.struct(*ORDER, temperature)).alias("first"))
    labelled = assign_nearest(readings.select("station_id", "read_at", f"first.{temperature}"), [temperature],
                              centers_of(spark, tables_dir, "temp_k4_v1", 1))
    return episodes(labelled, "station_id", "read_at", "cluster_id")


def describe_clusters(lines_df: DataFrame, names: list[str], model: ClusterModel, positions: list[int]) -> DataFrame:
    """Per final cluster and field: lines, valid values and exact percentiles, beside the median over all clusters."""
    spark = lines_df.sparkSession
    checkpoint_dir(spark)
    labelled, values = line_features(label(lines_df, names, model), positions, prefix="v")
    fields = F.inline(F.array(*[F.struct(F.lit(p).alias("field_index"), F.col(v).alias("value")) for p, v in zip(positions, values)]))
    counts = labelled.select("cluster_id", fields).groupBy("cluster_id", "field_index", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.checkpoint()
    known = counts.where("value IS NOT NULL")
    within = exact_percentiles(known, ["cluster_id", "field_index"], "value", "n", [10, 50, 90])
    all_counts = known.groupBy("field_index", "value").agg(F.sum("n").alias("n"))
    overall = exact_percentiles(all_counts, ["field_index"], "value", "n", [50]).select("field_index", F.col("p50").alias("overall_p50"))
    sizes = counts.groupBy("cluster_id", "field_index").agg(F.sum("n").alias("lines"))
    every = spark.createDataFrame([(i, p) for i, _ in model.centers for p in positions], "cluster_id int, field_index int")
    joined = every.join(sizes, ["cluster_id", "field_index"], "left").join(within, ["cluster_id", "field_index"], "left").join(overall, "field_index", "left")
    return joined.select("cluster_id", "field_index", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lines", "valid")], "p10", "p50", "p90", "overall_p50")


def describe_clusters_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each cluster of the main weather fit (fields 2, 3, 4, k = 5) stands for, on all measured fields."""
    df, names = weather_points(spark, tables_dir)
    return describe_clusters(df, names, fit_lines_nd(df, names, 5), MEASURED)


def convergence(name: str, model: ClusterModel) -> list[tuple]:
    """Per round: how far the coordinate totals moved, how far all coordinates moved, and whether only the first was small."""
    rows = []
    for old, new in zip(model.history, model.history[1:]):
        after = dict(new.centers)
        moved = sum(abs(a - b) for i, center in old.centers for a, b in zip(center, after.get(i, [0.0] * len(center))))
        shift, moved = (0.0 if x < 1e-6 else float(x) for x in (new.shift, moved))
        rows.append((name, new.round, shift, moved, shift <= TOLERANCE < moved))
    return rows


def fit_convergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shift of every round of the five main fits, to spot fits that stop because opposite moves cancel."""
    places = lines(spark, tables_dir, PLACES)
    vectors, names = profile_points(spark, tables_dir)
    fits = {
        "kmeans_fit_1d": fit_lines_1d(*temperature_points(spark, tables_dir), 4),
        "kmeans_fit_nd": fit_lines_nd(*weather_points(spark, tables_dir), 5),
        "kmeans_fit_population_1d": fit_lines_1d(*valid_line_points(places, POPULATION), 4),
        "kmeans_fit_coordinates_nd": fit_lines_nd(*valid_line_points(places, COORDINATES), 6),
        "kmeans_fit_vectors": fit(vectors, names, 8, ["profile_id"], train_ties="lowest"),
    }
    rows = [row for name, model in fits.items() for row in convergence(name, model)]
    return spark.createDataFrame(rows, "fit string, round int, shift double, moved double, stopped_early boolean")


# ----------------------------------------------------------------------------- DuckDB restatements

STATION_EPISODES_SQL = f"""
WITH {points_cte([2])}, {model_cte("temp_k4_v1")}, {nearest_cte("p", "m", 1)},
t AS (SELECT {station()} AS station_id, {read_at()} AS read_at, file_name, byte_offset, cluster_id FROM n),
r AS (SELECT * FROM t WHERE read_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY station_id, read_at ORDER BY file_name, byte_offset) = 1),
e AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY read_at)
              - row_number() OVER (PARTITION BY station_id, cluster_id ORDER BY read_at) AS run FROM r)
SELECT station_id, min(read_at) AS started_at, max(read_at) AS ended_at, cluster_id, count(*) AS readings
FROM e GROUP BY station_id, cluster_id, run
"""

SQL = {
    "station_cluster_episodes": STATION_EPISODES_SQL,
}
