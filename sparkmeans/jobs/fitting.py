"""Jobs that seed and fit models on reading lines, gazetteer lines and feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.jobs.common import (
    COORDINATES,
    ORDER,
    PLACES,
    POPULATION,
    PROFILE_DIM,
    PROFILES,
    TEMPERATURE,
    WEATHER,
    centers_of,
    lines,
)
from sparkmeans.operators.features import valid_array_points, valid_line_points, vector_of
from sparkmeans.operators.seeding import first_k_distinct
from sparkmeans.plans.fit import (
    ClusterModel,
    compress_points,
    fit,
    fit_reduced,
    fit_reduced_many,
    label,
    labelling_costs,
    materialize,
)
from sparkmeans.plans.fit_log import fit_with_log
from sparkmeans.plans.minibatch import fit_minibatch
from sparkmeans.session import job_output
from sparkmeans.sources.models import centers_frame, save_model
from sparkmeans.sources.tables import read_table
from sparkmeans.jobs.sqltext import points_cte as _points, valid_vector as _valid_vector

MAX_ROUNDS = 300


# ----------------------------------------------------------------------------- inputs

def temperature_points(spark: SparkSession, tables_dir: str):
    return valid_line_points(lines(spark, tables_dir), TEMPERATURE)


def weather_points(spark: SparkSession, tables_dir: str):
    return valid_line_points(lines(spark, tables_dir), WEATHER)


def profile_points(spark: SparkSession, tables_dir: str):
    return valid_array_points(read_table(spark, tables_dir, PROFILES), "features", PROFILE_DIM)


def fit_lines_1d(df: DataFrame, names, k: int, max_iter: int = MAX_ROUNDS, shard: str | None = None) -> ClusterModel:
    """1D rules: seeds in (file_name, byte_offset) order, highest id wins training ties."""
    return fit(df, names, k, ORDER, train_ties="highest", max_iter=max_iter, shard=shard)


def fit_lines_nd(df: DataFrame, names, k: int, max_iter: int = MAX_ROUNDS, metric: str = "sum_diff") -> ClusterModel:
    """nD rules: seeds in (file_name, byte_offset) order, lowest id wins training ties."""
    return fit(df, names, k, ORDER, train_ties="lowest", max_iter=max_iter, metric=metric)


# ----------------------------------------------------------------------------- seeds

def seed_first_k_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 4 distinct valid temperatures in input order, where each first appears."""
    df, names = temperature_points(spark, tables_dir)
    seeds = first_k_distinct(df, names, 4, ORDER)
    return seeds.select(
        "cluster_id", vector_of(names).alias("center"),
        F.col("file_name").alias("first_file_name"), F.col("byte_offset").alias("first_byte_offset"),
    )


def seed_first_k_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 5 distinct valid (temperature, humidity, pressure) vectors in input order."""
    df, names = weather_points(spark, tables_dir)
    seeds = first_k_distinct(df, names, 5, ORDER)
    return seeds.select(
        "cluster_id", vector_of(names).alias("center"),
        F.col("file_name").alias("first_file_name"), F.col("byte_offset").alias("first_byte_offset"),
    )


def seed_first_k_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 8 distinct valid feature vectors by ascending profile_id."""
    df, names = profile_points(spark, tables_dir)
    seeds = first_k_distinct(df, names, 8, ["profile_id"])
    return seeds.select("cluster_id", vector_of(names).alias("center"), F.col("profile_id").alias("first_profile_id"))


# ----------------------------------------------------------------------------- fits

def kmeans_fit_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1D fit on reading temperatures (field 2, k = 4)."""
    df, names = temperature_points(spark, tables_dir)
    return fit_lines_1d(df, names, 4).to_frame(spark)


def kmeans_fit_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """nD fit on temperature, humidity and pressure (fields 2, 3, 4, k = 5)."""
    df, names = weather_points(spark, tables_dir)
    return fit_lines_nd(df, names, 5).to_frame(spark)


def kmeans_fit_nd_max3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """nD fit on fields 2, 3, 4 (k = 5) capped at 3 rounds; reports whether it converged."""
    df, names = weather_points(spark, tables_dir)
    return fit_lines_nd(df, names, 5, max_iter=3).to_frame(spark)


def kmeans_fit_population_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1D fit on gazetteer population (field 4, k = 4); lines without a population are skipped."""
    df, names = valid_line_points(lines(spark, tables_dir, PLACES), POPULATION)
    return fit_lines_1d(df, names, 4).to_frame(spark)


def kmeans_fit_coordinates_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """nD fit on gazetteer latitude and longitude (fields 5, 6, k = 6)."""
    df, names = valid_line_points(lines(spark, tables_dir, PLACES), COORDINATES)
    return fit_lines_nd(df, names, 6).to_frame(spark)


def kmeans_fit_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """nD fit on 8-value feature vectors (k = 8), input order by profile_id."""
    df, names = profile_points(spark, tables_dir)
    return fit(df, names, 8, ["profile_id"], train_ties="lowest").to_frame(spark)


def kmeans_fit_shard_means_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1D temperature fit (k = 4) whose update is the unweighted mean of per-file means."""
    df, names = temperature_points(spark, tables_dir)
    return fit_lines_1d(df, names, 4, shard="file_name").to_frame(spark)


def kmeans_fit_euclidean_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nD fit on fields 2, 3, 4 (k = 5) with squared Euclidean distance instead."""
    df, names = weather_points(spark, tables_dir)
    return fit_lines_nd(df, names, 5, metric="sq_euclidean").to_frame(spark)


def fit_history_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroids of every round of the 1D temperature fit, seeds in round 0."""
    df, names = temperature_points(spark, tables_dir)
    return fit_lines_1d(df, names, 4).history_frame(spark)


def fit_history_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroids of every round of the nD fit on fields 2, 3, 4, seeds in round 0."""
    df, names = weather_points(spark, tables_dir)
    return fit_lines_nd(df, names, 5).history_frame(spark)


def cluster_sizes_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines labelled by each final centroid of the 1D temperature fit (0 allowed)."""
    df, names = temperature_points(spark, tables_dir)
    # Equal temperatures get equal labels, so the lines are counted through the table that the fit has reduced them to.
    reduced, release = materialize(compress_points(df, names, ORDER))
    try:
        model = fit_reduced(reduced, names, 4, train_ties="highest", max_iter=MAX_ROUNDS)
    finally:
        release()
    counts = label(reduced.select("_w", *names), names, model).groupBy("cluster_id").agg(F.sum("_w").alias("lines"))
    every = centers_frame(spark, model.centers)
    return every.join(F.broadcast(counts), "cluster_id", "left").select(
        "cluster_id", F.col("center")[0].alias("center"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
    )


SWEEP_KS = range(2, 9)


def k_sweep_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1D temperature fit for k = 2..8: rounds, convergence, surviving clusters and cost.

    The valid points are reduced and checkpointed once; the seven fits share every round's job,
    and the seven labelling costs are one more aggregation.
    """
    df, names = temperature_points(spark, tables_dir)
    reduced, release = materialize(compress_points(df, names, ORDER))
    try:
        ks = list(SWEEP_KS)
        fitted = fit_reduced_many(reduced, names, ks, train_ties="highest", max_iter=MAX_ROUNDS)
        costs = labelling_costs(reduced, names, [m.centers for m in fitted])
    finally:
        release()
    rows = [(k, m.rounds, m.converged, len(m.centers), c) for k, m, c in zip(ks, fitted, costs)]
    return spark.createDataFrame(rows, "k int, rounds int, converged boolean, clusters int, cost double")


def resume_fit_from_model_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart the nD fit from the centroids saved as weather3_k5_v1 and run to the stop rule.

    Every round is saved, and a run after a stop goes on with the next one.  The final model is saved in
    the job's store.
    """
    df, names = weather_points(spark, tables_dir)
    start = centers_of(spark, tables_dir, "weather3_k5_v1", 3)
    out = job_output(spark, "resume_fit_from_model_nd", tables_dir)
    model = fit_with_log(df, names, None, None, out + "/rounds", train_ties="lowest", init=start)
    save_model(spark, out + "/model_versions", "weather3_k5_resumed", model.centers)
    return model.to_frame(spark)


# ----------------------------------------------------------------------------- variants

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 7


def kmeans_fit_sampled_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quick first 1D temperature model (k = 4) fitted on a 10% Bernoulli sample of valid lines.

    Sampling is per row inside each task (no shuffle); the seed makes reruns identical.
    Columns as the full fit plus ``sampled_rows``.
    """
    df, names = temperature_points(spark, tables_dir)
    sample = df.sample(withReplacement=False, fraction=SAMPLE_FRACTION, seed=SAMPLE_SEED)
    reduced, release = materialize(compress_points(sample, names, ORDER))
    try:
        n = reduced.agg(F.sum("_w")).collect()[0][0] or 0
        model = fit_reduced(reduced, names, 4, train_ties="highest", max_iter=MAX_ROUNDS)
    finally:
        release()
    return model.to_frame(spark).withColumn("sampled_rows", F.lit(int(n)).cast("long"))


MINIBATCH_BATCHES = 20
MINIBATCH_STEPS = 30


def kmeans_fit_minibatch_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mini-batch fit on fields 2, 3, 4 (k = 5): 20 pseudo-random batches of about 5% of the rows.

    Seeds as in the nD fit; each step moves every centroid towards its batch mean with a rate of
    1 / (rows it has taken).  Rows are dealt into batches once and each step reads one batch
    partition.  Stops when the coordinate totals move by at most 0.1 or after 30 steps.
    """
    df, names = weather_points(spark, tables_dir)
    work = job_output(spark, "kmeans_fit_minibatch_nd", tables_dir) + "/batches"
    model, seen = fit_minibatch(df, names, 5, ORDER, work, batches=MINIBATCH_BATCHES, steps=MINIBATCH_STEPS)
    rows = [(cid, c, model.rounds, model.converged, seen[cid]) for cid, c in model.centers]
    return spark.createDataFrame(rows, "cluster_id int, center array<double>, rounds int, converged boolean, rows_seen long")


def kmeans_standard_random_init(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Library k-means (Spark ML, Euclidean, random initial centroids) on fields 2, 3, 4, k = 5.

    Offered for comparison with the project's own distance, seeding and stop rules.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    df, names = weather_points(spark, tables_dir)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(df.select(*names))
    model = KMeans(k=5, initMode="random", seed=42, maxIter=300, tol=1e-4).fit(vectors)
    summary = model.summary
    sizes = summary.clusterSizes
    rows = [
        (i, [float(v) for v in c], int(sizes[i]), int(summary.numIter), float(summary.trainingCost))
        for i, c in enumerate(model.clusterCenters())
    ]
    return spark.createDataFrame(rows, "cluster_id int, center array<double>, size long, rounds int, cost double")


# ----------------------------------------------------------------------------- DuckDB restatements

def _seed_sql(positions: list[int], k: int) -> str:
    xs = ", ".join(f"x{i + 1}" for i in range(len(positions)))
    return f"""
WITH {_points(positions)},
firsts AS (SELECT {xs}, min((file_name, byte_offset)) AS first FROM p GROUP BY {xs})
SELECT CAST(row_number() OVER (ORDER BY first) - 1 AS INTEGER) AS cluster_id, [{xs}] AS center,
       first[1] AS first_file_name, first[2] AS first_byte_offset
FROM firsts ORDER BY first LIMIT {k}
"""


FIRST_4_TEMPERATURES_SQL = _seed_sql([2], 4)
FIRST_5_WEATHER_VECTORS_SQL = _seed_sql([2, 3, 4], 5)

FIRST_8_PROFILE_VECTORS_SQL = f"""
WITH v AS (SELECT profile_id, list_transform(features, lambda x: x + CAST(0 AS DOUBLE)) AS f FROM profile_vectors
           WHERE {_valid_vector("features", 8)}),
firsts AS (SELECT f, min(profile_id) AS first FROM v GROUP BY f)
SELECT CAST(row_number() OVER (ORDER BY first) - 1 AS INTEGER) AS cluster_id, f AS center, first AS first_profile_id
FROM firsts ORDER BY first LIMIT 8
"""

SQL = {
    "seed_first_k_1d": FIRST_4_TEMPERATURES_SQL,
    "seed_first_k_nd": FIRST_5_WEATHER_VECTORS_SQL,
    "seed_first_k_vectors": FIRST_8_PROFILE_VECTORS_SQL,
}
