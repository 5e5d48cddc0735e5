"""Jobs over typed feature vectors (one per station and 6-hour window)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.jobs.common import PROFILE_DIM, PROFILES, centers_of
from sparkmeans.operators.assign import assign_nearest
from sparkmeans.operators.features import valid_array_points
from sparkmeans.plans.fit import fit, label
from sparkmeans.session import job_output
from sparkmeans.sources.models import save_model
from sparkmeans.sources.tables import read_table
from sparkmeans.sources.versions import read_current, write_version
from sparkmeans.jobs.sqltext import sum_diff as _sum_diff, valid_vector as _valid_vector


def label_profile_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid feature vector with its profile_k8_v1 cluster under the nD distance."""
    df, names = valid_array_points(read_table(spark, tables_dir, PROFILES), "features", PROFILE_DIM)
    centers = centers_of(spark, tables_dir, "profile_k8_v1", 8)
    return assign_nearest(df, names, centers).select("profile_id", "station_id", "cluster_id")


def cluster_profile_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit k = 8 on valid feature vectors (profile_id order), save the model, write labels.

    The model replaces the previous one in the job's model store; the labelled rows replace the
    previous labels table, which is read back as the result.
    """
    df, names = valid_array_points(read_table(spark, tables_dir, PROFILES), "features", PROFILE_DIM)
    model = fit(df, names, 8, ["profile_id"], train_ties="lowest")
    out = job_output(spark, "cluster_profile_vectors", tables_dir)
    save_model(spark, out + "/model_versions", "profile_k8", model.centers)
    labelled = label(df.select("profile_id", *names), names, model).select("profile_id", "cluster_id")
    labelled.write.mode("overwrite").parquet(out + "/labels")
    return spark.read.parquet(out + "/labels")


KEY = ["station_id", "window_start"]


def latest_profiles(rows: DataFrame) -> DataFrame:
    """One row per (station_id, window_start): the latest computation, highest profile_id on ties.

    A single aggregation: ``max`` over ``(computed_at, profile_id, features)`` structs picks the
    winner and is pre-aggregated inside every task, so a key with very many versions is reduced
    before the shuffle and never collected whole.
    """
    packed = rows.select(*KEY, F.struct("computed_at", "profile_id", "features").alias("_v"))
    merged = packed.groupBy(*KEY).agg(F.max("_v").alias("_v"))
    return merged.select(
        *KEY,
        F.col("_v.profile_id").alias("profile_id"),
        F.col("_v.computed_at").alias("computed_at"),
        F.col("_v.features").alias("features"),
    )


def upsert_current_profiles(spark: SparkSession, updates: DataFrame, table_path: str) -> DataFrame:
    """Merge new profile rows into the current-profiles table at ``table_path`` by key.

    Beside the table another one keeps the distinct (key, profile_id) pairs ever merged, so
    ``versions`` counts each recomputation once however often the same rows are merged again.
    Each table is replaced in one step, and a run that stops between the two is made good by the next one with the
    same rows.  Reruns and late rows converge to the same table.
    """
    ids_path = table_path.rstrip("/") + "_ids"
    rows, ids = updates.select(*KEY, "computed_at", "profile_id", "features"), updates.select(*KEY, "profile_id")
    current, known = read_current(spark, table_path), read_current(spark, ids_path)
    if known is not None:
        ids = known.unionByName(ids)
    if current is not None:
        rows = current.select(*rows.columns).unionByName(rows)
    write_version(ids.distinct(), ids_path)
    counts = read_current(spark, ids_path).groupBy(*KEY).agg(F.count(F.lit(1)).alias("versions"))
    write_version(latest_profiles(rows).join(counts, KEY), table_path)
    return read_current(spark, table_path)


def merge_recomputed_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profile per station and window, upserted into the current-profiles table."""
    rows = read_table(spark, tables_dir, PROFILES)
    table = job_output(spark, "merge_recomputed_profiles", tables_dir) + "/current_profiles"
    current = upsert_current_profiles(spark, rows, table)
    return current.select("station_id", "window_start", "profile_id", "computed_at", "features", "versions")


# ----------------------------------------------------------------------------- DuckDB restatements

PROFILE_LABELS_SQL = f"""
WITH v AS (SELECT *, row_number() OVER () AS rid FROM profile_vectors WHERE {_valid_vector("features", 8)}),
m AS (SELECT DISTINCT cluster_id, center FROM centroid_models WHERE model_id = 'profile_k8_v1'),
d AS (SELECT v.*, m.cluster_id, {_sum_diff("m.center", [f"v.features[{i}]" for i in range(1, 9)])} AS dist FROM v, m)
SELECT profile_id, station_id, cluster_id FROM d
QUALIFY row_number() OVER (PARTITION BY rid ORDER BY dist, cluster_id) = 1
"""

CURRENT_PROFILES_SQL = """
SELECT station_id, window_start, profile_id, computed_at, features,
       count(*) OVER (PARTITION BY station_id, window_start) AS versions
FROM profile_vectors
QUALIFY row_number() OVER (PARTITION BY station_id, window_start ORDER BY computed_at DESC, profile_id DESC) = 1
"""

SQL = {
    "label_profile_vectors": PROFILE_LABELS_SQL,
    "merge_recomputed_profiles": CURRENT_PROFILES_SQL,
}
