"""Jobs over the model store: validation, choosing a usable model, and atomic replacement."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.jobs.common import TEMPERATURE, lines, models
from sparkmeans.jobs.fitting import fit_lines_1d
from sparkmeans.operators.assign import assign_nearest
from sparkmeans.operators.features import valid_line_points
from sparkmeans.session import job_output
from sparkmeans.sources.models import read_store, store_rows, write_store

# Problem codes of a stored model.
MIXED_LENGTH = "mixed_length"
NON_FINITE = "non_finite"
REPEATED_CLUSTER_ID = "repeated_cluster_id"


def validate_models(store: DataFrame) -> DataFrame:
    """Per model: clusters, common dimension, sorted problem codes, validity, latest save."""
    rows = store.distinct()
    bad = F.exists("center", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    per_row = rows.select(
        "model_id", "cluster_id", "center", "saved_at",
        F.size("center").alias("n"),
        (bad | (F.size("center") == 0)).alias("bad"),
    )
    per_cluster = per_row.groupBy("model_id", "cluster_id").agg(
        F.count_distinct("center").alias("centers"),
        F.max("bad").alias("bad"),
        F.collect_set("n").alias("lengths"),
        F.max("saved_at").alias("saved_at"),
    )
    per_model = per_cluster.groupBy("model_id").agg(
        F.count(F.lit(1)).cast("int").alias("clusters"),
        F.array_distinct(F.flatten(F.collect_list("lengths"))).alias("lengths"),
        F.max("bad").alias("bad"),
        F.max("centers").alias("most_centers"),
        F.max("saved_at").alias("saved_at"),
    )
    problems = F.array_sort(
        F.filter(
            F.array(
                F.when(F.size("lengths") > 1, F.lit(MIXED_LENGTH)),
                F.when(F.col("bad"), F.lit(NON_FINITE)),
                F.when(F.col("most_centers") > 1, F.lit(REPEATED_CLUSTER_ID)),
            ),
            lambda p: p.isNotNull(),
        )
    )
    return per_model.select(
        "model_id",
        "clusters",
        F.when(F.size("lengths") == 1, F.col("lengths")[0]).cast("int").alias("dim"),
        problems.alias("problems"),
        (F.size(problems) == 0).alias("valid"),
        "saved_at",
    )


def validate_stored_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored model can score rows: size, dimension and defects."""
    return validate_models(models(spark, tables_dir))


def latest_valid_model(store: DataFrame, prefix: str, dim: int) -> str | None:
    """Id of the most recently saved valid model with ``prefix`` and ``dim`` (ties: greatest id)."""
    checked = validate_models(store.filter(F.col("model_id").startswith(prefix)))
    best = (
        checked.filter(F.col("valid") & (F.col("dim") == dim))
        .orderBy(F.col("saved_at").desc(), F.col("model_id").desc())
        .select("model_id")
        .limit(1)
        .collect()
    )
    return best[0]["model_id"] if best else None


def label_with_latest_valid_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label valid lines by temperature with the newest valid ``temp_k4_`` model, skipping damaged saves."""
    store = models(spark, tables_dir)
    model_id = latest_valid_model(store, "temp_k4_", 1)
    df, names = valid_line_points(lines(spark, tables_dir), TEMPERATURE)
    if model_id is None:
        return df.select("file_name", "byte_offset", F.lit(None).cast("string").alias("model_id"),
                         F.lit(None).cast("int").alias("cluster_id")).limit(0)
    rows = store.filter(F.col("model_id") == model_id).select("cluster_id", "center").distinct()
    centers = sorted((int(r[0]), [float(v) for v in r[1]]) for r in rows.collect())
    out = assign_nearest(df, names, centers)
    return out.select("file_name", "byte_offset", F.lit(model_id).alias("model_id"), "cluster_id")


def save_model_replacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the 1D temperature model (k = 4) and save it as temp_k4_v2, replacing earlier rows.

    The job keeps a store of its own, so the given model table is never modified.  Once the fit has
    ended, the store is written anew with the other models and the new one, and readers are switched to
    it in one step.  The whole store is returned.
    """
    store_path = job_output(spark, "save_model_replacing", tables_dir) + "/model_store"
    df, names = valid_line_points(lines(spark, tables_dir), TEMPERATURE)
    model = fit_lines_1d(df, names, 4)
    fitted = store_rows(spark, "temp_k4_v2", model.centers, datetime.now(timezone.utc))
    others = models(spark, tables_dir).where("model_id <> 'temp_k4_v2'")
    write_store(others.unionByName(fitted), store_path)
    return read_store(spark, store_path)


# ----------------------------------------------------------------------------- DuckDB restatements

MODEL_CHECKS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM centroid_models),
r AS (SELECT *, len(center) AS n,
             (len(center) = 0 OR len(list_filter(center, lambda v: v IS NULL OR NOT isfinite(v))) > 0) AS bad FROM rows),
c AS (SELECT model_id, cluster_id, count(DISTINCT center) AS centers FROM r GROUP BY 1, 2),
m AS (SELECT model_id, count(DISTINCT cluster_id) AS clusters, count(DISTINCT n) AS lengths, min(n) AS n,
             bool_or(bad) AS bad, max(saved_at) AS saved_at FROM r GROUP BY 1),
p AS (SELECT m.*, list_sort(list_filter([CASE WHEN lengths > 1 THEN 'mixed_length' END,
                                         CASE WHEN bad THEN 'non_finite' END,
                                         CASE WHEN (SELECT max(centers) FROM c WHERE c.model_id = m.model_id) > 1
                                              THEN 'repeated_cluster_id' END], lambda x: x IS NOT NULL)) AS problems
      FROM m)
SELECT model_id, CAST(clusters AS INTEGER) AS clusters, CAST(CASE WHEN lengths = 1 THEN n END AS INTEGER) AS dim,
       problems, len(problems) = 0 AS valid, saved_at
FROM p
"""

SQL = {
    "validate_stored_models": MODEL_CHECKS_SQL,
}
