"""The model store: rows ``(model_id, cluster_id, center ARRAY<DOUBLE>, saved_at)``.

A model has one row per cluster, so its size follows from k and not from the data.  It is read by the
driver and travels to the tasks that score rows.

Stores written by this module are tables with versions (see :mod:`sparkmeans.sources.versions`): saving a
model writes the whole store anew and switches to it in one step.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmeans.sources.versions import read_current, write_version

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType(), False),
        T.StructField("cluster_id", T.IntegerType(), True),
        T.StructField("center", T.ArrayType(T.DoubleType()), True),
        T.StructField("saved_at", T.TimestampType(), False),
    ]
)

Centers = list[tuple[int, list[float]]]


def model_rows(store: DataFrame, model_id: str) -> DataFrame:
    """Distinct ``(cluster_id, center)`` rows of one model; a row stored twice counts once."""
    return (
        store.filter(F.col("model_id") == F.lit(model_id))
        .select("cluster_id", "center")
        .distinct()
    )


def load_centers(store: DataFrame, model_id: str, dim: int | None = None) -> Centers:
    """The distinct stored rows of one model as ``[(cluster_id, [coords...]), ...]`` by id.

    With ``dim`` only the first ``dim`` coordinates are kept (a 1D model's value is
    ``center[0]``) and rows that become equal count once.  Rows are returned as stored, even
    when a cluster id repeats with another center; use the model validation job to
    find such a model.  Raises ``ValueError`` when the model is missing.
    """
    rows = model_rows(store, model_id).collect()
    if not rows:
        raise ValueError(f"model {model_id!r} not found")
    seen = set()
    centers = []
    for r in rows:
        coords = [None if v is None else float(v) for v in r["center"]]
        if dim is not None:
            coords = coords[:dim]
        key = (int(r["cluster_id"]), tuple("nan" if v != v else v for v in coords))
        if key not in seen:
            seen.add(key)
            centers.append((int(r["cluster_id"]), coords))
    return sorted(centers, key=lambda ic: (ic[0], [(-1e308 if v is None else v) for v in ic[1]]))


def centers_frame(spark: SparkSession, centers: Sequence[tuple[int, Sequence[float]]]) -> DataFrame:
    """The k centroids as a DataFrame ``(cluster_id INT, center ARRAY<DOUBLE>)``."""
    schema = "cluster_id int, center array<double>"
    return spark.createDataFrame([(int(i), [float(v) for v in c]) for i, c in centers], schema)


def read_centers(spark: SparkSession, model_path: str) -> Centers:
    """The centroids of a model that a whole-file job saved beside its output, by id."""
    rows = spark.read.parquet(model_path).select("cluster_id", "center").collect()  # one row per cluster
    return sorted((int(r["cluster_id"]), [float(v) for v in r["center"]]) for r in rows)


def saved_positions(spark: SparkSession, model_path: str) -> list[int] | None:
    """The field positions that a saved model was fitted on; None for one without clusters or saved without them."""
    model = spark.read.parquet(model_path)
    row = model.select("positions").first() if "positions" in model.columns else None
    return None if row is None else list(row["positions"])


def store_rows(spark: SparkSession, model_id: str, centers: Sequence[tuple[int, Sequence[float]]],
               saved_at: datetime | None = None) -> DataFrame:
    """One model as rows of the store; a model without clusters has none."""
    when = saved_at or datetime.now(timezone.utc)
    return spark.createDataFrame([(model_id, int(i), [float(v) for v in c], when) for i, c in centers], MODEL_SCHEMA)


def save_model(spark: SparkSession, store_path: str, model_id: str,
               centers: Sequence[tuple[int, Sequence[float]]], saved_at: datetime | None = None) -> None:
    """Replace one model's rows in the store; other models are left as they are."""
    rows, store = store_rows(spark, model_id, centers, saved_at), read_current(spark, store_path)
    if store is not None:
        rows = store.where(F.col("model_id") != model_id).unionByName(rows)
    write_store(rows, store_path)


def write_store(rows: DataFrame, store_path: str) -> None:
    """Replace the whole store."""
    write_version(rows.select("model_id", "cluster_id", "center", "saved_at").coalesce(1), store_path)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """All models of the store; raises ``ValueError`` where nothing has been saved yet."""
    store = read_current(spark, store_path)
    if store is None:
        raise ValueError(f"no models at {store_path!r}")
    return store
