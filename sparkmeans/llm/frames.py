"""Helpers shared by the operators: payload columns, distributed ranks, shared scratch tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmeans.session import checkpoint_dir

ROWS_PER_BUCKET = 4_096


def column(name: str) -> Column:
    """The column of exactly this name, dots and back-ticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def payload(df: DataFrame, replaced: Sequence[str] = ()) -> list[Column]:
    """All columns of ``df`` under neutral names, so that they can't clash with working columns.

    Columns named in ``replaced`` (an operator's outputs) are left out.  Those that nobody reads
    later are pruned from the scan.
    """
    return [column(c).alias(f"_row_{i}") for i, c in enumerate(df.columns) if c not in replaced]


def unpacked(df: DataFrame, replaced: Sequence[str] = ()) -> list[Column]:
    """The columns that :func:`payload` renamed, under their own names again."""
    return [F.col(f"_row_{i}").alias(c) for i, c in enumerate(df.columns) if c not in replaced]


def with_rank(rows: DataFrame, group: Sequence[str], position: str, order: Sequence[str], rank: str, size: str) -> DataFrame:
    """Add the rank (from 0) of each row within its group, and the number of rows in the group.

    ``position`` is a double from 0 to 1 that never falls along ``order`` and spreads a group's
    rows evenly.  It cuts each group into buckets of about ``ROWS_PER_BUCKET`` rows, which are
    sorted independently; only the buckets' row counts are summed along a group.  So a group that
    holds most of the table is sorted by as many tasks as its size asks for.
    """
    buckets = max(1, -(-rows.count() // ROWS_PER_BUCKET))
    cut = rows.withColumns({
        "_group": F.struct(F.lit(0).alias("_"), *group),
        "_bucket": F.floor(F.least(F.col(position), F.lit(1 - 1e-12)) * F.lit(buckets)),
    })
    along = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("_group", "_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        "_group", "_bucket",
        F.coalesce(F.sum("_n").over(along), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy("_group")).alias(size),
    )
    inside = F.row_number().over(Window.partitionBy("_group", "_bucket").orderBy(*order))
    return (
        cut.join(starts, ["_group", "_bucket"])
        .withColumn(rank, F.col("_before") + inside - 1)
        .drop("_group", "_bucket", "_before")
    )


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the checkpoint folder, which the driver and all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared folder: nothing before it runs twice, and no executor's loss
    costs more than reading it again.  Spark's cleaner deletes the files
    (``spark.cleaner.referenceTracking.cleanCheckpoints``)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def delete_own_table(spark: SparkSession, path: str) -> None:
    """Delete a table that the caller wrote to a path from :func:`shared_path`."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
