"""Exact percentiles of groups of any size.

Equal values are counted first, which every task does for its own rows.  The counted values are sorted into ranges
over all tasks, and running totals need only each range's sum per group.  So no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmeans.session import checkpoint_dir


def running_totals(counts: DataFrame, groups: Sequence[str], value: str, count: str) -> DataFrame:
    """Add ``_upto``, the number of the group's values up to this one, and ``valid``, the number of all its values."""
    groups = list(groups)
    checkpoint_dir(counts.sparkSession)
    ranged = counts.repartitionByRange(*groups, value).checkpoint().withColumn("_range", F.spark_partition_id())
    along = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*groups, "_range").agg(F.sum(count).alias("_n")).select(
        *groups, "_range", F.coalesce(F.sum("_n").over(along), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("valid"),
    )
    inside = F.sum(count).over(Window.partitionBy(*groups, "_range").orderBy(value))
    return ranged.join(ranges, [*groups, "_range"]).withColumn("_upto", F.col("_before") + inside)


def exact_percentiles(counts: DataFrame, groups: Sequence[str], value: str, count: str, percents: Sequence[int]) -> DataFrame:
    """Per group ``valid``, the number of values, and for each percent p a column ``p<p>``.

    That is the smallest value with at least p percent of the group's values at or below it.  ``counts`` has
    one row per group and distinct value.
    """
    totals = running_totals(counts, groups, value, count)
    reached = [F.min(F.when(F.col("_upto") * 100 >= F.col("valid") * p, F.col(value))).alias(f"p{p}") for p in percents]
    return totals.groupBy(*groups).agg(F.max("valid").alias("valid"), *reached)


def exact_medians(counts: DataFrame, groups: Sequence[str], value: str, count: str) -> DataFrame:
    """Per group ``median``: the middle value, or the mean of the middle two.  ``counts`` is as for the percentiles."""
    totals = running_totals(counts, groups, value, count)
    lower = F.min(F.when(F.col("_upto") * 2 >= F.col("valid"), F.col(value)))
    upper = F.min(F.when(F.col("_upto") * 2 > F.col("valid"), F.col(value)))
    return totals.groupBy(*groups).agg(((lower + upper) / 2).alias("median"))
