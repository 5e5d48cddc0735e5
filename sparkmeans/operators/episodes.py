"""Unbroken runs of one state over time, for entities of any size.

Runs are found day by day, so that an entity with a large share of all rows is spread over its days.  Only the
first and the last run of a day can go on in another one: those alone, two a day and entity, are joined along time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def episodes(rows: DataFrame, entity: str, time: str, state: str) -> DataFrame:
    """``(entity, started_at, ended_at, state, readings)``, one row per longest run of equal states.

    ``rows`` has one row per entity and time.  Gaps in time don't end a run.
    """
    day = Window.partitionBy("entity", "day")
    named = rows.select(F.col(entity).alias("entity"), F.col(time).alias("time"), F.col(state).alias("state"),
                        F.floor(F.unix_seconds(time) / DAY_SECONDS).alias("day"))
    before = F.lag("state").over(day.orderBy("time"))
    starts = named.withColumn("starts", (before.isNull() | (before != F.col("state"))).cast("int"))
    runs = (
        starts.withColumn("run", F.sum("starts").over(day.orderBy("time")))
        .groupBy("entity", "day", "run", "state")
        .agg(F.min("time").alias("started_at"), F.max("time").alias("ended_at"), F.count(F.lit(1)).alias("readings"))
        .withColumn("last", F.max("run").over(day))
    )
    at_border = (F.col("run") == 1) | (F.col("run") == F.col("last"))
    along = Window.partitionBy("entity").orderBy("started_at")
    earlier = F.lag("state").over(along)
    border = runs.where(at_border).withColumn("starts", ((F.col("run") > 1) | earlier.isNull() | (earlier != F.col("state"))).cast("int"))
    joined = border.withColumn("run", F.sum("starts").over(along)).groupBy("entity", "run", "state").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("readings").alias("readings")
    )
    columns = [F.col("entity").alias(entity), "started_at", "ended_at", F.col("state").alias(state), "readings"]
    return runs.where(~at_border).select(columns).unionByName(joined.select(columns))
