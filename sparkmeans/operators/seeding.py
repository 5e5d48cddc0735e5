"""Deterministic seeding: the first k distinct points in input order.

Every task reads its rows once and holds on to its own first k distinct points.  A point that is among
the first k of the whole input is also among the first k of the task that holds its first
occurrence, so merging what the tasks send gives the exact seeds.  At most k rows a task are shuffled,
however many distinct points there are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Executors get these functions with the tasks and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def first_rows(rows: pa.Table, features: Sequence[str], k: int, order_by: Sequence[str]) -> pa.Table:
    """The first row of each distinct point, for the k points that come first."""
    ordered = rows.sort_by([(c, "ascending") for c in order_by])
    numbered = ordered.select(features).append_column("_nth", pa.array(range(len(ordered)), pa.int64()))
    firsts = numbered.group_by(features).aggregate([("_nth", "min")])["_nth_min"]
    return ordered.take(sorted(firsts.to_pylist())[:k])


def first_k_per_task(points: DataFrame, features: Sequence[str], k: int, order_by: Sequence[str]) -> DataFrame:
    """Each task's own first k distinct points, with the order columns of their first occurrence there."""
    narrow = points.select(*features, *order_by)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            kept = first_rows(pa.Table.from_batches([*kept, batch]), list(features), k, order_by).combine_chunks().to_batches()
        yield from kept

    return narrow.mapInArrow(keep, narrow.schema)


def first_k_distinct(points: DataFrame, features: Sequence[str], k: int, order_by: Sequence[str]) -> DataFrame:
    """Seeds ``(cluster_id, <features>, <order_by columns of the first occurrence>)``.

    ``cluster_id`` numbers seeds 0, 1, .. by first appearance.  Fewer than k rows come back only
    when fewer distinct points exist; repeated points never take a slot.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    merged = first_k_per_task(points, features, k, order_by).groupBy(*features).agg(F.min(F.struct(*order_by)).alias("_first"))
    firsts = merged.orderBy("_first").limit(k)
    return firsts.select(
        (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias("cluster_id"),
        *features,
        *[F.col("_first")[c].alias(c) for c in order_by],
    )
