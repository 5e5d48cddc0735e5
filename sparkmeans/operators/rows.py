"""Row selection on computed columns without recomputing them.

Catalyst pushes a ``Filter`` below the ``Project`` that computes its condition and inlines the
computation into the filter, where generated code does not share common subexpressions.  For a
condition on parsed fields that means parsing every line twice or more.  ``keep_if`` instead
expands each row 1 or 0 times with a generator (``explode(array_repeat(true, n))``), which the
optimizer leaves above the projection: the parse is computed once, with shared
subexpressions, the generator runs inside whole-stage code generation, and columns that later
steps do not use are still pruned from the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_if(df: DataFrame, flag: str, drop_flag: bool = True) -> DataFrame:
    """Rows of ``df`` whose boolean column ``flag`` is true (NULL counts as false)."""
    copies = F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0))
    kept = df.select("*", F.explode(F.array_repeat(F.lit(True), copies)).alias("_kept")).drop("_kept")
    return kept.drop(flag) if drop_flag else kept


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` (over its computed columns) holds."""
    copies = F.when(condition, F.lit(1)).otherwise(F.lit(0))
    return df.select("*", F.explode(F.array_repeat(F.lit(True), copies)).alias("_kept")).drop("_kept")
