"""Exact duplicates by sorting contents.

Texts are normalised (each run of ASCII white space counts as one space) and range-partitioned by
their first characters and digest with sampled splitters.  Each partition is sorted externally, so
that equal texts become neighbours; neighbours are compared in full, and of equal ones the row with
the smallest id stays.

A text that holds a large share of all rows would fill one partition.  Texts with more than ``ROWS_PER_RUN``
rows are therefore counted beforehand with partial sums in every task, and their rows are spread over many runs by
a salt.  Of these the ``HOT_TEXTS`` most repeated are broadcast; any further one has less than that part of all
rows, and is left to the sort like all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmeans.llm.frames import column, payload, unpacked

HOT_TEXTS = 10_000
ROWS_PER_RUN = 256
# Runs of ASCII white space that are not already a single space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; empty for a missing one."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def mark_exact_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Rows without a key stay only where their whole group has none.  Of rows that repeat the same
    key and text, one stays.
    """
    outputs = ("keep_id", "group_size", "kept", "text_sha256")
    digested = docs.select(
        *payload(docs, outputs), column(key).alias("id"), normalised(column(text)).alias("content")
    ).withColumn("digest", F.sha2("content", 256))
    hot = (
        digested.groupBy("digest")
        .agg(F.min("id").alias("hot_id"), F.count(F.lit(1)).alias("hot_size"))
        .where(F.col("hot_size") > ROWS_PER_RUN)
        .orderBy(F.desc("hot_size"), "digest")
        .limit(HOT_TEXTS)
    )
    keys = ["head", "digest", "salt"]
    sorted_runs = (
        digested.join(F.broadcast(hot), "digest", "left")
        .withColumns({
            "head": F.substring("content", 1, 24),
            "salt": F.when(F.col("hot_size").isNotNull(), F.pmod(F.xxhash64("id"), F.expr(f"hot_size div {ROWS_PER_RUN} + 1"))).otherwise(0),
        })
        .repartitionByRange(*keys)
    )
    equal = Window.partitionBy(*keys, "content")
    in_order = equal.orderBy(F.asc_nulls_last("id"))
    return (
        sorted_runs.select(
            *[c for c in sorted_runs.columns if c.startswith("_row_")], "id", "digest",
            F.when(F.col("hot_size").isNull(), F.first("id").over(in_order)).otherwise(F.col("hot_id")).alias("keep_id"),
            F.coalesce("hot_size", F.count(F.lit(1)).over(equal)).alias("group_size"),
            F.row_number().over(in_order).alias("nth"),
        )
        .select(
            *unpacked(docs, outputs), "keep_id", "group_size",
            ((F.col("nth") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document that stays for its text and the size of its group."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return mark_exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
