"""Shards that each hold the corpus's mixture of sources.

Rows are shuffled within their source by a seeded hash and get the fractional rank
``(rank + start) / rows of the source``, with a seeded start for each source.  Sorted by it, every
stretch of the table holds each source in proportion to its size, so that cutting the sorted table
into equal parts gives shards that match the mixture.  Row counts of shards differ by one at most.

No source is gathered: :func:`sparkmeans.llm.frames.with_rank` sorts buckets of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.llm.frames import column, payload, unpacked, with_rank


def _uniform(*values: Column) -> Column:
    """A double from 0 to below 1 that follows from the values."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(1 << 53))


def interleave_into_shards(rows: DataFrame, shards: int, *, stratum: str = "source", key: str = "doc_id",
                           seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0 without gaps) to every row.

    Rows without a stratum form a stratum of their own, and rows without a key are dealt like all
    others.  Equal rows are told apart only by their slots.  Fewer rows than shards leave
    shards empty.  Pass the columns needed in the shards: all of them are shuffled twice.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    outputs = ("shard", "slot")
    dealt = rows.select(
        *payload(rows, outputs),
        column(stratum).alias("stratum"),
        _uniform(F.lit(seed), column(key)).alias("draw"),
        F.xxhash64(*[column(c) for c in rows.columns]).alias("tie"),
    )
    ranked = with_rank(dealt, ["stratum"], "draw", ["draw", "tie"], "rank", "rows")
    spread = ranked.withColumn(
        "fraction", (F.col("rank") + _uniform(F.lit(seed), F.lit("start"), F.col("stratum"))) / F.col("rows")
    ).drop("rank", "rows")
    placed = with_rank(spread, [], "fraction", ["fraction", "draw", "tie"], "place", "total")
    shard = F.expr(f"place * {shards} div total")
    return placed.withColumn("shard", shard.cast("int")).select(
        *unpacked(rows, outputs),
        "shard",
        F.expr(f"place - (shard * total + {shards - 1}) div {shards}").alias("slot"),
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 24 shards with the corpus's mixture of sources.

    ``size`` is the text's bytes plus 8 for the row's frame; a missing text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleave_into_shards(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
