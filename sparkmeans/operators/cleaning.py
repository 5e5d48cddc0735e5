"""Cleaning lines before a fit: invalid, impossible and repeated ones are set aside with the reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmeans.operators.features import all_present, line_features
from sparkmeans.operators.rows import keep_where
from sparkmeans.session import fresh_folder

PLACE = ["file_name", "byte_offset"]
Bounds = Sequence[tuple[float, float]]


def known_value(name: str, low: float, high: float) -> Column:
    """The value where it lies within its bounds (included), else NULL."""
    return F.when(F.col(name).between(low, high), F.col(name))


def clean_lines(lines: DataFrame, positions: Sequence[int], bounds: Bounds) -> tuple[DataFrame, DataFrame, list[str]]:
    """Lines fit for clustering, those removed, and the names of the parsed fields.

    A line is removed as ``invalid`` where a field is no usable number, as ``out of range`` where one lies outside
    its bounds, and as ``repeated`` where its text has come before, in the order of file name and byte offset.
    Of a row that is stored several times one stays.

    Lines are grouped by their text once, where one that makes up much of the input is reduced within each task.  The
    lines that stay are stored, so later steps don't group again.
    """
    spark = lines.sparkSession
    parsed, names = line_features(lines.select(*PLACE, "line"), positions)
    within = [F.col(n).between(low, high) for n, (low, high) in zip(names, bounds, strict=True)]
    possible = within[0]
    for one in within[1:]:
        possible = possible & one
    judged = parsed.withColumn("reason", F.when(~all_present(names), "invalid").when(~possible, "out of range"))
    usable = keep_where(judged, F.col("reason").isNull())
    texts = usable.groupBy("line").agg(
        F.min(F.struct(*PLACE)).alias("place"), *[F.first(n).alias(n) for n in names], F.count(F.lit(1)).alias("copies")
    )
    stored = fresh_folder(spark, "clean_lines")
    texts.select("place.*", "line", *names, "copies").write.parquet(stored)
    kept = spark.read.parquet(stored)
    again = kept.where("copies > 1").select("line", F.struct(*PLACE).alias("place"))
    sent = usable.select(*PLACE, "line").join(again, "line").groupBy("line", *PLACE, "place").agg(F.count(F.lit(1)).alias("rows"))
    # All rows of a repeated text but one at its first place.
    extra = F.col("rows") - (F.struct(*PLACE) == F.col("place")).cast("int")
    repeated = sent.select(*PLACE, "line", F.explode(F.array_repeat(F.lit(True), extra.cast("int"))).alias("_row")).drop("_row")
    removed = keep_where(judged, F.col("reason").isNotNull()).select(*PLACE, "line", "reason").unionByName(repeated.withColumn("reason", F.lit("repeated")))
    return kept.drop("copies"), removed, names
