"""Whole-file clustering: lines in; labelled lines and the fitted model out.

``cluster_lines`` drops lines whose used fields are not usable numbers, fits the model, saves
it beside the output (replacing the previous one), labels every valid line (repeats kept) and
writes ``<line>,<cluster_id>`` as headerless text ordered by cluster id, then input order.

The ordering is a distributed range sort: Spark samples the sort keys, range-partitions the
rows and sorts each part, so the written part files are in order and no task holds more than
its range.  ``with_positions`` numbers the sorted rows without a single-partition window: the
sorted rows are checkpointed, each part's row count is taken, and the running totals of the
(few) part counts are joined back by part id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmeans.operators.features import valid_line_points
from sparkmeans.plans.fit import ClusterModel, Round, fit, label
from sparkmeans.session import checkpoint_dir, overlapping
from sparkmeans.sources.lines import ORDER_COLUMNS
from sparkmeans.sources.models import centers_frame, read_centers, saved_positions

ORDER = list(ORDER_COLUMNS)


def check_output(output_path: str, input_path: str | None) -> None:
    """Refuse an output folder that is the input, inside it or around it."""
    if not output_path:
        raise ValueError("output path is empty")
    if input_path and overlapping(SparkSession.active(), output_path, input_path):
        raise ValueError(f"output {output_path!r} overlaps input {input_path!r}")


def labelled_lines(df: DataFrame, cluster_col: str = "cluster_id") -> DataFrame:
    """Add ``labeled_line``: the line unchanged, a comma and the cluster id."""
    return df.select("*", F.concat_ws(",", F.col("line"), F.col(cluster_col).cast("string")).alias("labeled_line"))


def sort_for_output(df: DataFrame) -> DataFrame:
    """Global order: cluster id, then input order (file name, byte offset)."""
    return df.orderBy("cluster_id", *ORDER)


def write_text(df: DataFrame, path: str) -> None:
    """Write ``labeled_line`` as headerless text, replacing ``path``; part files keep the order."""
    df.select("labeled_line").write.mode("overwrite").text(path)


def with_positions(sorted_df: DataFrame) -> DataFrame:
    """Add ``position``: the 1-based rank of each row in the DataFrame's sort order."""
    spark = sorted_df.sparkSession
    checkpoint_dir(spark)
    cut = sorted_df.checkpoint(eager=True)
    tagged = cut.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id() % F.lit(1 << 33)).alias("_idx"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    # One row per partition of the sorted data: a small, bounded table.
    joined = tagged.join(F.broadcast(offsets), "_part")
    position = F.coalesce(F.col("_before"), F.lit(0)) + F.col("_idx") + 1
    return joined.select(*[c for c in cut.columns], position.cast("long").alias("position"))


def cluster_lines(
    spark: SparkSession,
    lines: DataFrame,
    positions: Sequence[int],
    k: int,
    output_path: str,
    *,
    input_path: str | None = None,
    max_iter: int = 300,
    tol: float = 0.1,
    model: ClusterModel | None = None,
    on_round: Callable[[Round], None] | None = None,
) -> tuple[ClusterModel, DataFrame]:
    """Cluster ``lines`` on the fields at ``positions`` and write the labelled text.

    One position selects the 1D rules (highest id wins training ties), several the nD rules.
    The model is saved as Parquet at ``<output_path>_model``, with the positions it was fitted on, and how its
    centroids moved in each round at ``<output_path>_rounds``.  Returns the model and the
    labelled rows ``(file_name, byte_offset, labeled_line, cluster_id)``.  A given ``model``
    (from an equal request) skips the fit.
    """
    check_output(output_path, input_path)
    if k < 1:
        raise ValueError("k must be at least 1")
    points, names = valid_line_points(lines, positions)
    ties = "highest" if len(names) == 1 else "lowest"
    if model is None:
        model = fit(points, names, k, ORDER, train_ties=ties, max_iter=max_iter, tol=tol, on_round=on_round)
    fitted = centers_frame(spark, model.centers).withColumn("positions", F.lit(list(positions)))
    fitted.write.mode("overwrite").parquet(output_path + "_model")
    model.moves_frame(spark).coalesce(1).write.mode("overwrite").parquet(output_path + "_rounds")
    labelled = labelled_lines(label(points, names, model))
    out = labelled.select("file_name", "byte_offset", "labeled_line", "cluster_id")
    write_text(sort_for_output(out), output_path)
    return model, out


def label_new_lines(
    spark: SparkSession,
    lines: DataFrame,
    positions: Sequence[int] | None,
    model_path: str,
    output_path: str,
    *,
    input_path: str | None = None,
) -> DataFrame:
    """Label ``lines`` with a model that :func:`cluster_lines` saved, and write them as it does.

    The fields are those that the model was fitted on; other ``positions`` are refused.  Returns the
    labelled rows ``(file_name, byte_offset, labeled_line, cluster_id)``.
    """
    check_output(output_path, input_path)
    check_output(output_path, model_path)
    centers = read_centers(spark, model_path)
    fitted_on = saved_positions(spark, model_path) or positions
    if fitted_on is None:
        raise ValueError(f"model {model_path!r} does not say which fields it was fitted on")
    positions = list(fitted_on if positions is None else positions)
    if positions != list(fitted_on) or any(len(center) != len(positions) for _, center in centers):
        raise ValueError(f"model {model_path!r} was not fitted on fields {positions}")
    points, names = valid_line_points(lines, positions)
    labelled = labelled_lines(label(points, names, centers))
    out = labelled.select("file_name", "byte_offset", "labeled_line", "cluster_id")
    write_text(sort_for_output(out), output_path)
    return out
