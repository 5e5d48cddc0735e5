"""Fits that go on after a stop: every round is saved, and a rerun begins with the round after the last one saved."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkmeans.plans.fit import ClusterModel, Round, fit
from sparkmeans.sources.versions import versions, write_version

SCHEMA = "round int, shift double, cluster_id int, center array<double>"
FINISHED = "finished"


def saved_rounds(spark: SparkSession, log_path: str) -> list[Round]:
    """The rounds of a fit that has not finished, from its seeds on; none if the last one has."""
    known = versions(spark, log_path)
    ends = [i for i, (_, note) in enumerate(known) if note == FINISHED]
    paths = [path for path, _ in known[ends[-1] + 1 if ends else 0 :]]
    rounds: dict[int, tuple[float | None, list]] = {}
    for r in spark.read.schema(SCHEMA).parquet(*paths).collect() if paths else []:  # k rows a round
        centers = rounds.setdefault(r["round"], (r["shift"], []))[1]
        if r["cluster_id"] is not None:
            centers.append((r["cluster_id"], list(r["center"])))
    return [Round(n, sorted(centers), shift) for n, (shift, centers) in sorted(rounds.items())]


def fit_with_log(points: DataFrame, features: Sequence[str], k: int | None, order_by: Sequence[str] | None, log_path: str, **rules) -> ClusterModel:
    """:func:`sparkmeans.plans.fit.fit` with its rounds saved at ``log_path``.

    After a stop, call it again with the same points and rules: the result is that of a fit without a stop.
    Once a fit has finished, the next call starts a new one.
    """
    spark = points.sparkSession

    def save(step: Round, note: str = "") -> None:
        rows = [(step.round, step.shift, i, center) for i, center in step.centers] or [(step.round, step.shift, None, None)]
        write_version(spark.createDataFrame(rows, SCHEMA).coalesce(1), log_path, note)

    model = fit(points, features, k, order_by, on_round=save, done=saved_rounds(spark, log_path), **rules)
    save(model.history[-1], FINISHED)
    return model
