"""Models that are kept current: each period's fit starts from the last period's centroids.

Cluster ids keep their meaning that way, and adding a period reads that period's rows and the last
saved model, nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.plans.fit import fit
from sparkmeans.sources.models import read_centers
from sparkmeans.sources.versions import versions, write_version

SCHEMA = "period string, cluster_id int, center array<double>, rounds int, converged boolean"


def refresh_model(points: DataFrame, features: Sequence[str], k: int, order_by: Sequence[str], store_path: str, period: str) -> None:
    """Fit a period's own ``points``, from the last saved model if there is one, and save the result as a version.

    Periods are added in ascending order; one that is saved already is refused.  A period without points saves
    nothing, so the next one starts from the model before it.
    """
    spark = points.sparkSession
    saved = versions(spark, store_path)
    if saved and saved[-1][1] >= period:
        raise ValueError(f"period {period!r} does not follow {saved[-1][1]!r}")
    last = read_centers(spark, saved[-1][0]) if saved else None
    model = fit(points, features, k, order_by, init=last)
    if model.centers:
        write_version(model.to_frame(spark).select(F.lit(period).alias("period"), "*").coalesce(1), store_path, period)


def saved_periods(spark: SparkSession, store_path: str) -> DataFrame:
    """The model of every period, one row per period and cluster."""
    paths = [path for path, _ in versions(spark, store_path)]
    return spark.read.schema(SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SCHEMA)
