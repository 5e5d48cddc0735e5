"""Customer segments from order history, with the clustering rules of the nD fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.plans.fit import fit, label
from sparkmeans.session import checkpoint_dir, job_output
from sparkmeans.sources.models import centers_frame
from sparkmeans.sources.tables import read_table
from sparkmeans.sources.versions import write_version

MEASURES = ["recency_days", "orders", "spend"]
MICROS_PER_DAY = 86_400_000_000


def order_measures(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer the days since the last order (up to the latest of all), the number of orders and their total.

    Orders without a date or a finite price don't count.  Orders are summed before the join, so a customer who
    placed most of them is no burden on it.
    """
    checkpoint_dir(customers.sparkSession)
    usable = orders.where(F.col("o_orderdate").isNotNull() & (F.abs("o_totalprice") < float("inf")))
    sums = usable.groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.max(F.unix_micros(F.col("o_orderdate").cast("timestamp"))).alias("last"), F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("spend")
    )
    known = customers.select("c_custkey").join(sums, "c_custkey", "left").checkpoint()
    latest = known.agg(F.max("last")).first()[0]
    days = (F.lit(latest) - F.col("last")) / F.lit(float(MICROS_PER_DAY))
    return known.select("c_custkey", days.alias("recency_days"), F.coalesce("orders", F.lit(0)).alias("orders"), "spend")


def segments(customers: DataFrame, orders: DataFrame, k: int, model_path: str) -> DataFrame:
    """Every customer's measures and segment; those without usable orders have none.

    Each measure counts in its own standard deviations, and higher is better.  The centroids are saved with the
    means and deviations, which new customers need to be compared with them.
    """
    spark = customers.sparkSession
    measured = order_measures(customers, orders)
    active = measured.where("orders > 0")
    stats = active.agg(*[f(m) for m in MEASURES for f in (F.avg, F.stddev_pop)]).first()
    means, deviations = [s or 0.0 for s in stats[::2]], [s or 0.0 for s in stats[1::2]]
    names = [f"x{i}" for i in range(len(MEASURES))]
    signs = [-1.0, 1.0, 1.0]
    scores = [
        F.when(F.col("orders") > 0, (F.col(m) - mean) / F.lit(sign * deviation) if deviation else F.lit(0.0)).alias(n)
        for m, n, mean, deviation, sign in zip(MEASURES, names, means, deviations, signs)
    ]
    scored = measured.select("*", *scores)
    model = fit(scored.where("orders > 0"), names, k, ["c_custkey"])
    saved = centers_frame(spark, model.centers).withColumns({"means": F.lit(means), "deviations": F.lit(deviations)})
    write_version(saved, model_path)
    return label(scored, names, model).select("c_custkey", *MEASURES, "cluster_id")


def segment_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four customer segments by how recently, how often and how much they buy."""
    tables = [read_table(spark, tables_dir, name) for name in ("customer", "orders")]
    return segments(*tables, 4, job_output(spark, "segment_customers", tables_dir))
