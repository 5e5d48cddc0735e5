"""Small groups of similarly sized places, to compare each place with its peers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.jobs.common import ORDER, PLACES, POPULATION, lines
from sparkmeans.operators.features import valid_line_points
from sparkmeans.operators.rows import keep_where
from sparkmeans.plans.fit import label
from sparkmeans.plans.fit_log import fit_with_log
from sparkmeans.session import job_output

SIZES_PER_GROUP = 10


def peer_groups(places: DataFrame, position: Sequence[int], log_path: str) -> DataFrame:
    """Group places by the number at ``position`` of their lines, with a group for every ten distinct sizes.

    Places without a size above zero are left out.  The centroids of each round are saved at ``log_path``; after a stop
    the next call goes on from there.  A group's size and mean are summed in every task before they
    are joined to its places, so a group that holds most places needs no task of its own.
    """
    points, (size,) = valid_line_points(places, position)
    sized = keep_where(points.select(*ORDER, size), F.col(size) > 0)
    groups = -(-sized.select(size).distinct().count() // SIZES_PER_GROUP)
    model = fit_with_log(sized, [size], max(1, groups), ORDER, log_path, train_ties="highest")
    labelled = label(sized, [size], model)
    peers = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("peers"), F.avg(size).alias("peer_mean"))
    return labelled.join(peers, "cluster_id").select(*ORDER, F.col(size).alias("population"), "cluster_id", "peers", "peer_mean")


def peer_places_by_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every populated place with its peers; the number of groups grows with the gazetteer."""
    return peer_groups(lines(spark, tables_dir, PLACES), POPULATION, job_output(spark, "peer_places_by_population", tables_dir) + "/rounds")
