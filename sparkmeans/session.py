"""Session helpers: building a session, and the shared folders jobs write to.

Jobs cut lineage with ``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``; a folder is chosen here only when the session has none.  Job outputs
(labelled text, saved models, quarantine tables) go under ``spark.sparkmeans.outputDir`` when it
is set, else under the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.sparkmeans.outputDir"


def build_session(master: str = "local[*]", app_name: str = "sparkmeans", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured the way the library expects (UTC, AQE, no web UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if not yet applied."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.sparkmeans.outputDir``, else beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/sparkmeans-jobs"


def job_output(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Stable output folder of a named job over one input folder.

    Reruns over the same input replace (or merge into) the same output; runs over different
    input folders get different outputs, told apart by a short digest of the input path.
    """
    if source is None:
        return f"{output_root(spark)}/{name}"
    digest = hashlib.sha1(_norm(source).encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{name}/{digest}"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the output root (for staging writes)."""
    return f"{output_root(spark)}/_staging/{name}-{uuid.uuid4().hex}"


def overlapping(spark: SparkSession, a: str, b: str) -> bool:
    """Whether two folders are the same or one lies in the other.

    Spark's file systems qualify both paths first, so ``/x``, ``file:/x`` and ``file:///x`` are one
    folder where the local disk is the default.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    whole = []
    for text in (a, b):
        path = spark._jvm.org.apache.hadoop.fs.Path(text)
        uri = path.getFileSystem(conf).makeQualified(path).toUri()
        whole.append((uri.getScheme(), uri.getAuthority(), os.path.normpath(uri.getPath()).rstrip("/") + "/"))
    return whole[0][:2] == whole[1][:2] and (whole[0][2].startswith(whole[1][2]) or whole[1][2].startswith(whole[0][2]))


def _norm(p: str) -> str:
    if "://" in p:
        scheme, rest = p.split("://", 1)
        if scheme == "file":
            return os.path.normpath("/" + rest.lstrip("/"))
        return scheme + "://" + os.path.normpath(rest)
    return os.path.normpath(os.path.abspath(p))
