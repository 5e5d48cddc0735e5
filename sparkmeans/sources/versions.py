"""Tables that are replaced in one step.

A stored table is a folder of versions, each a complete Parquet table.  A new version is written beside the others,
and only then named by an empty marker file.  Creating that file is the single step that changes what readers
see: whoever stops before it, or loses executors while writing, leaves the earlier version whole.  Unnamed versions
are never read.  Earlier ones stay, so readers that have begun can finish; delete them when no reader
needs them.  Writers of one table take turns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = ".current"


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """The table's complete versions, oldest first, each as its path and the note that was left with it."""
    folder, files = _folder(spark, path)
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    named = sorted(name.split(MARKER) for name in names if MARKER in name and not name.startswith("."))
    return [(f"{path.rstrip('/')}/{name}", note.lstrip("-")) for name, note in named]


def name_version(spark: SparkSession, version: str, note: str = "") -> None:
    """Make a written version the current one."""
    marker, files = _folder(spark, f"{version}{MARKER}" + (f"-{note}" if note else ""))
    files.create(marker, False).close()


def write_version(rows: DataFrame, path: str, note: str = "") -> None:
    """Replace the table at ``path`` by ``rows``, which may be computed from its current version."""
    spark = rows.sparkSession
    last = versions(spark, path)
    number = int(last[-1][0].rsplit("/", 1)[1].split("-")[0]) + 1 if last else 0
    version = f"{path.rstrip('/')}/{number:010d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(version)
    name_version(spark, version, note)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version, or None where the table has none yet; any other failure is raised."""
    known = versions(spark, path)
    return spark.read.parquet(known[-1][0]) if known else None
