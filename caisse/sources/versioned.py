"""All-or-nothing publication of a set of tables.

Every table of a version is written under ``<root>/<version>/<table>`` first;
only then is a commit marker created under ``<root>/_committed/``.  Readers
resolve the newest committed version, so they see either the previous
version or the whole new one; a failed load leaves no marker and its staged
files are ignored.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from caisse.session import write_marker


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish_version(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Stage every table, then commit the version with one marker written last."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{root}/{version}/{name}")
    write_marker(spark, f"{root}/_committed/{version}", version)
    return version


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """All committed versions under ``root``, oldest first."""
    hpath, fs = _fs(spark, f"{root}/_committed")
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    return sorted(n for n in names if not n.startswith((".", "_")))


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version under ``root``, or None."""
    return (committed_versions(spark, root) or [None])[-1]


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Table ``table`` of the current version, or None before the first commit."""
    version = current_version(spark, root)
    if version is None:
        return None
    return spark.read.parquet(f"{root}/{version}/{table}")
