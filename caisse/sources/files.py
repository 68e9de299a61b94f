"""Writing Parquet tables: overwrite, append, and dynamic partition overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.session import fresh_path

#: Most keys that are sent to every executor.
MOST_KEYS = 1_000_000


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` (a rerun over the same input leaves it unchanged)."""
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows, creating the table when it is missing; nothing is deduplicated."""
    df.write.mode("append").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions are untouched.

    Rows are gathered by the partition columns first, so a partition gets few
    files.  Spark splits a large one over several tasks.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def snapshot(df: DataFrame, name: str) -> DataFrame:
    """``df`` as it is now, computed once and kept in the shared work folder."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def without_known(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """``rows`` (kept, as they are read twice) whose ``key`` is not in ``known``.

    Where few rows are known, as with replays, only keys are shuffled, not whole rows.
    """
    met = snapshot(rows.select(key).join(known.select(key), key, "left_semi").distinct(), "known-keys")
    return rows.join(F.broadcast(met) if met.count() <= MOST_KEYS else met, key, "left_anti").select(*rows.columns)
