"""Keeping intermediate tables, and broadcasting a join side only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.session import fresh_path, work_dir

#: Most rows of a few numbers each that are sent to every executor (about 50 MB).
MOST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """``df``, computed once, with a broadcast hint if it has at most ``most_rows`` rows.

    A larger one is left to a shuffled join.  The rows must be narrow.
    """
    work_dir(df.sparkSession)
    kept = df.checkpoint()
    return F.broadcast(kept) if kept.count() <= most_rows else kept


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder, where it survives lost executors."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
