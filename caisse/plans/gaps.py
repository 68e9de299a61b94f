"""Gaps between consecutive events of a key, without sorting a whole key in one task.

Events are ordered inside (key, day); the days of a key are then linked by
their first and last events alone, one row per key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions.timefmt import hours_between


def gap_summary(events: DataFrame, keys: list[str], time: str) -> DataFrame:
    """Per key: ``n_events``, ``first_at``, ``last_at``, ``min_gap_h`` and ``max_gap_h``.

    Gaps are hours between consecutive events; equal times give 0, and a key
    with a single event has null gaps.  Rows without a time are left out.
    """
    dated = events.where(F.col(time).isNotNull()).select(*keys, F.col(time).alias("_at"),
                                                         F.to_date(time).alias("_day"))
    inside = Window.partitionBy(*keys, "_day").orderBy("_at")
    days = (dated.withColumn("_gap", hours_between(F.col("_at"), F.lag("_at").over(inside)))
            .groupBy(*keys, "_day")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"), F.max("_at").alias("_last"),
                 F.min("_gap").alias("_least"), F.max("_gap").alias("_most")))
    night = hours_between(F.col("_first"), F.lag("_last").over(Window.partitionBy(*keys).orderBy("_day")))
    return (days.withColumn("_night", night).groupBy(*keys)
            .agg(F.sum("_n").alias("n_events"), F.min("_first").alias("first_at"), F.max("_last").alias("last_at"),
                 F.min(F.least("_least", "_night")).alias("min_gap_h"),
                 F.max(F.greatest("_most", "_night")).alias("max_gap_h")))
