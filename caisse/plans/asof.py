"""Looking up which version of something was valid at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_as_of(events: DataFrame, versions: DataFrame, key: str, at: str, since: str, version: str,
                  out: str) -> DataFrame:
    """``events`` with ``out``: the greatest ``version`` of the same ``key`` that began at ``at`` or before.

    Version numbers of a key must rise with ``since``.  Every event stays exactly once;
    without a version, ``out`` is null.

    Versions are looked up by key and day: what began on earlier days is one number, so
    only versions of the event's own day are compared with its time.  A busy key is
    spread over its days.
    """
    begun = F.struct(F.col(since).alias("since"), F.col(version).alias("version"))
    changes = (versions.select(key, F.to_date(since).alias("_day"), begun.alias("_begun"))
               .groupBy(key, "_day").agg(F.max("_begun.version").alias("_last"), F.collect_list("_begun").alias("_begun")))
    days = events.select(key, F.to_date(at).alias("_day")).where(F.col(key).isNotNull()).distinct()
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    known = (days.join(changes, [key, "_day"], "full").withColumn("_before", F.max("_last").over(earlier))
             .where(F.col("_before").isNotNull() | F.col("_begun").isNotNull())
             .select(key, "_day", "_before", "_begun"))
    today = F.array_max(F.transform(F.filter("_begun", lambda v: v["since"] <= F.col(at)), lambda v: v["version"]))
    return (events.withColumn("_day", F.to_date(at)).join(known, [key, "_day"], "left")
            .select(*events.columns, F.greatest("_before", today).alias(out)))
