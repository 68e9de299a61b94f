"""Purchases of one customer in different stores within minutes: a copied or shared account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds


def store_hops(purchases: DataFrame, minutes: int = 10) -> DataFrame:
    """Purchases made at most ``minutes`` after one of the same customer in another store.

    Purchases at the same time in different stores count both.  Each gives one row,
    however many others match.

    Customers are read hour by hour, so that a busy one is no single task.  The last
    minutes of an hour are also read with the next.  Inside an hour, each purchase looks
    back at the latest one in another store only: no pairs are made.
    """
    window = minutes * 60_000_000
    length = max(HOUR, window)
    at, hour = F.unix_micros("achat_le"), F.col("_hour")
    timed = purchases.select("purchase_id", "client_id", "magasin_id", "achat_le", at.alias("_at"),
                             F.floor(at / length).alias("_hour"))
    both = F.array(hour, hour + 1)
    read = timed.withColumn("_read", F.explode(F.when((hour + 1) * length - F.col("_at") <= window, both)
                                               .otherwise(F.array(hour))))
    order = Window.partitionBy("client_id", "_read").orderBy("_at", "magasin_id")
    moved = F.when(F.col("magasin_id") != F.lag("magasin_id").over(order), F.lag("_at").over(order))
    elsewhere = F.last("_moved", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    same_time = Window.partitionBy("client_id", "_read", "_at")
    stores = F.min("magasin_id").over(same_time) != F.max("magasin_id").over(same_time)
    return (read.withColumn("_moved", moved).withColumn("_elsewhere", elsewhere).withColumn("_together", stores)
            .where((F.col("_read") == hour) & (F.col("_together") | (F.col("_at") - F.col("_elsewhere") <= window)))
            .select("purchase_id", "client_id", "magasin_id", "achat_le"))
