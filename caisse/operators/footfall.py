"""Footfall reports from camera counts: hourly and sliding windows, sessions, anomalies, conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions.baskets import iso_weekday


def store_counts(footfall: DataFrame, camera: DataFrame) -> DataFrame:
    """Footfall events with the store of their camera; unknown cameras and removed ones drop out.

    The camera table is a dimension; Spark broadcasts it only when its
    measured size is under the broadcast threshold.
    """
    cams = camera.where(F.col("magasin_id").isNotNull()).select("camera_id", "magasin_id")
    return footfall.select("camera_id", "event_at", "nombre_clients").join(cams, "camera_id", "inner")


def footfall_hourly_by_store(footfall: DataFrame, camera: DataFrame) -> DataFrame:
    """Visitors, events and reporting cameras per store and hour [h, h+1) of event time (UTC).

    Late records count in the hour of their event time.
    """
    counts = store_counts(footfall, camera).withColumn("window_start", F.date_trunc("hour", "event_at"))
    return (counts.groupBy("magasin_id", "window_start")
            .agg(F.sum("nombre_clients").cast("bigint").alias("visitors"),
                 F.count(F.lit(1)).alias("n_events"),
                 F.countDistinct("camera_id").alias("n_cameras"))
            .select("magasin_id", "window_start",
                    (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "visitors", "n_events", "n_cameras"))


def footfall_sliding_windows(footfall: DataFrame, camera: DataFrame,
                             length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Visitors per store over windows of ``length`` starting every ``slide`` (UTC)."""
    counts = store_counts(footfall, camera)
    return (counts.groupBy("magasin_id", F.window("event_at", length, slide).alias("w"))
            .agg(F.sum("nombre_clients").cast("bigint").alias("visitors"),
                 F.count(F.lit(1)).alias("n_events"))
            .select("magasin_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "visitors", "n_events"))


def footfall_sessions(footfall: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Each camera's counts grouped into sessions separated by ``gap`` or more of silence.

    A session ends ``gap`` after its last event.  Sessions are formed per camera
    and day, and those that go on past midnight are joined afterwards, so no task
    sorts all events of a camera.  (Spark's session windows are not used: they
    join events that are exactly ``gap`` apart.)
    """
    silence = F.expr(f"INTERVAL '{gap}'")
    events = footfall.select("camera_id", F.to_date("event_at").alias("day"), F.col("event_at").alias("begin"),
                             (F.col("event_at") + silence).alias("end"), F.lit(1).alias("n_events"),
                             F.col("nombre_clients").alias("visitors"))
    return (_joined_spans(_joined_spans(events, ["camera_id", "day"]), ["camera_id"])
            .select("camera_id", F.col("begin").alias("session_start"), F.col("end").alias("session_end"),
                    F.col("n_events").cast("bigint"), F.col("visitors").cast("bigint")))


def _joined_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Spans ``begin..end`` of each key, joined where one begins before the previous one ends."""
    ordered = Window.partitionBy(*keys).orderBy("begin")
    opens = F.coalesce(F.col("begin") >= F.lag("end").over(ordered), F.lit(True))
    return (spans.withColumn("opens", opens.cast("int")).withColumn("span", F.sum("opens").over(ordered))
            .groupBy(*keys, "span")
            .agg(F.min("begin").alias("begin"), F.max("end").alias("end"), F.sum("n_events").alias("n_events"),
                 F.sum("visitors").alias("visitors"))
            .drop("span"))


def footfall_anomalies(hourly: DataFrame, k: float = 3.0) -> DataFrame:
    """Store hours whose visitors are more than ``k`` standard deviations from the store's
    mean for the same ISO weekday and hour.  Statistics are a grouped aggregate joined back.
    """
    slotted = hourly.select("magasin_id", "window_start", "visitors",
                            iso_weekday(F.col("window_start")).alias("dow"),
                            F.hour("window_start").alias("hod"))
    stats = (slotted.groupBy("magasin_id", "dow", "hod")
             .agg(F.avg(F.col("visitors").cast("double")).alias("slot_mean"),
                  F.stddev_pop(F.col("visitors").cast("double")).alias("slot_sd")))
    z = (F.col("visitors").cast("double") - F.col("slot_mean")) / F.col("slot_sd")
    return (slotted.join(stats, ["magasin_id", "dow", "hod"], "inner")
            .where((F.col("slot_sd") > 0)
                   & (F.abs(F.col("visitors").cast("double") - F.col("slot_mean")) > F.lit(k) * F.col("slot_sd")))
            .select("magasin_id", "window_start", "visitors", "slot_mean", "slot_sd", z.alias("z")))


def conversion_by_store_hour(purchases: DataFrame, hourly: DataFrame) -> DataFrame:
    """Purchases per visitor for each store and hour present in sales or footfall."""
    sales = (purchases.select("magasin_id", F.date_trunc("hour", "achat_le").alias("hour_start"))
             .groupBy("magasin_id", "hour_start").agg(F.count(F.lit(1)).alias("n_purchases")))
    visits = hourly.select("magasin_id", F.col("window_start").alias("hour_start"), "visitors")
    joined = sales.join(visits, ["magasin_id", "hour_start"], "full")
    n = F.coalesce("n_purchases", F.lit(0))
    v = F.coalesce("visitors", F.lit(0))
    return joined.select("magasin_id", "hour_start", n.alias("n_purchases"), v.cast("bigint").alias("visitors"),
                         F.when(v == 0, F.lit(None).cast("double"))
                         .otherwise(n.cast("double") / v.cast("double")).alias("conversion"))


def store_daily_kpis(daily_sales: DataFrame, hourly: DataFrame, magasin: DataFrame) -> DataFrame:
    """One daily scorecard per known store: sales, baskets, visitors, conversion, name and region."""
    visits = (hourly.groupBy("magasin_id", F.to_date("window_start").alias("day"))
              .agg(F.sum("visitors").alias("visitors")))
    sales = daily_sales.select("magasin_id", "day", "n_purchases", "n_customers", "revenue")
    both = sales.join(visits, ["magasin_id", "day"], "full")
    known = both.join(magasin.select("magasin_id", "nom", "region"), "magasin_id", "inner")
    n = F.coalesce("n_purchases", F.lit(0)).cast("bigint")
    v = F.coalesce("visitors", F.lit(0)).cast("bigint")
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)")
    return known.select(
        "magasin_id", "day", "nom", "region", n.alias("n_purchases"),
        F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"),
        revenue.alias("revenue"), v.alias("visitors"),
        F.when(n == 0, F.lit(None).cast("double")).otherwise(revenue.cast("double") / n).alias("avg_basket"),
        F.when(v == 0, F.lit(None).cast("double")).otherwise(n.cast("double") / v).alias("conversion"))
