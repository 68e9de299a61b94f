"""Stock levels from sensor readings: current level per store and product, merges, alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2025, 12, 1)
LEVEL_COLUMNS = ["magasin_id", "produit_id", "niveau_stock", "event_at", "capteur_id"]
# Which reading is newer: event time, then broker time, then broker coordinates.
RECENCY = ["event_at", "horodatage", "kafka_partition", "kafka_offset"]


def latest_stock_levels(stock: DataFrame) -> DataFrame:
    """The newest reading of each (store, product): ``LEVEL_COLUMNS``."""
    return newest_readings(stock).select(*LEVEL_COLUMNS)


def newest_readings(stock: DataFrame) -> DataFrame:
    """The newest reading of each (store, product), by event time then broker order,
    with its recency columns (``_horodatage``, ``_kafka_partition``, ``_kafka_offset``) kept
    for later merges.

    A max over a struct ordered by recency: one aggregate with map-side
    partial aggregation, so a busy store is combined before the shuffle and
    no per-key sort of all its readings is needed.
    """
    newest = F.max(F.struct(*RECENCY, "niveau_stock", "capteur_id")).alias("r")
    return (stock.groupBy("magasin_id", "produit_id").agg(newest)
            .select("magasin_id", "produit_id", F.col("r.niveau_stock").alias("niveau_stock"),
                    F.col("r.event_at").alias("event_at"), F.col("r.capteur_id").alias("capteur_id"),
                    *[F.col(f"r.{c}").alias(f"_{c}") for c in RECENCY[1:]]))


def merge_levels(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` stock events into the ``current`` level table (with its recency columns).

    Insert new keys; replace a key only when the new reading is newer.
    Merging the same batch twice gives the same table.
    """
    incoming = newest_readings(batch)
    return newest_readings(
        current.select("magasin_id", "produit_id", "niveau_stock", "event_at", "capteur_id",
                       F.col("_horodatage").alias("horodatage"),
                       F.col("_kafka_partition").alias("kafka_partition"),
                       F.col("_kafka_offset").alias("kafka_offset"))
        .unionByName(incoming.select("magasin_id", "produit_id", "niveau_stock", "event_at", "capteur_id",
                                     F.col("_horodatage").alias("horodatage"),
                                     F.col("_kafka_partition").alias("kafka_partition"),
                                     F.col("_kafka_offset").alias("kafka_offset"))))


def low_stock_alerts(stock: DataFrame, threshold: int = 10) -> DataFrame:
    """Each reading at or below ``threshold`` whose previous reading (same store and product,
    in recency order) is absent or above it."""
    ordered = Window.partitionBy("magasin_id", "produit_id").orderBy(*RECENCY)
    with_prev = stock.withColumn("previous_level", F.lag("niveau_stock").over(ordered))
    return (with_prev.where((F.col("niveau_stock") <= threshold)
                            & (F.col("previous_level").isNull() | (F.col("previous_level") > threshold)))
            .select("magasin_id", "produit_id", "event_at", "niveau_stock", "previous_level"))


def stock_depletion_forecast(stock: DataFrame, sold: DataFrame, days: int = 28) -> DataFrame:
    """When the newest sensed level of each (store, product) will reach zero at the recent rate of sale.

    The rate is the units sold in the last ``days`` days of ``sold``, per day.
    Products that did not sell in that time have a rate of 0 and no end.
    """
    end = sold.select(F.max("achat_le")).scalar()
    recent = (sold.where(F.col("achat_le") > end - F.expr(f"INTERVAL '{days} days'"))
              .groupBy("magasin_id", "produit_id").agg(F.sum("quantite").alias("units")))
    rate = F.coalesce(F.col("units"), F.lit(0)) / F.lit(float(days))
    days_left = F.when(rate > 0, F.col("niveau_stock") / rate)
    empty_at = F.timestamp_micros((F.unix_micros("event_at") + days_left * F.lit(86400e6)).cast("bigint"))
    return (latest_stock_levels(stock).join(recent, ["magasin_id", "produit_id"], "left")
            .select("magasin_id", "produit_id", "niveau_stock", "event_at", rate.alias("units_per_day"),
                    days_left.alias("days_left"), empty_at.alias("empty_at")))


def stock_sales_reconciliation(stock: DataFrame, sold: DataFrame, produit: DataFrame) -> DataFrame:
    """Units that left the shelf according to the sensors, against units sold in the same time.

    One row per (store, product) with two or more readings.  ``units_gone`` adds
    up all falls between consecutive readings, ``units_restocked`` all rises;
    ``units_sold`` counts sales after the first reading up to the last one.
    ``shrinkage`` is what left unsold, and below zero where more was sold than
    the sensors saw go; ``shrinkage_value`` is at catalog price, null without one.
    Readings are ordered inside each day, and days are linked by their ends.
    """
    keys = ["magasin_id", "produit_id"]
    order = F.struct(*RECENCY)
    dated = stock.select(*keys, *RECENCY, "niveau_stock", F.to_date("event_at").alias("day"))
    change = F.col("niveau_stock") - F.lag("niveau_stock").over(Window.partitionBy(*keys, "day").orderBy(*RECENCY))
    by_day = (dated.withColumn("change", change).groupBy(*keys, "day")
              .agg(F.count(F.lit(1)).alias("n"), F.min("event_at").alias("first_at"), F.max("event_at").alias("last_at"),
                   F.min_by("niveau_stock", order).alias("opening"), F.max_by("niveau_stock", order).alias("closing"),
                   F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("gone"),
                   F.sum(F.greatest(F.col("change"), F.lit(0))).alias("restocked")))
    night = F.coalesce(F.col("opening") - F.lag("closing").over(Window.partitionBy(*keys).orderBy("day")), F.lit(0))
    sensed = (by_day.withColumn("night", night).groupBy(*keys)
              .agg(F.sum("n").alias("n_readings"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
                   F.sum(F.col("gone") + F.greatest(-F.col("night"), F.lit(0))).alias("units_gone"),
                   F.sum(F.col("restocked") + F.greatest(F.col("night"), F.lit(0))).alias("units_restocked"))
              .where(F.col("n_readings") > 1))
    in_time = (F.col("achat_le") > F.col("first_at")) & (F.col("achat_le") <= F.col("last_at"))
    units = (sold.select(*keys, "achat_le", "quantite").join(sensed.select(*keys, "first_at", "last_at"), keys)
             .where(in_time).groupBy(*keys).agg(F.sum("quantite").alias("units")))
    shrinkage = F.col("units_gone") - F.col("units_sold")
    return (sensed.join(units, keys, "left").withColumn("units_sold", F.coalesce("units", F.lit(0)))
            .join(produit.select("produit_id", "prix"), "produit_id", "left")
            .select(*keys, "first_at", "last_at", "n_readings", "units_gone", "units_restocked", "units_sold",
                    shrinkage.alias("shrinkage"), (shrinkage * F.col("prix")).alias("shrinkage_value")))


def stock_positions(levels: DataFrame, sold: DataFrame) -> DataFrame:
    """``levels`` (one per store and product) with the units sold after the reading and what should be left."""
    keys = ["magasin_id", "produit_id"]
    later = (sold.join(levels.select(*keys, "event_at"), keys).where(F.col("achat_le") > F.col("event_at"))
             .groupBy(*keys).agg(F.sum("quantite").alias("units_since")))
    return estimated(levels.join(later, keys, "left").withColumn("units_since", F.coalesce("units_since", F.lit(0))))


def estimated(positions: DataFrame) -> DataFrame:
    """Current position per store and product: the newest reading less the units sold since."""
    return positions.select("magasin_id", "produit_id", "niveau_stock", "event_at", "units_since",
                            (F.col("niveau_stock") - F.col("units_since")).alias("estimate"))


def replenishment_plan(positions: DataFrame, sold: DataFrame, magasin: DataFrame, produit: DataFrame,
                       as_of: dt.datetime = DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Units of each product to send to each store that sold more in ``days`` days than it has left.

    Where a product's stock does not cover all needs, stores get their share of it by
    need, rounded down.  The units left over go to the stores that lost most by rounding,
    one each.  All shares are whole-number arithmetic.  A product is shared by at most as
    many rows as there are stores.
    """
    keys, end = ["magasin_id", "produit_id"], F.lit(as_of)
    recent = (sold.where((F.col("achat_le") >= end - F.expr(f"INTERVAL '{days} days'")) & (F.col("achat_le") < end))
              .groupBy(*keys).agg(F.sum("quantite").alias("sold")))
    on_hand = F.greatest(F.coalesce("estimate", F.lit(0)), F.lit(0))
    needs = (recent.join(magasin.select("magasin_id"), "magasin_id", "left_semi")
             .join(produit.where(F.col("stock") > 0).select("produit_id", F.col("stock").cast("bigint")), "produit_id")
             .join(positions.select(*keys, "estimate"), keys, "left")
             .select(*keys, "stock", "sold", on_hand.alias("on_hand"), (F.col("sold") - on_hand).alias("need"))
             .where(F.col("need") > 0))
    product = Window.partitionBy("produit_id")
    shared = (needs.withColumn("total", F.sum("need").over(product))
              .withColumn("share", F.expr("(stock * need) div total"))
              .withColumn("cut", F.expr("(stock * need) % total"))
              .withColumn("left_over", F.col("stock") - F.sum("share").over(product))
              .withColumn("place", F.row_number().over(product.orderBy(F.desc("cut"), "magasin_id"))))
    units = (F.when(F.col("stock") >= F.col("total"), F.col("need"))
             .otherwise(F.col("share") + (F.col("place") <= F.col("left_over")).cast("bigint")))
    return shared.select(*keys, "sold", "on_hand", "need", units.alias("units"))
