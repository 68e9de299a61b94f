"""Sensor message jobs: parsing, quarantine, stock levels, footfall and data-quality reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.jobs.purchases import landed_purchases
from caisse.operators import footfall, quality, sales, sensors, stock
from caisse.operators.purchases import sold_lines
from caisse.session import table_path
from caisse.sources.files import overwrite_partitions, overwrite_table
from caisse.sources.tables import read_table
from caisse.sources.versioned import publish_version, read_current


def accepted_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed sensor events from the landed broker records (no write)."""
    return sensors.sensor_events(read_table(spark, base_dir, "messages_capteurs"))


def parse_sensor_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse landed sensor records into stock and footfall event tables, quarantine the rest.

    The records are parsed once and kept (memory, then disk) for the three
    writes: stock events, footfall events (each partitioned by event day,
    dynamic overwrite) and the quarantine.  Returns both event tables read back.
    """
    checked = sensors.parsed(sensors.distinct_records(read_table(spark, base_dir, "messages_capteurs")))
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        events, rejected = sensors.split_checked(checked)
        events = events.withColumn("jour", F.to_date("event_at"))
        stock_path = table_path(spark, "stock_events", base_dir)
        foot_path = table_path(spark, "footfall_events", base_dir)
        overwrite_partitions(sensors.stock_events(events), stock_path, ["jour"])
        overwrite_partitions(sensors.footfall_events(events), foot_path, ["jour"])
        overwrite_table(rejected, table_path(spark, "sensor_quarantine", base_dir))
    finally:
        checked.unpersist()
    return (spark.read.parquet(stock_path).select(*sensors.EVENT_COLUMNS)
            .unionByName(spark.read.parquet(foot_path).select(*sensors.EVENT_COLUMNS)))


def quarantine_sensor_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed sensor record that cannot be accepted, with the first failed check."""
    return sensors.sensor_quarantine(read_table(spark, base_dir, "messages_capteurs"))


def latest_stock_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current stock level of each product in each store."""
    return stock.latest_stock_levels(sensors.stock_events(accepted_events(spark, base_dir)))


def _hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return footfall.footfall_hourly_by_store(sensors.footfall_events(accepted_events(spark, base_dir)),
                                             read_table(spark, base_dir, "camera"))


def footfall_hourly_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitors per store per hour of event time, late events included."""
    return _hourly(spark, base_dir)


def footfall_sliding_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitors per store over one-hour windows sliding every fifteen minutes."""
    return footfall.footfall_sliding_windows(sensors.footfall_events(accepted_events(spark, base_dir)),
                                             read_table(spark, base_dir, "camera"))


def footfall_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity sessions of each camera, separated by thirty minutes of silence."""
    return footfall.footfall_sessions(sensors.footfall_events(accepted_events(spark, base_dir)))


def footfall_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store hours far from the store's usual count for that hour of the week."""
    return footfall.footfall_anomalies(_hourly(spark, base_dir).select("magasin_id", "window_start", "visitors"))


def conversion_by_store_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases per visitor for each store and hour."""
    return footfall.conversion_by_store_hour(landed_purchases(spark, base_dir), _hourly(spark, base_dir))


def store_daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily scorecard per store; written by day (dynamic overwrite) and returned read back."""
    kpis = footfall.store_daily_kpis(sales.daily_sales_by_store(landed_purchases(spark, base_dir)),
                                     _hourly(spark, base_dir), read_table(spark, base_dir, "magasin"))
    target = table_path(spark, "store_daily_kpis", base_dir)
    overwrite_partitions(kpis.withColumn("jour", F.col("day")), target, ["jour"])
    return spark.read.parquet(target).select(*kpis.columns)


def referential_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """References that point to no dimension row, for every reference the data carries."""
    def t(name: str) -> DataFrame:
        return read_table(spark, base_dir, name)

    camera = t("camera")
    counted = [
        quality.references(t("achat"), {"achat.client_id": "client_id", "achat.magasin_id": "magasin_id"},
                           ("achat.details.produit_id", "details.produit_id")),
        quality.references(t("contacts"), {"contacts.client_id": "client_id"}),
        quality.references(camera, {"camera.magasin_id": "magasin_id"}),
        quality.event_references(accepted_events(spark, base_dir)),
    ]
    targets = {
        "achat.client_id": "client", "achat.magasin_id": "magasin", "achat.details.produit_id": "produit",
        "contacts.client_id": "client", "camera.magasin_id": "magasin", "stock.capteur_id": "capteur",
        "stock.produit_id": "produit", "stock.magasin_id": "magasin", "footfall.camera_id": "camera",
    }
    keys = {name: t(name).select(f"{name}_id") for name in ("client", "magasin", "produit", "capteur")}
    return quality.referential_integrity(counted, targets, keys | {"camera": camera.select("camera_id")})


def stock_depletion_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each product of a store will run out at its recent rate of sale."""
    return stock.stock_depletion_forecast(sensors.stock_events(accepted_events(spark, base_dir)),
                                          sold_lines(landed_purchases(spark, base_dir)))


def stock_sales_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units missing from the shelves of each store that no sale explains."""
    return stock.stock_sales_reconciliation(sensors.stock_events(accepted_events(spark, base_dir)),
                                            sold_lines(landed_purchases(spark, base_dir)),
                                            read_table(spark, base_dir, "produit"))


def offset_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replays and missing offsets per sensor topic partition."""
    return quality.offset_gap_report(read_table(spark, base_dir, "messages_capteurs"))


def late_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late records reach the broker, per topic and lateness band."""
    return quality.late_event_report(
        quality.purchase_lateness(landed_purchases(spark, base_dir))
        .unionByName(quality.sensor_lateness(accepted_events(spark, base_dir))))


def silent_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensors and cameras that never report or fall silent for more than a day."""
    return quality.silent_devices(accepted_events(spark, base_dir), read_table(spark, base_dir, "capteur"),
                                  read_table(spark, base_dir, "camera"))


def merge_stock_table(spark: SparkSession, root: str, batch_events: DataFrame) -> DataFrame:
    """Upsert a batch of stock events into the current-stock table under ``root``.

    New keys are inserted, present keys replaced only by a newer reading;
    the merged table is published as a new version (readers switch at once)
    and returned.  Merging the same batch again gives the same table.
    """
    incoming = sensors.stock_events(batch_events)
    current = read_current(spark, root, "levels")
    merged = stock.newest_readings(incoming) if current is None else stock.merge_levels(current, incoming)
    version = publish_version(spark, root, {"levels": merged})
    return spark.read.parquet(f"{root}/{version}/levels").select(*stock.LEVEL_COLUMNS)


def seed_stock_table(spark: SparkSession, root: str, events: DataFrame) -> None:
    """Publish the current-stock table computed from ``events`` (its first version)."""
    publish_version(spark, root, {"levels": stock.newest_readings(sensors.stock_events(events))})


def low_stock_alerts(spark: SparkSession, base_dir: str, threshold: int = 10) -> DataFrame:
    """Each time a store's stock of a product falls to ``threshold`` or below."""
    return stock.low_stock_alerts(sensors.stock_events(accepted_events(spark, base_dir)), threshold)


def replenishment_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many units of each product to send to each store, sharing stock that does not cover all needs."""
    sold = sold_lines(landed_purchases(spark, base_dir))
    levels = stock.latest_stock_levels(sensors.stock_events(accepted_events(spark, base_dir)))
    return stock.replenishment_plan(stock.stock_positions(levels, sold), sold, read_table(spark, base_dir, "magasin"),
                                    read_table(spark, base_dir, "produit"))
