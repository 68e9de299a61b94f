"""Data-quality reports: orphan references, offset gaps, lateness, silent devices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions.timefmt import seconds_between
from caisse.operators.sensors import is_stock_event
from caisse.plans.gaps import gap_summary


def _reference(relation: str, value: Column) -> Column:
    return F.struct(F.lit(relation).alias("relation"), value.cast("bigint").alias("id"))


def _count_references(source: DataFrame, references: Column) -> DataFrame:
    return (source.select(F.explode(references).alias("r"))
            .groupBy("r.relation", "r.id").agg(F.count(F.lit(1)).alias("n")))


def references(source: DataFrame, single: dict[str, str], lines: tuple[str, str] | None = None) -> DataFrame:
    """References held by ``source``, counted per ``relation`` and ``id`` in one pass over it.

    ``single`` names the column of each relation.  ``lines`` is a relation with
    an expression for an array of ids, each of which counts.
    """
    pairs = F.array(*[_reference(relation, F.col(column)) for relation, column in single.items()])
    if lines:
        ids = F.coalesce(F.expr(lines[1]), F.array().cast("array<bigint>"))
        pairs = F.concat(pairs, F.transform(ids, lambda x: _reference(lines[0], x)))
    return _count_references(source, pairs)


def event_references(events: DataFrame) -> DataFrame:
    """References of accepted sensor events, counted as by ``references``; each message is parsed once."""
    stock = F.array(*[_reference(f"stock.{c}", F.col(c)) for c in ("capteur_id", "produit_id", "magasin_id")])
    footfall = F.array(_reference("footfall.camera_id", F.col("camera_id")))
    return _count_references(events, F.when(is_stock_event(), stock).otherwise(footfall))


def referential_integrity(counted: list[DataFrame], targets: dict[str, str],
                          dimensions: dict[str, DataFrame]) -> DataFrame:
    """Non-null references, orphans and NULLs of every relation in ``targets``.

    ``counted`` are results of ``references``, ``targets`` names the dimension
    of each relation, and ``dimensions`` has a frame of one key column for each
    name.  The join sees one row per relation and distinct id, and a relation
    without references has a row of zeros.
    """
    spark = counted[0].sparkSession
    relations = spark.createDataFrame(list(targets.items()), "relation string, dimension string")
    refs = reduce(DataFrame.unionByName, counted).join(F.broadcast(relations), "relation")  # one row per relation
    keys = reduce(DataFrame.unionByName, [
        keys.select(F.lit(name).alias("dimension"), F.col(keys.columns[0]).cast("bigint").alias("id"))
        for name, keys in dimensions.items()]).distinct().withColumn("known", F.lit(True))
    found = refs.join(keys, ["dimension", "id"], "left")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    sums = found.groupBy("relation").agg(
        total(F.col("id").isNotNull()).alias("n_refs"),
        total(F.col("id").isNotNull() & F.col("known").isNull()).alias("n_orphans"),
        total(F.col("id").isNull()).alias("n_null"))
    return (relations.select("relation").join(sums, "relation", "left")
            .na.fill(0, ["n_refs", "n_orphans", "n_null"]))


def offset_gap_report(messages: DataFrame) -> DataFrame:
    """Replays and never-landed offsets per topic partition."""
    return (messages.groupBy("topic", "kafka_partition")
            .agg(F.min("kafka_offset").alias("min_offset"), F.max("kafka_offset").alias("max_offset"),
                 F.count(F.lit(1)).alias("n_rows"), F.countDistinct("kafka_offset").alias("n_distinct"),
                 F.min("horodatage").alias("first_at"), F.max("horodatage").alias("last_at"))
            .select("topic", "kafka_partition", "min_offset", "max_offset", "n_rows", "n_distinct",
                    (F.col("n_rows") - F.col("n_distinct")).alias("n_replayed"),
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_distinct")).alias("n_missing"),
                    "first_at", "last_at"))


def lateness_band(seconds: Column) -> Column:
    return (F.when(seconds < 0, "negative").when(seconds < 1, "<1s").when(seconds < 60, "1s-1min")
            .when(seconds < 3600, "1min-1h").when(seconds < 86400, "1h-1d").otherwise(">=1d"))


def late_event_report(lateness: DataFrame) -> DataFrame:
    """Records per topic and lateness band, with the band's share and maximum lateness.

    ``lateness`` holds ``topic`` and ``lateness_s`` (receipt minus event time, seconds).
    """
    banded = lateness.withColumn("band", lateness_band(F.col("lateness_s")))
    counts = (banded.groupBy("topic", "band")
              .agg(F.count(F.lit(1)).alias("n_records"), F.max("lateness_s").alias("max_lateness_s")))
    topic_total = F.sum("n_records").over(Window.partitionBy("topic"))
    return counts.select("topic", "band", "n_records", (F.col("n_records") / topic_total).alias("share"),
                         "max_lateness_s")


def purchase_lateness(purchases: DataFrame) -> DataFrame:
    return purchases.select(F.lit("transactions").alias("topic"),
                            seconds_between(F.col("recu_le"), F.col("achat_le")).alias("lateness_s"))


def sensor_lateness(events: DataFrame) -> DataFrame:
    return events.select("topic", seconds_between(F.col("horodatage"), F.col("event_at")).alias("lateness_s"))


def silent_devices(events: DataFrame, capteur: DataFrame, camera: DataFrame,
                   silence_h: float = 24.0) -> DataFrame:
    """Sensors and cameras that never report or have a gap of more than ``silence_h`` hours."""
    device_events = (events.select(
        F.when(F.col("capteur_id").isNotNull(), F.lit("capteur")).otherwise(F.lit("camera")).alias("device_kind"),
        F.coalesce("capteur_id", "camera_id").alias("device_id"), "event_at"))
    stats = (gap_summary(device_events, ["device_kind", "device_id"], "event_at")
             .withColumnRenamed("last_at", "last_event_at"))
    known = (capteur.select(F.lit("capteur").alias("device_kind"), F.col("capteur_id").alias("device_id"))
             .unionByName(camera.select(F.lit("camera").alias("device_kind"), F.col("camera_id").alias("device_id"))))
    devices = known.join(stats, ["device_kind", "device_id"], "full")
    n = F.coalesce("n_events", F.lit(0)).cast("bigint")
    return devices.select("device_kind", "device_id", n.alias("n_events"), "last_event_at", "max_gap_h",
                          ((n == 0) | F.coalesce(F.col("max_gap_h") > silence_h, F.lit(False))).alias("silent"))
