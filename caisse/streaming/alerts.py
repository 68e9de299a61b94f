"""Low-stock alerts on the sensor stream.

A late reading can change which reading came before another one, so an alert
already raised may have to go.  The stream therefore appends changes to an alert
log: ``change`` is 1 for an alert raised and -1 for one withdrawn.
:func:`standing_alerts` nets them out and equals the batch rule over all readings,
whatever their order.

Each reading is kept, by the day of its event, with the level before it.  A reading
that arrives in order follows the newest one of its store and product, which is kept
apart.  Only late readings need older ones, and only those from their own day on: the
first of these knows the level before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caisse.operators import sensors as sensor_ops
from caisse.session import path_exists
from caisse.streaming.epochs import DAY, EPOCH, days_of, earlier_rows, start_epochs, write_epoch

#: Every so many batches, the newest readings of all stores and products are written again.
FULL = 50
KEYS = ["magasin_id", "produit_id"]
READING = ["event_at", "horodatage", "kafka_partition", "kafka_offset", "niveau_stock"]
STORED = ("magasin_id bigint, produit_id bigint, event_at timestamp, horodatage timestamp, kafka_partition int, "
          "kafka_offset bigint, niveau_stock int")
ALERT = ["magasin_id", "produit_id", "event_at", "niveau_stock", "previous_level"]


def _newest(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*KEYS).agg(F.max(F.struct(*READING)).alias("r")).select(*KEYS, "r.*")


def _newest_before(spark: SparkSession, path: str, epoch_id: int) -> DataFrame:
    """The newest reading of each store and product in the batches before ``epoch_id``."""
    if epoch_id <= 0 or not path_exists(spark, path):
        return spark.createDataFrame([], STORED)
    last_full = (epoch_id - 1) // FULL * FULL
    return _newest(spark.read.schema(f"{STORED}, {EPOCH} long").parquet(path)
                   .where((F.col(EPOCH) >= last_full) & (F.col(EPOCH) < epoch_id)))


def _linked(new: DataFrame, known: DataFrame) -> DataFrame:
    """New readings with the level before each, and ``known`` ones that now follow another level.

    ``known`` has, of each store and product, all readings from some time on.
    """
    columns = [*KEYS, *READING, "known", "old_level"]
    rows = (new.withColumns({"known": F.lit(False), "old_level": F.lit(None).cast("int")}).select(*columns)
            .unionByName(known.withColumn("known", F.lit(True)).select(*columns)))
    order = Window.partitionBy(*KEYS).orderBy(*READING)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before_all = F.first(F.when(F.col("known"), F.struct("old_level")), ignorenulls=True).over(whole)["old_level"]
    return (rows.withColumn("previous_level", F.coalesce(F.lag("niveau_stock").over(order), before_all))
            .where(~F.col("known") | ~F.col("previous_level").eqNullSafe(F.col("old_level"))))


def _changes(linked: DataFrame, threshold: int) -> DataFrame:
    """Alerts that ``linked`` readings raise, and those that they raised before."""
    def alert(previous: str, change: int) -> Column:
        falls = (F.col("niveau_stock") <= threshold) & (F.col(previous).isNull() | (F.col(previous) > threshold))
        return F.when(falls if change > 0 else falls & F.col("known"),
                      F.struct(F.col(previous).alias("previous_level"), F.lit(change).alias("change")))

    changes = F.array_compact(F.array(alert("previous_level", 1), alert("old_level", -1)))
    return (linked.withColumn("c", F.explode(changes))
            .select(*KEYS, "event_at", "kafka_partition", "kafka_offset", "niveau_stock", "c.previous_level", "c.change"))


def alert_writer(path: str, root: str, threshold: int):
    """``foreachBatch`` function: link new readings to those before them and log the alerts that this changes."""
    readings, newest = f"{root}/readings", f"{root}/newest"

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        accepted = sensor_ops.stock_events(sensor_ops.split_checked(sensor_ops.parsed(batch))[0])
        events = accepted.select(*KEYS, *READING).distinct().withColumn(DAY, F.to_date("event_at")).persist()
        last = _newest_before(spark, newest, epoch_id).persist()
        seen = earlier_rows(spark, readings, STORED, days_of(events), epoch_id).select(*KEYS, *READING)
        new = (events.join(seen, [*KEYS, *READING], "left_anti")
               .join(last.select(*KEYS, F.struct(*READING).alias("last")), KEYS, "left")
               .withColumn("late", F.coalesce(F.struct(*READING) < F.col("last"), F.lit(False))).drop("last").persist())
        late = new.where("late").select(*KEYS).distinct()
        since = new.where("late").agg(F.min(DAY)).first()[0]
        # nothing new comes before these, so the level before them does not matter
        known = last.join(new.select(*KEYS).distinct(), KEYS, "left_semi").withColumn("old_level", F.lit(None).cast("int"))
        if since is not None:
            history = (spark.read.schema(f"{STORED}, previous_level int, {DAY} date, {EPOCH} long").parquet(readings)
                       .where((F.col(DAY) >= since) & (F.col(EPOCH) < epoch_id)).join(late, KEYS, "left_semi")
                       .groupBy(*KEYS, *READING).agg(F.max(F.struct(EPOCH, "previous_level")).alias("link"))
                       .select(*KEYS, *READING, F.col("link.previous_level").alias("old_level")))
            known = known.join(late, KEYS, "left_anti").unionByName(history)
        linked = _linked(new, known).withColumn(DAY, F.to_date("event_at")).persist()
        try:
            write_epoch(linked.select(*KEYS, *READING, "previous_level", DAY), readings, epoch_id)
            latest = linked.select(*KEYS, *READING)
            write_epoch(_newest(latest if epoch_id % FULL else latest.unionByName(last)), newest, epoch_id, (EPOCH,))
            write_epoch(_changes(linked, threshold), path, epoch_id, (EPOCH,))
        finally:
            for kept in (linked, new, last, events):
                kept.unpersist()

    return process


def start_low_stock_alerts(messages: DataFrame, path: str, checkpoint: str, threshold: int = 10,
                           available_now: bool = True) -> StreamingQuery:
    """Append alert changes to the log at ``path``; an epoch that runs again replaces its own.

    The readings are kept with the checkpoint.
    """
    return start_epochs(messages, alert_writer(path, f"{checkpoint}/alerts", threshold), checkpoint, available_now)


def standing_alerts(log: DataFrame) -> DataFrame:
    """Alerts that were raised and not withdrawn."""
    return (log.groupBy(*ALERT, "kafka_partition", "kafka_offset").agg(F.sum("change").alias("n"))
            .where(F.col("n") > 0).select(*ALERT))
