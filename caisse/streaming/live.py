"""Live aggregates on streams: send-log throughput and hourly footfall."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caisse.operators import footfall as footfall_ops
from caisse.operators import sendlog
from caisse.operators import sensors as sensor_ops
from caisse.schemas import ENVOIS, MESSAGES_CAPTEURS
from caisse.streaming.epochs import DAY, EPOCH, days_of, earlier_rows, start_epochs, write_epoch


COUNTS = ("instance_id bigint, topic string, n_sent bigint, n_ok bigint, first_at timestamp, last_at timestamp, "
          "demarre_le timestamp")


def throughput_writer(root: str):
    """``foreachBatch`` function: count the sends that no earlier batch held.

    Log lines can be repeated at any delay.  The lines counted so far are kept in a
    table by day, of which a batch reads only its own days, so neither memory nor the
    work of a batch grows with the age of the stream.  Each epoch adds its own counts.
    """

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark, columns = batch.sparkSession, ENVOIS.names
        lines = batch.select(*columns, F.to_date("envoye_le").alias(DAY)).persist()
        try:
            seen = earlier_rows(spark, f"{root}/seen", ENVOIS.toDDL(), days_of(lines), epoch_id)
            write_epoch(lines.subtract(seen.select(*lines.columns)), f"{root}/seen", epoch_id)
            new = earlier_rows(spark, f"{root}/seen", ENVOIS.toDDL(), days_of(lines), epoch_id + 1)
            counts = sendlog.throughput_counts(new.where(F.col(EPOCH) == epoch_id))
            write_epoch(counts, f"{root}/counts", epoch_id, (EPOCH,))
        finally:
            lines.unpersist()

    return process


def start_throughput(envois: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count a stream of send-log rows per run and topic; :func:`live_throughput` reads the counts.

    The stream's progress reports how many log lines each micro-batch brought, as the
    observed metrics ``log_lines``.
    """
    watched = envois.observe("log_lines", F.count(F.lit(1)).alias("n_lines"),
                             F.count(F.when(F.col("statut") == "ok", 1)).alias("n_ok_lines"))
    return start_epochs(watched, throughput_writer(root), checkpoint, available_now)


def live_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Sends, successes, failures and success rate per run and topic, up to the newest micro-batch."""
    counts = spark.read.schema(COUNTS).parquet(f"{root}/counts")
    return sendlog.throughput_columns(counts.groupBy("instance_id", "topic").agg(
        F.sum("n_sent").alias("n_sent"), F.sum("n_ok").alias("n_ok"), F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"), F.min("demarre_le").alias("demarre_le")))


def footfall_hourly_stream(messages: DataFrame, camera: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly visitors per store on the raw sensor stream, each window emitted once when final.

    Records are parsed as in batch; a replayed record (same coordinates and
    event time) is removed with state bounded by the watermark; events more
    than ``lateness`` behind the newest event time are dropped.  A finite input
    ends with :func:`end_of_footfall`, which makes the windows still open final.
    """
    parsed = sensor_ops.parsed(messages)
    events = sensor_ops.footfall_events(sensor_ops.split_checked(parsed)[0])
    unique = (events.withWatermark("event_at", lateness)
              .dropDuplicates(["topic", "kafka_partition", "kafka_offset", "event_at"]))
    counts = footfall_ops.store_counts(unique, camera)
    return (counts.groupBy("magasin_id", F.window("event_at", "1 hour").alias("w"))
            .agg(F.sum("nombre_clients").cast("bigint").alias("visitors"), F.count(F.lit(1)).alias("n_events"))
            .select("magasin_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "visitors", "n_events"))


def end_of_footfall(spark: SparkSession) -> DataFrame:
    """One record to append after the last of a finite input.

    Its time lies after every real event, so every open window closes.  It names
    no known camera, so it counts nowhere.
    """
    value = json.dumps({"type": "frequentation", "camera_id": -1, "nombre_clients": 0,
                        "timestamp": "9999-01-01T00:00:00"})
    row = spark.range(1).select(
        F.lit(sensor_ops.FOOTFALL_TOPIC).alias("topic"), F.lit(-1).alias("kafka_partition"),
        F.lit(-1).alias("kafka_offset"), F.lit("9999-01-01 00:00:00").alias("horodatage"), F.lit(value).alias("valeur"))
    return row.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGES_CAPTEURS.fields])


def start_footfall_hourly(messages: DataFrame, camera: DataFrame, path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append finished hourly windows to the Parquet table at ``path``."""
    writer = (footfall_hourly_stream(messages, camera).writeStream.outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
