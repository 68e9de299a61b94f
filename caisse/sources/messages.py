"""Message sinks: Kafka in production, Parquet files where no broker is available.

A sink receives rows of ``topic STRING, key BINARY, value BINARY``.  Per-key
order is kept by clustering rows on the key and sorting them by receipt time
inside each task before sending.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.streaming.epochs import EPOCH, write_epoch


@dataclass
class MessageSink:
    """Where messages go: ``format`` "kafka" (with ``options``) or "parquet" (with ``path``)."""

    format: str = "parquet"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def kafka_sink(bootstrap_servers: str, **options: str) -> MessageSink:
    """Kafka sink waiting for every replica's acknowledgement; send errors fail the write."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "kafka.acks": "all", **options}
    return MessageSink("kafka", None, opts)


def publish(messages: DataFrame, sink: MessageSink, order_by: str | None = None, epoch_id: int | None = None) -> None:
    """Send ``messages`` (topic, key, value[, order column]) to ``sink``.

    With ``order_by``, rows of one key are sent in that order.  With ``epoch_id``, a
    stream's epoch that runs again after a failure replaces its own messages in a
    Parquet sink.  A broker can't take messages back: there it sends them again.
    """
    out = messages
    if order_by is not None:
        out = out.repartition("key").sortWithinPartitions("key", order_by)
    out = out.select("topic", "key", "value")
    if sink.format == "kafka":
        out.write.format("kafka").options(**sink.options).save()
    elif sink.format == "parquet" and epoch_id is not None:
        write_epoch(out, sink.path, epoch_id, (EPOCH,))
    elif sink.format == "parquet":
        out.write.mode("append").partitionBy("topic").parquet(sink.path)
    else:
        raise ValueError(f"unknown message sink format {sink.format!r}")


def read_published(spark: SparkSession, sink: MessageSink) -> DataFrame:
    """Messages written to a Parquet sink, read back."""
    return spark.read.parquet(sink.path).select("topic", "key", "value")


def parquet_sink(path: str) -> MessageSink:
    return MessageSink("parquet", path)
