"""Message jobs: purchase messages, routing to topics, decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caisse.operators import messages as ops
from caisse.session import fresh_path
from caisse.sources.messages import parquet_sink, publish, read_published
from caisse.sources.tables import read_table


def publish_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode landed purchase records as keyed JSON messages and send them, in receipt order per key.

    Without a broker the sink is a Parquet folder; the messages are returned read back.
    """
    sink = parquet_sink(fresh_path(spark, "purchase-messages"))
    publish(ops.purchase_messages(read_table(spark, base_dir, "achat"), keep_order=True), sink,
            order_by="recu_le")
    return read_published(spark, sink)


def route_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Send purchases, stock readings and footfall counts to their topics through one sink."""
    sink = parquet_sink(fresh_path(spark, "routed-messages"))
    publish(ops.route_events(read_table(spark, base_dir, "achat"),
                             read_table(spark, base_dir, "messages_capteurs")), sink)
    return read_published(spark, sink)


def decode_purchase_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase messages read back into typed records (the consumer side of the topic)."""
    return ops.decode_purchase_messages(ops.purchase_messages(read_table(spark, base_dir, "achat")))
