"""Purchase and sensor records as topic messages, and purchase messages decoded back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.functions.encode import encode_json, encode_key
from caisse.schemas import PURCHASE_MESSAGE

PURCHASE_TOPIC = "transactions"


def purchase_messages(achat: DataFrame, keep_order: bool = False) -> DataFrame:
    """One message per landed purchase record: keyed by customer, value the JSON record.

    ``recu_le`` is not sent; with ``keep_order`` it stays as an ordering column.
    """
    record = F.struct(*[F.col(f.name) for f in PURCHASE_MESSAGE.fields])
    cols = [F.lit(PURCHASE_TOPIC).alias("topic"), encode_key(F.col("client_id")).alias("key"),
            encode_json(record).alias("value")]
    if keep_order:
        cols.append("recu_le")
    return achat.select(*cols)


def sensor_messages(messages: DataFrame) -> DataFrame:
    """Raw sensor records as messages of their own topic: no key, the value bytes unchanged."""
    return messages.select("topic", F.lit(None).cast("binary").alias("key"),
                           F.encode("valeur", "UTF-8").alias("value"))


def route_events(achat: DataFrame, sensor_records: DataFrame) -> DataFrame:
    """All three event families as messages for one sink (replays kept)."""
    return purchase_messages(achat).unionByName(sensor_messages(sensor_records))


def decode_purchase_messages(messages: DataFrame) -> DataFrame:
    """Purchase messages back to typed records with the declared schema; ``cle`` is the key text."""
    decoded = F.from_json(F.col("value").cast("string"), PURCHASE_MESSAGE)
    return messages.select(F.col("key").cast("string").alias("cle"), decoded.alias("r")).select(
        "cle", *[F.col(f"r.{f.name}").alias(f.name) for f in PURCHASE_MESSAGE.fields])
