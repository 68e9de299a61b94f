"""Raw sensor messages (topics ``stock-events`` and ``frequentation-events``) to typed events.

Each broker record is one row of ``topic, kafka_partition, kafka_offset,
horodatage, valeur``; a replayed record is an identical row, so one
``distinct`` (a hash aggregate combined map-side) leaves one row per record.
The JSON value is parsed once into Spark's variant type, which keeps JSON
value types, so a number sent as text ("42") is told apart from 42.

Checks, in order (the first failure is the quarantine reason):

* ``malformed``      - ``valeur`` is not a JSON object (truncated text included);
* ``missing_field``  - a required field is absent or JSON null;
* ``bad_type``       - a required number is not a JSON integer;
* ``bad_time``       - ``timestamp`` is not ISO ``yyyy-MM-ddTHH:mm:ss`` with an
  optional 1 to 6 digit fraction and an optional trailing ``Z`` (read as UTC);
* ``out_of_range``   - ``niveau_stock`` outside 0..100, ``nombre_clients`` outside 0..15;
* ``wrong_type_tag`` - ``type`` is present and does not match the topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caisse.functions.timefmt import parse_iso_utc

STOCK_TOPIC = "stock-events"
FOOTFALL_TOPIC = "frequentation-events"

# Required integer fields, type tag and value range per topic.
TOPICS = {
    STOCK_TOPIC: {"tag": "stock_update", "fields": ["capteur_id", "produit_id", "magasin_id", "niveau_stock"],
                  "range": ("niveau_stock", 0, 100)},
    FOOTFALL_TOPIC: {"tag": "frequentation", "fields": ["camera_id", "nombre_clients"],
                     "range": ("nombre_clients", 0, 15)},
}

EVENT_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "horodatage", "event_type", "capteur_id",
                 "produit_id", "magasin_id", "niveau_stock", "camera_id", "nombre_clients", "event_at",
                 "sent_epoch"]
QUARANTINE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "valeur", "reason"]


def _get(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _absent(v: Column, name: str) -> Column:
    x = _get(v, f"$.{name}")
    return x.isNull() | F.is_variant_null(x)


def _is_integer(v: Column, name: str) -> Column:
    return F.schema_of_variant(_get(v, f"$.{name}")) == F.lit("BIGINT")


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per broker record (replays are identical rows)."""
    return messages.distinct()


def parsed(records: DataFrame) -> DataFrame:
    """Records with the parsed value ``_v`` and the first failed check ``reason`` (NULL when accepted)."""
    # The parsed value is kept as a column next to a non-deterministic one (the
    # task's partition id): filters on the checks cannot be pushed below it, so
    # each record's JSON is parsed once instead of once per check.
    with_value = records.select("*", F.when(F.col("valeur").rlike(r"^[ \t\r\n]*\{"),
                                            F.try_parse_json("valeur")).alias("_v"),
                                F.spark_partition_id().alias("_task"))
    v = F.col("_v")
    text_time = F.try_variant_get(v, "$.timestamp", "string")
    reason = F.when(v.isNull(), F.lit("malformed"))
    for topic, spec in TOPICS.items():
        fields = spec["fields"]
        on_topic = F.col("topic") == F.lit(topic)
        missing = _absent(v, "timestamp")
        bad_type = F.lit(False)
        for f in fields:
            missing = missing | _absent(v, f)
            bad_type = bad_type | ~_is_integer(v, f)
        name, lo, hi = spec["range"]
        value = F.try_variant_get(v, f"$.{name}", "bigint")
        tag = F.try_variant_get(v, "$.type", "variant")
        wrong_tag = ~(tag.isNull() | F.is_variant_null(tag)) & ~(
            (F.schema_of_variant(tag) == F.lit("STRING"))
            & (F.try_variant_get(v, "$.type", "string") == F.lit(spec["tag"])))
        reason = (reason.when(on_topic & missing, F.lit("missing_field"))
                  .when(on_topic & bad_type, F.lit("bad_type"))
                  .when(on_topic & parse_iso_utc(text_time, allow_z=True).isNull(), F.lit("bad_time"))
                  .when(on_topic & ((value < lo) | (value > hi)), F.lit("out_of_range"))
                  .when(on_topic & wrong_tag, F.lit("wrong_type_tag")))
    known = F.col("topic").isin(*TOPICS)
    return with_value.withColumn("reason", F.when(~known, F.lit("malformed")).otherwise(reason))


def _accepted(checked: DataFrame) -> DataFrame:
    # "_task" is referenced so the barrier column (see parsed) is not pruned away
    return checked.where(F.col("reason").isNull() & (F.col("_task") >= 0))


def _rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull() & (F.col("_task") >= 0))


def _typed(accepted: DataFrame) -> DataFrame:
    v = F.col("_v")
    is_stock = F.col("topic") == F.lit(STOCK_TOPIC)
    is_foot = F.col("topic") == F.lit(FOOTFALL_TOPIC)

    def field(name: str, dtype: str, when: Column) -> Column:
        return F.when(when, F.try_variant_get(v, f"$.{name}", dtype)).alias(name)

    return accepted.select(
        "topic", "kafka_partition", "kafka_offset", "horodatage",
        F.when(is_stock, F.lit(TOPICS[STOCK_TOPIC]["tag"]))
        .otherwise(F.lit(TOPICS[FOOTFALL_TOPIC]["tag"])).alias("event_type"),
        field("capteur_id", "bigint", is_stock), field("produit_id", "bigint", is_stock),
        field("magasin_id", "bigint", is_stock), field("niveau_stock", "int", is_stock),
        field("camera_id", "bigint", is_foot), field("nombre_clients", "int", is_foot),
        parse_iso_utc(F.try_variant_get(v, "$.timestamp", "string"), allow_z=True).alias("event_at"),
        F.try_variant_get(v, "$.metadata.timestamp", "decimal(16,6)").alias("sent_epoch"),
    )


def sensor_events(messages: DataFrame) -> DataFrame:
    """Accepted records as typed events, one row per broker record."""
    return _typed(_accepted(parsed(distinct_records(messages))))


def sensor_quarantine(messages: DataFrame) -> DataFrame:
    """Records that cannot be accepted, with the first failed check; ``valeur`` unchanged."""
    return _rejected(parsed(distinct_records(messages))).select(*QUARANTINE_COLUMNS)


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed events, quarantine with broker time) from the output of :func:`parsed`."""
    events = _typed(_accepted(checked))
    quarantine = _rejected(checked).select(*QUARANTINE_COLUMNS, "horodatage")
    return events, quarantine


def is_stock_event() -> Column:
    return F.col("event_type") == F.lit(TOPICS[STOCK_TOPIC]["tag"])


def stock_events(events: DataFrame) -> DataFrame:
    return events.where(is_stock_event())


def footfall_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == F.lit(TOPICS[FOOTFALL_TOPIC]["tag"]))
