"""Contact batches appended by the sync job: current contact, history, encodings, keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions.encode import dict_fields, dict_text
from caisse.functions.text import email_norm
from caisse.plans.ranking import number_rows

CONTACT_TOPIC = "client-topic"


def contact_rows(contacts: DataFrame) -> DataFrame:
    """Rows with a customer, identical rows once."""
    return contacts.where(F.col("client_id").isNotNull()).distinct()


def latest_contacts(contacts: DataFrame) -> DataFrame:
    """One current contact per customer: the latest batch wins.

    Greatest ``ecrit_le`` then ``lot_id``; remaining ties (a customer twice in
    one batch) go to the smallest e-mail, NULL last, then the smallest name.
    Two grouped aggregates over structs, both combined map-side, so a
    customer with many rows never has to be sorted in one task.
    """
    rows = contact_rows(contacts)
    newest = (rows.groupBy("client_id").agg(F.max(F.struct("ecrit_le", "lot_id")).alias("_n"))
              .select("client_id", F.col("_n.ecrit_le").alias("ecrit_le"), F.col("_n.lot_id").alias("lot_id")))
    in_newest = rows.join(newest, ["client_id", "ecrit_le", "lot_id"], "left_semi")
    pick = F.min(F.struct(F.col("email").isNull().alias("a"), F.col("email").alias("b"),
                          F.col("name").isNull().alias("c"), F.col("name").alias("d"),
                          F.col("lot_id").alias("lot_id"), F.col("ecrit_le").alias("ecrit_le")))
    return (in_newest.groupBy("client_id").agg(pick.alias("p"))
            .select("client_id", F.col("p.b").alias("email"), email_norm(F.col("p.b")).alias("email_norm"),
                    F.col("p.d").alias("name"), F.col("p.lot_id").alias("lot_id"),
                    F.col("p.ecrit_le").alias("ecrit_le")))


def contact_history(contacts: DataFrame) -> DataFrame:
    """Dated versions of each customer's (normalized e-mail, name).

    Rows are ordered per customer by write time, batch, e-mail and name
    (NULLs last); a row whose values differ from the previous row's (NULL
    equal to NULL) starts a version, otherwise it confirms the current one.

    Rows are ordered inside each day only.  The days of a customer are linked by
    their last rows and their numbers of versions, one row per customer and day.
    """
    rows = contact_rows(contacts).select(
        "client_id", F.to_date("ecrit_le").alias("day"), email_norm(F.col("email")).alias("email_norm"), "name", "ecrit_le",
        F.struct("ecrit_le", "lot_id", F.col("email").isNull(), "email", F.col("name").isNull(), "name").alias("place"))
    inside = Window.partitionBy("client_id", "day").orderBy("place")
    by_day = Window.partitionBy("client_id").orderBy("day")
    shown = F.struct("email_norm", "name")
    last = (rows.groupBy("client_id", "day").agg(F.max_by(shown, "place").alias("last"))
            .select("client_id", "day", F.lag("last").over(by_day).alias("yesterday")))
    before = F.coalesce(F.lag(shown).over(inside), F.col("yesterday"))
    starts = (rows.join(last, ["client_id", "day"]).withColumn("before", before)
              .where(F.col("before").isNull() | ~(F.col("email_norm").eqNullSafe(F.col("before.email_norm"))
                                                  & F.col("name").eqNullSafe(F.col("before.name")))))
    linked = (starts.groupBy("client_id", "day").agg(F.count(F.lit(1)).alias("n"), F.min("ecrit_le").alias("first"))
              .select("client_id", "day", F.lead("first").over(by_day).alias("next"),
                      F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier")))
    valid_to = F.coalesce(F.lead("ecrit_le").over(inside), F.col("next"))
    return (starts.join(linked, ["client_id", "day"])
            .select("client_id", (F.row_number().over(inside) + F.col("earlier")).cast("int").alias("version"),
                    "email_norm", "name", F.col("ecrit_le").alias("valid_from"), valid_to.alias("valid_to"))
            .withColumn("is_current", F.col("valid_to").isNull()))


def encode_contacts(contacts: DataFrame) -> DataFrame:
    """Each contact row (repeats kept) as the dict text the contact topic carries."""
    return contacts.select(F.lit(CONTACT_TOPIC).alias("topic"), dict_text([
        ("client_id", F.col("client_id"), "int"), ("email", F.col("email"), "str"),
        ("name", F.col("name"), "str")]).alias("value"))


def contact_messages(contacts: DataFrame) -> DataFrame:
    """Contact rows as messages (topic, no key, UTF-8 dict text)."""
    enc = encode_contacts(contacts)
    return enc.select("topic", F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))


def assign_contact_keys(contacts: DataFrame, start: int = 1) -> DataFrame:
    """Surrogate keys consecutive from ``start`` in the order lot, customer, e-mail, name,
    write time (NULLs first, text by code point), independent of partitioning."""
    order = [F.asc_nulls_first(c) for c in ("lot_id", "client_id", "email", "name", "ecrit_le")]
    keyed = number_rows(contacts, order, "contact_key", start)
    return keyed.select("contact_key", "client_id", "email", "name", "lot_id", "ecrit_le")


def decode_contact_messages(messages: DataFrame) -> DataFrame:
    """Contact rows read back from the dict text of contact messages, one per message.

    A value that is no such text gives a row of nulls.
    """
    return messages.select(*dict_fields(F.col("value").cast("string"), [
        ("client_id", "bigint"), ("email", "string"), ("name", "string")]))
