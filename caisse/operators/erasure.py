"""Finding the personal rows of customers who have been inactive for too long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.functions.text import email_norm


def last_activity(client: DataFrame, lookup: DataFrame, purchases: DataFrame) -> DataFrame:
    """``person_id, last_active_at``: the latest sign-up or purchase of each person, null without any."""
    bought = purchases.groupBy("client_id").agg(F.max("achat_le").alias("bought_at"))
    return (client.join(lookup, "client_id").join(bought, "client_id", "left").groupBy("person_id")
            .agg(F.max(F.greatest(F.col("date_inscription").cast("timestamp"), "bought_at")).alias("last_active_at")))


def contact_owners(contacts: DataFrame, client: DataFrame, lookup: DataFrame) -> DataFrame:
    """``contacts`` with the ``person_id`` each row belongs to, or null.

    A known customer id decides.  A row without one belongs to the person who has its
    e-mail address; an address belongs to one person, as sharing it makes one.
    """
    addresses = (client.select("client_id", email_norm(F.col("email")).alias("address")).where("address is not null")
                 .join(lookup, "client_id").groupBy("address").agg(F.min("person_id").alias("by_address")))
    return (contacts.join(lookup.withColumnRenamed("person_id", "by_id"), "client_id", "left")
            .withColumn("address", F.when(F.col("by_id").isNull(), email_norm(F.col("email"))))
            .join(addresses, "address", "left")
            .select(*contacts.columns, F.coalesce("by_id", "by_address").alias("person_id")))


def erasures(persons: DataFrame, client: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per person to erase, with the number of customer and contact rows that go.

    ``client`` and ``contacts`` carry the ``person_id`` of each row.
    """
    def rows(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("person_id").agg(F.count(F.lit(1)).alias(name))

    return (persons.join(rows(client, "n_client_rows"), "person_id", "left")
            .join(rows(contacts, "n_contact_rows"), "person_id", "left")
            .fillna(0, ["n_client_rows", "n_contact_rows"])
            .select("person_id", "last_active_at", "n_client_rows", "n_contact_rows"))
