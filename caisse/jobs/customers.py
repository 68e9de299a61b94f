"""Customer report jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.jobs.purchases import landed_purchases
from caisse.operators import customers, erasure
from caisse.session import path_exists, table_path
from caisse.sources.files import append_table, overwrite_table, snapshot
from caisse.sources.tables import read_table
from caisse.sources.versioned import publish_version, read_current


def customer_spend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, spend, stores and first/last purchase per buying customer."""
    return customers.customer_spend_summary(landed_purchases(spark, base_dir))


def customer_rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and spend scores of every buying customer."""
    return customers.customer_rfm_segments(landed_purchases(spark, base_dir))


def repeat_purchase_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps between consecutive purchases of returning customers."""
    return customers.repeat_purchase_gaps(landed_purchases(spark, base_dir))


def signup_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly retention of each sign-up cohort."""
    return customers.signup_cohort_retention(read_table(spark, base_dir, "client"),
                                             landed_purchases(spark, base_dir))


def customer_email_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail addresses shared by several customer rows."""
    return customers.customer_email_duplicates(read_table(spark, base_dir, "client"))


def customer_duplicate_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of customer rows that are probably one person."""
    return customers.customer_duplicate_clusters(read_table(spark, base_dir, "client"))


def customer_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers by gender code and age band."""
    return customers.customer_demographics(read_table(spark, base_dir, "client"))


def customer_master_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one master record per person and the lookup from every customer id to its person.

    Both tables appear together as one version.  Returns the master records read back.
    """
    client = read_table(spark, base_dir, "client")
    root = table_path(spark, "customer_master", base_dir)
    lookup = snapshot(customers.person_lookup(client), "person-lookup")
    spend = customers.customer_spend_summary(landed_purchases(spark, base_dir))
    publish_version(spark, root, {"person_lookup": lookup,
                                  "customers": customers.customer_master_records(client, lookup, spend)})
    return read_current(spark, root, "customers")


def erase_inactive_customers(spark: SparkSession, base_dir: str, as_of: dt.datetime = customers.DEFAULT_AS_OF,
                             keep_days: int = 30) -> DataFrame:
    """Write the customer and contact tables without persons inactive for ``keep_days`` days; return the register.

    The register names everyone erased so far, by number only.  It is written first, so a
    run that was cut short is completed by the next one.  Both tables are replaced in
    place, and no older version of them stays.  Someone who was erased and becomes active
    again is kept.  Purchases are not touched, so no sales figure changes.
    """
    root = table_path(spark, "retained_customers", base_dir)
    client, contacts = read_table(spark, base_dir, "client"), read_table(spark, base_dir, "contacts")
    lookup = snapshot(customers.person_lookup(client).distinct(), "person-lookup")
    active = snapshot(erasure.last_activity(client, lookup, landed_purchases(spark, base_dir)), "last-activity")
    owned = client.join(lookup, "client_id", "left").select(*client.columns, "person_id")
    owned_contacts = erasure.contact_owners(contacts, client, lookup)
    due = active.where(F.col("last_active_at") < F.lit(as_of) - F.expr(f"INTERVAL '{keep_days} days'"))
    register = f"{root}/register"
    if path_exists(spark, f"{register}/_SUCCESS"):
        known = spark.read.parquet(register).select("person_id", "last_active_at")
        new = snapshot(due.join(known, due.columns, "left_anti"), "due-erasures")
    else:
        new = due
    append_table(erasure.erasures(new, owned, owned_contacts), register)
    erased = active.join(spark.read.parquet(register), active.columns, "left_semi").select("person_id")
    for name, table in (("client", owned), ("contacts", owned_contacts)):
        overwrite_table(table.join(erased, "person_id", "left_anti").drop("person_id"), f"{root}/{name}")
    return spark.read.parquet(register)
