"""Contact jobs: current contact table, contact history, topic encoding, surrogate keys."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.operators import contacts as ops
from caisse.session import path_exists, table_path
from caisse.sources.files import append_table
from caisse.sources.messages import MessageSink, publish
from caisse.sources.tables import read_table
from caisse.sources.versioned import committed_versions, publish_version, read_current

CURRENT = ["client_id", "email", "email_norm", "name", "lot_id", "ecrit_le"]
HISTORY = ["client_id", "version", "email_norm", "name", "valid_from", "valid_to", "is_current"]
#: Loads of the contact history after which the whole table is written again.
LOADS = 30


def latest_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the contact batches into the current-contact table (one row per customer).

    The table's current rows and the batches are reduced together with the
    latest-batch-wins rule, and the result is published as a new version of
    the table; a rerun with the same batches publishes the same rows.
    """
    root = table_path(spark, "current_contacts", base_dir)
    rows = read_table(spark, base_dir, "contacts").select("client_id", "email", "name", "lot_id", "ecrit_le")
    current = read_current(spark, root, "contacts")
    if current is not None:
        rows = rows.unionByName(current.select("client_id", "email", "name", "lot_id", "ecrit_le"))
    version = publish_version(spark, root, {"contacts": ops.latest_contacts(rows)})
    return spark.read.parquet(f"{root}/{version}/contacts").select(*CURRENT)


def history_loads(spark: SparkSession, root: str) -> list[str]:
    """Folders of the loads that make up the history table: the last complete one and those after it."""
    folders: list[str] = []
    for version in reversed(committed_versions(spark, root)):
        folders.insert(0, f"{root}/{version}")
        if path_exists(spark, f"{root}/{version}/complete"):
            break
    return folders


def current_history(spark: SparkSession, root: str) -> DataFrame:
    """The history table: of each customer, the versions that the newest load wrote."""
    rows = spark.read.parquet(*[f"{folder}/history" for folder in history_loads(spark, root)])
    newest = rows.groupBy("client_id").agg(F.max("load").alias("load"))
    return rows.join(newest, ["client_id", "load"], "left_semi").select(*HISTORY)


def merge_contact_history(contacts: DataFrame, root: str) -> None:
    """Bring the history table at ``root`` up to date with ``contacts``, the batches appended so far.

    A load takes the batches that are new or have other rows than before.  It writes
    the histories of their customers only, in which replaced versions are closed; a late
    batch may also change earlier versions.  Every ``LOADS``-th load writes the whole
    table again, so that a reader never has to look through more.  Without new rows
    nothing is written.
    """
    spark, done = contacts.sparkSession, history_loads(contacts.sparkSession, root)
    batches = contacts.groupBy("lot_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                             F.bit_xor(F.xxhash64(*contacts.columns)).alias("digest"))
    if done:
        known = spark.read.parquet(*[f"{folder}/batches" for folder in done])
        changed = batches.join(known, batches.columns, "left_anti")
        if changed.isEmpty():
            return
        customers = contacts.join(changed, "lot_id", "left_semi").select("client_id").distinct()
        rows = contacts.join(customers, "client_id", "left_semi")
    else:
        changed, rows = batches, contacts
    history = ops.contact_history(rows)
    tables = {"batches": changed}
    if not done or len(done) >= LOADS:
        if done:
            history = history.unionByName(current_history(spark, root).join(customers, "client_id", "left_anti"))
        tables = {"batches": batches, "complete": spark.range(0)}
    publish_version(spark, root, tables | {"history": history.withColumn("load", F.lit(time.time_ns()))})


def contact_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the contact batches into the table of dated contact versions and return the table."""
    root = table_path(spark, "contact_history", base_dir)
    merge_contact_history(read_table(spark, base_dir, "contacts"), root)
    return current_history(spark, root)


def decode_contact_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact rows read back from the messages of the contact topic."""
    return ops.decode_contact_messages(ops.contact_messages(read_table(spark, base_dir, "contacts")))


def encode_contacts_dict_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every contact row as the dict text of the contact topic."""
    return ops.encode_contacts(read_table(spark, base_dir, "contacts"))


def assign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive surrogate keys for every contact row, in a fixed order."""
    return ops.assign_contact_keys(read_table(spark, base_dir, "contacts"))


def contact_batch(contacts: DataFrame, lot_id: int) -> DataFrame:
    """The contact rows of one batch, as the contact table holds them."""
    return contacts.where(F.col("lot_id") == lot_id).select("client_id", "email", "name")


def sync_contacts(spark: SparkSession, batch: DataFrame, target: str, sink: MessageSink) -> DataFrame:
    """Append one contact batch to the contact table, then publish the same batch to the
    contact topic, and return the whole table read back.

    The table is written first, as the sync job always did; the topic gets
    only this batch.  A failed send fails the job.  No transaction spans the
    table and the topic, so a retried job may append and publish again.
    """
    rows = batch.select("client_id", "email", "name")
    append_table(rows, target)
    publish(ops.contact_messages(rows), sink)
    return spark.read.parquet(target).select("client_id", "email", "name")
