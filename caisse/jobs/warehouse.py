"""Warehouse jobs."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.functions.baskets import sold_revenue
from caisse.jobs.contacts import contact_history
from caisse.jobs.purchases import landed_purchases
from caisse.operators import warehouse
from caisse.operators.customers import customer_spend_summary
from caisse.operators.purchases import PURCHASE_COLUMNS, clean_purchases, rejection_reason
from caisse.operators.sales import daily_sales_by_store
from caisse.session import table_path
from caisse.sources.files import overwrite_partitions, snapshot, without_known
from caisse.sources.tables import read_table
from caisse.sources.versioned import committed_versions, publish_version

#: The warehouse's tables and the column whose values a load replaces as a whole.
REPLACED_BY = {"purchases": "load_from", "daily_sales": "day", "customer_totals": "client_id", "log": "load_from"}


def sales_fact_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the sales fact table, one row per purchase line, by purchase day; return it read back.

    A rerun over the same tables writes the same rows in the same places.
    """
    facts = warehouse.sales_facts(landed_purchases(spark, base_dir), read_table(spark, base_dir, "magasin"),
                                  read_table(spark, base_dir, "produit"), contact_history(spark, base_dir))
    target = table_path(spark, "sales_facts", base_dir)
    overwrite_partitions(facts.withColumn("jour", F.to_date("achat_le")), target, ["jour"])
    return spark.read.parquet(target).select(*facts.columns)


def warehouse_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Table ``name`` of the warehouse at ``root`` as of its last complete load, or None before the first.

    A load writes all its tables before it is committed, so readers see it in every table
    or in none.  Of each day, customer or period the rows of the newest load count.
    """
    folders = [f"{root}/{version}/{name}" for version in committed_versions(spark, root)]
    if not folders:
        return None
    rows, key = spark.read.parquet(*folders), REPLACED_BY[name]
    newest = rows.groupBy(key).agg(F.max("load").alias("load"))
    return rows.join(newest, [key, "load"], "left_semi").select(*[c for c in rows.columns if c != "load"])


def load_period(records: DataFrame, root: str, load_from: dt.date) -> None:
    """Load the purchase records received in the period that begins at ``load_from``.

    Periods are loaded in time order, so a purchase known from an earlier one is a
    repetition.  Only the days and customers of new purchases are computed again.  A
    period already loaded with as many records is skipped; the last one may be loaded
    again after more records have come in.
    """
    spark, start = records.sparkSession, F.lit(load_from)
    log = warehouse_table(spark, root, "log")
    counts = records.agg(F.count(F.lit(1)).alias("n_records"), F.count(rejection_reason()).alias("n_rejected")).first()
    if log is not None and not log.where((F.col("load_from") == start) & (F.col("n_records") == counts.n_records)).isEmpty():
        return
    new, known = snapshot(clean_purchases(records), "received-purchases"), warehouse_table(spark, root, "purchases")
    if known is not None:
        known = known.where(F.col("load_from") < start).select(*PURCHASE_COLUMNS)
        new = without_known(new, known, "purchase_id")
    day = F.to_date("achat_le")
    bought = new if known is None else known.unionByName(new)
    of_days = bought.withColumn("day", day).join(new.select(day.alias("day")).distinct(), "day", "left_semi").drop("day")
    # joined after the grouping, so that no purchase is shuffled with its lines
    customer_totals = customer_spend_summary(bought).join(new.select("client_id").distinct(), "client_id")
    n_new = F.count(F.lit(1))
    entry = new.agg(
        start.alias("load_from"), F.lit(counts.n_records).cast("bigint").alias("n_records"),
        F.lit(counts.n_rejected).cast("bigint").alias("n_rejected"),
        (F.lit(counts.n_records - counts.n_rejected) - n_new).cast("bigint").alias("n_repeated"), n_new.alias("n_new"),
        F.coalesce(F.sum(sold_revenue(F.col("details"))), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.countDistinct(day).alias("n_days_changed"))
    tables = {"purchases": new.withColumn("load_from", start), "daily_sales": daily_sales_by_store(of_days),
              "customer_totals": customer_totals, "log": entry}
    load = F.lit(time.time_ns())
    publish_version(spark, root, {name: table.withColumn("load", load) for name, table in tables.items()})


def incremental_warehouse_load(spark: SparkSession, base_dir: str, period: str = "month") -> DataFrame:
    """Load landed purchases into the warehouse by ``period`` of receipt (day, week or month); return the load log."""
    root = table_path(spark, f"warehouse_by_{period}", base_dir)
    achat = read_table(spark, base_dir, "achat")
    received = F.date_trunc(period, "recu_le").cast("date")
    for (load_from,) in achat.select(received.alias("p")).where("p is not null").distinct().orderBy("p").collect():
        load_period(achat.where(received == F.lit(load_from)), root, load_from)
    return warehouse_table(spark, root, "log")
