"""Purchase ingest jobs: clean purchases, quarantine and purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.operators import purchases as ops
from caisse.session import table_path
from caisse.sources.files import overwrite_partitions, overwrite_table
from caisse.sources.tables import read_table

LINE_COLUMNS = ["purchase_id", "position", "client_id", "magasin_id", "achat_le", "produit_id",
                "quantite", "prix_unitaire", "montant_ligne"]


def landed_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean purchases computed from the landed records (no write)."""
    return ops.clean_purchases(read_table(spark, base_dir, "achat"))


def ingest_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate landed purchases, merge replays and retries, write purchases and quarantine.

    The purchases table is partitioned by purchase day and written with
    dynamic partition overwrite, so a rerun over the same input replaces the
    same partitions and leaves the table unchanged.  Rejected records go to
    the quarantine table.  Returns the purchases table read back.
    """
    achat = read_table(spark, base_dir, "achat")
    target = table_path(spark, "purchases", base_dir)
    overwrite_partitions(ops.clean_purchases(achat).withColumn("jour", F.to_date("achat_le")),
                         target, ["jour"])
    overwrite_table(ops.quarantine(achat), table_path(spark, "purchase_quarantine", base_dir))
    return spark.read.parquet(target).select(*ops.PURCHASE_COLUMNS)


def quarantine_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected landed purchase record with the first check it fails."""
    return ops.quarantine(read_table(spark, base_dir, "achat"))


def purchase_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one row per line of each clean purchase with its amount; return the table read back."""
    target = table_path(spark, "purchase_lines", base_dir)
    lines = ops.purchase_lines(landed_purchases(spark, base_dir))
    overwrite_partitions(lines.withColumn("jour", F.to_date("achat_le")), target, ["jour"])
    return spark.read.parquet(target).select(*LINE_COLUMNS)


def repair_quarantined_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the purchases that can be recovered from quarantine to a table of their own; return it read back."""
    target = table_path(spark, "repaired_purchases", base_dir)
    overwrite_table(ops.repaired_purchases(read_table(spark, base_dir, "achat")), target)
    return spark.read.parquet(target)
