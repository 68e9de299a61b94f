"""Catalog, snapshot and count jobs over the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caisse.operators import baskets, catalog
from caisse.schemas import DIMENSIONS
from caisse.sources.tables import read_table


def priced_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order of the shared order tables priced at catalog prices (in-stock products only)."""
    return baskets.priced_baskets(read_table(spark, base_dir, "part"),
                                  read_table(spark, base_dir, "lineitem"),
                                  read_table(spark, base_dir, "orders"))


def in_stock_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sellable catalog: products with stock > 0 and their price."""
    return catalog.in_stock_catalog(read_table(spark, base_dir, "produit"))


def key_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer and store keys that draws pick from, repeats kept."""
    return catalog.key_domain({
        "client": (read_table(spark, base_dir, "client"), "client_id"),
        "magasin": (read_table(spark, base_dir, "magasin"), "magasin_id"),
    })


def dimension_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each of the five dimension tables."""
    return catalog.table_counts({name: read_table(spark, base_dir, name) for name in DIMENSIONS})


def reference_snapshot_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take the generator's lookup snapshot once, keep it for reuse, report its sizes.

    The snapshot is persisted because later steps (event generation) join
    against it; the counts here are the first action on it.
    """
    snap = catalog.reference_snapshot(read_table(spark, base_dir, "client"),
                                      read_table(spark, base_dir, "magasin"),
                                      read_table(spark, base_dir, "produit"))
    snap = {name: df.persist() for name, df in snap.items()}
    return catalog.snapshot_counts(snap)
