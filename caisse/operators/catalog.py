"""Catalog, key and count operators over the dimension tables.

These are the lookups a purchase generator takes once from the operational
database (customer keys, store keys, sellable products) and the row counts a
loader reports after a commit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_price(price: Column, message: str = "in-stock product without a price") -> Column:
    """``price`` unchanged, failing the query on a NULL.

    The check sits inside the expression, so it runs in the same scan as the
    rest of the job instead of costing an extra pass.
    """
    return F.when(price.isNull(), F.raise_error(F.lit(message))).otherwise(price)


def in_stock_catalog(produit: DataFrame) -> DataFrame:
    """Sellable products: ``stock > 0`` (NULL, zero and negative drop out) with their price.

    A kept product with a NULL price fails the job.  The stock filter is pushed
    into the Parquet scan.
    """
    return (produit.where(F.col("stock") > 0)
            .select("produit_id", require_price(F.col("prix")).alias("prix")))


def key_domain(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key columns of the given dimensions, one row per dimension row (no DISTINCT).

    ``dims`` maps a dimension name to ``(table, key column)``.
    """
    parts = [df.select(F.lit(name).alias("dimension"), F.col(key).cast("bigint").alias("key"))
             for name, (df, key) in dims.items()]
    return reduce(DataFrame.unionByName, parts)


def table_counts(tables: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One row per table with its row count; an empty table reports 0.

    Each count is a global aggregate (always one row), and the counts are
    unioned, so all tables are counted in one Spark job.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias(label), "n_rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def reference_snapshot(client: DataFrame, magasin: DataFrame, produit: DataFrame) -> dict[str, DataFrame]:
    """The lookup snapshot a purchase generator works from.

    Customer keys and store keys (repeats kept) and the in-stock catalog.
    """
    return {
        "clients": client.select("client_id"),
        "magasins": magasin.select("magasin_id"),
        "produits": in_stock_catalog(produit),
    }


def snapshot_counts(snapshot: dict[str, DataFrame]) -> DataFrame:
    """Sizes of a reference snapshot.

    The catalog count counts non-null checked prices, so the NULL-price check
    cannot be pruned away by the optimizer.
    """
    parts = []
    for name, df in snapshot.items():
        counted = F.count(F.col("prix")) if "prix" in df.columns else F.count(F.lit(1))
        parts.append(df.agg(counted.alias("n_rows")).select(F.lit(name).alias("snapshot"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)
