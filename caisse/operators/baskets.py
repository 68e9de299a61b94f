"""Basket pricing: lines priced at catalog prices, totalled per basket.

The pricing rule is the purchase generator's: a basket line costs the catalog
price times the quantity, only in-stock products can be sold, and the basket
total is the exact sum of its lines (no tax, no discount).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caisse.functions.money import line_amount, to_cents

#: Basket lines that one task groups; its memory then does not grow with the number of baskets.
LINES_PER_TASK = 500_000


def order_catalog(part: DataFrame, modulus: int = 101) -> DataFrame:
    """Catalog view of the shared ``part`` table.

    Price is ``p_retailprice`` as DECIMAL(10,2); stock is ``p_partkey mod 101``;
    only products with stock > 0 are sellable.
    """
    return (part.select(F.col("p_partkey").alias("produit_id"),
                        F.col("p_retailprice").cast("decimal(10,2)").alias("prix"),
                        (F.col("p_partkey") % F.lit(modulus)).alias("stock"))
            .where(F.col("stock") > 0)
            .drop("stock"))


def priced_baskets(part: DataFrame, lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Price every order at catalog prices, counting only in-stock products.

    Lines are grouped per (order, product) with their quantities summed; a
    group counts when its product is in the catalog.  One row per order with
    at least one counted group: ``basket_id, client_id, n_lines, total_cents``.

    Plan: the catalog join runs first (Spark broadcasts the catalog only when
    its measured size is under the broadcast threshold, otherwise it is a
    shuffle join on the product key); the priced lines are then hash
    partitioned once on the order key, which satisfies both aggregations and
    the join with ``orders`` without another exchange of the line side.  The
    number of partitions follows the number of lines, so that the groups of one
    task always fit in memory.
    """
    catalog = order_catalog(part)
    tasks = max(lineitem.sparkSession.sparkContext.defaultParallelism,
                -(-lineitem.count() // LINES_PER_TASK))
    lines = (lineitem.select(F.col("l_orderkey").alias("basket_id"),
                             F.col("l_partkey").alias("produit_id"),
                             F.col("l_quantity").alias("qty"))
             .join(catalog, "produit_id", "inner")
             .repartition(tasks, "basket_id"))
    groups = (lines.groupBy("basket_id", "produit_id")
              .agg(F.sum("qty").cast("int").alias("quantite"), F.first("prix").alias("prix")))
    baskets = (groups.groupBy("basket_id")
               .agg(F.count(F.lit(1)).alias("n_lines"),
                    F.sum(line_amount(F.col("prix"), F.col("quantite"))).alias("total")))
    headers = orders.select(F.col("o_orderkey").alias("basket_id"),
                            F.col("o_custkey").alias("client_id"))
    return (baskets.join(headers, "basket_id", "inner")
            .select("basket_id", "client_id", F.col("n_lines").cast("bigint").alias("n_lines"),
                    to_cents(F.col("total")).alias("total_cents")))
