"""Sales reports over clean purchases (see :mod:`caisse.operators.purchases`).

All reports take the clean purchases DataFrame, so they run the same way over
purchases computed from the landed records or over the written purchases
table.  Revenue and units count lines with quantity above zero; amounts are
exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions.baskets import (
    distinct_products, iso_weekday, lines_total, sold_revenue, sold_units,
)
from caisse.functions.money import line_amount
from caisse.operators.purchases import sold_lines
from caisse.session import work_dir

REVENUE = "decimal(38,2)"


def share_of_total(count: Column, frame: DataFrame) -> Column:
    """``count`` divided by the row count of ``frame`` (a scalar subquery, computed once)."""
    total = frame.select(F.count(F.lit(1))).scalar()
    return count.cast("double") / total.cast("double")


def normalized_category(categorie: Column) -> Column:
    """Category trimmed and lower-cased; NULL becomes '?'."""
    return F.coalesce(F.lower(F.trim(categorie)), F.lit("?"))


def daily_sales_by_store(purchases: DataFrame) -> DataFrame:
    """Per store and purchase day: purchases, distinct customers, units and revenue."""
    per_purchase = purchases.select(
        "magasin_id", F.to_date("achat_le").alias("day"), "client_id",
        sold_units(F.col("details")).alias("units"),
        sold_revenue(F.col("details")).alias("revenue"))
    return (per_purchase.groupBy("magasin_id", "day")
            .agg(F.count(F.lit(1)).alias("n_purchases"),
                 F.countDistinct("client_id").alias("n_customers"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast(REVENUE).alias("revenue")))


def payment_mode_mix(purchases: DataFrame) -> DataFrame:
    """Share of each normalized payment mode among a store's purchases."""
    counts = (purchases.select("magasin_id", F.upper(F.trim("mode_paiement")).alias("mode"))
              .groupBy("magasin_id", "mode").agg(F.count(F.lit(1)).alias("n_purchases")))
    # one row per (store, mode): the window holds a handful of rows per store
    store_total = F.sum("n_purchases").over(Window.partitionBy("magasin_id"))
    return counts.withColumn("share", F.col("n_purchases") / store_total)


def basket_size_histogram(purchases: DataFrame) -> DataFrame:
    """How many purchases have each (number of lines, number of distinct products)."""
    counts = (purchases.select(F.col("n_lignes").cast("int").alias("n_lignes"),
                               distinct_products(F.col("details")).cast("int").alias("n_products"))
              .groupBy("n_lignes", "n_products").agg(F.count(F.lit(1)).alias("n_purchases")))
    return counts.withColumn("share", share_of_total(F.col("n_purchases"), purchases))


def purchase_time_profile(purchases: DataFrame) -> DataFrame:
    """Purchases and revenue by ISO weekday and hour of day (UTC)."""
    counts = (purchases.select(iso_weekday(F.col("achat_le")).alias("weekday"),
                               F.hour("achat_le").cast("int").alias("hour"),
                               sold_revenue(F.col("details")).alias("revenue"))
              .groupBy("weekday", "hour")
              .agg(F.count(F.lit(1)).alias("n_purchases"),
                   F.sum("revenue").cast(REVENUE).alias("revenue")))
    return counts.withColumn("share", share_of_total(F.col("n_purchases"), purchases))


def store_revenue(purchases: DataFrame) -> DataFrame:
    return (purchases.select("magasin_id", sold_revenue(F.col("details")).alias("revenue"))
            .groupBy("magasin_id").agg(F.sum("revenue").alias("revenue")))


def store_rank_by_region(purchases: DataFrame, magasin: DataFrame) -> DataFrame:
    """Stores ranked by revenue inside their region, with their share of the regional total.

    Revenue is pre-aggregated per store before the join, so the join sees one
    row per store; stores without sales get 0, sales of unknown stores drop.
    """
    stores = magasin.select("magasin_id", "region")
    revenue = stores.join(store_revenue(purchases), "magasin_id", "left").select(
        "region", "magasin_id", F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"))
    region = Window.partitionBy("region")
    region_total = F.sum("revenue").over(region)
    return revenue.select(
        "region", "magasin_id", "revenue",
        F.rank().over(region.orderBy(F.desc("revenue"))).cast("int").alias("rank"),
        F.when(region_total == 0, F.lit(None).cast("double"))
        .otherwise(F.col("revenue").cast("double") / region_total.cast("double"))
        .alias("region_share"))


def sales_rollup_region_category(purchases: DataFrame, magasin: DataFrame,
                                 produit: DataFrame) -> DataFrame:
    """Revenue and units by store region and product category, with subtotals and a total.

    Lines are pre-aggregated per (store, product) before the dimension joins,
    so the joins and the rollup see one row per pair, not one per line.
    """
    pairs = (sold_lines(purchases)
             .groupBy("magasin_id", "produit_id")
             .agg(F.sum("montant_ligne").alias("revenue"),
                  F.sum(F.col("quantite").cast("bigint")).alias("units")))
    labelled = (pairs
                .join(magasin.select("magasin_id", "region"), "magasin_id", "left")
                .join(produit.select("produit_id", "categorie"), "produit_id", "left")
                .select(F.coalesce("region", F.lit("?")).alias("region"),
                        normalized_category(F.col("categorie")).alias("categorie"),
                        "revenue", "units"))
    level = F.grouping_id("region", "categorie")
    return (labelled.rollup("region", "categorie")
            .agg(F.sum("revenue").cast(REVENUE).alias("revenue"),
                 F.sum("units").cast("bigint").alias("units"),
                 level.alias("gid"))
            .select("region", "categorie",
                    F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
                    .cast("int").alias("level"),
                    "revenue", "units"))


def top_products_by_category(purchases: DataFrame, produit: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products of each category by revenue (ties by product id).

    Sales are summed per product before the join; the rank filter lets Spark
    keep only ``k`` rows per category on each task before the shuffle.
    """
    per_product = (sold_lines(purchases).groupBy("produit_id")
                   .agg(F.sum("montant_ligne").alias("revenue"),
                        F.sum(F.col("quantite").cast("bigint")).alias("units")))
    labelled = per_product.join(
        produit.select("produit_id", normalized_category(F.col("categorie")).alias("categorie")),
        "produit_id", "inner")
    order = Window.partitionBy("categorie").orderBy(F.desc("revenue"), F.asc("produit_id"))
    return (labelled.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("categorie", F.col("rank").cast("int").alias("rank"), "produit_id",
                    F.col("revenue").cast(REVENUE).alias("revenue"),
                    F.col("units").cast("bigint").alias("units")))


def basket_total_audit(purchases: DataFrame) -> DataFrame:
    """Purchases whose sent total differs from the exact sum of their lines."""
    checked = purchases.select("purchase_id", "client_id", "magasin_id", "achat_le",
                               "montant_total", lines_total(F.col("details")).alias("lines_total"))
    return (checked.where(F.col("montant_total") != F.col("lines_total"))
            .withColumn("difference",
                        (F.col("montant_total") - F.col("lines_total")).cast("decimal(18,2)")))


def reprice_at_catalog(purchases: DataFrame, produit: DataFrame) -> DataFrame:
    """Each purchase repriced at the current in-stock catalog, next to what was charged.

    A line is priced when its product is in the catalog (stock > 0 and a
    price).  Lines are exploded, joined to the catalog (broadcast only when
    Spark measures it small) and summed back per purchase.
    """
    catalog = (produit.where((F.col("stock") > 0) & F.col("prix").isNotNull())
               .select("produit_id", F.col("prix").alias("catalog_prix")))
    lines = purchases.select("purchase_id", "magasin_id", "achat_le",
                             F.explode("details").alias("line")).select(
        "purchase_id", "magasin_id", "achat_le", F.col("line.produit_id").alias("produit_id"),
        F.col("line.quantite").alias("quantite"), F.col("line.prix_unitaire").alias("prix_unitaire"))
    priced = lines.join(catalog, "produit_id", "left")
    is_priced = F.col("catalog_prix").isNotNull()
    zero = F.lit(0).cast("decimal(18,2)")
    return (priced.groupBy("purchase_id", "magasin_id", "achat_le")
            .agg(F.count(F.when(is_priced, 1)).cast("int").alias("n_priced"),
                 F.count(F.when(~is_priced, 1)).cast("int").alias("n_unpriced"),
                 F.sum(F.when(is_priced, line_amount(F.col("prix_unitaire"), F.col("quantite"))))
                 .alias("charged_total"),
                 F.sum(F.when(is_priced, line_amount(F.col("catalog_prix"), F.col("quantite"))))
                 .alias("catalog_total"))
            .select("purchase_id", "magasin_id", "achat_le", "n_priced", "n_unpriced",
                    F.coalesce("charged_total", zero).cast("decimal(18,2)").alias("charged_total"),
                    F.coalesce("catalog_total", zero).cast("decimal(18,2)").alias("catalog_total")))


def basket_amount_outliers(purchases: DataFrame, k: float = 3.0) -> DataFrame:
    """Purchases whose amount is more than ``k`` standard deviations above their store's mean.

    Store statistics are a grouped aggregate (one row per store, combined
    map-side), joined back to the purchases; a busy store never has to fit
    in one task.
    """
    work_dir(purchases.sparkSession)
    amounts = purchases.select("purchase_id", "magasin_id", "achat_le",
                               lines_total(F.col("details")).alias("amount")).checkpoint()  # read twice below
    stats = (amounts.groupBy("magasin_id")
             .agg(F.avg(F.col("amount").cast("double")).alias("store_mean"),
                  F.stddev_pop(F.col("amount").cast("double")).alias("store_sd")))
    joined = amounts.join(stats, "magasin_id", "inner")
    return (joined.where((F.col("store_sd") > 0)
                         & (F.col("amount").cast("double")
                            > F.col("store_mean") + F.lit(k) * F.col("store_sd")))
            .select("purchase_id", "magasin_id", "achat_le", "amount", "store_mean", "store_sd",
                    ((F.col("amount").cast("double") - F.col("store_mean")) / F.col("store_sd"))
                    .alias("z")))


def approx_distinct_customers(purchases: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per store and day from mergeable HLL sketches.

    The DataSketches HLL sketch is exact for small groups and has a relative
    error near 0.8% at ``lg_k`` 14; sketches merge in any order, so estimates
    do not depend on partitioning, and daily sketches can be stored and
    unioned later for longer periods.
    """
    return (purchases.select("magasin_id", F.to_date("achat_le").alias("day"), "client_id")
            .groupBy("magasin_id", "day")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("client_id", lg_k))
                 .cast("bigint").alias("n_customers_est")))


def approx_basket_quantiles(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact purchase count and approximate 50th, 90th and 99th percentile amount per store.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy) and returns values that occur in the data.
    """
    q = F.percentile_approx(lines_total(F.col("details")), [0.5, 0.9, 0.99], accuracy)
    return (purchases.groupBy("magasin_id")
            .agg(F.count(F.lit(1)).alias("n_purchases"), q.alias("q"))
            .select("magasin_id", "n_purchases",
                    F.col("q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(18,2)").alias("p90"),
                    F.col("q")[2].cast("decimal(18,2)").alias("p99")))


def hot_key_report(achat: DataFrame, top: int = 20) -> DataFrame:
    """The message keys carrying the most landed records (replays included), with their share.

    The ranking is a global top-``top``: each task keeps its best ``top``
    keys, so only ``top`` rows per task reach the final merge.
    """
    counts = achat.groupBy("cle").agg(F.count(F.lit(1)).alias("n_records"))
    best = counts.orderBy(F.desc("n_records"), F.asc("cle")).limit(top)
    ordered = Window.orderBy(F.desc("n_records"), F.asc("cle"))
    return best.select(F.row_number().over(ordered).cast("int").alias("rank"), "cle", "n_records",
                       share_of_total(F.col("n_records"), achat).alias("share"))
