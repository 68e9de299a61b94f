"""Sales report jobs over the clean purchases of the landed purchase records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caisse.jobs.purchases import landed_purchases
from caisse.operators import affinity, sales
from caisse.sources.tables import read_table


def daily_sales_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, distinct customers, units and revenue per store and day."""
    return sales.daily_sales_by_store(landed_purchases(spark, base_dir))


def payment_mode_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each payment mode among each store's purchases."""
    return sales.payment_mode_mix(landed_purchases(spark, base_dir))


def basket_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases by number of lines and number of distinct products."""
    return sales.basket_size_histogram(landed_purchases(spark, base_dir))


def purchase_time_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and revenue by weekday and hour."""
    return sales.purchase_time_profile(landed_purchases(spark, base_dir))


def store_rank_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores ranked by revenue inside their region."""
    return sales.store_rank_by_region(landed_purchases(spark, base_dir),
                                      read_table(spark, base_dir, "magasin"))


def sales_rollup_region_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by region and category with region subtotals and a grand total."""
    return sales.sales_rollup_region_category(landed_purchases(spark, base_dir),
                                              read_table(spark, base_dir, "magasin"),
                                              read_table(spark, base_dir, "produit"))


def top_products_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-selling products of each category."""
    return sales.top_products_by_category(landed_purchases(spark, base_dir),
                                          read_table(spark, base_dir, "produit"))


def basket_total_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases whose sent total differs from the sum of their lines."""
    return sales.basket_total_audit(landed_purchases(spark, base_dir))


def reprice_at_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases repriced at the current in-stock catalog."""
    return sales.reprice_at_catalog(landed_purchases(spark, base_dir),
                                    read_table(spark, base_dir, "produit"))


def basket_amount_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases far above their store's usual amount."""
    return sales.basket_amount_outliers(landed_purchases(spark, base_dir))


def approx_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers per store and day."""
    return sales.approx_distinct_customers(landed_purchases(spark, base_dir))


def approx_basket_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate basket amount percentiles per store."""
    return sales.approx_basket_quantiles(landed_purchases(spark, base_dir))


def hot_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty message keys carrying the most landed purchase records."""
    return sales.hot_key_report(read_table(spark, base_dir, "achat"))


def product_pair_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products bought together: pair counts, confidence and lift."""
    return affinity.product_pair_affinity(landed_purchases(spark, base_dir))


def frequent_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product sets of any size held by at least 0.02% of purchases."""
    return affinity.frequent_itemsets(landed_purchases(spark, base_dir))


def association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """'Buyers of these products also buy that one' rules with confidence and lift."""
    return affinity.association_rules(landed_purchases(spark, base_dir))
