"""Products bought together: pair affinity, frequent product sets and association rules."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def basket_items(purchases: DataFrame) -> DataFrame:
    """``(purchase_id, items)``: the sorted distinct product ids of each purchase."""
    return purchases.select("purchase_id", F.array_sort(F.array_distinct(
        F.transform("details", lambda x: x["produit_id"]))).alias("items"))


def _pairs(items: Column) -> Column:
    """All (a, b) with a < b from a sorted distinct array (a basket holds a handful of products)."""
    idx = F.sequence(F.lit(0), F.size(items) - 1)
    return F.flatten(F.transform(idx, lambda i: F.transform(
        F.slice(items, i + 2, F.greatest(F.size(items) - i - 1, F.lit(0))),
        lambda b: F.struct(F.element_at(items, i + 1).alias("a"), b.alias("b")))))


def product_pair_affinity(purchases: DataFrame, min_count: int = 10) -> DataFrame:
    """Pairs of products held together by at least ``min_count`` purchases, with support,
    confidence both ways and lift.  Pair and product counts are grouped aggregates
    (combined map-side), so a best-selling product never gathers in one task.
    """
    baskets = basket_items(purchases)
    n = baskets.select(F.count(F.lit(1))).scalar()
    singles = (baskets.select(F.explode("items").alias("p")).groupBy("p")
               .agg(F.count(F.lit(1)).alias("n_p")))
    pairs = (baskets.select(F.explode(_pairs(F.col("items"))).alias("pair"))
             .groupBy(F.col("pair.a").alias("produit_a"), F.col("pair.b").alias("produit_b"))
             .agg(F.count(F.lit(1)).alias("n_ab"))
             .where(F.col("n_ab") >= min_count))
    na = singles.select(F.col("p").alias("produit_a"), F.col("n_p").alias("n_a"))
    nb = singles.select(F.col("p").alias("produit_b"), F.col("n_p").alias("n_b"))
    joined = pairs.join(na, "produit_a").join(nb, "produit_b")
    return joined.select(
        "produit_a", "produit_b", "n_ab",
        (F.col("n_ab") / n).alias("support"),
        (F.col("n_ab") / F.col("n_a")).alias("confidence_ab"),
        (F.col("n_ab") / F.col("n_b")).alias("confidence_ba"),
        (F.col("n_ab").cast("double") * n / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def _model(purchases: DataFrame, min_support: float, min_confidence: float):
    baskets = basket_items(purchases)
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    return fp.fit(baskets), baskets


def frequent_itemsets(purchases: DataFrame, min_support: float = 0.0002) -> DataFrame:
    """All product sets held by at least ``min_support`` of purchases (parallel FP-growth)."""
    model, baskets = _model(purchases, min_support, 0.0)
    n = baskets.select(F.count(F.lit(1))).scalar()
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                                     F.col("freq").cast("bigint").alias("n_purchases"),
                                     (F.col("freq") / n).alias("support"))


def association_rules(purchases: DataFrame, min_support: float = 0.0002, min_confidence: float = 0.1) -> DataFrame:
    """Rules X -> y from frequent product sets with confidence at least ``min_confidence``."""
    model, _ = _model(purchases, min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.element_at("consequent", 1).alias("consequent"),
        "support", "confidence", "lift")
