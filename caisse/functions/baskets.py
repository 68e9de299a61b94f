"""Per-purchase aggregates over the nested ``details`` array.

Computing these inside the array keeps one row per purchase, so reports
aggregate purchases directly instead of exploding lines and shuffling them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caisse.functions.money import line_amount



def lines_total(details: Column) -> Column:
    """Exact sum of ``prix_unitaire * quantite`` over every line."""
    return F.aggregate(details, F.lit(0).cast("decimal(18,2)"),
                       lambda acc, x: (acc + line_amount(x["prix_unitaire"], x["quantite"]))
                       .cast("decimal(18,2)"))


def sold(details: Column) -> Column:
    """Lines that count as sales (quantity above zero)."""
    return F.filter(details, lambda x: x["quantite"] > 0)


def sold_revenue(details: Column) -> Column:
    """Revenue of a purchase: sum of price times quantity over lines with quantity > 0."""
    return lines_total(sold(details))


def sold_units(details: Column) -> Column:
    """Units of a purchase: sum of quantities over lines with quantity > 0."""
    return F.aggregate(sold(details), F.lit(0).cast("bigint"),
                       lambda acc, x: acc + x["quantite"].cast("bigint"))


def distinct_products(details: Column) -> Column:
    """Number of distinct product ids in a purchase."""
    return F.size(F.array_distinct(F.transform(details, lambda x: x["produit_id"])))


def iso_weekday(ts: Column) -> Column:
    """ISO day of week: 1 Monday to 7 Sunday."""
    return (F.weekday(ts) + 1).cast("int")
