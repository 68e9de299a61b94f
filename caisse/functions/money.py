"""Money arithmetic on exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(price: Column, quantity: Column) -> Column:
    """Price times quantity, exact, as DECIMAL(18,2)."""
    return (price.cast("decimal(10,2)") * quantity.cast("int")).cast("decimal(18,2)")


def to_money(x: Column) -> Column:
    """Round half-even to two decimals."""
    return F.bround(x.cast("decimal(38,6)"), 2).cast("decimal(18,2)")


def to_cents(x: Column) -> Column:
    """A two-decimal amount as integer cents."""
    return (x * F.lit(100)).cast("bigint")
