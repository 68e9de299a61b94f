"""Global ranks and consecutive numbering without a single-partition window.

``Window.orderBy(...)`` with no partition key sends every row to one task.
These helpers split the ordered domain into ranges, rank inside each range in
parallel, and add each range's offset: a table with one row per range, small
by construction and therefore safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caisse.session import work_dir


def _ranged(df: DataFrame, order: list[Column | str]) -> DataFrame:
    work_dir(df.sparkSession)
    return df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()


def _offsets(sizes: DataFrame) -> DataFrame:
    """Cumulative size of all earlier ranges, one row per range."""
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0))
                                    .alias("_offset")))


def count_below(df: DataFrame, value: str, out: str, buckets: int = 256) -> DataFrame:
    """Add ``out``: the number of rows of ``df`` whose ``value`` is strictly smaller.

    Distinct values are counted first, so a repeated value costs one row.
    They are split into ``buckets`` ranges at approximate quantiles (a list of
    at most ``buckets - 1`` numbers, the only thing fetched to the driver),
    ranked inside each range in parallel and shifted by the sizes of earlier
    ranges.  The result is exact whatever the bounds; the bounds only balance
    the work.  ``value`` must be numeric and non-null.
    """
    values = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    found = values.select(F.percentile_approx(F.col(value).cast("double"), probs, 1000)).first()[0]
    bounds = sorted(set(found or []))
    v = F.col(value).cast("double")
    bucket = (F.size(F.filter(F.array(*[F.lit(float(b)) for b in bounds]), lambda b: b < v))
              if bounds else F.lit(0))
    ranged = values.withColumn("_range", bucket)
    sizes = ranged.groupBy("_range").agg(F.sum("_n").alias("_size"))
    inside = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (ranged.withColumn("_local", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
             .join(_offsets(sizes), "_range")
             .select(value, (F.col("_local") + F.col("_offset")).cast("bigint").alias(out)))
    return df.join(ranks, value, "inner")


def number_rows(df: DataFrame, order: list[Column | str], out: str, start: int = 1) -> DataFrame:
    """Add ``out``: consecutive numbers ``start, start+1, ...`` following ``order``.

    Rows equal in the whole order get consecutive numbers in some order.
    """
    ranged = _ranged(df, order)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    inside = Window.partitionBy("_range").orderBy(*order)
    return (ranged.withColumn("_rn", F.row_number().over(inside))
            .join(_offsets(sizes), "_range")
            .withColumn(out, (F.col("_offset") + F.col("_rn") + F.lit(start - 1)).cast("bigint"))
            .drop("_range", "_rn", "_offset"))
