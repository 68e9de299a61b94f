"""Reading a table in parallel slices split on a numeric key.

The slices follow the JDBC partitioned-read rule: ``n`` ranges of equal
width between the bounds, the first also taking keys below the lower bound
and NULL keys, the last keys above the upper bound, so every row is read
exactly once whatever the bounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from caisse.sources.files import snapshot


def slice_predicates(column: str, lower: int, upper: int, n: int) -> list[str]:
    """SQL predicates of the ``n`` slices (each row matches exactly one)."""
    n = max(1, min(n, max(1, upper - lower)))
    if n == 1:
        return ["1 = 1"]
    stride = (upper - lower) // n
    bounds = [lower + i * stride for i in range(1, n)]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def read_jdbc_slices(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                     n: int, properties: dict[str, str] | None = None) -> DataFrame:
    """A database table read by ``n`` parallel queries split on ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=n, properties=properties or {})


def read_query(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Run a SELECT in the database once and keep its result (aggregates are computed there).

    However often the result is used, it is the snapshot of this one query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return snapshot(reader.load(), "lookup")


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append every row to a database table (created when missing); nothing is deduplicated."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def read_slices(load, column: str, lower: int, upper: int, n: int) -> DataFrame:
    """Union of ``n`` slice reads; ``load()`` returns a fresh scan of the table.

    Each slice's predicate is pushed into its scan, so a source sorted or
    partitioned on ``column`` skips the data of other slices.
    """
    return reduce(DataFrame.unionByName, [load().where(p) for p in slice_predicates(column, lower, upper, n)])
