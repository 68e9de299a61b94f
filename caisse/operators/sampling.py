"""Reproducible sampling and key assignment on whole tables.

These replace a generator's in-memory random choices: each is a column
expression or an equi-join, so any number of rows is handled in parallel
and the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.functions.draws import draw_hash, keep_with_probability
from caisse.plans.ranking import number_rows


def sample_rows(df: DataFrame, p: float, seed: int, tag: str, id_col: str) -> DataFrame:
    """Keep each row independently with probability ``p``, decided by seed, tag and its id."""
    return df.where(keep_with_probability(p, seed, tag, F.col(id_col)))


def index_dimension(dim: DataFrame, key: str, extra: list[str] | None = None) -> tuple[DataFrame, int]:
    """``(_idx, key, extra...)`` with ``_idx`` 0..n-1 in key order, and n.

    Fails when the dimension is empty.
    """
    indexed = number_rows(dim.select(key, *(extra or [])), [key], "_idx", start=0)
    n = indexed.count()
    if n == 0:
        raise ValueError(f"empty dimension: no {key} to draw from")
    return indexed, n


def assign_foreign_key(df: DataFrame, id_col: str, dim: DataFrame, key: str, seed: int, tag: str,
                       out: str | None = None, indexed: tuple[DataFrame, int] | None = None) -> DataFrame:
    """Give each row of ``df`` one ``dim.key`` drawn uniformly with replacement.

    The dimension is indexed 0..n-1 and each row joins on ``hash % n``: an
    equi-join, broadcast when Spark measures the dimension small.  Gaps in
    the keys do not matter; the row count is unchanged.
    """
    table, n = indexed or index_dimension(dim, key)
    picks = table.select("_idx", F.col(key).alias(out or key))
    drawn = df.withColumn("_idx", draw_hash(seed, tag, F.col(id_col)) % F.lit(n))
    return drawn.join(picks, "_idx", "inner").drop("_idx")


def floyd_sample(seed: int, tag: str, id_col: str, m, c: int):
    """Array of ``m`` distinct indices in ``0..c-1`` (Floyd's algorithm), drawn from seed, tag and id.

    For j from c-m to c-1: draw t in 0..j and take it unless already taken, in
    which case take j.  The set is uniform among all m-subsets.
    """
    start = F.lit(c) - m
    steps = F.when(m > 0, F.sequence(start, F.lit(c - 1))).otherwise(F.array().cast("array<bigint>"))
    empty = F.array().cast("array<bigint>")

    def step(acc, j):
        t = draw_hash(seed, tag, F.col(id_col), j) % (j + F.lit(1))
        return F.when(F.array_contains(acc, t), F.array_append(acc, j)).otherwise(F.array_append(acc, t))

    return F.aggregate(steps.cast("array<bigint>"), empty, step)


def sample_distinct(df: DataFrame, id_col: str, catalog: DataFrame, key: str, seed: int,
                    k_lo: int = 1, k_hi: int = 5, indexed: tuple[DataFrame, int] | None = None) -> DataFrame:
    """``(id, position, key)``: each row gets ``min(k, c)`` distinct catalog keys, ``k`` uniform in
    ``[k_lo, k_hi]``; positions number them from 1.  An empty catalog fails."""
    table, c = indexed or index_dimension(catalog, key)
    k = F.lit(k_lo) + draw_hash(seed, "size", F.col(id_col)) % F.lit(k_hi - k_lo + 1)
    m = F.least(k, F.lit(c))
    picks = df.select(id_col, F.posexplode(floyd_sample(seed, "pick", id_col, m, c)).alias("_pos", "_idx"))
    return (picks.join(table.select("_idx", key), "_idx", "inner")
            .select(id_col, (F.col("_pos") + 1).cast("int").alias("position"), key))
