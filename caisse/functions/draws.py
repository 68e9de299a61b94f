"""Deterministic pseudo-random draws.

A draw is a hash of ``(seed, tag, id...)``: the same arguments give the same
value on any partitioning and in any engine that has MD5, and different tags
give independent draws.  The hash is the first 15 hex digits of the MD5 of
``seed|tag|id...`` read as a non-negative 60-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_hash(seed: int, tag: str, *ids: Column) -> Column:
    """Non-negative 60-bit hash of seed, tag and ids; a NULL id fails the query."""
    checked = [F.when(i.isNull(), F.raise_error(F.lit(f"NULL id in draw '{tag}'"))).otherwise(i.cast("string"))
               for i in ids]
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(tag), *checked)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def draw_int(lo: int, hi: int, seed: int, tag: str, *ids: Column) -> Column:
    """Uniform integer in ``[lo, hi]``, both ends included."""
    return (F.lit(lo) + draw_hash(seed, tag, *ids) % F.lit(hi - lo + 1)).cast("int")


def keep_with_probability(p: float, seed: int, tag: str, *ids: Column) -> Column:
    """True for about a share ``p`` of ids, independently per id (p=0 none, p=1 all)."""
    return draw_hash(seed, tag, *ids) % F.lit(1000000) < F.lit(int(round(p * 1000000)))


def draw_choice(values: list[str], seed: int, tag: str, *ids: Column) -> Column:
    """One of ``values``; a value listed twice is twice as likely."""
    index = (draw_hash(seed, tag, *ids) % F.lit(len(values)) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)
