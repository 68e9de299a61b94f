"""Finding benchmark passages in training documents, with Spark SQL functions only.

Spaced seeds: fixed masks are laid over the words at every position, and only the
words under their ones are hashed.  A passage still hits after the words under the
zeros were replaced.  Documents and benchmark items are joined on these hashes;
every hit gives an alignment, and an alignment counts when ``WINDOW`` neighbouring
words agree but for at most ``SUBSTITUTIONS``.  Wherever the replaced words of such a
window stand, at least one mask fits between them, so no match is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caisse.llm.sizes import broadcast_if_small

MASKS = ["111011", "11010011", "110001011", "1100001011"]
WINDOW = 13
SUBSTITUTIONS = 3
#: Shorter benchmark items are too short to tell.
MIN_WORDS = 10


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text; case and punctuation don't count, a null text has none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame, key: str, words: str) -> DataFrame:
    """``(key, pos, seed)`` for every mask and position; the seed is null where the mask reaches past the end."""
    runs = F.greatest(F.size(words) - (min(map(len, MASKS)) - 1), F.lit(0))
    shifted = [F.slice(words, k + 1, runs).alias(f"w{k}") for k in range(max(map(len, MASKS)))]
    placed = texts.select(key, F.posexplode(F.arrays_zip(*shifted)).alias("pos", "run"))
    return placed.select(key, "pos", F.explode(F.array(*[
        F.when(F.col("run")[f"w{len(mask) - 1}"].isNotNull(),
               F.xxhash64(F.lit(number), *[F.col("run")[f"w{k}"] for k, c in enumerate(mask) if c == "1"]))
        for number, mask in enumerate(MASKS)])).alias("seed"))


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, doc_start, item_start, matched_words``: one row per document and item it repeats.

    The starts (in words) and the matched words describe the best window.  Items
    of fewer than ``WINDOW`` words must agree over their whole length, with one
    substitution in four words at most; items of fewer than ``MIN_WORDS`` words
    are never reported.  Equal items are reported each.  Null
    ids are ignored; repeated documents give one row.
    """
    items = (benchmark.where(F.col("item_id").isNotNull())
             .select("item_id", word_hashes(F.col("text")).alias("item_words"))
             .where(F.size("item_words") >= MIN_WORDS))
    item_seeds = broadcast_if_small(_seeds(items, "item_id", "item_words").withColumnRenamed("pos", "item_pos"))
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    hits = (_seeds(texts.select("doc_id", word_hashes(F.col("text")).alias("words")), "doc_id", "words")
            .join(item_seeds, "seed")
            .select("doc_id", "item_id", (F.col("pos") - F.col("item_pos")).alias("shift")).distinct())

    found = texts.join(broadcast_if_small(hits), "doc_id")
    aligned = (found.select("doc_id", "item_id", "shift", word_hashes(F.col("text")).alias("words"))
               .join(items, "item_id")
               .select("doc_id", "item_id", "shift", "words", "item_words",
                       F.greatest(F.lit(0), -F.col("shift")).alias("first"),
                       F.least(F.size("item_words"), F.size("words") - F.col("shift")).alias("past")))
    same = F.transform(F.sequence(F.col("first"), F.col("past") - 1), lambda i: F.when(
        F.get("item_words", i) == F.get("words", i + F.col("shift")), 1).otherwise(0))
    width = F.least(F.lit(WINDOW), F.size("item_words"))
    scored = (aligned.where(F.col("past") - F.col("first") >= width)
              .select("doc_id", "item_id", "shift", "first", width.alias("width"), same.alias("same")))
    window = F.transform(F.sequence(F.lit(0), F.size("same") - F.col("width")), lambda i: F.struct(
        F.aggregate(F.slice("same", i + 1, F.col("width")), F.lit(0), lambda a, x: a + x).alias("matched_words"),
        (-i).alias("before")))
    best = scored.select("doc_id", "item_id", "shift", "first", "width", F.array_max(window).alias("best"))
    allowed = F.when(F.col("width") == WINDOW, SUBSTITUTIONS).otherwise(F.floor(F.col("width") / 4))
    start = F.col("first") - F.col("best.before")
    return (best.where(F.col("best.matched_words") >= F.col("width") - allowed)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct(F.col("best.matched_words").alias("matched_words"),
                                (-start - F.col("shift")).alias("doc_start"), (-start).alias("item_start")))
                 .alias("b"))
            .select("doc_id", "item_id", (-F.col("b.doc_start")).alias("doc_start"),
                    (-F.col("b.item_start")).alias("item_start"), "b.matched_words"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The ``doc_id`` of documents that repeat a benchmark passage, once each."""
    return broadcast_if_small(find_overlaps(docs, benchmark).select("doc_id").distinct())


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that repeat no benchmark passage, with all their columns."""
    return docs.join(contaminated(docs, benchmark), "doc_id", "left_anti").select(*docs.columns)
