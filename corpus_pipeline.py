"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame that is written
and read again before the next stage.  All but the last keep the columns of
``documents``; from step 2 to step 4, ``has_passage`` marks those that step 4 will drop:

1. drop documents that the byte-level quality model rejects;
2. remove lines that stand earlier in the corpus.  Near copies of whole documents are
   dropped before: line by line, only scraps of the edited lines would stay of them;
3. drop documents that are near duplicates of one that stays, judged without those lines;
4. drop documents that repeat a benchmark passage;
5. pack what is left into sequences of 2048 tokens.

No text may be lost as a repetition of something that is dropped later.  So documents
with benchmark passages lose their repeated lines too, but come after all others: they
neither count as the earlier place of another document's line nor replace a near copy
without such a passage.  They leave even if a removed line was part of the passage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.llm import byte_cnn
from caisse.llm.decontamination import contaminated, drop_contaminated
from caisse.llm.line_dedup import drop_repeated_lines
from caisse.llm.near_duplicates import one_of_each_group
from caisse.llm.packing import pack_documents
from caisse.llm.sizes import stored
from caisse.llm.tokens import tokenizer_file
from caisse.session import fresh_path
from caisse.sources.tables import read_table

LEAVES = "has_passage"


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    weights = byte_cnn.fit_on_sample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    scored = byte_cnn.score_quality(docs, weights, "_quality_score")
    return scored.where(F.col("_quality_score") >= byte_cnn.THRESHOLD).select(*docs.columns)


def _leaving(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``doc_id`` of documents with a benchmark passage, now or before their repeated lines were removed."""
    found = contaminated(docs, read_table(spark, base_dir, "benchmark"))
    return found.union(docs.where(LEAVES).select("doc_id")).distinct() if LEAVES in docs.columns else found


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    leaving = _leaving(spark, docs, base_dir)
    single = stored(one_of_each_group(docs, later=leaving), "single-documents")
    marked = (single.join(leaving.withColumn(LEAVES, F.lit(True)), "doc_id", "left")
              .withColumn(LEAVES, F.coalesce(LEAVES, F.lit(False))))
    # documents that leave are numbered behind all others, so that these lose no line to them
    span = single.agg(F.max("doc_id") - F.min("doc_id") + 1).first()[0] or 0
    behind = F.when(F.col(LEAVES), F.lit(span)).otherwise(F.lit(0)).cast("bigint")
    numbered = marked.withColumn("doc_id", F.col("doc_id") + behind)
    cleaned = drop_repeated_lines(numbered).select(*docs.columns, LEAVES).withColumn("doc_id", F.col("doc_id") - behind)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("bigint"))
    return cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return one_of_each_group(docs, later=_leaving(spark, docs, base_dir))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    clean = drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))
    return clean.where(~F.col(LEAVES)).drop(LEAVES) if LEAVES in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
