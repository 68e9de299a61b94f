"""Text jobs over the tables of a folder: ``(spark, base_dir)`` in, DataFrame out.

They read ``documents`` (``doc_id``, ``text``, ``source``), ``benchmark`` (``item_id``,
``text``), ``labels`` (``doc_id``, ``quality``) and ``embeddings`` (``vec_id``,
``embedding``, ``label``).  Jobs that tokenize take the vocabulary
files from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.llm import byte_cnn, quality_rules
from caisse.llm.decontamination import find_overlaps
from caisse.llm.line_dedup import drop_repeated_lines
from caisse.llm.near_duplicates import near_duplicates
from caisse.llm.packing import pack_documents
from caisse.llm.personal_data import personal_data_counts
from caisse.llm.repeated_passages import drop_repeated_passages
from caisse.llm.source_mix import mix_sources
from caisse.llm.token_files import token_index, write_token_files
from caisse.llm.tokens import tokenizer_file
from caisse.llm.vector_codes import code_report
from caisse.llm.word_runs import run_report
from caisse.session import fresh_path
from caisse.sources.tables import read_table


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near-duplicate documents each document is in, and how many others it is linked to."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that repeat a passage of a benchmark item, to keep test data out of training."""
    return find_overlaps(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data found in each document: counts by kind and the places."""
    return personal_data_counts(read_table(spark, base_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    docs = read_table(spark, base_dir, "documents")
    trees = quality_rules.fit_rules(docs, read_table(spark, base_dir, "labels"))
    return quality_rules.judge_quality(docs, trees)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document goes when packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that stand earlier in the corpus, with the number of lines removed."""
    return drop_repeated_lines(read_table(spark, base_dir, "documents"))


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and return where each one lies in them."""
    path = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_index(spark, path)


def byte_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document from its bytes alone."""
    docs = read_table(spark, base_dir, "documents")
    weights = byte_cnn.fit_on_sample(docs, read_table(spark, base_dir, "labels"))
    return byte_cnn.quality_scores(docs, weights)


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that stand earlier in the corpus."""
    return drop_repeated_passages(read_table(spark, base_dir, "documents")).drop("kept")


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short codes of all embeddings, with the error that coding makes."""
    return code_report(read_table(spark, base_dir, "embeddings"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken of each document when sources are mixed by weight, with its source's size and target."""
    docs = read_table(spark, base_dir, "documents")
    mixed, sources = mix_sources(docs.select("doc_id", "text", F.array("source").alias("sources")))
    source = F.get("sources", F.lit(0))
    return mixed.join(F.broadcast(sources), source.eqNullSafe(F.col("source"))).select(  # one row per source
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """Stretches of each text that repeat the same words again and again, and the text without them."""
    return run_report(docs)
