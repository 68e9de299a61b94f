"""Producer send log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caisse.operators import sendlog
from caisse.sources.tables import read_table


def progress_checkpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean send rate at every 100th successful purchase send of each run."""
    return sendlog.progress_checkpoints(read_table(spark, base_dir, "envois"))


def send_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly sends, failures and timeouts per topic."""
    return sendlog.send_failure_rates(read_table(spark, base_dir, "envois"))


def send_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate acknowledgement latency percentiles per topic."""
    return sendlog.send_latency_quantiles(read_table(spark, base_dir, "envois"))
