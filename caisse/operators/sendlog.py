"""Producer send log reports: progress checkpoints, failure rates, latency, throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions.timefmt import seconds_between


def progress_checkpoints(envois: DataFrame, every: int = 100, topic: str = "transactions") -> DataFrame:
    """At every ``every``-th successful send of each producer run: the count and the mean rate.

    Successes are distinct ``ok`` rows of ``topic``, numbered per run by send time:
    inside each hour first, then shifted by the successes of the run's earlier hours.
    """
    ok = envois.where((F.col("topic") == topic) & (F.col("statut") == "ok")).distinct()
    ok = ok.withColumn("hour", F.date_trunc("hour", "envoye_le"))
    earlier = Window.partitionBy("instance_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (ok.groupBy("instance_id", "hour").agg(F.count(F.lit(1)).alias("size"))
              .select("instance_id", "hour", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")))
    inside = F.row_number().over(Window.partitionBy("instance_id", "hour").orderBy("envoye_le"))
    numbered = (ok.withColumn("place", inside).join(before, ["instance_id", "hour"])
                .withColumn("n", F.col("place") + F.col("before")))
    at_marks = numbered.where(F.col("n") % every == 0)
    elapsed = seconds_between(F.col("envoye_le"), F.col("demarre_le"))
    return at_marks.select("instance_id", F.col("n").cast("bigint").alias("n"), F.col("envoye_le").alias("at"),
                           F.when(elapsed == 0, F.lit(None).cast("double"))
                           .otherwise(F.col("n") / elapsed).alias("rate"))


def send_failure_rates(envois: DataFrame) -> DataFrame:
    """Sends, successes, errors and timeouts per topic and hour, with the failure rate."""
    sends = envois.distinct().withColumn("hour_start", F.date_trunc("hour", "envoye_le"))
    return (sends.groupBy("topic", "hour_start")
            .agg(F.count(F.lit(1)).alias("n_sent"),
                 F.count(F.when(F.col("statut") == "ok", 1)).alias("n_ok"),
                 F.count(F.when(F.col("statut") == "erreur", 1)).alias("n_error"),
                 F.count(F.when(F.col("statut") == "timeout", 1)).alias("n_timeout"))
            .withColumn("failure_rate", (F.col("n_sent") - F.col("n_ok")) / F.col("n_sent")))


def send_latency_quantiles(envois: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact successful-send count and approximate 50th, 95th and 99th percentile latency per topic."""
    ok = envois.distinct().where((F.col("statut") == "ok") & F.col("latence_ms").isNotNull())
    q = F.percentile_approx("latence_ms", [0.5, 0.95, 0.99], accuracy)
    return (ok.groupBy("topic").agg(F.count(F.lit(1)).alias("n_sends"), q.alias("q"))
            .select("topic", "n_sends", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p95"), F.col("q")[2].cast("int").alias("p99")))


def throughput_counts(sends: DataFrame) -> DataFrame:
    """Counts and times per run and topic of distinct sends; counts of disjoint sends can be added up."""
    return (sends.groupBy("instance_id", "topic")
            .agg(F.count(F.lit(1)).alias("n_sent"),
                 F.count(F.when(F.col("statut") == "ok", 1)).alias("n_ok"),
                 F.min("envoye_le").alias("first_at"), F.max("envoye_le").alias("last_at"),
                 F.min("demarre_le").alias("demarre_le")))


def throughput(envois: DataFrame) -> DataFrame:
    """Per run and topic: distinct sends, successes, failures, first and last send, success rate."""
    return throughput_columns(throughput_counts(envois.distinct()))


def throughput_columns(agg: DataFrame) -> DataFrame:
    elapsed = seconds_between(F.col("last_at"), F.col("demarre_le"))
    return agg.select("instance_id", "topic", F.col("n_sent").cast("bigint"), F.col("n_ok").cast("bigint"),
                      (F.col("n_sent") - F.col("n_ok")).cast("bigint").alias("n_failed"), "first_at", "last_at",
                      F.when(elapsed == 0, F.lit(None).cast("double"))
                      .otherwise(F.col("n_ok") / elapsed).alias("ok_rate"))
