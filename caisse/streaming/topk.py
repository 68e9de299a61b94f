"""Heaviest-selling products on the purchase stream in bounded memory (Misra-Gries).

The state is a summary of at most ``k`` product counters plus the total
units seen.  Each micro-batch's units per product are added to the summary;
if more than ``k`` counters remain, the ``(k+1)``-th largest count is
subtracted from all and non-positive counters are dropped.  Every estimate
is at most ``U / (k + 1)`` below the true units (``U`` = all units), never
above.  Only the two newest summaries are kept: the one an epoch starts from
and the one it writes, so an epoch that runs again does not double counts.

A purchase that comes again in a later micro-batch counts once: the ids already
counted are kept in a table by purchase day, and a batch reads only its own days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caisse.operators import purchases as purchase_ops
from caisse.session import path_exists
from caisse.streaming.epochs import DAY, days_of, earlier_rows, write_epoch

SUMMARY = "produit_id bigint, units bigint, epoch bigint"


def _latest_summary(spark: SparkSession, root: str, before: int) -> tuple[DataFrame, int]:
    """Counters and total units of the newest summary written before epoch ``before``."""
    if not path_exists(spark, f"{root}/summaries"):
        return spark.createDataFrame([], "produit_id bigint, units bigint"), 0
    summaries = spark.read.schema(SUMMARY).parquet(f"{root}/summaries").where(F.col("epoch") < before)
    newest = summaries.where(F.col("epoch") == summaries.select(F.max("epoch")).scalar())
    total = newest.where(F.col("produit_id").isNull()).agg(F.max("units")).first()[0] or 0
    return newest.where(F.col("produit_id").isNotNull()).select("produit_id", "units"), total


def summary_writer(root: str, k: int = 399):
    """``foreachBatch`` function updating the summary and the counted ids under ``root``."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        clean = purchase_ops.clean_purchases(batch).withColumn(DAY, F.to_date("achat_le")).persist()
        counted = earlier_rows(spark, f"{root}/counted", "purchase_id string", days_of(clean), epoch_id)
        new = clean.join(counted.select("purchase_id"), "purchase_id", "left_anti")
        units = (purchase_ops.sold_lines(new).groupBy("produit_id")
                 .agg(F.sum(F.col("quantite").cast("bigint")).alias("units"))).persist()
        try:
            write_epoch(new.select("purchase_id", DAY), f"{root}/counted", epoch_id)
            counters, total = _latest_summary(spark, root, epoch_id)
            total += units.agg(F.sum("units")).first()[0] or 0
            # at most k + 1 rows reach the driver
            top = (counters.unionByName(units).groupBy("produit_id").agg(F.sum("units").alias("units"))
                   .orderBy(F.desc("units")).limit(k + 1).collect())
            cut = top[k].units if len(top) > k else 0
            summary = [(r.produit_id, r.units - cut, epoch_id) for r in top if r.units > cut]
            (spark.createDataFrame([*summary, (None, total, epoch_id)], SUMMARY)
             .withColumn("slot", F.lit(epoch_id % 2)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(f"{root}/summaries"))
        finally:
            units.unpersist()
            clean.unpersist()

    return process


def start_top_products(achat: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = achat.writeStream.foreachBatch(summary_writer(root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def heavy_products(spark: SparkSession, root: str, share: float = 0.006) -> DataFrame:
    """Products whose estimated units reach ``share`` of all units, from the newest summary."""
    counters, total = _latest_summary(spark, root, 1 << 62)
    return counters.where(F.col("units") >= F.lit(share * total)).select("produit_id", F.col("units").alias("units_est"))
