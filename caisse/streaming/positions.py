"""Current stock positions, kept up to date by the sensor and purchase streams together.

A position is the newest sensor reading of a product in a store, less what was sold
after it.  Both topics form one stream with one checkpoint, so every batch changes the
positions once.  Sold lines are kept by day: a reading that takes over, however late it
comes, needs the sales after it again, and reads only the days from then on.

Each batch appends the positions it changed; every ``FULL``-th appends all, so that
readers look through few batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caisse.operators import purchases as purchase_ops
from caisse.operators import sensors as sensor_ops
from caisse.operators import stock
from caisse.session import path_exists
from caisse.sources.files import without_known
from caisse.streaming.epochs import DAY, EPOCH, days_of, earlier_rows, start_epochs, write_epoch

FULL = 50
KEYS = ["magasin_id", "produit_id"]
SOLD = "purchase_id string, magasin_id bigint, produit_id bigint, achat_le timestamp, quantite int"
READING = ["niveau_stock", "event_at", "capteur_id", "_horodatage", "_kafka_partition", "_kafka_offset"]
POSITION = ("magasin_id bigint, produit_id bigint, niveau_stock int, event_at timestamp, capteur_id bigint, "
            "_horodatage timestamp, _kafka_partition int, _kafka_offset bigint, units_since bigint")


def both_topics(achat: DataFrame, messages: DataFrame) -> DataFrame:
    """Landed purchases and sensor records as one stream: each row fills ``sale`` or ``message``."""
    sale, message = F.struct(*achat.columns), F.struct(*messages.columns)
    return (achat.select(sale.alias("sale"))
            .unionByName(messages.select(message.alias("message")), allowMissingColumns=True))


def _positions(spark: SparkSession, root: str, epoch_id: int) -> DataFrame:
    """The positions after the batches before ``epoch_id``."""
    path = f"{root}/positions"
    if epoch_id <= 0 or not path_exists(spark, path):
        return spark.createDataFrame([], POSITION)
    last_full = (epoch_id - 1) // FULL * FULL
    rows = (spark.read.schema(f"{POSITION}, {EPOCH} long").parquet(path)
            .where((F.col(EPOCH) >= last_full) & (F.col(EPOCH) < epoch_id)))
    columns = [*READING, "units_since"]
    return rows.groupBy(*KEYS).agg(F.max_by(F.struct(*columns), EPOCH).alias("p")).select(*KEYS, "p.*")


def position_writer(root: str):
    """``foreachBatch`` function: note new sales, then update the positions that the batch touches."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark, sales = batch.sparkSession, f"{root}/sales"
        lines = (purchase_ops.sold_lines(purchase_ops.clean_purchases(batch.where("sale is not null").select("sale.*")))
                 .select("purchase_id", *KEYS, "achat_le", "quantite", F.to_date("achat_le").alias(DAY)).persist())
        try:
            days = days_of(lines)
            known = earlier_rows(spark, sales, SOLD, days, epoch_id)
            write_epoch(without_known(lines, known, "purchase_id"), sales, epoch_id)
            new = earlier_rows(spark, sales, SOLD, days, epoch_id + 1).where(F.col(EPOCH) == epoch_id)
        finally:
            lines.unpersist()
        messages = batch.where("message is not null").select("message.*")
        before = _positions(spark, root, epoch_id)
        levels = stock.merge_levels(before, sensor_ops.stock_events(sensor_ops.sensor_events(messages)))
        levels = levels.join(before.select(*KEYS, *READING[1:], "units_since"), [*KEYS, *READING[1:]], "left").persist()
        try:
            moved, kept = levels.where("units_since is null"), levels.where("units_since is not null")
            since = moved.select(F.min(F.to_date("event_at"))).first()[0]
            history = new if since is None else (spark.read.schema(f"{SOLD}, {DAY} date, {EPOCH} long").parquet(sales)
                                                 .where((F.col(DAY) >= since) & (F.col(EPOCH) <= epoch_id)))
            counted = _with_sales(moved, history).unionByName(_with_sales(kept, new))
            if epoch_id % FULL:
                counted = counted.where("changed")
            write_epoch(counted.drop("changed"), f"{root}/positions", epoch_id, (EPOCH,))
        finally:
            levels.unpersist()

    return process


def _with_sales(levels: DataFrame, sold: DataFrame) -> DataFrame:
    """``levels`` with the units of ``sold`` after each reading added, and whether that changed them."""
    added = stock.stock_positions(levels.drop("units_since"), sold).select(*KEYS, F.col("units_since").alias("added"))
    return (levels.join(added, KEYS)
            .withColumn("changed", F.col("units_since").isNull() | (F.col("added") != 0))
            .withColumn("units_since", F.coalesce("units_since", F.lit(0)) + F.col("added")).drop("added"))


def start_positions(achat: DataFrame, messages: DataFrame, root: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the positions under ``root`` up to date with both streams; :func:`live_positions` reads them."""
    return start_epochs(both_topics(achat, messages), position_writer(root), checkpoint, available_now)


def live_positions(spark: SparkSession, root: str) -> DataFrame:
    """Stock of each product in each store, up to the newest batch."""
    newest = spark.read.schema(f"{POSITION}, {EPOCH} long").parquet(f"{root}/positions").agg(F.max(EPOCH)).first()[0]
    return stock.estimated(_positions(spark, root, -1 if newest is None else newest + 1))
