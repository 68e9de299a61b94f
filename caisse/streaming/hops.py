"""Store-hop alerts on the purchase stream.

A purchase that arrives late can be the second of a pair or the first.  So each batch
judges its purchases together with the known ones of the same customers on the same
and the neighbouring days.  Further purchases never undo an alert, so alerts are
appended once and stay, whatever the order of arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caisse.operators.hops import store_hops
from caisse.operators.purchases import purchase_keys
from caisse.sources.files import without_known
from caisse.streaming.epochs import DAY, EPOCH, days_of, earlier_rows, start_epochs, write_epoch

PURCHASE = "purchase_id string, client_id bigint, magasin_id bigint, achat_le timestamp"


def hop_writer(root: str, minutes: int):
    """``foreachBatch`` function: keep new purchases and append the alerts that they cause (``minutes`` up to a day)."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        columns = ["purchase_id", "client_id", "magasin_id", "achat_le", DAY]
        clean = purchase_keys(batch).withColumn(DAY, F.to_date("achat_le")).persist()
        try:
            around = sorted({day + dt.timedelta(days=k) for day in days_of(clean) for k in (-1, 0, 1)})
            known = earlier_rows(spark, f"{root}/purchases", PURCHASE, around, epoch_id).select(*columns)
            new = without_known(clean, known, "purchase_id")
            write_epoch(new, f"{root}/purchases", epoch_id)
            near = known.join(new.select("client_id").distinct(), "client_id", "left_semi").select(*columns)
            alerted = earlier_rows(spark, f"{root}/alerts", PURCHASE, around, epoch_id)
            found = store_hops(near.unionByName(new), minutes).join(alerted, "purchase_id", "left_anti")
            write_epoch(found.withColumn(DAY, F.to_date("achat_le")), f"{root}/alerts", epoch_id)
        finally:
            clean.unpersist()

    return process


def start_store_hops(achat: DataFrame, root: str, checkpoint: str, minutes: int = 10,
                     available_now: bool = True) -> StreamingQuery:
    """Watch a stream of landed purchase records; :func:`hop_alerts` reads the alerts."""
    return start_epochs(achat, hop_writer(root, minutes), checkpoint, available_now)


def hop_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts so far, one row per alerted purchase."""
    return spark.read.schema(PURCHASE).parquet(f"{root}/alerts").drop(DAY, EPOCH)
