"""Streams give the batch result for records in any order, with replays in later batches."""

import datetime as dt
import time

from pyspark.sql import functions as F
from caisse.operators import  stock
from caisse.session import fresh_path
from caisse.sources.files import snapshot
from caisse.sources.messages import parquet_sink, publish, read_published
from caisse.streaming import alerts


def _landing(spark, *parts):
    folder = fresh_path(spark, "landing")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    return folder


def _newest_first(spark, table, order):
    """The table in three files, newest first, then its oldest part again."""
    lo, hi = table.select(F.unix_micros(order).cast("double").alias("k")).approxQuantile("k", [0.3, 0.6], 0.0)
    k = F.unix_micros(order)
    oldest = table.where(k < lo)
    return _landing(spark, table.where(k >= hi), table.where((k >= lo) & (k < hi)), oldest, oldest)


def _run(start):
    for _ in range(2):  # the second run restarts from the checkpoint
        start().awaitTermination()


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0 and b.count() > 0


def test_late_readings_need_only_later_ones(spark):
    def readings(*rows, more=""):
        return spark.createDataFrame([(1, 1, dt.datetime(2025, 10, d), dt.datetime(2025, 10, d), 0, d, level, *old)
                                      for d, level, *old in rows], alerts.STORED + more)

    # the reading of day 5 followed a level of 20 that is no longer looked at
    got = alerts._linked(readings((3, 4), (4, 12), (9, 2)), readings((5, 7, 20), (8, 6, 7), more=", old_level int"))
    assert {(r.niveau_stock, r.previous_level) for r in got.collect()} == {(4, 20), (12, 4), (7, 12), (2, 6)}
    log = alerts._changes(got, 10).collect()
    assert {(r.niveau_stock, r.previous_level, r.change) for r in log} == {(4, 20, 1), (7, 12, 1), (7, 20, -1)}


def test_an_epoch_that_runs_again_replaces_its_messages(spark):
    sink = parquet_sink(fresh_path(spark, "messages"))
    messages = spark.range(5).selectExpr("'t' as topic", "cast(null as binary) as key", "cast(string(id) as binary) as value")
    for epoch_id in (0, 1, 1):
        publish(messages, sink, epoch_id=epoch_id)
    assert read_published(spark, sink).count() == 10


def test_a_snapshot_is_computed_once(spark):
    kept = snapshot(spark.range(3).select(F.uuid().alias("drawn")), "lookup")
    assert kept.collect() == kept.collect()
