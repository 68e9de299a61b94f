"""Small inputs, made up for the tests, that once gave wrong results or stopped a job."""

import datetime as dt
import os
import time

from caisse.functions.timefmt import utc_micros
from caisse.operators.sensors import parsed
from caisse.plans.graph import components_of_pairs
from caisse.session import fresh_path
from caisse.sources.files import overwrite_partitions


def test_times_without_zone_are_utc_on_any_machine(monkeypatch):
    monkeypatch.setenv("TZ", "Europe/Paris")
    time.tzset()
    try:
        assert utc_micros(dt.datetime(2025, 12, 1)) == 1_764_547_200_000_000
    finally:
        os.environ["TZ"] = "UTC"
        time.tzset()


def test_json_object_may_follow_white_space(spark):
    value = '\n\t {"type": "frequentation", "camera_id": 1, "nombre_clients": 2, "timestamp": "2025-09-01T10:00:00"}'
    rows = spark.createDataFrame([("frequentation-events", 0, 1, dt.datetime(2025, 9, 1, 10), value)],
                                 "topic string, kafka_partition int, kafka_offset long, horodatage timestamp, valeur string")
    assert parsed(rows).select("reason").first()[0] is None


def test_long_chains_form_one_component(spark):
    pairs = spark.range(300).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(900, 901)], "a long, b long"))
    found = {r.node: r.component for r in components_of_pairs(pairs, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}


def test_a_large_day_is_written_by_several_tasks(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.advisoryPartitionSizeInBytes",)}
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        path = fresh_path(spark, "large-day")
        rows = spark.range(0, 200_000, 1, 8).selectExpr("id", "sha1(cast(id as string)) as filler", "'monday' as day")
        for _ in range(2):
            overwrite_partitions(rows, path, ["day"])
        written = spark.read.parquet(path)
        assert len(written.inputFiles()) > 1 and written.count() == 200_000
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
