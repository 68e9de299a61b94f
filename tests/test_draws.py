import pytest
from pyspark.sql import functions as F

from caisse.functions.draws import draw_hash, draw_int
from caisse.jobs import draws as draw_jobs
from caisse.operators import sampling
from caisse.sources.tables import read_table


def test_hash_of_known_id(spark):
    got = spark.range(1).select(draw_hash(42, "pay", F.lit(0))).first()[0]
    assert got == 1009968556697327848


def test_sample_rows_edges_and_determinism(spark, sf001):
    client = read_table(spark, sf001, "client")
    assert sampling.sample_rows(client, 0.0, 42, "t", "client_id").count() == 0
    assert sampling.sample_rows(client, 1.0, 42, "t", "client_id").count() == client.count()
    a = {r.client_id for r in sampling.sample_rows(client, 0.3, 42, "t", "client_id").collect()}
    b = {r.client_id for r in sampling.sample_rows(client.repartition(7), 0.3, 42, "t", "client_id").collect()}
    c = {r.client_id for r in sampling.sample_rows(client, 0.3, 42, "u", "client_id").collect()}
    assert a == b and a != c


def test_assign_foreign_key(spark, sf001):
    out = draw_jobs.assign_foreign_key(spark, sf001)
    assert out.count() == read_table(spark, sf001, "capteur").count()
    assert out.join(read_table(spark, sf001, "magasin"), "magasin_id", "left_anti").count() == 0
    empty = spark.range(0).select(F.col("id").alias("magasin_id"))
    with pytest.raises(Exception):
        sampling.assign_foreign_key(spark.range(3), "id", empty, "magasin_id", 1, "x").collect()


def test_sample_distinct_small_catalog(spark):
    rows = spark.range(200).select(F.col("id").alias("client_id"))
    catalog = spark.createDataFrame([(5,), (9,)], "produit_id bigint")
    out = sampling.sample_distinct(rows, "client_id", catalog, "produit_id", 7)
    per = out.groupBy("client_id").agg(F.count("*").alias("n"), F.countDistinct("produit_id").alias("d"),
                                       F.max("position").alias("p"))
    assert per.where((F.col("n") > 2) | (F.col("n") != F.col("d")) | (F.col("p") != F.col("n"))).count() == 0
    assert per.count() == 200


def test_draw_int_hits_both_ends(spark):
    r = spark.range(5000).select(draw_int(1, 3, 1, "q", F.col("id")).alias("v")).agg(F.min("v"), F.max("v")).first()
    assert tuple(r) == (1, 3)
