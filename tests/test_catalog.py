from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from caisse.jobs import catalog as jobs, reference_sql
from caisse.operators import baskets, catalog
from tests.helpers import assert_same


@pytest.mark.parametrize("name", ["priced_baskets", "in_stock_catalog", "key_domain",
                                  "dimension_counts", "reference_snapshot_counts"])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, scale):
    base = request.getfixturevalue(scale)
    if scale == "odd" and name in ("in_stock_catalog", "reference_snapshot_counts"):
        # the odd tables hold in-stock products without a price: the job must fail
        with pytest.raises(Exception):
            getattr(jobs, name)(spark, base).collect()
        return
    assert_same(getattr(jobs, name)(spark, base), reference_sql(name), base)


def test_priced_baskets_expected_totals(spark, sf001, sf0001):
    for base, rows, lines, cents in [(sf001, 14733, 59308, 143215816200),
                                     (sf0001, 1472, 5875, 13684445470)]:
        r = jobs.priced_baskets(spark, base).agg(
            F.count("*"), F.sum("n_lines"), F.sum("total_cents")).first()
        assert tuple(r) == (rows, lines, cents)


def test_priced_baskets_deals_lines_to_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(baskets, "LINES_PER_TASK", 50)
    part = spark.createDataFrame([(1, 2.5), (2, 4.0), (101, 9.0)], "p_partkey bigint, p_retailprice double")
    orders = spark.range(500).select(F.col("id").alias("o_orderkey"), (F.col("id") + 7).alias("o_custkey"))
    lineitem = orders.select(F.col("o_orderkey").alias("l_orderkey"), F.explode(F.array(
        *[F.lit(p).cast("bigint") for p in (1, 1, 2, 101)])).alias("l_partkey"), F.lit(3.0).alias("l_quantity"))
    priced = baskets.priced_baskets(part, lineitem, orders)
    assert priced.rdd.getNumPartitions() == 40
    assert sorted(map(tuple, priced.collect())) == [(k, k + 7, 2, 2700) for k in range(500)]


def test_in_stock_catalog_edges(spark):
    produit = spark.createDataFrame(
        [(1, "a", "x", D("1.00"), 1), (2, "b", "x", D("2.00"), 0), (3, "c", "x", D("3.00"), -1),
         (4, "d", "x", None, None), (0, "e", "x", D("5.00"), 7)],
        "produit_id bigint, nom string, categorie string, prix decimal(10,2), stock int")
    got = sorted(r.produit_id for r in catalog.in_stock_catalog(produit).collect())
    assert got == [0, 1]


def test_in_stock_catalog_null_price_fails(spark):
    produit = spark.createDataFrame([(1, "a", "x", None, 5)],
                                    "produit_id bigint, nom string, categorie string, prix decimal(10,2), stock int")
    with pytest.raises(Exception):
        catalog.in_stock_catalog(produit).collect()
    snap = catalog.reference_snapshot(spark.range(0).withColumnRenamed("id", "client_id"),
                                      spark.range(0).withColumnRenamed("id", "magasin_id"), produit)
    with pytest.raises(Exception):
        catalog.snapshot_counts(snap).collect()


def test_empty_tables_count_zero(spark):
    empty = spark.range(0)
    rows = {r.table_name: r.n_rows for r in catalog.table_counts({"a": empty, "b": spark.range(3)}).collect()}
    assert rows == {"a": 0, "b": 3}
