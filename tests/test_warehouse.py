import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from caisse.jobs import customers as customer_jobs, purchases as purchase_jobs, reference_sql, sales, warehouse
from caisse.jobs.purchases import landed_purchases
from caisse.operators import customers as customer_ops, hops
from caisse.plans.asof import version_as_of
from caisse.sources.tables import read_table
from tests.helpers import assert_same

START = dt.datetime(2025, 9, 1)


@pytest.mark.parametrize("module, name", [(warehouse, "sales_fact_table"), (purchase_jobs, "repair_quarantined_purchases")])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql_also_when_run_again(spark, request, module, name, scale):
    base = request.getfixturevalue(scale)
    getattr(module, name)(spark, base)
    assert_same(getattr(module, name)(spark, base), reference_sql(name), base)


def test_facts_agree_with_the_rollup(spark, odd):
    facts = warehouse.sales_fact_table(spark, odd).where("quantite > 0")
    got = facts.groupBy("region", "categorie").agg(F.sum("montant_ligne").cast("decimal(38,2)").alias("revenue"))
    want = sales.sales_rollup_region_category(spark, odd).where("level = 0").select("region", "categorie", "revenue")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_version_as_of_matches_a_plain_search(spark):
    rng = random.Random(5)
    moment = lambda: START + dt.timedelta(hours=rng.randrange(200))
    versions = []
    for key in range(8):
        versions += [(key, v, since) for v, since in enumerate(sorted(moment() for _ in range(rng.randrange(9))), 1)]
    events = [(i, rng.choice([None, *range(10)]), moment()) for i in range(500)]
    got = version_as_of(spark.createDataFrame(events, "id int, k int, at timestamp"),
                        spark.createDataFrame(versions, "k int, v int, since timestamp"), "k", "at", "since", "v", "found")
    want = {i: max((v for k, v, since in versions if k == key and since <= at), default=None) for i, key, at in events}
    rows = got.collect()
    assert len(rows) == len(events) and {r.id: r.found for r in rows} == want


def test_master_records_merge_the_newest_values(spark, odd):
    client, lookup = read_table(spark, odd, "client"), {}
    for row in customer_ops.customer_duplicate_clusters(client).collect():
        lookup[row.client_id] = row.cluster_id
    spend = {r.client_id: r for r in customer_ops.customer_spend_summary(landed_purchases(spark, odd)).collect()}
    want = {}
    for row in client.orderBy("client_id").collect():
        person = want.setdefault(lookup.get(row.client_id, row.client_id), {"n_records": 0, "n_purchases": 0, "spend": 0})
        person["n_records"] += 1
        for field in ("nom", "prenom", "email", "date_naissance", "sexe", "ville"):
            person[field] = person.get(field) if row[field] is None else row[field]
        if row.client_id in spend:
            person["n_purchases"] += spend[row.client_id].n_purchases
            person["spend"] += spend[row.client_id].spend
    got = customer_jobs.customer_master_records(spark, odd).collect()
    assert len(got) == len(want) < client.count()
    for row in got:
        person = want[row.person_id]
        email = person.pop("email")
        assert row.email_norm == (email and email.strip().lower())
        assert all(row[field] == value for field, value in person.items())


def _hops(purchases, minutes=10):
    near = lambda a, b: dt.timedelta(0) <= a[3] - b[3] <= dt.timedelta(minutes=minutes)
    return {a[0] for a in purchases if any(a[1] == b[1] and a[2] != b[2] and near(a, b) for b in purchases)}


def test_hops_match_all_pairs(spark):
    rng = random.Random(2)
    rows = [(str(i), rng.randrange(12), rng.randrange(3), START + dt.timedelta(seconds=300 * rng.randrange(600)))
            for i in range(700)]
    purchases = spark.createDataFrame(rows, "purchase_id string, client_id bigint, magasin_id bigint, achat_le timestamp")
    for minutes in (10, 90):
        found = [r.purchase_id for r in hops.store_hops(purchases, minutes).collect()]
        assert len(found) == len(set(found)) and set(found) == _hops(rows, minutes)
