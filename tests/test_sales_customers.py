import unicodedata

import pytest
from pyspark.sql import functions as F

from caisse.functions.baskets import lines_total
from caisse.jobs import customers as customer_jobs, sales as sales_jobs
from caisse.jobs.purchases import landed_purchases
from caisse.sources.tables import read_table

SALES = ["daily_sales_by_store", "payment_mode_mix", "basket_size_histogram", "purchase_time_profile",
         "store_rank_by_region", "sales_rollup_region_category", "top_products_by_category",
         "basket_total_audit", "reprice_at_catalog", "basket_amount_outliers", "hot_key_report"]
CUSTOMERS = ["customer_spend_summary", "customer_rfm_segments", "repeat_purchase_gaps",
             "signup_cohort_retention", "customer_email_duplicates", "customer_demographics"]


def test_approx_distinct_customers_within_bounds(spark, odd):
    est = sales_jobs.approx_distinct_customers(spark, odd)
    exact = (landed_purchases(spark, odd).groupBy("magasin_id", F.to_date("achat_le").alias("day"))
             .agg(F.countDistinct("client_id").alias("exact")))
    rows = est.join(exact, ["magasin_id", "day"], "full").collect()
    assert rows and all(r.exact is not None and r.n_customers_est is not None for r in rows)
    for r in rows:
        if r.exact < 100:
            assert r.n_customers_est == r.exact
        else:
            assert abs(r.n_customers_est - r.exact) <= 0.05 * r.exact


def test_approx_basket_quantiles_rank_error(spark, sf001):
    got = {r.magasin_id: r for r in sales_jobs.approx_basket_quantiles(spark, sf001).collect()}
    amounts = (landed_purchases(spark, sf001)
               .select("magasin_id", lines_total(F.col("details")).alias("a")).toPandas())
    for store, grp in amounts.groupby("magasin_id"):
        values = sorted(grp["a"])
        n = len(values)
        row = got[store]
        assert row.n_purchases == n
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def _brute_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def key_name(s):
        return unicodedata.normalize("NFC", s).strip().lower()

    groups = {}
    for r in rows:
        parent.setdefault(r.client_id, r.client_id)
        if r.email is not None:
            groups.setdefault(("e", r.email.strip().lower()), []).append(r.client_id)
        if r.nom is not None and r.prenom is not None and r.date_naissance is not None:
            groups.setdefault(("p", key_name(r.nom), key_name(r.prenom), r.date_naissance), []).append(r.client_id)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for cid in parent:
        comps.setdefault(find(cid), []).append(cid)
    out = {}
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_duplicate_clusters_match_brute_force(spark, odd):
    client = read_table(spark, odd, "client")
    got = {r.client_id: (r.cluster_id, r.cluster_size)
           for r in customer_jobs.customer_duplicate_clusters(spark, odd).collect()}
    assert got == _brute_clusters(client.collect())
    assert got


def test_duplicate_clusters_follow_links_transitively(spark):
    # made-up customer rows for the test: 1-2 share an e-mail, 2-3 share a decomposed/composed name
    rows = [(1, "A", "B", " X@Y.fr", None), (2, "Léa", "Zoe", "x@y.fr ", "2000-01-01"),
            (3, "Léa", "zoe", None, "2000-01-01"), (4, "Q", "R", "other@y.fr", None)]
    client = spark.createDataFrame(rows, "client_id bigint, nom string, prenom string, email string, d string") \
        .withColumn("date_naissance", F.to_date("d")).drop("d")
    from caisse.operators.customers import customer_duplicate_clusters
    got = {r.client_id: (r.cluster_id, r.cluster_size) for r in customer_duplicate_clusters(client).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)}
