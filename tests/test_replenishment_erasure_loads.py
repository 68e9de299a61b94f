"""Stock positions and replenishment, erasure of inactive customers, and warehouse loads."""

import datetime as dt
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from caisse.jobs import customers as customer_jobs
from caisse.jobs import sensors as sensor_jobs
from caisse.jobs import warehouse
from caisse.jobs.purchases import landed_purchases
from caisse.operators import stock
from caisse.operators import sales as sales_ops
from caisse.operators.purchases import clean_purchases, sold_lines
from caisse.operators.sensors import sensor_events, stock_events
from caisse.session import fresh_path, table_path
from caisse.sources.tables import read_table

AS_OF = dt.datetime(2025, 12, 1)


def _same(got, want):
    want = want.select(*got.columns)
    return got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_stock_is_shared_by_need(spark, odd):
    levels = stock.latest_stock_levels(stock_events(sensor_jobs.accepted_events(spark, odd))).collect()
    seen = {(r.magasin_id, r.produit_id): r for r in levels}
    left, sold = {k: r.niveau_stock for k, r in seen.items()}, defaultdict(int)
    for line in sold_lines(landed_purchases(spark, odd)).collect():
        key = (line.magasin_id, line.produit_id)
        if key in seen and line.achat_le > seen[key].event_at:
            left[key] -= line.quantite
        if AS_OF - dt.timedelta(days=14) <= line.achat_le < AS_OF:
            sold[key] += line.quantite
    stores = {r.magasin_id for r in read_table(spark, odd, "magasin").collect()}
    want = {}
    for product in read_table(spark, odd, "produit").where("stock > 0").collect():
        needs = {m: n - max(left.get((m, p), 0), 0) for (m, p), n in sold.items() if p == product.produit_id and m in stores}
        needs = {m: n for m, n in needs.items() if n > 0}
        exact = {m: Fraction(min(product.stock, sum(needs.values())) * n, sum(needs.values())) for m, n in needs.items()}
        units = {m: int(x) for m, x in exact.items()}
        spare = min(product.stock, sum(needs.values())) - sum(units.values())
        for m in sorted(exact, key=lambda m: (units[m] - exact[m], m))[:spare]:
            units[m] += 1
        want |= {(m, product.produit_id): (needs[m], n) for m, n in units.items()}
    got = sensor_jobs.replenishment_plan(spark, odd).collect()
    assert {(r.magasin_id, r.produit_id): (r.need, r.units) for r in got} == want and len(got) == len(want)


def test_inactive_persons_are_erased_once(spark, odd):
    client, contacts = read_table(spark, odd, "client").collect(), read_table(spark, odd, "contacts").collect()
    person = {r.client_id: r.person_id for r in customer_jobs.customers.person_lookup(read_table(spark, odd, "client")).collect()}
    active, owner = {}, {}
    times = [(r.client_id, r.date_inscription) for r in client]
    times += [(r.client_id, r.achat_le) for r in landed_purchases(spark, odd).select("client_id", "achat_le").collect()]
    for key, at in times:
        if key in person and at is not None:
            active[person[key]] = max(at, active.get(person[key], at))
    for r in client:
        if r.email is not None:
            owner[r.email.strip().lower()] = person[r.client_id]
    gone = {p for p, at in active.items() if at < AS_OF - dt.timedelta(days=30)}
    owners = [person[r.client_id] if r.client_id in person else owner.get((r.email or "\0").strip().lower()) for r in contacts]
    for _ in range(2):
        got = {r.person_id: r for r in customer_jobs.erase_inactive_customers(spark, odd).collect()}
        assert set(got) == gone and all(got[p].last_active_at == active[p] for p in gone)
        assert all(got[p].n_client_rows == sum(v == p for v in person.values()) for p in gone)
        assert all(got[p].n_contact_rows == owners.count(p) for p in gone)
        root = table_path(spark, "retained_customers", odd)
        kept = [r for r, p in zip(contacts, owners) if p not in gone]
        assert _same(spark.read.parquet(f"{root}/contacts"), spark.createDataFrame(kept, read_table(spark, odd, "contacts").schema))
        kept_ids = sorted(r.client_id for r in spark.read.parquet(f"{root}/client").collect())
        assert kept_ids == sorted(r.client_id for r in client if person[r.client_id] not in gone)


def test_loads_leave_the_warehouse_as_if_loaded_at_once(spark, odd):
    achat, root = read_table(spark, odd, "achat"), fresh_path(spark, "warehouse")
    months = [dt.date(2025, month, 1) for month in (9, 10, 11)]
    for n, month in enumerate(months, 1):
        received = achat.where(F.date_trunc("month", "recu_le") == F.lit(month))
        if n == 3:  # the last month is loaded while records still come in
            warehouse.load_period(received.where(F.dayofmonth("recu_le") < 12), root, month)
        for _ in range(2):
            warehouse.load_period(received, root, month)
        so_far = clean_purchases(achat.where(F.date_trunc("month", "recu_le") <= F.lit(month)))
        assert _same(warehouse.warehouse_table(spark, root, "purchases").drop("load_from"), so_far)
        assert _same(warehouse.warehouse_table(spark, root, "daily_sales"), sales_ops.daily_sales_by_store(so_far))
        assert _same(warehouse.warehouse_table(spark, root, "customer_totals"),
                     customer_jobs.customers.customer_spend_summary(so_far))
    assert len(warehouse.committed_versions(spark, root)) == 4
    log = warehouse.warehouse_table(spark, root, "log").collect()
    assert sum(r.n_new for r in log) == clean_purchases(achat).count()
    assert all(r.n_records == r.n_rejected + r.n_new + r.n_repeated for r in log)
