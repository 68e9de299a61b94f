import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from caisse.jobs import purchases as jobs
from caisse.operators import purchases as ops
from caisse.operators.purchases import clean_purchases, purchase_keys
from caisse.schemas import ACHAT
from caisse.sources import files
from caisse.sources.tables import read_table


def _rec(cle="1", client=1, store=1, date="2025-09-01T10:00:00", total=D("2.00"), mode="CB",
         details=((1, 1, D("2.00")),), meta=("transaction-generator", D("1.5")),
         recu=dt.datetime(2025, 9, 1, 10, 0, 1)):
    return (cle, client, store, date, total, mode,
            None if details is None else [None if d is None else d for d in details],
            None if meta is None else meta, recu)


def test_validation_reasons_and_merge(spark):
    later = dt.datetime(2025, 9, 1, 10, 0, 5)
    rows = [
        _rec(), _rec(), _rec(recu=later),                      # replay and retry of one purchase
        _rec(client=None), _rec(date=None),                    # missing fields
        _rec(date="2025-09-01 10:00:00"), _rec(date=""),       # bad times
        _rec(date="2025-02-30T10:00:00"), _rec(date="2025-09-01T10:00:00+00:00"),
        _rec(date="01/09/2025 10:00"), _rec(date="2025-09-01T10:00:00.1234567"),
        _rec(details=None), _rec(details=()),                  # no lines
        _rec(details=((1, None, D("1.00")),)),                 # bad line
        _rec(details=(None,)),
        _rec(cle="None", client=0, date="2025-09-01T10:00:00.5"),  # key 0 and text None are fine
        _rec(cle="a|b", meta=None), _rec(cle="a", meta=None, mode="b|CB"),
    ]
    achat = spark.createDataFrame(rows, ACHAT)
    reasons = [r.reason for r in ops.quarantine(achat).orderBy("recu_le").collect()]
    assert sorted(reasons) == sorted(["missing_field"] * 2 + ["bad_time"] * 6 + ["no_lines"] * 2
                                     + ["bad_line"] * 2)
    clean = ops.clean_purchases(achat).collect()
    assert len(clean) == 4
    assert len({r.purchase_id for r in clean}) == 4
    first = [r for r in clean if r.client_id == 1 and r.sent_epoch is not None][0]
    assert first.recu_le == dt.datetime(2025, 9, 1, 10, 0, 1)
    assert first.achat_le == dt.datetime(2025, 9, 1, 10, 0, 0)


def test_lines_nest_back(spark, sf001):
    purchases = jobs.landed_purchases(spark, sf001)
    lines = ops.purchase_lines(purchases)
    nested = (lines.groupBy("purchase_id")
              .agg(F.sort_array(F.collect_list(F.struct("position", "produit_id", "quantite",
                                                        "prix_unitaire"))).alias("l"))
              .select("purchase_id", F.transform("l", lambda x: F.struct(
                  x["produit_id"].alias("produit_id"), x["quantite"].alias("quantite"),
                  x["prix_unitaire"].alias("prix_unitaire"))).alias("details")))
    diff = purchases.select("purchase_id", "details").exceptAll(nested)
    assert diff.count() == 0


def test_ingest_rerun_unchanged(spark, sf0001):
    first = sorted(map(tuple, jobs.ingest_purchases(spark, sf0001).select("purchase_id", "recu_le").collect()))
    second = sorted(map(tuple, jobs.ingest_purchases(spark, sf0001).select("purchase_id", "recu_le").collect()))
    assert first == second and len(first) > 0


def test_accepted_plus_quarantined_is_all(spark, odd):
    achat = read_table(spark, odd, "achat")
    valid = achat.where(ops.rejection_reason().isNull()).count()
    assert valid + ops.quarantine(achat).count() == achat.count()


def test_known_rows_leave_without_moving_the_others(spark, monkeypatch):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), ("c", 4), ("c", 4)], "id string, n int")
    known = spark.createDataFrame([("b",), ("b",), ("x",)], "id string")
    for most in (files.MOST_KEYS, 0):
        monkeypatch.setattr(files, "MOST_KEYS", most)
        left = files.without_known(rows, known, "id")
        assert sorted(left.collect()) == [("a", 1), ("c", 4), ("c", 4)]


def test_purchase_keys_are_those_of_the_clean_purchases(spark, odd):
    achat = read_table(spark, odd, "achat")
    got = purchase_keys(achat)
    want = clean_purchases(achat).select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect()) and not got.isEmpty()
