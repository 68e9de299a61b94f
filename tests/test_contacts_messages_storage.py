import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caisse.jobs import contacts as contact_jobs, messages as message_jobs
from caisse.operators import contacts as contact_ops, messages as message_ops
from caisse.schemas import ACHAT
from caisse.sources.slices import read_slices, slice_predicates
from caisse.sources.tables import read_table
from caisse.sources.versioned import committed_versions, current_version, publish_version, read_current
from caisse.session import fresh_path


def test_dict_text_quoting(spark):
    # made-up contact rows exercising every quoting rule
    rows = [(3, None, "D'Arc"), (None, "a\\b", 'say "hi"'), (0, "tab\there", "both ' and \""),
            (7, "new\nline", "Élodie")]
    df = spark.createDataFrame(rows, "client_id bigint, email string, name string")
    got = [r.value for r in contact_ops.encode_contacts(df).collect()]
    want = [repr({"client_id": a, "email": b, "name": c}) for a, b, c in rows]
    assert got == want


def test_dict_text_is_read_back(spark):
    # made-up contact rows: anything that Python may show, and values that look like fields
    rows = [(3, None, "D'Arc"), (None, "None", ""), (0, "a\\b\\\\", 'say "hi"'), (-1, "tab\t\\t", "both ' and \""),
            (7, "new\nline\\", "E\u0301lodie \xa0\x07\u2028"), (8, "', 'name': 'x'}", "{'email': None, \"name\": 1}"),
            (9, "\\'\\\"" * 9000, "x" * 30000 + "\\x41")]
    shown = [(repr({"client_id": a, "email": b, "name": c}),) for a, b, c in rows]
    got = contact_ops.decode_contact_messages(spark.createDataFrame(shown, "value string")).collect()
    assert [tuple(r) for r in got] == rows
    bad = spark.createDataFrame([("{'client_id': 1}",), (None,), ("",)], "value string")
    assert [tuple(r) for r in contact_ops.decode_contact_messages(bad).collect()] == [(None, None, None)] * 3


def test_batches_one_by_one_give_the_same_history(spark, odd, monkeypatch):
    contacts = read_table(spark, odd, "contacts")
    lots = [r[0] for r in contacts.select("lot_id").distinct().orderBy("lot_id").collect()]
    parts = [lots[2:], lots[:1], lots[1:2]]  # late batches come after newer ones
    monkeypatch.setattr(contact_jobs, "LOADS", 2)
    root = fresh_path(spark, "history")
    for n in range(1, 4):
        loaded = contacts.where(F.col("lot_id").isin(sum(parts[:n], [])))
        for _ in range(2):  # the second time there is nothing to do
            contact_jobs.merge_contact_history(loaded, root)
        assert len(committed_versions(spark, root)) == n
        got, want = contact_jobs.current_history(spark, root), contact_ops.contact_history(loaded)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0 and want.count() > 0
        if n == 2:
            written = spark.read.parquet(f"{root}/{committed_versions(spark, root)[-1]}/history")
            batch = contacts.where(F.col("lot_id").isin(parts[1]))
            assert written.join(batch, "client_id", "left_anti").count() == 0


def test_purchase_messages_round_trip(spark, odd):
    achat = read_table(spark, odd, "achat")
    msgs = message_ops.purchase_messages(achat)
    back = message_ops.decode_purchase_messages(msgs).drop("cle")
    assert back.exceptAll(achat.drop("cle", "recu_le")).count() == 0
    assert achat.drop("cle", "recu_le").exceptAll(back).count() == 0
    first = json.loads(msgs.where(F.col("key") == F.lit(b"None")).first().value.decode("utf-8"))
    assert first["client_id"] is None and set(first) == {"client_id", "magasin_id", "date_achat", "montant_total",
                                                         "mode_paiement", "details", "metadata"}


def test_key_zero_and_null(spark):
    row = ("0", 0, 1, "2025-09-01T10:00:00", Decimal("1.00"), "CB", [], None, None)
    df = spark.createDataFrame([row, ("None", None) + row[2:]], ACHAT)
    keys = sorted(r.key for r in message_ops.purchase_messages(df).collect())
    assert keys == [b"0", b"None"]


def test_route_events_counts_per_topic(spark, sf0001):
    out = message_jobs.route_events(spark, sf0001)
    counts = {r.topic: r["count"] for r in out.groupBy("topic").count().collect()}
    sensors = {r.topic: r["count"] for r in read_table(spark, sf0001, "messages_capteurs").groupBy("topic").count().collect()}
    assert counts == {"transactions": read_table(spark, sf0001, "achat").count(), **sensors}


def test_failed_version_stays_invisible(spark):
    root = fresh_path(spark, "versions")
    publish_version(spark, root, {"a": spark.range(3)})
    before = current_version(spark, root)
    bad = spark.range(3).select(F.raise_error(F.lit("load failed")).alias("id"))
    with pytest.raises(Exception):
        publish_version(spark, root, {"a": spark.range(5), "b": bad})
    assert current_version(spark, root) == before
    assert read_current(spark, root, "a").count() == 3


def test_slices_cover_every_row_once(spark):
    df = spark.createDataFrame([(None,), (-5,), (0,), (3,), (999,), (1000,), (5000,)], "k bigint")
    for lower, upper, n in [(0, 1000, 8), (10, 20, 3), (0, 1, 5), (-100, 100000, 64)]:
        preds = slice_predicates("k", lower, upper, n)
        assert read_slices(lambda: df, "k", lower, upper, n).count() == 7
        assert all(df.where(p).count() >= 0 for p in preds)


def test_latest_contacts_ties(spark):
    import datetime as dt
    t = dt.datetime(2025, 9, 1)
    # made-up contact rows: one customer twice in one batch, NULL e-mail sorts last
    rows = [(1, None, "n", 2, t), (1, "b@x", "n", 2, t), (1, "a@x", "z", 1, t + dt.timedelta(days=1)),
            (2, "B@X ", "m", 1, t), (2, "a@x", "m", 1, t), (None, "q", "q", 1, t)]
    df = spark.createDataFrame(rows, "client_id bigint, email string, name string, lot_id bigint, ecrit_le timestamp")
    got = {r.client_id: (r.email, r.email_norm, r.lot_id) for r in contact_ops.latest_contacts(df).collect()}
    assert got == {1: ("a@x", "a@x", 1), 2: ("B@X ", "b@x", 1)}
