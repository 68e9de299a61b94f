"""Gaps, sessions and checkpoints are formed day by day; these events cross midnight or stand exactly on it."""

import datetime as dt

from caisse.operators.footfall import footfall_sessions
from caisse.operators.sendlog import progress_checkpoints
from caisse.plans.gaps import gap_summary


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 9, day, hour, minute)


def test_gaps_across_days(spark):
    events = spark.createDataFrame(
        [("a", at(1, 10)), ("a", at(1, 10)), ("a", at(1, 23)), ("a", at(2, 1)), ("a", at(5, 1)), ("b", at(1, 1)),
         ("b", None)], "key string, at timestamp")
    got = {r.key: tuple(r)[1:] for r in gap_summary(events, ["key"], "at").collect()}
    assert got == {"a": (5, at(1, 10), at(5, 1), 0.0, 72.0), "b": (1, at(1, 1), at(1, 1), None, None)}


def test_sessions_across_midnight(spark):
    times = [at(1, 23, 40), at(1, 23, 50), at(2, 0, 5), at(2, 0, 35), at(3, 23, 30), at(4, 0, 0)]
    events = spark.createDataFrame([(1, t, 2) for t in times],
                                   "camera_id bigint, event_at timestamp, nombre_clients int")
    got = sorted(tuple(r)[1:] for r in footfall_sessions(events).collect())
    assert got == [(at(1, 23, 40), at(2, 0, 35), 3, 6), (at(2, 0, 35), at(2, 1, 5), 1, 2),
                   (at(3, 23, 30), at(4, 0, 0), 1, 2), (at(4, 0, 0), at(4, 0, 30), 1, 2)]


def test_checkpoints_count_over_hours(spark):
    sends = [(1, "transactions", at(1, h, m), "ok", 5, at(1, 0)) for h in (1, 2, 3) for m in range(7)]
    envois = spark.createDataFrame(sends, "instance_id bigint, topic string, envoye_le timestamp, statut string, "
                                          "latence_ms int, demarre_le timestamp")
    got = sorted((r.n, r["at"]) for r in progress_checkpoints(envois, every=5).collect())
    assert got == [(5, at(1, 1, 4)), (10, at(1, 2, 2)), (15, at(1, 3, 0)), (20, at(1, 3, 5))]
