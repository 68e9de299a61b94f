import hashlib
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from caisse.llm.source_mix import mix_sources, route_words, source_targets
from caisse.llm.vector_codes import code_report, compress_vectors, hilbert_keys
from caisse.llm.word_runs import collapse_runs, run_report

VECTOR = "vec_id long, embedding array<float>, label int, low string"


def _plain_codes(rows):
    """Codes, errors and codebooks by comparing every part with every entry."""
    rows = sorted(rows, key=lambda r: r[0])
    parts = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 4096).astype(int).reshape(len(rows), 8, -1)
    books = parts[:16].copy()
    for step in range(7):
        distance = ((parts[:, None] - books[None]) ** 2).sum(3)
        codes = distance.argmin(1)
        if step < 6:
            for k in range(len(books)):
                for p in range(8):
                    own = parts[codes[:, p] == k, p]
                    if len(own):
                        books[k, p] = own.sum(0) // len(own)
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel())).encode()).hexdigest()
    return {r[0]: (bytes(c.tolist()).hex(), int(d)) for r, c, d in zip(rows, codes, distance.min(1).sum(1))}, digest


@pytest.mark.parametrize("n, width", [(700, 24), (9, 8), (300, 16)])
def test_codes_match_a_comparison_with_all_entries(spark, n, width):
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(5, width))
    rows = [(i, (centres[i % 5] + rng.normal(size=width) * (0.02 if i % 3 else 0)).tolist(),
             None if i % 7 == 0 else i % 4, "x") for i in range(n)]
    odd = [(n, None, 1, "x"), (n + 1, [None] * width, 1, "x"), (n + 2, [float("nan")] * width, 1, "x"),
           (n + 3, [float("-inf")] * width, None, "x")]
    want, digest = _plain_codes(rows)
    got = code_report(spark.createDataFrame(odd + rows[::-1], VECTOR).repartition(3)).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == n
    by_label = {}
    for i, _, label, _ in rows:
        by_label[label] = by_label.get(label, 0) + want[i][1]
    assert all(r.label_error == by_label[rows[r.vec_id][2]] and r.codebooks_sha256 == digest for r in got)


def test_vectors_that_cannot_be_coded(spark):
    assert code_report(spark.createDataFrame([(1, None, 1, "x")], VECTOR)).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 9, 1, "x")], VECTOR))


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.array([(x, y) for x in range(256) for y in range(256)])
    path = grid[np.argsort(hilbert_keys(grid))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def _plain_runs(words):
    found = {}
    for period in range(len(words) // 4, 0, -1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found[start, end + period - start] = period
            start = max(end, start) + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def _repetitive(rng):
    words = []
    for _ in range(rng.randrange(1, 6)):
        unit = [rng.choice("ab") if rng.random() < 0.8 else rng.choice(["cd", "é"]) for _ in range(rng.randrange(1, 14))]
        words += (unit * rng.randrange(1, 9))[:rng.randrange(1, 90)]
    return words


def test_runs_match_a_plain_search(text_table, odd_texts):
    rng = random.Random(9)
    texts = odd_texts + [rng.choice([" ", "\n ", "\t"]).join(_repetitive(rng)) for _ in range(400)]
    texts += [" ".join(format(i, "b").count("1") % 2 * "b" or "a" for i in range(5000)),  # no word group stands thrice
              " ".join(str(i % 1500) for i in range(7000))]
    docs = text_table(texts)
    runs = {r.doc_id: r for r in collapse_runs(docs).collect()}
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(runs) == len(report) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        want = _plain_runs(words) if len(words) < 2000 or len(set(words)) == 1 else [(0, 7000, 1500)] * (i == len(texts) - 1)
        assert [tuple(r) for r in runs[i].runs] == want, text
        gone = {k for s, n, p in want for k in range(s + p, s + n)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert runs[i].collapsed.encode() == kept and runs[i].n_words == len(words)
        row = report[i]
        assert (row.n_runs, row.collapsed_sha256) == (len(want), hashlib.sha256(kept).hexdigest())
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in want).encode()).hexdigest()
        best = min(want, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (row.start, row.length, row.period, row.exponent_milli) == (
            (*best, 1000 * best[1] // best[2]) if best else (None,) * 4)
    assert run_report(text_table([])).count() == 0


def test_targets_stop_at_three_times_a_source():
    assert source_targets({"a": 600, "b": 10, None: 590}, 1200) == {"b": 30.0, "a": 292.5, None: 877.5}
    assert source_targets({"a": 0, "b": 0}, 0) == {"a": 0.0, "b": 0.0}


def test_flow_reaches_all_targets_that_can_be_reached():
    rng = random.Random(3)
    for _ in range(60):
        names = ["a", "b", "c", None][:rng.randrange(1, 5)]
        sets = [list(c) for k in range(1, len(names) + 1) for c in combinations(names, k) if rng.random() < 0.7]
        groups = [(s, rng.randrange(0, 30)) for s in sets]
        targets = {s: float(rng.randrange(0, 60)) for s in names}
        taken = route_words(groups, targets)
        for copies in (1, 2, 3):  # by the cut theorem; a second use begins only once all first uses are spent
            reachable = min(sum(targets[s] for s in names if s in cut)
                            + sum(copies * n for s, n in groups if not set(s) <= set(cut))
                            for k in range(len(names) + 1) for cut in combinations(names, k))
            assert sum(min(t, copies * n) for t, (_, n) in zip(taken, groups)) == reachable


def test_mix_takes_each_source_to_its_target(spark):
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        sources = rng.choice([["web"], ["web"], ["books", "web"], ["books"], [None], []])
        rows.append((i, " ".join(["w"] * rng.randrange(200)) or None, sources, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, sources array<string>, rounds string")
    mixed, sources = mix_sources(docs.repartition(4))
    got = {r.doc_id: r for r in mixed.collect()}
    targets = {r.source: r.target for r in sources.collect()}
    assert len(got) == 3000 and all(r.size == len((rows[i][1] or "").split()) and 0 <= r.copies <= 3 for i, r in got.items())
    taken = lambda keep: sum(r.size * r.copies for r in got.values() if keep(r.sources))
    assert taken(lambda s: not s) == 0
    assert abs(taken(lambda s: s == [None]) - targets[None]) <= 3
    assert abs(taken(lambda s: s and s != [None]) - targets["web"] - targets["books"]) <= 9
    again, _ = mix_sources(docs.repartition(7))
    assert {(r.doc_id, r.copies) for r in again.collect()} == {(i, r.copies) for i, r in got.items()}


def test_mix_of_odd_rows(spark):
    schema = "doc_id long, text string, sources array<string>"
    assert mix_sources(spark.createDataFrame([], schema))[0].count() == 0
    rows = [(None, "a b", ["x"]), (1, "a b c", ["x"]), (1, "a b c", ["x"]), (2, None, ["y"]), (3, "a", None)]
    mixed, sources = mix_sources(spark.createDataFrame(rows, schema))
    assert mixed.count() == 5 and mixed.where(F.col("copies") > 3).count() == 0
    assert {r.source: r.source_size for r in sources.collect()} == {"x": 8, "y": 0}
