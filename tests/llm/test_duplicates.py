import hashlib
import itertools
import random
import re
import tracemalloc

import pyarrow as pa
import pytest

import corpus_pipeline
from caisse.llm import line_dedup, near_duplicates as module
from caisse.llm.decontamination import MASKS, drop_contaminated, find_overlaps
from caisse.llm.line_dedup import drop_repeated_lines, within_edits
from caisse.llm.near_duplicates import near_duplicates, one_of_each_group
from caisse.llm.repeated_passages import drop_repeated_passages, repeated_passages


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def _altered(rng, text, edits, letters="xyz"):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text) + 1)
        text[at:at + rng.randrange(2)] = rng.choice(["", letters[0], letters[1]])
    return "".join(text)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def _assert_apart(sets, kept, firsts):
    """No two kept texts are similar, every other one is similar to a kept one, and smallest ids stay."""
    near = lambda a, b: a and b and 5 * len(a & b) >= 4 * len(a | b)
    assert firsts <= kept
    for i, a in enumerate(sets):
        similar = [k for k in kept if k != i and near(a, sets[k])]
        assert bool(similar) != (i in kept), i


def _chain(n):
    """Made-up texts of which each is similar to its neighbours only."""
    return [" ".join(f"word{k}" for k in range(5 * i, 5 * i + 70)) for i in range(n)]


@pytest.mark.parametrize("block", [256, 8])
def test_a_chain_keeps_what_resembles_nothing_else(text_table, block, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", block)  # a small one stands for a group of thousands
    texts = _chain(60) + _chain(3)
    kept = {r.doc_id for r in one_of_each_group(text_table(texts)).collect()}
    _assert_apart([_shingles(t) for t in texts], kept, {0} if block > 60 else set())
    assert len(kept) >= 20
    last = text_table(texts).where("doc_id in (0, 60)").select("doc_id")
    if block > 60:
        assert 1 in {r.doc_id for r in one_of_each_group(text_table(texts), later=last).collect()}


def test_pipeline_keeps_lines_of_documents_that_leave(spark, text_table, tmp_path):
    passage = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    line = "a line that stands in two documents, of which the first one is dropped later"
    own = " ".join(f"apple{i}" for i in range(30))
    long = " ".join(f"river{i}" for i in range(300))
    texts = [f"{passage}\n{line}", f"{own}\n{line}", f"{long} {passage}", long]  # the last two are near copies
    docs = text_table(texts)
    for stage in (corpus_pipeline.remove_repeated_lines, corpus_pipeline.drop_near_duplicates,
                  corpus_pipeline.remove_benchmark_passages):
        docs = stage(spark, docs, str(tmp_path))
    assert {r.doc_id: r.text for r in docs.collect()} == {1: texts[1], 3: texts[3]}


def test_pipeline_removes_repeated_lines_from_documents_that_leave(spark, text_table, tmp_path):
    halves = [" ".join(f"{name}{i}" for i in range(8)) for name in ("first", "second")]
    spark.createDataFrame([(1, " ".join(halves))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    own = [" ".join(f"{name}{i}" for i in range(30)) for name in ("apple", "river", "stone")]
    shared = "a line that stands in all three documents, the first and the last of which leave"
    # the second document holds half of the passage, which the first one loses to it
    texts = [f"{own[0]}\n{halves[0]}\n{halves[1]}\n{shared}", f"{own[1]}\n{halves[0]}\n{shared}",
             f"{own[2]}\n{' '.join(halves)}\n{shared}"]
    docs = corpus_pipeline.remove_repeated_lines(spark, text_table(texts), str(tmp_path))
    assert {r.doc_id: r.text for r in docs.collect()} == {
        0: f"{own[0]}\n{halves[1]}", 1: texts[1], 2: f"{own[2]}\n{' '.join(halves)}"}
    kept = corpus_pipeline.remove_benchmark_passages(spark, docs, str(tmp_path))
    assert [r.doc_id for r in kept.collect()] == [1] and kept.columns == text_table(texts).columns


def test_near_duplicates_match_all_pairs(text_table, odd_texts):
    rng = random.Random(4)
    words = lambda n: [rng.choice("abcdefghijklmnop") * rng.randrange(1, 4) for _ in range(n)]
    texts = list(odd_texts)
    for _ in range(12):
        base = words(rng.randrange(3, 120))
        for _ in range(rng.randrange(1, 40)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    sets, label, links = [_shingles(t) for t in texts], list(range(len(texts))), [0] * len(texts)
    for _ in range(2):
        links = [0] * len(texts)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if i != j and a and b and 5 * len(a & b) >= 4 * len(a | b):
                    links[i] += 1
                    low = min(label[i], label[j])
                    label = [low if k in (label[i], label[j]) else k for k in label]
    docs = text_table(texts)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
    assert got == {i: (label[i], links[i]) for i in range(len(texts))}
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    _assert_apart(sets, {r.doc_id for r in kept.collect()}, set(label))
    assert near_duplicates(text_table([])).count() == 0


def test_one_row_is_kept_of_a_repeated_document(text_table):
    docs = text_table(["a text that stands here once", "a text whose row is repeated", None])
    kept = one_of_each_group(docs.union(docs.where("doc_id > 0")).union(docs.where("doc_id = 1")))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_overlaps_survive_substitutions(spark, text_table, odd_texts):
    passage = [f"word{i}" for i in range(30)]
    replaced = [w if i % 5 else "other" for i, w in enumerate(passage)]
    texts = odd_texts + ["start of it " + " ".join(passage).upper() + " end", "so " + " ".join(replaced[1:]),
                         " ".join(passage[:8]) + " and nothing more of the passage follows here"]
    items = spark.createDataFrame([(1, ", ".join(passage)), (2, "too short"), (3, None)], "item_id long, text string")
    n = len(odd_texts)
    docs = text_table(texts)
    assert {(r.doc_id, r.item_id) for r in find_overlaps(docs, items).collect()} == {(n, 1), (n + 1, 1)}
    assert drop_contaminated(docs, items).count() == len(texts) - 2
    assert drop_contaminated(docs, items.limit(0)).count() == len(texts)


@pytest.mark.parametrize("width, replaced", [(10, 2), (11, 2), (12, 3), (13, 3)])
def test_a_mask_fits_between_any_replaced_words(width, replaced):
    placed = [{at + k for k, c in enumerate(mask) if c == "1"} for mask in MASKS for at in range(width - len(mask) + 1)]
    for gone in itertools.combinations(range(width), replaced):
        assert any(words.isdisjoint(gone) for words in placed), gone


def test_short_items_are_found_wherever_words_were_replaced(spark, text_table):
    item = [f"word{i}" for i in range(13)]
    texts = [" ".join("other" if i in gone else w for i, w in enumerate(item))
             for gone in itertools.combinations(range(13), 3)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item[:9]))], "item_id long, text string")
    found = find_overlaps(text_table(texts), items).collect()
    assert sorted((r.doc_id, r.item_id, r.matched_words) for r in found) == [(i, 1, 10) for i in range(len(texts))]


def test_edit_distance_of_many_pairs():
    rng = random.Random(2)
    left = ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 14))) for _ in range(1500)]
    right = [_altered(rng, t, rng.randrange(4), "ab") for t in left]
    got = within_edits([t.encode() for t in left], [t.encode() for t in right])
    assert got.tolist() == [_edits(a, b) <= 2 for a, b in zip(left, right)]


def test_repeated_lines_match_all_pairs(text_table, odd_texts):
    rng = random.Random(3)
    lines = ["".join(rng.choice("abcdefgh é") for _ in range(rng.randrange(5, 50))) for _ in range(25)]
    texts = odd_texts + ["\n".join(_altered(rng, rng.choice(lines), rng.choice([0, 0, 1, 2, 3]))
                                   for _ in range(rng.randrange(7))) for _ in range(60)]
    seen, want = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            data = line.encode()
            near = lambda other: (len(data) >= 20 and len(other) >= 20 and abs(len(data) - len(other)) < 3
                                  and _edits(data, other) <= 2)
            if len(data) < 10 or not any(data == other or near(other) for other in seen):
                kept.append(line)
            if data not in seen:
                seen.append(data)
        want.append(None if text is None else "\n".join(kept))
    rows = drop_repeated_lines(text_table(texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == want
    named = text_table(["one line that is long enough"] * 2).selectExpr("*", "1 as repeated", "2 as _listed_id", "3 as line")
    assert sorted(tuple(r)[-5:] for r in drop_repeated_lines(named).collect()) == [(1, 2, 3, 1, 0), (1, 2, 3, 1, 1)]


def test_pipeline_removes_shared_lines_from_short_documents(spark, text_table, sf0001):
    shared = "these words stand at the end of every page of this site, whatever the page is about"
    pages = [" ".join(f"{name}{i}" for i in range(20)) for name in ("apple", "river", "stone")]
    copied = "\n".join(f"line {i} of a long page, " + " ".join(f"word{i}x{k}" for k in range(12)) for i in range(9))
    texts = [f"{page}\n{shared}" for page in pages] + [copied, copied.replace("word4x4", "changed")]
    rows = corpus_pipeline.remove_repeated_lines(spark, text_table(texts), sf0001).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], *pages[1:], copied]


@pytest.mark.parametrize("crowded", [5000, 2])
def test_repeated_passages_match_all_windows(text_table, odd_texts, crowded, monkeypatch):
    monkeypatch.setattr(repeated_passages, "__defaults__", (crowded,))
    rng = random.Random(5)
    passages = ["".join(rng.choice("abcdé f") for _ in range(rng.randrange(60, 260))) for _ in range(8)]
    texts = odd_texts + ["".join(rng.choice([rng.choice(passages), "ab" * rng.randrange(1, 90), str(rng.random())])
                                 for _ in range(rng.randrange(6))) for _ in range(60)]
    seen = set()
    rows = drop_repeated_passages(text_table(texts)).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), len(data) - len(kept), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_lines_of_large_batches_are_hashed_in_little_memory():
    texts = ["\n".join(f"line {k} of text {n}, made up for this test" for k in range(100)) for n in range(1000)]
    batch = pa.record_batch([pa.array(range(1000)), pa.array(texts)], ["doc_id", "text"])
    list(line_dedup._occurrences([batch]))  # fills the tables that workers keep
    tracemalloc.start()
    try:
        found = sum(part.num_rows for part in line_dedup._occurrences([batch]))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 100_000
    assert most < 16 << 20


def test_a_line_of_many_texts_is_looked_up_once_a_batch():
    filling = "\n".join("0123456789" for _ in range(1000))  # too short to be looked up
    texts = pa.record_batch([pa.array([f"{filling}\nthis line stands in every text"] * 300)], ["text"])
    once = pa.record_batch([pa.array(["this line stands in every text"])], ["text"])
    count = lambda batch: sum(part.num_rows for part in line_dedup._lookups([batch]))
    assert count(texts) == count(once)
