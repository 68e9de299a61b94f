import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from caisse.llm import byte_cnn, quality_rules
from caisse.llm.boosted_trees import fit_trees
from caisse.llm.personal_data import find_personal_data, personal_data_counts
from caisse.llm.secrets import candidates, scan_secrets
from caisse.sources.tables import read_table

# Personal data and credentials in this file are made up for the tests.


def test_network_recognises_held_out_documents(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    rows = (byte_cnn.quality_scores(docs, byte_cnn.fit_on_sample(docs, labels))
            .join(labels, "doc_id").where("held_out").collect())
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_scores_cover_odd_texts(spark, text_table, odd_texts):
    docs = text_table(odd_texts)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scored = byte_cnn.score_quality(docs, byte_cnn.fit_on_sample(docs, labels))
    assert scored.columns == [*docs.columns, "quality_score"]
    assert scored.where("quality_score between 0 and 1").count() == len(odd_texts)
    assert quality_rules.judge_quality(docs, quality_rules.fit_rules(docs, labels)).count() == len(odd_texts)


def test_statistics_match_a_plain_count(spark, text_table, odd_texts):
    rng = random.Random(8)
    texts = odd_texts + ["".join(rng.choice(["a b c d e f g h i ", "one line\n", "# $x ", "é\t", "\n"]) * rng.randrange(3)
                                 for _ in range(12)) for _ in range(40)]
    empty = spark.createDataFrame([], "doc_id long, quality int")
    docs = text_table(texts)
    rows = quality_rules.judge_quality(docs, quality_rules.fit_rules(docs, empty)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = Counter(line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(lines.values()) - len(lines), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_trees_keep_to_their_constraints():
    rng = np.random.default_rng(3)
    rows = rng.random((2000, 3))
    labels = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) + 0.2 * rng.random(2000) < 0.6).astype(float)
    trees = fit_trees(rows, labels, [-1, 0, 1])
    assert ((trees.score(rows) >= 0.5) == labels).mean() > 0.9
    for feature, sign in ((0, -1), (2, 1)):
        steps = []
        for value in np.linspace(0, 1, 25):
            moved = rows[:200].copy()
            moved[:, feature] = value
            steps.append(trees.score(moved))
        assert (sign * np.diff(steps, axis=0) >= -1e-12).all()


def _luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_matches_plain_patterns(text_table, odd_texts):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and _luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    texts = odd_texts + ["a@b.c_d@e.f", "a@b.c.@x.y é😀 +1 (609) 555-7932 x", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4",
                         "4111 1111 1111 1111 4111-1111-1111-1112-", "9" * 30_000, "a@b.c " * 700, "+1 ... "]
    for row, text in zip(personal_data_counts(text_table(texts)).orderBy("doc_id").collect(), texts, strict=True):
        spans = sorted((m.start(), i, f"{name}:{m.start()}:{m.end()}") for i, (name, pattern, valid) in enumerate(kinds)
                       for m in re.finditer(pattern, text or "") if valid(m.group()))
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[1] == i for s in spans) for i in range(4)]
        assert row.base_sha256 == hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest()


def test_context_decides_on_uncertain_kinds(text_table):
    texts = ["my bank: GB82 WEST 1234 5698 7654 32", "my bank: GB83 WEST 1234 5698 7654 32", "SSN 123-45-6789",
             "part 123-45-6789", "call 555-123-4567", "code 555-123-4567"]
    rows = find_personal_data(text_table(texts)).orderBy("doc_id").collect()
    assert [[s.kind for s in r.personal_data] for r in rows] == [["iban"], [], ["national_id"], [], ["local_phone"], []]


def test_forest_tells_secrets_from_identifiers(spark, text_table, odd_texts):
    rng = random.Random(6)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    name = lambda: "-".join(rng.choice(["user", "table", "index", "event", "report"]) for _ in range(4)) + "-2024"
    known = text_table([f'token = "{key()}"' for _ in range(60)] + [f"see {name()} there" for _ in range(60)])
    findings = candidates(known).selectExpr("*", "cast(doc_id < 60 as int) as is_secret")
    docs = text_table(odd_texts + [f'x secret = "{key()}" y', f"look at {name()} now"])
    found = scan_secrets(docs, findings).collect()
    assert [(r.doc_id, r.start, r.end) for r in found] == [(len(odd_texts), 12, 52)]
    assert scan_secrets(docs, findings.limit(0)).count() == 2


def test_hashes_and_words_are_no_secrets(text_table):
    rng = random.Random(8)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    word = lambda: rng.choice(["consider", "remember", "together", "everyone", "practice"])
    # invented findings: the same random values are credentials or hashes, by what stands before them
    forms = [(lambda: f'token = "{key()}" ', 1), (lambda: f"API_KEY={key()[:20]} ", 1), (lambda: f"in commit {key()} ", 0),
             (lambda: f"SHA-256 checksum: {key()} ", 0), (lambda: f"the key: {word()} it ", 0)]
    made = [(form(), label) for _ in range(60) for form, label in forms]
    labels = F.element_at(F.array(*[F.lit(label) for _, label in made]), F.col("doc_id").cast("int") + 1)
    findings = candidates(text_table([text for text, _ in made])).withColumn("is_secret", labels)
    texts = [f"fixed in commit {key()} today", f"SHA-256 checksum: {key()}", "the key: understand everything first",
             f'my token = "{key()}"', f"set API_KEY={key()[:20]}"]
    assert sorted(r.doc_id for r in scan_secrets(text_table(texts), findings).collect()) == [3, 4]


def test_assigned_values_are_candidates_in_any_form(text_table):
    values = {"API_KEY=a1b2c3d4e5f6a7b8c9d0": "a1b2c3d4e5f6a7b8c9d0", "password = hunter": "hunter",
              "password: 'correct horse'": "correct horse", '{"token": "abcdefgh"}': "abcdefgh",
              "MY_SERVICE_V2_API_KEY=abcdefgh": "abcdefgh", "see YWJjZGVmZ2hpamtsbW5v1A== there": "YWJjZGVmZ2hpamtsbW5v1A==",
              "token = read(name)": None, "a word = hunter": None}
    rows = candidates(text_table(list(values))).collect()
    for number, (text, value) in enumerate(values.items()):
        found = [r for r in rows if r.doc_id == number]
        assert all(text[r.start:r.end] == r.value for r in found)
        assert (value in [r.value for r in found]) if value else not found, text
    assert [r.before for r in rows if r.value == "a1b2c3d4e5f6a7b8c9d0"] == ["API_KEY="]
