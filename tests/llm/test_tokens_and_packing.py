import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from caisse.llm.batches import blocks
from caisse.llm.packing import best_fit_decreasing, complete_bins, fewest_sequences, pack_documents
from caisse.llm.token_files import token_index, write_token_files
from caisse.llm.tokens import Encoder
from caisse.session import fresh_path

TEXTS = ["", "  a  b ", "it's don't,x \n\n y", "<|endoftext|> a b<|endoftext|>", "日本 語 é  q  z", "Σ ΑΣ Σ. 12 3",
         "one two three " * 2000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(tokenizers_dir, name):
    encoder = Encoder(os.path.join(tokenizers_dir, name), remembered=10)
    got = []
    for block in blocks(pa.array(TEXTS), 40):
        ids, counts = encoder.encode(block)
        got += [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert got == [e.ids for e in encoder.tokenizer.encode_batch(TEXTS, add_special_tokens=False)]


def _fewest(lengths, capacity):
    """A lower bound: long pieces can't share a sequence, and the rest must fit beside them."""
    bound = 0
    for k in range(capacity // 2 + 1):
        alone = lengths[lengths > capacity - k]
        long = lengths[(lengths > capacity // 2) & (lengths <= capacity - k)]
        short = lengths[(lengths >= k) & (lengths <= capacity // 2)]
        over = short.sum() - (capacity * len(long) - long.sum())
        bound = max(bound, len(alone) + len(long) + max(0, -(-over // capacity)))
    return bound


def test_plan_places_every_piece_in_few_sequences():
    lengths = np.random.default_rng(1).integers(1, 100, 3000)
    counts = np.bincount(lengths, minlength=101)
    placed, sequences = np.zeros(101, int), 0
    for filling, times in complete_bins(counts):
        assert sum(filling) <= 100 and times > 0
        sequences += times
        for length in filling:
            placed[length] += times
    assert (placed == counts).all()
    assert _fewest(lengths, 100) <= sequences <= _fewest(lengths, 100) + 2


def test_search_improves_on_best_fit():
    counts = np.zeros(11, int)
    for length in (5, 4, 3, 3, 3, 2):  # best fit needs three sequences of ten
        counts[length] += 1
    assert sum(times for _, times in complete_bins(counts)) == 2


def test_sequences_may_hold_any_number_of_pieces():
    counts = np.zeros(2049, int)
    counts[[512, 410, 307]] = 24_000, 12_000, 24_000
    assert sum(times for _, times in complete_bins(counts)) == 12_000


def _exhaustive(pieces, capacity):
    """Fewest sequences, by trying every place for every piece."""
    best, rooms = len(pieces), []

    def place(k):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(pieces):
            best = len(rooms)
            return
        for i in range(len(rooms)):
            if rooms[i] >= pieces[k] and rooms[i] not in rooms[:i]:
                rooms[i] -= pieces[k]
                place(k + 1)
                rooms[i] += pieces[k]
        rooms.append(capacity - pieces[k])
        place(k + 1)
        rooms.pop()

    place(0)
    return best


def test_small_plans_are_the_best_possible():
    rng = np.random.default_rng(4)
    for _ in range(1500):
        capacity = int(rng.integers(5, 40))
        kinds = rng.integers(1, capacity + 1, 5)
        pieces = sorted((rng.choice(kinds, 9) if rng.random() < 0.5 else rng.integers(1, capacity // 2 + 2, 10)).tolist())[::-1]
        counts = np.bincount(pieces, minlength=capacity + 1)
        plan = complete_bins(counts)
        placed = sum(times * np.bincount(lengths, minlength=capacity + 1) for lengths, times in plan)
        assert (placed == counts).all() and all(sum(lengths) <= capacity for lengths, _ in plan)
        best = _exhaustive(pieces, capacity)
        assert fewest_sequences(counts) <= best == sum(times for _, times in plan)


def test_a_long_search_ends():
    counts = np.bincount(np.random.default_rng(7).integers(340, 900, 4000), minlength=2049)
    plan = complete_bins(counts, steps=300)
    assert sum(times for _, times in plan) <= sum(times for _, times in best_fit_decreasing(counts))


def test_packed_pieces_are_gapless_and_whole(spark, text_table, odd_texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    texts = odd_texts + TEXTS
    rows = pack_documents(text_table(texts), path, capacity=64).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 64 for r in pieces[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length]) for r in pieces)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    assert pack_documents(text_table([]), path).count() == 0


def test_token_files_read_back(spark, text_table, odd_texts, tokenizers_dir):
    path, out = os.path.join(tokenizers_dir, "word_bpe_49k.json"), fresh_path(spark, "token-test")
    write_token_files(text_table(odd_texts + TEXTS), out, path)
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, text in zip(token_index(spark, out).orderBy("doc_id").collect(), odd_texts + TEXTS, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
