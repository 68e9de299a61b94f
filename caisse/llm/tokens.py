"""Encoding texts with a public tokenizer file, one distinct word at a time.

Encoding every word of a corpus anew costs about a second per megabyte.  A text
may be cut before any single space that stands between two visible characters,
and between a letter and an ASCII punctuation mark, without changing its ids: the
pre-tokenizers start a new piece there.  So each distinct piece is encoded once
per Python worker and its ids are looked up afterwards.  The result equals
encoding the whole text at once.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from caisse.llm.batches import Block

#: Distinct pieces an encoder remembers before it starts afresh; bounds memory, not the result.
REMEMBERED = 250_000

_VISIBLE = np.ones(256, bool)
_VISIBLE[:0x21] = False
_VISIBLE[0x7F] = False
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = _VISIBLE & ~_LETTER
_MARK[[0x27, *range(0x30, 0x3A), *range(0x80, 0x100)]] = False  # apostrophes join contractions
# Lead bytes of the characters outside ASCII that count as white space.
_SPACE_LEADS = np.zeros(256, bool)
_SPACE_LEADS[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_starts(block: Block) -> np.ndarray:
    """Bytes at which the texts can be cut without changing their ids (row starts included)."""
    data = block.data
    cuts = block.starts_of_rows()
    if len(data) > 2:
        space = np.flatnonzero(data == 0x20)
        space = space[(space > 0) & (space < len(data) - 1)]
        before, after = data[space - 1], data[space + 1]
        second = data[np.maximum(space - 2, 0)]
        third = data[np.maximum(space - 3, 0)]
        odd = (before >= 0x80) & (_SPACE_LEADS[second] | _SPACE_LEADS[third])
        cuts[space[_VISIBLE[before] & _VISIBLE[after] & ~odd & ~_SPACE_LEADS[after]]] = True
        if not ((data[:-1] == 0x3C) & (data[1:] == 0x7C)).any():  # "<|" may open a special token
            cuts[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    return np.flatnonzero(cuts)


class Encoder:
    """Token ids of whole texts; keeps the ids of the pieces it has seen."""

    def __init__(self, path: str, remembered: int = REMEMBERED) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.begin = np.zeros(1024, np.int64)
        self.count = np.zeros(1024, np.int64)
        self.pool = np.zeros(4096, np.uint32)
        self.filled = 0

    def _learn(self, pieces: list[bytes]) -> None:
        for at in range(0, len(pieces), 20_000):
            part = pieces[at:at + 20_000]
            found = self.tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in part],
                                                     add_special_tokens=False)
            ids = [e.ids for e in found]
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for one in ids for i in one), np.uint32, int(counts.sum()))
            slot, total = len(self.slots), self.filled + len(flat)
            if total > len(self.pool):
                self.pool = np.concatenate([self.pool[:self.filled], np.zeros(total, np.uint32)])
            while slot + len(part) > len(self.begin):
                self.begin = np.concatenate([self.begin, np.zeros_like(self.begin)])
                self.count = np.concatenate([self.count, np.zeros_like(self.count)])
            self.pool[self.filled:total] = flat
            self.begin[slot:slot + len(part)] = self.filled + np.cumsum(counts) - counts
            self.count[slot:slot + len(part)] = counts
            self.slots.update(zip(part, range(slot, slot + len(part))))
            self.filled = total

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's rows in order, and the number of ids of each row."""
        starts = piece_starts(block)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(block.rows, np.int64)
        ends = np.append(starts[1:], len(block.data)).astype(np.int32)
        offsets = np.concatenate([starts[:1].astype(np.int32), ends])
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(block.data))])
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.slots) > self.remembered:
            self._forget()
        unseen = [p for p in distinct if p not in self.slots]
        if unseen:
            self._learn(unseen)
        slots = np.fromiter(map(self.slots.__getitem__, distinct), np.int64, len(distinct))
        slots = slots[coded.indices.to_numpy()]
        counts = self.count[slots]
        before = np.cumsum(counts) - counts
        ids = self.pool[np.repeat(self.begin[slots] - before, counts) + np.arange(int(counts.sum()))]
        per_row = np.bincount(block.row_of(starts), counts, block.rows).astype(np.int64)
        return ids, per_row


_encoders: dict[str, Encoder] = {}


def encoder(path: str, remembered: int = REMEMBERED) -> Encoder:
    """The worker's encoder for a tokenizer file; made at the first call."""
    if path not in _encoders:
        _encoders[path] = Encoder(path, remembered)
    return _encoders[path]
