"""Tokens of whole batches, merging each distinct piece of text once.

A byte-pair tokenizer never merges across certain boundaries, so a text can
be cut there and the pieces encoded alone. Most pieces repeat: each worker
keeps a table from piece hash to token ids and asks the tokenizer only for
pieces it hasn't met.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from tokenizers import Tokenizer

from termspark.llm import words
from termspark.llm.words import U64

#: Bytes of pieces that a worker remembers before it starts anew, and bytes of a piece without its ids.
MAX_BYTES, PIECE_BYTES = 1 << 27, 24
#: Pieces that the tokenizer merges in one call.
ENCODED_AT_ONCE = 1 << 12


def tokenizer_file(folder: str | None, name: str) -> str:
    """The content of a tokenizer file, from ``folder`` or else the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class PieceTable:
    """Token ids by piece hash; grows as pieces are met. Given ``single`` tokens, it counts and keeps no ids."""

    def __init__(self, definition: str, single: np.ndarray | None = None) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.single, self.keeps_ids = (np.empty(0, U64), True) if single is None else (single, False)
        self._reset()

    def _reset(self) -> None:
        n = len(self.single)
        self.hashes, self.counts, self.begins = self.single, np.ones(n, np.int64), np.full(n, -1)
        self.ids, self.used = np.empty(1 << 16, np.uint32), 0

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merge(self, chunk: words.Chunk, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token counts of new pieces and where their ids begin. The tokenizer's results are large, so few are held at once."""
        data = memoryview(chunk.data)
        counts, begins = np.empty(len(starts), np.int64), np.full(len(starts), -1)
        for at in range(0, len(starts), ENCODED_AT_ONCE):
            part = slice(at, at + ENCODED_AT_ONCE)
            spans = zip(starts[part].tolist(), ends[part].tolist())
            found = self.encode([str(data[a:b], "utf-8", "replace") for a, b in spans])
            counts[part] = [len(f) for f in found]
            if self.keeps_ids:
                begins[part] = self._keep(found, counts[part])
        return counts, begins

    def _keep(self, found: list[list[int]], counts: np.ndarray) -> np.ndarray:
        """Where the ids of each new piece begin."""
        flat = np.fromiter((i for f in found for i in f), np.uint32, counts.sum())
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.used : self.used + len(flat)] = flat
        self.used += len(flat)
        return self.used - len(flat) + np.cumsum(counts) - counts

    def find(self, chunk: words.Chunk, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each piece, given as a span of the chunk's bytes, its place in the table."""
        if PIECE_BYTES * (len(self.hashes) - len(self.single)) + self.ids.nbytes > MAX_BYTES:
            self._reset()
        names, example, which = np.unique(chunk.hashes(starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, names)
        new = np.ones(len(names), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != names[inside]
        if new.any():
            counts, begins = self._merge(chunk, starts[example[new]], ends[example[new]])
            self.hashes = np.insert(self.hashes, at[new], names[new])
            self.counts = np.insert(self.counts, at[new], counts)
            self.begins = np.insert(self.begins, at[new], begins)
            at = np.searchsorted(self.hashes, names)
        return at[which]


_TABLES: dict[tuple[str, bool], PieceTable] = {}


def table(definition: str, single: np.ndarray | None = None) -> PieceTable:
    """This worker's table for a tokenizer; it lasts over tasks."""
    key = hashlib.md5(definition.encode()).hexdigest(), single is None
    if key not in _TABLES:
        _TABLES[key] = PieceTable(definition, single)
    return _TABLES[key]
