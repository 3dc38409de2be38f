"""Words of whole Arrow batches as numpy arrays.

Per-word Python objects are the main cost of text jobs. These helpers work
on the bytes of many texts at once: they find word boundaries, give every
word a 64-bit hash, and hash windows of consecutive words. A text is never
cut, and memory is bounded by the chunk size or the longest text.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
_rng = np.random.default_rng(20240601)
_BYTE = _rng.integers(1, 2**64, 256, dtype=U64)
_WEIGHTS = _rng.integers(1, 2**64, 64, dtype=U64) | U64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: Bytes of words separated by ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words made of ASCII digits, lower-case ASCII letters and anything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = ALPHANUMERIC[ord("a") : ord("z") + 1] = ALPHANUMERIC[128:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> U64(32))
    h *= U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    h *= U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    return h


class _Powers:
    """Powers of the hash base and of its inverse, extended as longer chunks come."""

    def __init__(self) -> None:
        self.size, self.up, self.down = 0, np.empty(0, U64), np.empty(0, U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > self.size:
            self.size = max(n, 1 << 20)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(self.size, base, U64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_powers = _Powers()


@dataclass
class Chunk:
    """Consecutive texts of a batch: their bytes, joined, and where each begins (one more at the end)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of words, and each text's first word (one more at the end).

        ``inside`` says for each byte value if it belongs to a word.
        """
        n = len(self.data)
        within = inside[self.data]
        cut = np.zeros(n + 1, bool)
        cut[self.offsets] = True
        gap = np.ones(n + 2, bool)
        gap[1:-1] = ~within
        starts = np.flatnonzero(within & (gap[:n] | cut[:n]))
        ends = np.flatnonzero(within & (gap[2:] | cut[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the lines of all texts, and each text's first line (one more at the end)."""
        breaks = np.flatnonzero(self.data == 10)
        first = np.concatenate([[0], np.cumsum(self.count(self.data == 10) + 1)])
        starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
        inner = np.ones(first[-1], bool)
        inner[first[:-1]] = False
        starts[first[:-1]], starts[inner] = self.offsets[:-1], breaks + 1
        inner[:] = True
        inner[first[1:] - 1] = False
        ends[first[1:] - 1], ends[inner] = self.offsets[1:], breaks
        return starts, ends, first

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many of each text's bytes are flagged."""
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[self.offsets])

    @functools.cached_property
    def _sums(self) -> tuple[np.ndarray, np.ndarray]:
        up, down = _powers.upto(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, U64)
        np.cumsum(_BYTE[self.data] * up[:-1], out=total[1:])
        return total, down

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span."""
        total, down = self._sums
        return mix((total[ends] - total[starts]) * down[starts])


def chunks(column: pa.Array, lower: bool = False, size: int = 1 << 18) -> Iterator[Chunk]:
    """Split a string column into chunks of about ``size`` bytes, whole texts each; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        part = data[offsets[first] : offsets[last]]
        yield Chunk(first, LOWER[part] if lower else part, offsets[first : last + 1] - offsets[first])
        first = last


def windows(hashes: np.ndarray, first: np.ndarray, width: int, whole: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of runs of ``width`` words within each text, their first words, and each text's first run.

    With ``whole``, a text with fewer words has one run: all its words.
    """
    counts = np.diff(first)
    runs = np.maximum(counts - width + 1, 0)
    if whole:
        runs = np.where((runs == 0) & (counts > 0), 1, runs)
    begins = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], runs)
    padded = np.concatenate([hashes, np.zeros(width, U64)])
    total = np.zeros(len(at), U64)
    for k in range(width):
        part = padded[at + k] * _WEIGHTS[k]
        if whole and k:
            part[at + k >= np.repeat(first[1:], runs)] = 0
        total += part
    return mix(total), at, begins


def hash_of(text: str) -> int:
    """The hash that :meth:`Chunk.hashes` gives a word."""
    chunk = next(chunks(pa.array([text])))
    return int(chunk.hashes(np.array([0]), np.array([len(chunk.data)]))[0])


def lists(values: np.ndarray, begins: np.ndarray) -> pa.ListArray:
    """An Arrow list per text: ``values`` from each text's begin to the next."""
    return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(values))


def batch(like: pa.RecordBatch, chunk: Chunk, columns: dict[str, object]) -> pa.RecordBatch:
    """Output rows for a chunk: all input columns but the last (the text), then ``columns``."""
    kept = [c.slice(chunk.first, len(chunk)) for c in like.columns[:-1]]
    return pa.RecordBatch.from_arrays(
        [*kept, *(c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values())],
        [*like.schema.names[:-1], *columns],
    )


class Memo:
    """Remembers a row of numbers for each distinct byte span, computing only those not met before.

    It starts anew beyond ``limit`` spans, so its memory is bounded.
    """

    def __init__(self, compute: Callable[[Chunk, np.ndarray, np.ndarray], np.ndarray], limit: int = 1_500_000) -> None:
        self.compute, self.limit = compute, limit
        self.keys, self.rows = np.empty(0, U64), None

    def get(self, chunk: Chunk, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        names, example, which = np.unique(chunk.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self.keys, self.rows = np.empty(0, U64), None
        at = np.searchsorted(self.keys, names)
        new = np.ones(len(names), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != names[inside]
        if new.any() or self.rows is None:
            rows = self.compute(chunk, starts[example[new]], ends[example[new]])
            self.rows = rows if self.rows is None else np.insert(self.rows, at[new], rows, axis=0)
            self.keys = np.insert(self.keys, at[new], names[new])
            at = np.searchsorted(self.keys, names)
        return self.rows[at][which]
