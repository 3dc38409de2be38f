"""In how many documents each of a fixed list of words occurs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termspark.llm import words


def numbers(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each word's hash in the sorted list ``known``, or -1."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def _count(known: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, size = np.zeros(len(known), np.int64), len(known)
        for rows in batches:
            for chunk in words.chunks(rows.column(0), lower=True):
                starts, ends, first = chunk.words(words.ALPHANUMERIC)
                found = numbers(chunk.hashes(starts, ends), known)
                at = np.flatnonzero(found >= 0)
                owner = np.searchsorted(first, at, "right") - 1
                counts += np.bincount(np.unique(owner * size + found[at]) % size, minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(counts)], ["word", "documents"])

    return run


def document_frequencies(texts: DataFrame, known: np.ndarray) -> np.ndarray:
    """Count the texts (the only column) that hold each word of ``known``, sorted hashes of lower-case words."""
    counted = texts.mapInArrow(_count(known), "word long, documents long").groupBy("word").agg(F.sum("documents"))
    documents = np.zeros(len(known), np.int64)
    for word, n in counted.collect():  # one row per known word
        documents[word] = n
    return documents
