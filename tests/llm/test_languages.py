"""The forward sum against an explicit sum over segmentations; accuracy on held-out documents."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from termspark.llm import languages, words

SCHEMA = "doc_id long, text string, lang string, score string"


def test_forward_sums_all_segmentations():
    pieces = ["a", "b", "c", "ab", "bc", "abc"]
    hashes = np.array([words.hash_of(p) for p in pieces], np.uint64)
    order = np.argsort(hashes)
    chances = np.array([[0.1, 0.3], [0.2, 0.1], [0.1, 0.1], [0.3, 0.2], [0.2, 0.2], [0.1, 0.1]])
    chunk = next(words.chunks(pa.array(["abcab", "c"])))
    got = languages._forward(hashes[order], chances[order])(chunk, chunk.offsets[:-1], chunk.offsets[1:])
    for word, row in zip(["abcab", "c"], got):
        total = np.zeros(2)
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            parts = "".join(c + " " * x for c, x in zip(word, [*cuts, 0])).split()
            if all(p in pieces for p in parts):
                total += np.prod([chances[pieces.index(p)] for p in parts], 0)
        assert np.allclose(np.exp(row), total)


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    result = languages.document_languages(spark, tables).collect()
    assert len(result) == len(langs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in result)
    held = [r for r in result if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) > 0.97 * len(held)


def test_odd_rows(spark):
    # Sentences made up for the test.
    rows = [(1, "the cat and the dog", "en", ""), (2, "der Hund und die Katze", "de", ""), (2, "der Hund", None, "")]
    odd = [(3, None, "en", ""), (4, "", "en", ""), (5, "12 — !", "de", ""), (None, "Und", "en", ""), (7, "é", "fr", "")]
    odd += [(8, "the" * 40_000, None, "")]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    pieces = languages.vocabulary()
    result = {r.doc_id: r for r in languages.identify(docs, F.col("doc_id") < 3, pieces).collect()}
    assert {i for i, r in result.items() if r.lang_pred == "und"} == {3, 4, 5}
    assert result[1].lang_pred == "en" == result[8].lang_pred and result[2].lang_pred == "de" == result[None].lang_pred
    nothing = languages.identify(docs, F.lit(False), pieces).collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0)}
    assert languages.identify(spark.createDataFrame([], SCHEMA), F.lit(True), pieces).count() == 0
