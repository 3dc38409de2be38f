"""Packing must be an exact round trip: every token once, in full sequences, sources mixed steadily."""

from __future__ import annotations

import os
import struct
import tracemalloc
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from termspark.llm import packing, pieces, words

SCHEMA = "doc_id long, text string, source string, length int, slice string"


@pytest.fixture(scope="module")
def definition():
    return pieces.tokenizer_file(None, "word_bpe_49k.json")


def check(pieces_, texts, definition, length=2048):
    """Rebuild all documents and sequences from the pieces."""
    library = Tokenizer.from_str(definition)
    ids = {d: [*library.encode(t or "", add_special_tokens=False).ids, 1] for d, t in texts.items()}
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces_:
        own = ids[p.doc_id][p.start : p.start + p.length]
        assert p.length > 0 and len(own) == p.length and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(struct.pack(f"<{len(own)}I", *own))
        documents[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert documents.keys() == texts.keys()
    for spans, size in [(s, len(ids[d])) for d, s in documents.items()] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, n in sorted(spans):
            assert start == at
            at += n
        assert at == size if size else at <= length
    assert sorted(sequences) == list(range(len(sequences)))
    short = [s for s, spans in sequences.items() if sum(n for _, n in spans) < length]
    assert short in ([], [len(sequences) - 1])


def test_documents_of_a_table(spark, data_root, definition):
    tables = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    check(packing.packed_documents(spark, tables).collect(), texts, definition)


def test_many_slices_and_odd_rows(spark, definition, monkeypatch):
    monkeypatch.setattr(packing, "SLICE", 4096)
    texts = {i: f"Word{i} it's  <|endoftext|> é 12 \xa0x " * (i % 40) for i in range(400)}
    texts |= {1000: None, 1001: "", 1002: "one two " * 9000}
    rows = [(i, t, "hot" if i % 3 else None if i % 2 else f"s{i % 7}", 1, "x") for i, t in texts.items()]
    packed = packing.pack(spark.createDataFrame(rows, SCHEMA).repartition(5), definition, length=512).collect()
    check(packed, texts, definition, 512)
    # Away from the ends, every run of sequences holds the hot source at its share.
    total, runs = Counter(), defaultdict(Counter)
    for p in packed:
        total[p.source] += p.length
        runs[p.sequence_id // 16][p.source] += p.length
    share = total["hot"] / sum(total.values())
    for run in list(runs)[1:-1]:
        assert abs(runs[run]["hot"] / sum(runs[run].values()) - share) < 0.1


def test_wanted_shares(spark, definition):
    rows = [(i, "a b c d e f g " * 60, "ab"[i % 2], 1, "") for i in range(200)]
    packed = packing.pack(spark.createDataFrame(rows, SCHEMA), definition, shares={"a": 0.75, "b": 0.25}).collect()
    check(packed, {r[0]: r[1] for r in rows}, definition)


def test_empty_table(spark, definition):
    assert packing.pack(spark.createDataFrame([], SCHEMA), definition).count() == 0


def test_memory_while_tokenizing(definition):
    """A large batch is tokenized part by part, so memory doesn't grow with it."""
    vocabulary = [f"w{i}x" for i in range(10_000)]
    texts = [" ".join(vocabulary)] * 60
    columns = {"doc_id": list(range(60)), "source": ["s"] * 60, "task": [0] * 60, "text": texts}
    batch = pa.RecordBatch.from_pydict(columns)
    tracemalloc.start()
    try:
        counts = [n for part in packing._tokenize(definition, 1, 2)(iter([batch])) for n in part.column("doc_tokens").to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts == [len(Tokenizer.from_str(definition).encode(texts[0], add_special_tokens=False).ids) + 1] * 60
    assert peak < 120 << 20, f"{peak >> 20} MB"


def test_tokenizer_calls_are_small(definition, monkeypatch):
    """New words go to the tokenizer a few thousand at a time, and each keeps its own tokens."""
    table, asked = pieces.PieceTable(definition), []
    encode = table.encode
    monkeypatch.setattr(table, "encode", lambda texts: asked.append(len(texts)) or encode(texts))
    texts = [f"New{i}é" for i in range(9000)]
    chunk = next(words.chunks(pa.array(texts)))
    at = table.find(chunk, chunk.offsets[:-1], chunk.offsets[1:])
    assert sum(asked) == 9000 and max(asked) <= 5000
    found = [table.ids[b : b + n].tolist() for b, n in zip(table.begins[at], table.counts[at])]
    assert found == encode(texts)
