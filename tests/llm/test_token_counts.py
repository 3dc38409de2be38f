"""Token counts against the tokenizer library, over random mixtures of awkward characters."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from termspark.llm import pieces, token_counts

SCHEMA = "doc_id long, text string, n_tokens string"
PARTS = [" ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", " ", "　", "​", "'s", "'T", "a", "the", " the"]
PARTS += ["é", "9", "٣", "½", "—", "!", "..", "<|endoftext|>", "😀", "́", "_", "中", "\x00"]


@pytest.fixture(scope="module")
def definition():
    return pieces.tokenizer_file(None, "byte_bpe_50k.json")


def test_random_texts(spark, definition):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(14))) for _ in range(5000)]
    texts += [None, "", " ", "x" * 50_000, "word " * 40_000]
    library = Tokenizer.from_str(definition)
    rows = [(i, t, None) for i, t in enumerate(texts)]
    for r in token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA), definition).collect():
        text = texts[r.doc_id] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (expected, len(text.encode()), expected > 512), repr(text[:80])


def test_documents_of_a_table(spark, data_root, definition):
    tables = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    library = Tokenizer.from_str(definition)
    result = token_counts.document_tokens(spark, tables).collect()
    assert len(result) == len(texts)
    for r in result:
        assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)


def test_empty_table(spark, definition):
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), definition).count() == 0
