"""Credential spans against plain Python, and examples against live-looking keys. All credentials are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re

import brute
from pyspark.sql import functions as F

from termspark.llm import secrets

SCHEMA = "doc_id long, text string, source string, spans int, found string"
PARTS = ["password", "Passwd", "SECRET", "token", "api_key", "APIKEY", "=", ":", " ", "'", '"', "abc", "Zz9+/_.=-"]
PARTS += ["é😀", "AKIA", "ABCDEF123456", "0123456789abcdef", "0123456789abcdef" * 2, "\n", "x"]


def check(row, text):
    spans = brute.secret_spans(text)
    joined = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in spans)
    assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), repr(text)
    kinds = [kind for _, _, kind, _ in spans]
    assert [row.n_assign, row.n_access, row.n_hex] == [kinds.count(k) for k in ("assign", "access", "hex")]
    assert set(joined.split(",")) - {""} <= set(row.spans.split(","))


def test_random_texts(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(16))) for _ in range(3000)]
    texts += [None, "", "token=" + "a1" * 30_000, "word " * 50_000 + "password=abcdefgh1"]
    rows = [(i, t, f"s{i}", 1, None) for i, t in enumerate(texts)]
    result = secrets.find_secrets(spark.createDataFrame(rows + rows[:9], SCHEMA)).collect()
    assert len(result) == len(rows) + 9
    for row in result:
        check(row, texts[row.doc_id])


def test_copied_examples_are_told_from_live_keys(spark):
    copied, live = "sample-KEY-0000111122223333", "Qm7RtY92LkPz81VbXc04"
    rows = [(i, f"é use {copied} here", f"s{i}", 1, "") for i in range(5)]
    rows += [(10, f"é use {live} here", "s1", 1, ""), (11, "a-long-word-without-any-number-inside", None, 1, "")]
    result = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert result[0].spans == "" and result[0].n_live == 0 and result[11].spans == ""
    assert result[10].spans == f"key:6:{6 + len(live)}" and result[10].n_live == 1


def test_key_that_one_owner_repeats(spark):
    live = "Qm7RtY92LkPz81VbXc04"
    rows = [(i, f"use {live} in {i}", "s1", 1, str(i)) for i in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r.spans for r in secrets.find_secrets(docs).collect()} == {f"key:4:{4 + len(live)}"}
    # With repositories given, their limit holds too.
    assert {r.spans for r in secrets.find_secrets(docs, repository_column="found").collect()} == {""}


def test_redaction(spark):
    text = "é token = 0123456789abcdef0123456789abcdef, end AKIAABCDEF123456"
    docs = spark.createDataFrame([(1, text, "s", 1, ""), (2, "nothing here", "s", 1, "")], SCHEMA)
    found = secrets.find_secrets(docs).select("doc_id", F.col("found").alias("spots"))
    rows = docs.join(found, "doc_id").select("doc_id", secrets.redact(F.col("text"), F.col("spots")).alias("t"))
    assert dict(rows.collect()) == {1: "é [REDACTED], end [REDACTED]", 2: "nothing here"}


def test_many_matches_in_one_text(spark):
    # Made-up checksums, two of them side by side with a name, and gaps longer than a block.
    lines = [f"{hashlib.md5(str(i).encode()).hexdigest()}  é file{i}" for i in range(100_000)]
    lines[500] = "token=" + lines[500] + " gap" * 5000
    text = "\n".join(lines)
    docs = spark.createDataFrame([(1, text, "s", 1, "")], SCHEMA)
    found = secrets.find_secrets(docs)
    row = found.select("n_hex", "n_assign", F.size("found").alias("n")).first()
    assert tuple(row) == (100_000, 1, 100_001)
    spots = found.select("doc_id", F.col("found").alias("spots"))
    result = docs.join(spots, "doc_id").select(secrets.redact(F.col("text"), F.col("spots"))).first()[0]
    assert result == re.sub("(token=)?[0-9a-f]{32}", "[REDACTED]", text)


def test_documents_of_a_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for row in secrets.document_secrets(spark, tables).collect():
        check(row, texts[row.doc_id])


def test_empty_table(spark):
    assert secrets.find_secrets(spark.createDataFrame([], SCHEMA)).count() == 0
