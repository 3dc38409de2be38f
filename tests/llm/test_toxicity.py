"""Toxicity scores: held-out accuracy, misspellings, and odd rows."""

from __future__ import annotations

import os
import random
import zlib

from pyspark.sql import functions as F

from termspark.llm import toxicity

SCHEMA = "doc_id long, text string, toxic string, score string"


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    result = toxicity.document_toxicity(spark, tables).collect()
    assert len(result) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in result)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in result)
    held = [r for r in result if r.held_out and r.doc_id in toxic]
    clean = [r.predicted for r in held if not toxic[r.doc_id]]
    assert sum(clean) <= 0.02 * len(clean)
    caught = [r.predicted for r in held if toxic[r.doc_id]]
    assert sum(caught) >= 0.6 * len(caught)


def test_unseen_spellings_and_odd_rows(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("aeioumnrst", k=6))
    # "blorgish" stands for an insult; the texts are made up for the test.
    rows = [(i, " ".join([*(word() for _ in range(40)), *["blorgish"] * (i % 2)]), "", "") for i in range(300)]
    labels = [(i, i % 2) for i in range(300)] + [(None, 1), (7, None)]
    odd = [(400, "Blorgishly " + word(), "", ""), (401, word() + " " + word(), "", ""), (402, None, "", "")]
    odd += [(403, "", "", ""), (404, "!! ?", None, None), (None, "blorgish", "", ""), (405, f"{word()} " * 20_000, "", "")]
    docs = spark.createDataFrame(rows + odd + odd[:1], SCHEMA)
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    result = toxicity.score_toxicity(docs, known, F.lit(True)).collect()
    assert len(result) == len(rows) + len(odd) + 1
    score = {r.doc_id: r.score for r in result}
    assert score[400] > 0.7 and score[None] > 0.7
    assert max(score[i] for i in (401, 405)) < 0.5 and score[402] == score[403] == score[404]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "", "")], SCHEMA)
    none = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, none, F.lit(True)).first().score == 0
    assert toxicity.score_toxicity(docs.limit(0), none, F.lit(True)).count() == 0
