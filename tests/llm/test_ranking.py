"""Ranked search against a score of every document for every query."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

from termspark.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute(docs, queries, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    total, filled = sum(c.total() for _, c in counts), sum(1 for _, c in counts if c)
    held = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for t, n in held.items()}
    asked = {}
    for name, text in queries:
        asked.setdefault(name, set()).update(terms(text))
    rows = set()
    for name, wanted in asked.items():
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * filled // max(total, 1)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows |= {(name, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])}
    return rows


def test_random_texts(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["the", "The", "of", "é", "Ürün", "x1", "42", *(f"w{i}" for i in range(60))]
    odds = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, odds, k=n))
    docs = [(i, text(rng.randrange(40))) for i in range(600)]
    docs += [(1000 + i, docs[7][1]) for i in range(50)] + [(2000, None), (2001, ""), (2002, "..."), (None, docs[8][1])]
    docs += [(2003, "the w59 " * 30_000)]
    queries = [(i, text(8)) for i in range(30)] + [(3, "w59 again"), (None, "w11"), (40, None), (41, "unheard of w7")]
    frame = spark.createDataFrame([(*d, "a", 1) for d in docs], "doc_id long, text string, query_id string, rank int")
    asked = spark.createDataFrame(queries, "item_id int, text string")
    monkeypatch.setattr(ranking, "BLOCK", 4000)
    for max_terms in (4_000_000, 60):
        result = ranking.search(frame.repartition(3), asked, max_terms=max_terms).collect()
        assert {tuple(r) for r in result} == brute(docs, queries) and len(result) == len(brute(docs, queries))


def test_documents_of_a_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs, items = (
        [tuple(r) for r in spark.read.parquet(f"{tables}/{name}.parquet").select(key, "text").collect()]
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    result = ranking.benchmark_documents(spark, tables)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in result.collect()} == brute(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "some words")], "item_id int, text string")
    assert ranking.search(docs, asked).count() == 0
    assert ranking.search(docs, asked.where("false")).count() == 0
