"""Importance resampling against plain Python, one text at a time."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

from termspark.llm import resampling

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def brute(docs, target, longest=1):
    ours, theirs = (Counter(b for t in texts for b in features(t, longest)[1]) for texts in ([t for _, t in docs], target))
    s, t = ours.total() + 10_000, theirs.total() + 10_000
    rows, entered = [], 0
    for i, text in docs:
        n_words, found = features(text, longest)
        weight = sum(math.floor(1000 * math.log((theirs[b] + 1) * s / ((ours[b] + 1) * t))) for b in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        entered += n_words >= 20
        rows.append([i, len(found), weight, score, n_words >= 20])
    drawn = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))[: entered * 10 // 100]
    ranks = {r[0]: n + 1 for n, r in enumerate(drawn)}
    return {(*r[:4], ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize("longest", [1, 3])
def test_random_texts(spark, longest):
    rng = random.Random(5)
    line = lambda: " ".join(rng.choices(["The", "of", "é,", "x-1", "same", "B2", "café"], k=rng.randrange(9)))
    docs = [(i, "\n".join(line() for _ in range(rng.randrange(8)))) for i in range(500)]
    docs += [(600 + i, docs[3][1]) for i in range(40)] + [(700, None), (701, ""), (702, "\n\n"), (703, "a b\n" * 40_000)]
    target = ["the café of x", "same same\nB2", None, ""]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, line int, place string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    result = [tuple(r) for r in resampling.resample(frame, wanted, max_words=longest).collect()]
    assert set(result) == brute(docs, target, longest) and len(result) == len(docs)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word " * 30)] * 20, "doc_id long, text string")
    none = docs.where("false")
    drawn = [r.rank for r in resampling.resample(docs, none).collect()]
    assert sorted(r for r in drawn if r) == [1, 2] and len(drawn) == 20
    assert resampling.resample(none, docs).count() == 0


def test_documents_of_a_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    result = resampling.resampled_documents(spark, tables)
    assert dict(result.dtypes) == dict.fromkeys(["doc_id", "n_features", "weight", "score", "rank"], "bigint")
    assert {tuple(r) for r in result.collect()} == brute(docs, target)
