"""Near-duplicate groups against a search over all shared shingles."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from termspark.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, node string, bands int"


def expected_groups(texts, width, percent):
    """For each key: the size of its shingle set and the smallest key reachable over links."""
    sets, holders = {}, defaultdict(list)
    for key, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
        for shingle in sets[key]:
            holders[shingle].append(key)
    parent = {key: key for key in texts}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for a, own in sets.items():
        for b, common in Counter(b for s in own for b in holders[s] if b > a).items():
            if 100 * common >= percent * (len(own) + len(sets[b]) - common):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {key: (len(sets[key]), root(key)) for key in texts}


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_documents_of_a_table(spark, data_root, width, percent):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    expected = expected_groups({r.doc_id: r.text for r in docs.collect()}, width, percent)
    found = {r.doc_id: r for r in nd.near_duplicates(docs, width, percent).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_large_group_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 2000)
    monkeypatch.setattr(nd, "BLOCK_NODES", 50)
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for i in range(300):  # changed in up to nine places, so that links form long chains
        words = base.copy()
        for _ in range(rng.randrange(10)):
            words[rng.randrange(120)] = f"x{rng.randrange(10_000)}"
        texts[i] = " ".join(words)
    expected = expected_groups(texts, 3, 85)
    rows = [(i, t, "", 1) for i, t in texts.items()]
    found = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_family_of_near_copies_moves_once(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 2000)
    monkeypatch.setattr(nd, "BLOCK_NODES", 50)
    dealt = []
    monkeypatch.setattr(nd, "_dealt", lambda df, key, deal=nd._dealt: dealt.append((key, df)) or deal(df, key))
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words, f"end{i}"]), "", 1) for i in range(600)]
    found = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 85).collect()
    assert {r.component_id for r in found} == {0}
    # 600 sets in 30 blocks: each node once, and 16 leaders in every block.
    moved = [df.selectExpr("sum(size(places))").first()[0] or 0 for key, df in dealt if key == "group"]
    assert sum(moved) == 600 - nd.LEADERS + nd.LEADERS * 30


def test_odd_rows(spark):
    long = " ".join(f"v{i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE "), (6, "one two"), (7, long), (8, long + " end")]
    rows += [(None, "one"), (9, "ONE"), (9, "ONE"), (9, "other words here now"), (None, None)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    result = nd.near_duplicates(docs, 3, 85).collect()
    found = sorted(((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in result), key=str)
    expected = [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False), (6, 1, 6, True)]
    expected += [(7, 29_998, 7, True), (8, 29_999, 7, False), (0, 1, 4, False), (9, 1, 4, False), (9, 1, 4, False)]
    expected += [(9, 2, 9, True), (0, 0, None, True)]
    assert found == sorted(expected, key=str)
    assert nd.near_duplicates(docs.limit(0), 3, 85).count() == 0


def test_bitmap_of_keys_keeps_most_other_texts_back(spark):
    hashed = spark.range(40_000).selectExpr("id", "xxhash64(id) AS text_key")
    for n in (0, 1, 4_000):
        passed = hashed.where(nd._may_hold(hashed.where(f"id < {n}"), "text_key")("text_key"))
        inside, others = passed.selectExpr(f"count_if(id < {n})", f"count_if(id >= {n})").first()
        assert inside == n and others <= 40_000 / 12
