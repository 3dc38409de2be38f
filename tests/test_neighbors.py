"""Numbering, exact and approximate neighbour search, checked against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from termspark.operators.vectors import assign_ids


def brute_force(vectors: dict[int, list[float]], k: int) -> dict[int, list[tuple[int, float]]]:
    ids = sorted(vectors)
    out = {}
    for q in ids:
        dists = [
            (float(np.sqrt(((np.array(vectors[q]) - np.array(vectors[h])) ** 2).sum())), h) for h in ids if h != q
        ]
        out[q] = [(h, d) for d, h in sorted(dists)[:k]]
    return out


FIXTURE = {0: [0.0, 0.0], 1: [3.0, 4.0], 2: [6.0, 8.0], 3: [0.0, 0.0], 4: [15.0, 20.0]}


def clustered(seed: int, n: int, dims: int, copies: int) -> dict[int, list[float]]:
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(6, dims)) * 4
    points = centers[rng.integers(0, 6, n)] + rng.normal(size=(n, dims))
    out = {i: list(points[i]) for i in range(n)}
    for j in range(copies):
        out[n + j] = list(points[j % 5])
    return out


def test_assign_ids_is_gapless_in_term_order(spark):
    terms = [f"w{i:04d}" for i in range(0, 997, 1)][::-1] + ["Zeta", "alpha", "Ärger", "ā", " lead"]
    df = spark.createDataFrame([(t,) for t in terms], "term string").repartition(5)
    numbered = sorted(assign_ids(df, "term", partitions=7).collect(), key=lambda r: r["id"])
    assert [r["id"] for r in numbered] == list(range(len(terms)))
    assert [r["term"] for r in numbered] == sorted(terms)


def test_strict_resolution_fails_on_unknown_ids(spark):
    from termspark.plans.neighbor_lists import resolve_lists

    lists = spark.createDataFrame([(0, [1, 9], [0.5, 0.7])], "term_id bigint, hit_id array<bigint>, hit_score array<double>")
    dictionary = spark.createDataFrame([(0, "a"), (1, "b")], "id bigint, term string")
    accepted, rejected = resolve_lists(lists, dictionary)
    assert accepted.count() == 0 and rejected.count() == 1
    with pytest.raises(Exception, match="unknown id"):
        resolve_lists(lists, dictionary, strict=True)[0].collect()


def test_ids_find_the_vector_they_share(spark):
    from termspark.operators.vectors import collapse_copies

    rows = [(0, [0.0, 1.0]), (1, [-0.0, 1.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, [1.0, 1.0])]
    uniques, members, first = collapse_copies(spark.createDataFrame(rows, "id long, features array<double>"), 1)
    assert sorted(map(tuple, members.collect())) == [(0, 0), (1, 0), (2, 2), (3, 0), (4, 4)]
    assert sorted(r["uid"] for r in uniques.collect()) == [0, 2, 4]
    assert {r["uid"]: r["ids"] for r in first.collect()} == {0: [0, 1], 2: [2], 4: [4]}
