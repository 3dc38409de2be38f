"""The pipeline's stages take effect and keep the rest. Texts and credentials are made up."""

from __future__ import annotations

import random

import pytest
import corpus_pipeline as cp


def test_stages_and_run(spark, tmp_path):
    rng = random.Random(6)
    some = lambda n: " ".join("".join(rng.choices("bcdfgaeiou", k=6)) for _ in range(n))
    item, base = some(30), some(200)
    texts = {i: some(60) for i in range(20)}
    texts |= {30: "too short", 31: base, 32: base + " more", 33: base, 40: f"{some(40)} {item} {some(20)}", 50: None}
    texts[60] = f"{some(40)} password=abcdef123456 {some(20)}"
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()] + [(31, base, "en", "s1", len(base))]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    current, left = docs, []
    for name, stage in cp.STAGES[:-1]:
        current = stage(spark, current, str(tmp_path))
        assert current.schema.names == docs.schema.names and current.dtypes == docs.dtypes
        current = spark.createDataFrame(current.collect(), schema)
        left.append(sorted(r.doc_id for r in current.collect()))
    clean = list(range(20))
    assert left == [
        [*clean, 31, 31, 32, 33, 40, 60],
        [*clean, 31, 40, 60],
        [*clean, 31, 60],
        [*clean, 31, 60],
    ]
    after = {r.doc_id: r for r in current.collect()}
    assert all(after[i].text == texts[i] for i in clean)
    assert after[60].text == texts[60].replace("password=abcdef123456", "[REDACTED]")
    assert after[60].n_chars == len(after[60].text)
    packed = cp.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in packed} == {*clean, 31, 60}


@pytest.mark.parametrize("rows", [12, 0])
def test_further_columns_and_empty_tables(spark, tmp_path, rows):
    rng = random.Random(8)
    some = lambda n: " ".join("".join(rng.choices("bcdfgaeiou", k=6)) for _ in range(n))
    names = ["source", "_key", "_removed", "_found", "key", "doc", "found", "removed_lines", "row", "host"]
    docs = [(i, f"{some(40)} password=abcdef123456", *(f"{n}{i}" for n in names)) for i in range(rows)]
    current = spark.createDataFrame(docs, ", ".join(["doc_id long", "text string", *(f"{n} string" for n in names)]))
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in cp.STAGES[:-1]:
        current = stage(spark, current, str(tmp_path))
    expected = {(i, text.replace("password=abcdef123456", "[REDACTED]"), *rest) for i, text, *rest in docs}
    assert {tuple(r) for r in current.collect()} == expected
    assert {r.doc_id for r in cp.STAGES[-1][1](spark, current, str(tmp_path)).collect()} == set(range(rows))
