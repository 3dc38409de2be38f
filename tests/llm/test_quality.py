"""Quality measures against plain Python; boilerplate and depleted documents on small tables."""

from __future__ import annotations

import os
import random
from collections import Counter

import brute
import pytest

from termspark.llm import quality

SCHEMA = "doc_id long, text string, source string, host int, n_words string"

# Texts made up for the tests.
ODD = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a",
    "\n\n",
    "x y\nx y\nX y\n x y\n",
    "one two three four five one two three four five",
    "a b c d e f a b c d e a b c d e g",
    "é ü z \U0001f600\n#*$%&|<>",
    "w " * 30_000,
    "k" * 100_000 + "\nend",
    "no break at the end\nno break at the end",
]


def test_measures_equal_plain_python(spark):
    rows = [(i, t, "h", 1, "x") for i, t in enumerate(ODD)] * 2
    result = quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(result) == len(rows)
    for r in result:
        expected = brute.quality(ODD[r.doc_id])
        assert {k: r[k] for k in expected} == expected, ODD[r.doc_id] and ODD[r.doc_id][:50]
        failed = expected["n_words"] < 10 or 100 * expected["n_repeat_words"] > 20 * expected["n_words"]
        assert r.base_failed == failed and not (failed and r.kept)


def test_documents_of_a_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for r in quality.document_quality(spark, tables).collect():
        expected = brute.quality(texts[r.doc_id])
        assert {k: r[k] for k in expected} == expected


def test_boilerplate_depletes_but_copies_do_not(spark):
    line = "subscribe to our weekly letter and never miss a story again from us"
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(14))
    rows = [(i, f"{line}\n{own(i)}", "a", 1, "") for i in range(40)]
    rows += [(100, f"{line}\n  {line.upper()}", "a", 1, ""), (101, line, "b", 1, "")]
    rows += [(200 + i, "a text of its own with enough words to be kept by the rules", "a", 1, "") for i in range(60)]
    # Near copies: every line is shared, so none of them is boilerplate.
    rows += [(300 + i, f"{own(-1)}\n{own(-2)}\n{own(-3)} v{i}", "a", 1, "") for i in range(60)]
    result = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [i for i, r in result.items() if not r.kept] == [100]
    assert result[0].removed_lines == [0] and result[100].removed_lines == [0, 1] and result[300].removed_lines == []


@pytest.mark.parametrize(("shared", "own"), [(5, 2), (10, 2), (20, 1)])
def test_boilerplate_of_several_lines(spark, shared, own):
    line = lambda *name: " ".join(f"w{'x'.join(map(str, name))}y{k}" for k in range(8))
    around = [line("s", k) for k in range(shared)]
    rows = [(i, "\n".join(around + [line(i, k) for k in range(own)]), "a", 1, "") for i in range(200)]
    # Near copies with a word changed in one line each: none of their lines is boilerplate.
    for i in range(300):
        copy = [line("c", k) for k in range(12)]
        copy[i % 12] = copy[i % 12].replace(f"y{i % 8}", f"z{i}")
        rows.append((1000 + i, "\n".join(copy), "a", 1, ""))
    for r in quality.judge(spark.createDataFrame(rows, SCHEMA)).collect():
        assert r.removed_lines == (list(range(shared)) if r.doc_id < 1000 else [])
        assert r.kept == (r.doc_id >= 1000 or (shared, own) == (5, 2))


def test_documents_made_only_of_shared_lines(spark):
    rng = random.Random(4)
    shared = [" ".join(f"s{k}w{i}" for i in range(9)) for k in range(40)]
    rows = [(i, "\n".join(rng.sample(shared, 12)), "a", 1, "") for i in range(200)]
    around = ["home news shops", "all prices include tax", "contact us", "terms and privacy", "follow us for more"]
    for i in range(200):
        rows.append((1000 + i, "\n".join([*around, f"The page {i} was not found on this server"]), "b", 1, ""))
    texts = {i: (text.split("\n"), host) for i, text, host, *_ in rows}
    held = Counter((host, line) for lines, host in texts.values() for line in lines)
    for r in quality.judge(spark.createDataFrame(rows, SCHEMA)).collect():
        lines, host = texts[r.doc_id]
        assert r.removed_lines == [n for n, line in enumerate(lines) if held[host, line] > 10]
        assert not r.kept


def test_limit_does_not_grow_with_the_host(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(14))
    rows = [(i, f"read more of this on our pages\n{own(i)}" if i < 11 else own(i), "a", 1, "") for i in range(4000)]
    result = quality.judge(spark.createDataFrame(rows, SCHEMA)).where("size(removed_lines) > 0").collect()
    assert sorted(r.doc_id for r in result) == list(range(11))


@pytest.mark.parametrize("id_value", [None, 7])
def test_null_columns_and_empty_table(spark, id_value):
    empty = quality.judge(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0
    row = quality.judge(spark.createDataFrame([(id_value, None, None, None, None)], SCHEMA)).first()
    assert row.doc_id == id_value and row.base_failed and not row.kept
