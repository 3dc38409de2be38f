"""Personal data against plain patterns, and looser formats against look-alikes. All values are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from termspark.llm import personal_data, personal_examples, secrets

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id long, text string, found string, spans int"


def fits(kind, match):
    digits = re.findall("[0-9]", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def brute(text):
    found = [
        (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
        for order, (kind, pattern) in enumerate(KINDS.items())
        for m in re.finditer(pattern, text or "")
        if fits(kind, m[0])
    ]
    return [span for *_, span in sorted(found)]


def check(row, text):
    expected = brute(text)
    assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), repr(text)
    counts = [sum(s.startswith(kind) for s in expected) for kind in KINDS]
    assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == counts
    assert set(expected) <= set(row.spans.split(","))


def test_random_texts(spark):
    rng = random.Random(2)
    parts = ["@", "a", "b.c", "x-1", ".", "..", "%+", " ", "-", "+1", "+", "(", ")", "\n", "é😀", "255", "256", "0001", "7"]
    parts += ["4111111111111111", "5500 0000", "0000-0004", "1.2.3", "555", "é@", " at ", " dot ", "(at)", "com"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(18))) for _ in range(4000)]
    texts += [None, "", "1" * 50_000, "a" * 50_000, "1 " * 20_000, "a@b" * 20_000, " @a.b" * 20_000, "+1" + " " * 50_000]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(0, texts[0], "x", 1)], SCHEMA)
    result = personal_data.find_personal_data(docs).collect()
    assert len(result) == len(texts) + 1
    for row in result:
        check(row, texts[row.doc_id])


@pytest.fixture(scope="module")
def detector():
    return personal_data.Detector.learn(["some ordinary words of a text, page 12 of 1999 or so, that nobody needs to read"])


@pytest.mark.parametrize(
    "text, found",
    [
        ("now +1 (843) 555-7672 170.106.47.218 then", ["+1 (843) 555-7672"]),
        ("see 4111111111111111 5500000000000004 there", ["4111111111111111", "5500000000000004"]),
        ("ask (212) 555-7672 today", ["(212) 555-7672"]),
        ("card 4111.1111.1111.1111 it is", ["4111.1111.1111.1111"]),
        ("write to john (at) example (dot) com soon", ["john (at) example (dot) com"]),
        ("on 2021-03-04 12:30 we met at home. Then", []),
        ("number 4111111111111112 and 20427004852", []),
        ("between 1990-1995 at 10.2.3456.1", []),
    ],
)
def test_looser_formats(detector, text, found):
    new = detector.find(text, personal_data.base_spans(text))
    assert [text[a:b] for a, b, _ in sorted(new)] == found


def test_examples_never_seen(detector):
    """Most new values are found exactly, and hardly a look-alike is."""
    wanted = found = right = 0
    for text, *_, true in personal_examples.examples(["other words here, and 3 numbers: 17, 2004"], seed=99):
        base = personal_data.base_spans(text)
        new = set(detector.find(text, base))
        true = {(a, b, kind) for a, b, kind in true if all(b <= c or d <= a for c, d, _ in base)}
        wanted, found, right = wanted + len(true), found + len(new), right + len(true & new)
    assert right >= 0.9 * wanted and right >= 0.97 * found, (wanted, found, right)


def test_redaction(spark):
    text = "é mail me@home.example or +1 (843) 555-7672 170.106.47.218."
    others = [(i, f"text {i} has ordinary words and says little else, as most texts do", "", 1) for i in range(2, 60)]
    docs = spark.createDataFrame([(1, text, "", 1), *others], SCHEMA)
    found = personal_data.find_personal_data(docs).select("doc_id", F.col("found").alias("spots"))
    redacted = docs.join(found, "doc_id").select("doc_id", secrets.redact(F.col("text"), F.col("spots"), "*"))
    redacted = dict(redacted.collect())[1]
    assert redacted == "é mail * or * *."


def test_documents_of_a_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for row in personal_data.document_personal_data(spark, tables).collect():
        check(row, texts[row.doc_id])


def test_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
