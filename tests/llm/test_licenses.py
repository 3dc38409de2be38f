"""Licence phrases against plain Python; templates on made-up notices."""

from __future__ import annotations

import os

import brute

from termspark.llm import licenses

SCHEMA = "doc_id long, text string, score string"

# Texts made up for the tests.
TEXTS = {
    0: (None, ""),
    1: ("", ""),
    2: ("CC-BY cc by CC  BY.cc", "cc-by"),
    3: ("All rights\nreserved, all RIGHTS reserved reserved", "reserved"),
    4: ("general public", ""),
    5: ("license", ""),
    6: ("éé cc é by cc by4", ""),
    7: ("word " * 50_000 + "GNU General Public License", "gpl"),
    8: ("Kindly released under the MIT License.", "mit"),
    9: ("mit license", ""),
    10: ("Licensed under the Apache License, Version 2.0.", "apache-2.0"),
    11: ("Licensed under the Apache License, Version 1.1.", ""),
    12: ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc-4.0"),
    13: ("This is now licensed under the GNU General Public License, version 3.", "gpl,gpl-3.0"),
    14: ("Apache License, Version 2.0", "apache-2.0"),
    15: ("Terms: Mozilla Public License, v. 2.0", "mpl-2.0"),
    16: ("GNU General Public License, version 2", "gpl,gpl-2.0"),
    17: ("MIT License\n\nCopyright (c) 2020 Somebody", "mit"),
    18: ("The MIT License (MIT)\n\nCopyright (c) 2020 Somebody", "mit"),
}


def check(row, text):
    n_words, places = brute.license_places(text)
    assert (row.n_words, row.n_base) == (n_words, len(places))
    assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
    assert row.base_labels == ",".join(sorted({label for _, label in places}))
    assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
    assert 0 <= row.score <= 1


def test_made_up_notices(spark):
    rows = [(i, t, None) for i, (t, _) in TEXTS.items()] * 2 + [(None, "cc by", "x")]
    result = licenses.find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(result) == len(rows)
    for row in result:
        text, labels = TEXTS.get(row.doc_id, ("cc by", "cc-by"))
        check(row, text)
        assert row.labels == labels


def test_documents_of_a_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for row in licenses.document_licenses(spark, tables).collect():
        check(row, texts[row.doc_id])


def test_empty_table(spark):
    assert licenses.find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
