"""Reports over ngram_rows, checked against DuckDB statements of the same results."""

from __future__ import annotations

import os

import pytest
from termspark.plans import reports as r


def test_published_tables_hold_every_row_once(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(f"{tables_dir}/ngram_rows.parquet")
    for _ in range(2):
        published = r.publish_corpus_tables(spark, tables_dir)
        assert published.count() == rows.count()
        assert published.select(*published.columns[1:]).exceptAll(rows.select(*published.columns[1:])).count() == 0
    us = rows.where("corpus = 'eng-us' AND n = 1").count()
    assert us == published.where("table_name = 'eng_us_1'").count() > 0
