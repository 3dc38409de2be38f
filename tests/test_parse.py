"""Parsing shard lines into n-gram rows, and writing rows back as lines."""

from __future__ import annotations

import pytest
from hypothesis import strategies as st
from termspark.operators import ngrams as ops


def parse(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    return ops.parse_ngrams(df).collect()


def classify(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    return [r["reason"] for r in ops.classify_lines(df).collect()]


def test_a_line_becomes_a_row(spark):
    (row,) = parse(spark, ["salt and ice_NOUN\t1850,12,9\t1851,30,21\t1899,1,1"])
    assert row.asDict() == {
        "term": "salt and ice_NOUN",
        "term_frequency": 43,
        "document_frequency": 31,
        "tokens": ["salt", "and", "ice_NOUN"],
        "has_tag": True,
        "years": [(1850, 12, 9), (1851, 30, 21), (1899, 1, 1)],
    }


def test_lines_of_any_length(spark):
    years = "\t1900,1,2" * 30_000
    good, bad, wrong = f"long{years}", f"long{years}\t1900,1", f"long{years}\t1900,x,1"
    assert classify(spark, [good, bad, wrong]) == [None, "parts", "integer"]
    (row,) = parse(spark, [good, bad, wrong])
    assert (len(row["years"]), row["term_frequency"], row["document_frequency"]) == (30_000, 30_000, 60_000)


@pytest.mark.parametrize(
    "line,tokens,totals,years",
    [
        ("solo", ["solo"], (0, 0), []),
        ("", [""], (0, 0), []),
        ("a  b\t2000,1,1", ["a", "", "b"], (1, 1), [2000]),
        ('" 1,200\t2000,2,1', ['"', "1,200"], (2, 1), [2000]),
        ("x\t1990,1,1\t1980,2,1\t1990,3,2", ["x"], (6, 4), [1990, 1980, 1990]),
        ("the\t2000,3000000000,7", ["the"], (3000000000, 7), [2000]),
        ("y\t 12 ,+3,-3\r", ["y"], (3, -3), [12]),
        ("z\t1,0000000000000000000001,1", ["z"], (1, 1), [1]),
    ],
)
def test_edge_lines(spark, line, tokens, totals, years):
    (row,) = parse(spark, [line])
    assert list(row["tokens"]) == tokens
    assert (row["term_frequency"], row["document_frequency"]) == totals
    assert [y["year"] for y in row["years"]] == years


@pytest.mark.parametrize(
    "line,reason",
    [
        ("x\t", "parts"),
        ("x\t1980,1", "parts"),
        ("x\t1980,1,1,1", "parts"),
        ("x\t1980,a,1", "integer"),
        ("x\t1980,1.0,1", "integer"),
        ("x\t1980,1_000,1", "integer"),
        ("x\t1980,١,1", "integer"),
        ("x\t1980,99999999999999999999,1", "integer"),
        ("x\t1980,,1", "integer"),
        ("x\t\t1980,1,1", "parts"),
    ],
)
def test_malformed_lines(spark, line, reason):
    assert classify(spark, [line]) == [reason]
    assert parse(spark, [line]) == []


def test_totals_past_64_bits_fail(spark):
    df = spark.createDataFrame([("x\t1,9223372036854775807,1\t2,1,1",)], "value string")
    with pytest.raises(Exception, match="past 64 bits"):
        ops.parse_ngrams(df).collect()


def test_only_one_trailing_cr_is_dropped(spark):
    (row,) = parse(spark, ["x\r\r"])
    assert row["term"] == "x\r"


years_strategy = st.lists(
    st.tuples(*[st.integers(min_value=-(2**59), max_value=2**59)] * 3), max_size=6
)
term_strategy = st.text(
    alphabet=st.characters(blacklist_characters="\t\n\r", blacklist_categories=("Cs",)), max_size=20
)


def test_strict_parse_names_the_line(spark):
    df = spark.createDataFrame([("ok\t1,1,1",), ("bad\t1,1",)], "value string")
    with pytest.raises(Exception, match="malformed shard line"):
        ops.parse_ngrams(df, strict=True).collect()
    assert len(ops.parse_ngrams(df.limit(1), strict=True).collect()) == 1


def test_schema_check_names_the_missing_field(spark):
    schema = (
        "term string, term_frequency bigint, document_frequency bigint, tokens array<string>, has_tag boolean, "
        "years array<struct<year:bigint,term_frequency:bigint,document_frequency:bigint>>"
    )
    good = spark.createDataFrame([("a", 1, 1, ["a"], False, [(1990, 1, 1)])], schema)
    assert ops.conform_ngrams(good).count() == 1
    bad_year = spark.createDataFrame([("a", 1, 1, ["a"], False, [(1990, None, 1)])], schema)
    with pytest.raises(Exception, match="years.term_frequency is null: a"):
        ops.conform_ngrams(bad_year).collect()
    bad_flag = spark.createDataFrame([("b", 1, 1, ["b"], None, [])], schema)
    with pytest.raises(Exception, match="has_tag is null: b"):
        ops.conform_ngrams(bad_flag).collect()
