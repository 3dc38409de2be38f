"""Tags on tokens and terms: a token is tagged if it ends with ``_T`` or is exactly ``_T_``."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termspark.functions import tags
from termspark.operators import ngrams as ops

TAGGED = ["harbour_NOUN", "_ADJ_", "_CONJ", "ice_cream_NOUN", "__VERB", "7_NUM", "été_ADV"]
PLAIN = ["harbour", "NOUN", "_noun_", "harbour_NOUN_", "harbour_NOUNS", "_ADJ_ECTIVE", "x_FOO", "_", "", "ROOTS_"]
PLAIN += ["harbour_NOUN\n", "harbour_NOUN\t"]


def test_every_tag_marks_a_suffix_and_a_marker(spark):
    tokens = [token for tag in tags.TAGS for token in (f"lantern_{tag}", f"_{tag}_")]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    assert len(tags.TAGS) == 13 and df.where(tags.is_tagged(F.col("t"))).count() == 26


def test_one_tagged_token_tags_the_row(spark):
    rows = [(["old", token], True) for token in TAGGED] + [([token, "old"], True) for token in TAGGED]
    rows += [(["old", token], False) for token in PLAIN] + [(PLAIN, False), ([], False), (None, False)]
    df = spark.createDataFrame(rows, "tokens array<string>, expected boolean")
    assert df.where(tags.has_tag(F.col("tokens")) != F.col("expected")).collect() == []


def test_term_rule_agrees_with_token_rule(spark):
    terms = [f"{a} {b}" for a in TAGGED + PLAIN for b in ("by", "_DET_", "")]
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    by_tokens = tags.has_tag(F.split("term", " ", -1))
    assert df.where(tags.term_has_tag(F.col("term")) != by_tokens).collect() == []


@pytest.mark.parametrize(
    "token,tag", [("tide_VERB", "VERB"), ("_ROOT_", "ROOT"), ("sea_END", "END"), ("VERB_", ""), ("_TIDE_", "")]
)
def test_token_tag(spark, token, tag):
    row = spark.createDataFrame([(token,)], "t string").select(tags.token_tag(F.col("t")).alias("tag")).first()
    assert row["tag"] == tag


def test_flagging_keeps_the_other_fields(spark):
    schema = "term string, tokens array<string>, term_frequency bigint"
    rows = [("salt _X_ _PRT_", ["salt", "_X_", "_PRT_"], 5), ("salt", ["salt"], 2)]
    flagged = ops.flag_tags(spark.createDataFrame(rows, schema)).select("term", "tokens", "term_frequency", "has_tag")
    assert [tuple(r) for r in flagged.collect()] == [(*rows[0], True), (*rows[1], False)]
