"""Row operators of the n-gram table: parse, flag, filter, conform, union.

All of them are projections and filters: no shuffle, no Python worker.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termspark import schemas
from termspark.functions import parse, tags

NGRAM_FIELDS = schemas.NGRAM.fieldNames()
#: What a classified line is: a row of the n-gram table, or a malformed line to set aside.
KIND = "_kind"
ROWS = "rows"
QUARANTINED = "quarantine"


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``line`` (the value without one trailing CR) and ``reason`` (null if valid)."""
    line = parse.drop_trailing_cr(F.col(value))
    return lines.withColumn("line", line).withColumn("reason", parse.malformed_reason(F.col("line")))


def split_lines(lines: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """One pass over ``lines``: n-gram rows and malformed lines side by side.

    Each line is classified once. Valid lines get the n-gram fields (held
    to the declared schema), malformed ones keep their source keys, value
    and reason; ``_kind`` says which. Written with ``_kind`` as the first
    partition column, one job stores the table and its quarantine
    together, so the input is read once.
    """
    classified = classify_lines(lines, value)
    valid = F.col("reason").isNull()
    line_keys = [c for c in ("corpus", "n", "shard", "loaded_at", "line_no") if c in lines.columns and c not in keep]
    parsed = classified.select(
        *keep,
        *line_keys,
        F.col(value).alias("value"),
        "reason",
        F.when(valid, parse.parse_term(F.col("line"))).alias("term"),
        F.when(valid, parse.parse_years(F.col("line"))).alias("years"),
    )
    is_row = F.col("reason").isNull()
    with_totals = parsed.withColumn(
        "_totals", F.when(is_row, parse.checked_year_totals(F.col("years"), F.col("term")))
    )
    term, years = F.col("term"), F.col("years")
    split = with_totals.select(
        *keep,
        F.when(is_row, F.lit(ROWS)).otherwise(F.lit(QUARANTINED)).alias(KIND),
        term.alias("term"),
        F.col("_totals.tf").alias("term_frequency"),
        F.col("_totals.df").alias("document_frequency"),
        F.when(is_row, F.split(term, " ", -1)).alias("tokens"),
        F.when(is_row, tags.term_has_tag(term)).alias("has_tag"),
        years.alias("years"),
        *[F.when(~is_row, F.col(c)).alias(c) for c in line_keys],
        F.when(~is_row, F.col("value")).alias("value"),
        "reason",
    )
    checked = conform_ngrams(split, only=F.col(KIND) == ROWS)
    return checked.select(*keep, KIND, *NGRAM_FIELDS, *line_keys, "value", "reason")


def parse_ngrams(
    lines: DataFrame, keep: list[str] | None = None, value: str = "value", strict: bool = False
) -> DataFrame:
    """Parse the valid lines of ``lines`` into n-gram rows.

    ``keep`` names input columns to carry along (such as corpus and n).
    Malformed lines are dropped (pair with :func:`malformed_lines` to set
    them aside), or with ``strict`` fail the job, naming the line.
    """
    keep = keep or []
    split = split_lines(lines, keep, value)
    if strict:
        refusal = F.raise_error(F.concat(F.lit("malformed shard line ("), "reason", F.lit("): "), "value"))
        split = split.withColumn("term", F.when(F.col(KIND) == ROWS, F.col("term")).otherwise(refusal))
    else:
        split = split.where(F.col(KIND) == ROWS)
    return split.select(*keep, *NGRAM_FIELDS)


def malformed_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """The lines the year-triple format rejects, with ``reason`` 'parts' or 'integer'."""
    classified = classify_lines(lines, value)
    return classified.where(F.col("reason").isNotNull()).drop("line")


def flag_tags(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Add or recompute ``has_tag`` from the tokens."""
    return df.withColumn("has_tag", tags.has_tag(F.col(tokens)))


def select_untagged(ngrams: DataFrame) -> DataFrame:
    """Rows whose stored flag is false; null and true are dropped."""
    return ngrams.where(F.col("has_tag") == F.lit(False))


def untagged_by_tokens(ngrams: DataFrame) -> DataFrame:
    """Rows none of whose tokens is tagged, ignoring the stored flag."""
    return ngrams.where(tags.untagged(F.col("tokens")))


def union_tables(tables: list[DataFrame]) -> DataFrame:
    """``UNION ALL`` by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), tables)


def _require(value: Column, what: str, context: Column, only: Column) -> Column:
    refusal = F.raise_error(F.concat(F.lit(f"required field {what} is null: "), context))
    return F.when(only & value.isNull(), refusal).otherwise(value)


def conform_ngrams(df: DataFrame, context: str = "term", only: Column | None = None) -> DataFrame:
    """Hold rows to the declared n-gram schema: field order, types and required values.

    A null in a required field (also inside ``years``) fails the job,
    naming the field and the row's ``context`` column. With ``only``, rows
    where it is false pass unchecked (such as quarantined lines sharing the
    frame). The years are checked by one scan of the array; the message
    naming the first offending field is built only when a check fails.
    """
    only = F.lit(True) if only is None else only
    ctx = F.coalesce(F.col(context).cast("string"), F.lit("<null>"))
    years = F.col("years").cast(T.ArrayType(schemas.YEAR_NULLABLE))
    broken_year = F.exists(
        years,
        lambda y: y.isNull() | y["year"].isNull() | y["term_frequency"].isNull() | y["document_frequency"].isNull(),
    )
    refusal = F.raise_error(F.concat(F.lit("required field "), first_violation(df), F.lit(" is null: "), ctx))
    checked_years = F.when(only & broken_year, refusal).otherwise(years)
    extra = [c for c in df.columns if c not in {f.name for f in schemas.NGRAM.fields}]
    return df.select(
        *[F.col(c) for c in extra],
        _require(F.col("term").cast("string"), "term", ctx, only).alias("term"),
        _require(F.col("term_frequency").cast("long"), "term_frequency", ctx, only).alias("term_frequency"),
        _require(F.col("document_frequency").cast("long"), "document_frequency", ctx, only).alias("document_frequency"),
        F.col("tokens").cast(T.ArrayType(T.StringType())).alias("tokens"),
        _require(F.col("has_tag").cast("boolean"), "has_tag", ctx, only).alias("has_tag"),
        checked_years.alias("years"),
    )


# Required fields of the n-gram schema, in the order violations are reported.
REQUIRED_ORDER = [
    "term",
    "term_frequency",
    "document_frequency",
    "has_tag",
    "years.year",
    "years.term_frequency",
    "years.document_frequency",
]


def first_violation(df: DataFrame) -> Column:
    """Name of the first required n-gram field that is null in a row, or null."""
    years = F.coalesce(F.col("years"), F.array())

    def nested(field: str) -> Column:
        return F.exists(years, lambda y: y.isNull() | y[field].isNull())

    checks = [
        F.col("term").isNull(),
        F.col("term_frequency").isNull(),
        F.col("document_frequency").isNull(),
        F.col("has_tag").isNull(),
        nested("year"),
        nested("term_frequency"),
        nested("document_frequency"),
    ]
    out = F.lit(None).cast("string")
    for name, check in reversed(list(zip(REQUIRED_ORDER, checks))):
        out = F.when(check, F.lit(name)).otherwise(out)
    return out
