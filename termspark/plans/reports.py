"""Reports over the stored n-gram table.

Each job takes ``(spark, tables_dir)``, reads ``ngram_rows`` from that
folder and returns a DataFrame. Wherever the result can be stated in SQL,
the module keeps a DuckDB statement of it (``*_SQL``) that the tests run
over the same Parquet files.

Scale notes:

* Yearly counts are exploded with ``inline`` and summed by hash aggregation
  with map-side partial sums, so a hot term or year never lands whole in
  one task.
* Top-k per group uses ``row_number() <= k``, which Spark plans as a partial
  group limit before the shuffle: at most k rows per group leave each task.
* Exact distinct counts are two-level aggregations.
* Ranks with ties are computed over the distinct totals of a corpus; a
  corpus with T occurrences has at most sqrt(2T) distinct positive totals,
  so that ordered window stays small however many terms there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termspark.functions import tags
from termspark.functions.parse import render_line, year_total
from termspark.functions.text import sanitize
from termspark.operators import ngrams as ops
from termspark.sources import catalog, storage, tables

# The tag rule in DuckDB's regex dialect, for the SQL statements below.
_TAG_ALT = "|".join(tags.TAGS)
TAGGED_SQL = f"regexp_matches(t, '^_({_TAG_ALT})_$|_({_TAG_ALT})$')"
UNTAGGED_SQL = f"len(list_filter(tokens, lambda t: {TAGGED_SQL})) = 0"


def ngram_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.load_table(spark, tables_dir, "ngram_rows")


def _years(df: DataFrame, *keys: str) -> DataFrame:
    """One row per years element: keys, year, term_frequency, document_frequency."""
    return df.select(*keys, F.inline(F.filter("years", lambda y: y.isNotNull())))


def _untagged(df: DataFrame) -> DataFrame:
    return ops.untagged_by_tokens(df)


# --- yearly series -------------------------------------------------------------

YEARLY_TERM_FREQUENCY_SQL = """
SELECT corpus, n, term, y.year AS year,
       CAST(SUM(y.term_frequency) AS BIGINT) AS term_frequency,
       CAST(SUM(y.document_frequency) AS BIGINT) AS document_frequency
FROM (SELECT corpus, n, term, UNNEST(years) AS y FROM ngram_rows)
WHERE y IS NOT NULL
GROUP BY corpus, n, term, y.year
"""


def yearly_counts(ngrams: DataFrame) -> DataFrame:
    """Yearly counts per (corpus, n, term, year), merged across rows and repeated years."""
    return (
        _years(ngrams, "corpus", "n", "term")
        .groupBy("corpus", "n", "term", "year")
        .agg(
            F.sum("term_frequency").alias("term_frequency"),
            F.sum("document_frequency").alias("document_frequency"),
        )
    )


def yearly_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly counts of every n-gram, merged across the rows that hold it."""
    return yearly_counts(ngram_rows(spark, tables_dir))


CORPUS_YEAR_TOTALS_SQL = """
SELECT corpus, n, year,
       CAST(SUM(tf) AS BIGINT) AS term_frequency,
       CAST(SUM(df) AS BIGINT) AS document_frequency,
       COUNT(DISTINCT term) AS terms
FROM (SELECT corpus, n, term, y.year AS year, y.term_frequency AS tf, y.document_frequency AS df
      FROM (SELECT corpus, n, term, UNNEST(years) AS y FROM ngram_rows) WHERE y IS NOT NULL)
GROUP BY corpus, n, year
"""


def corpus_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total occurrences and vocabulary size of each corpus, order and year."""
    per_term = yearly_counts(ngram_rows(spark, tables_dir))
    return per_term.groupBy("corpus", "n", "year").agg(
        F.sum("term_frequency").alias("term_frequency"),
        F.sum("document_frequency").alias("document_frequency"),
        F.count(F.lit(1)).alias("terms"),
    )


RELATIVE_FREQUENCY_SERIES_SQL = f"""
WITH e AS (
  SELECT corpus, term, {UNTAGGED_SQL} AS untagged, y.year AS year, y.term_frequency AS tf
  FROM (SELECT corpus, term, tokens, UNNEST(years) AS y FROM ngram_rows WHERE n = 1)
  WHERE y IS NOT NULL
), den AS (SELECT corpus, year, SUM(tf) AS total FROM e GROUP BY corpus, year)
SELECT e.corpus, e.term, e.year, CAST(SUM(e.tf) AS BIGINT) AS term_frequency,
       CAST(SUM(e.tf) AS DOUBLE) / NULLIF(CAST(ANY_VALUE(den.total) AS DOUBLE), 0) AS relative_frequency
FROM e JOIN den USING (corpus, year)
WHERE e.untagged
GROUP BY e.corpus, e.term, e.year
"""


def relative_frequency_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each untagged word's yearly share of all word occurrences in its corpus.

    One aggregation by (corpus, year, term, untagged) feeds both the
    numerator and the per-year denominator, so the table is scanned and
    shuffled once; the denominator re-aggregates that smaller result. In a
    year without any occurrence the shares are null.
    """
    words = ngram_rows(spark, tables_dir).where(F.col("n") == 1)
    elements = _years(
        words.withColumn("untagged", tags.untagged(F.col("tokens"))), "corpus", "term", "untagged"
    )
    per_term = elements.groupBy("corpus", "year", "term", "untagged").agg(
        F.sum("term_frequency").alias("term_frequency")
    )
    denominator = per_term.groupBy("corpus", "year").agg(F.sum("term_frequency").alias("total"))
    # A conditional sum rather than a filter keeps both branches on the same shuffled aggregate.
    numerator = (
        per_term.groupBy("corpus", "term", "year")
        .agg(
            F.sum(F.when(F.col("untagged"), F.col("term_frequency"))).alias("term_frequency"),
            F.count_if("untagged").alias("_untagged_rows"),
        )
        .where(F.col("_untagged_rows") > 0)
    )
    return numerator.join(denominator, ["corpus", "year"]).select(
        "corpus",
        "term",
        "year",
        "term_frequency",
        F.try_divide(F.col("term_frequency").cast("double"), F.col("total").cast("double")).alias("relative_frequency"),
    )


TOP_TERMS_PER_YEAR_SQL = f"""
SELECT corpus, year, rank, term, term_frequency FROM (
  SELECT corpus, year, term, term_frequency,
         CAST(ROW_NUMBER() OVER (PARTITION BY corpus, year ORDER BY term_frequency DESC, term) AS INTEGER) AS rank
  FROM (SELECT corpus, term, y.year AS year, CAST(SUM(y.term_frequency) AS BIGINT) AS term_frequency
        FROM (SELECT corpus, term, UNNEST(years) AS y FROM ngram_rows WHERE n = 1 AND {UNTAGGED_SQL})
        WHERE y IS NOT NULL GROUP BY corpus, term, y.year))
WHERE rank <= 10
"""


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows of each group as ranks 1..k (a partial limit runs before the shuffle)."""
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)


def top_terms_per_year(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent untagged words of each corpus in each year."""
    words = _untagged(ngram_rows(spark, tables_dir).where(F.col("n") == 1))
    per_year = (
        _years(words, "corpus", "term")
        .groupBy("corpus", "term", "year")
        .agg(F.sum("term_frequency").alias("term_frequency"))
    )
    ranked = top_k(per_year, ["corpus", "year"], [F.desc("term_frequency"), F.asc("term")], k)
    return ranked.select("corpus", "year", "rank", "term", "term_frequency")


TERM_LIFESPAN_SQL = """
WITH per_year AS (
  SELECT corpus, n, term, y.year AS year, SUM(y.term_frequency) AS tf
  FROM (SELECT corpus, n, term, UNNEST(years) AS y FROM ngram_rows) WHERE y IS NOT NULL
  GROUP BY corpus, n, term, y.year)
SELECT corpus, n, term, MIN(year) AS first_year, MAX(year) AS last_year,
       COUNT(*) AS active_years, ARG_MAX(year, (tf, -year)) AS peak_year,
       CAST(SUM(tf) AS BIGINT) AS term_frequency
FROM per_year GROUP BY corpus, n, term
"""


def term_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each n-gram first and last appears, in how many years, and its peak year."""
    per_year = yearly_counts(ngram_rows(spark, tables_dir))
    return per_year.groupBy("corpus", "n", "term").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("active_years"),
        F.max_by("year", F.struct(F.col("term_frequency"), -F.col("year"))).alias("peak_year"),
        F.sum("term_frequency").alias("term_frequency"),
    )


NEW_TERMS_PER_YEAR_SQL = """
SELECT corpus, n, first_year AS year, COUNT(*) AS new_terms FROM (
  SELECT corpus, n, term, MIN(y.year) AS first_year
  FROM (SELECT corpus, n, term, UNNEST(years) AS y FROM ngram_rows) WHERE y IS NOT NULL
  GROUP BY corpus, n, term)
WHERE first_year IS NOT NULL
GROUP BY corpus, n, first_year
"""


def new_terms_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many n-grams appear for the first time in each year, per corpus and order."""
    rows = ngram_rows(spark, tables_dir).select(
        "corpus", "n", "term", F.array_min(F.transform("years", lambda y: y["year"])).alias("first")
    )
    first = rows.groupBy("corpus", "n", "term").agg(F.min("first").alias("year")).where(
        F.col("year").isNotNull()
    )
    return first.groupBy("corpus", "n", "year").agg(F.count(F.lit(1)).alias("new_terms"))


FREQUENCY_BY_DECADE_SQL = f"""
SELECT corpus, n, term, y.year - (y.year % 10) AS decade,
       CAST(SUM(y.term_frequency) AS BIGINT) AS term_frequency,
       CAST(SUM(y.document_frequency) AS BIGINT) AS document_frequency
FROM (SELECT corpus, n, term, UNNEST(years) AS y FROM ngram_rows WHERE {UNTAGGED_SQL})
WHERE y IS NOT NULL
GROUP BY corpus, n, term, decade
"""


def frequency_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decade totals of every untagged n-gram."""
    elements = _years(_untagged(ngram_rows(spark, tables_dir)), "corpus", "n", "term")
    return (
        elements.withColumn("decade", F.col("year") - F.col("year") % 10)
        .groupBy("corpus", "n", "term", "decade")
        .agg(
            F.sum("term_frequency").alias("term_frequency"),
            F.sum("document_frequency").alias("document_frequency"),
        )
    )


# --- ranks and tops --------------------------------------------------------------

TERM_FREQUENCY_RANK_SQL = f"""
SELECT corpus, term, total, RANK() OVER (PARTITION BY corpus ORDER BY total DESC) AS rank
FROM (SELECT corpus, term, CAST(SUM(term_frequency) AS BIGINT) AS total
      FROM ngram_rows WHERE n = 1 AND {UNTAGGED_SQL} GROUP BY corpus, term)
"""


def rank_by_total(totals: DataFrame, group: str = "corpus", value: str = "total") -> DataFrame:
    """Add ``rank`` = 1 + number of rows of the group with a strictly larger value.

    The ordered window runs over the distinct values of each group (a
    small histogram), never over all rows; the ranks are joined back.
    """
    histogram = totals.groupBy(group, value).agg(F.count(F.lit(1)).alias("_rows"))
    larger = Window.partitionBy(group).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select(
        group, value, (F.coalesce(F.sum("_rows").over(larger), F.lit(0)) + 1).alias("rank")
    )
    return totals.join(ranks, [group, value])


def term_frequency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each corpus's untagged words by total frequency; ties share a rank."""
    words = _untagged(ngram_rows(spark, tables_dir).where(F.col("n") == 1))
    totals = words.groupBy("corpus", "term").agg(F.sum("term_frequency").alias("total"))
    return rank_by_total(totals).select("corpus", "term", "total", "rank")


TOP_UNTAGGED_TERMS_SQL = f"""
SELECT corpus, rank, term, n, term_frequency, document_frequency, years FROM (
  SELECT corpus, term, n, term_frequency, document_frequency, years,
         CAST(ROW_NUMBER() OVER (PARTITION BY corpus
              ORDER BY term_frequency DESC, term, n, document_frequency DESC, years) AS INTEGER) AS rank
  FROM ngram_rows WHERE {UNTAGGED_SQL})
WHERE rank <= 20
"""


def top_untagged(ngrams: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent untagged rows of each corpus, rows of one term not merged."""
    order = [
        F.desc("term_frequency"),
        F.asc("term"),
        F.asc("n"),
        F.desc("document_frequency"),
        F.asc("years"),
    ]
    ranked = top_k(_untagged(ngrams), ["corpus"], order, k)
    return ranked.select("corpus", "rank", "term", "n", "term_frequency", "document_frequency", "years")


def top_untagged_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent untagged n-grams of each corpus, with their yearly counts."""
    return top_untagged(ngram_rows(spark, tables_dir), 20)


NEXT_WORD_CANDIDATES_SQL = f"""
SELECT corpus, prefix, rank, next_word, term_frequency FROM (
  SELECT corpus, prefix, next_word, term_frequency,
         CAST(ROW_NUMBER() OVER (PARTITION BY corpus, prefix ORDER BY term_frequency DESC, next_word) AS INTEGER) AS rank
  FROM (SELECT corpus, array_to_string(tokens[1:n-1], ' ') AS prefix, tokens[n] AS next_word,
               CAST(SUM(term_frequency) AS BIGINT) AS term_frequency
        FROM ngram_rows WHERE n >= 2 AND len(tokens) = n AND {UNTAGGED_SQL}
        GROUP BY ALL))
WHERE rank <= 3
"""


def next_word_candidates(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For every untagged word sequence, the k most frequent next words."""
    rows = _untagged(
        ngram_rows(spark, tables_dir).where((F.col("n") >= 2) & (F.size("tokens") == F.col("n")))
    )
    pairs = rows.select(
        "corpus",
        F.array_join(F.slice("tokens", 1, F.col("n") - 1), " ").alias("prefix"),
        F.get(F.col("tokens"), F.col("n") - 1).alias("next_word"),
        "term_frequency",
    )
    summed = pairs.groupBy("corpus", "prefix", "next_word").agg(F.sum("term_frequency").alias("term_frequency"))
    ranked = top_k(summed, ["corpus", "prefix"], [F.desc("term_frequency"), F.asc("next_word")], k)
    return ranked.select("corpus", "prefix", "rank", "next_word", "term_frequency")


# --- corpus overviews ------------------------------------------------------------

CORPUS_SUMMARY_SQL = f"""
SELECT corpus, n, COUNT(*) AS rows, COUNT(DISTINCT term) AS distinct_terms,
       COUNT(*) FILTER (WHERE NOT ({UNTAGGED_SQL})) AS tagged_rows,
       COUNT(*) FILTER (WHERE has_tag IS NULL) AS null_flags,
       CAST(SUM(term_frequency) AS BIGINT) AS term_frequency,
       CAST(SUM(document_frequency) AS BIGINT) AS document_frequency,
       MIN(list_min(list_transform(years, lambda y: y.year))) AS first_year,
       MAX(list_max(list_transform(years, lambda y: y.year))) AS last_year
FROM ngram_rows GROUP BY corpus, n
"""


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and quality overview of each corpus and order in the stored n-gram table."""
    rows = ngram_rows(spark, tables_dir).select(
        "corpus",
        "n",
        "term",
        tags.has_tag(F.col("tokens")).alias("tagged"),
        F.col("has_tag").isNull().alias("null_flag"),
        "term_frequency",
        "document_frequency",
        F.array_min(F.transform("years", lambda y: y["year"])).alias("first"),
        F.array_max(F.transform("years", lambda y: y["year"])).alias("last"),
    )
    per_term = rows.groupBy("corpus", "n", "term").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("tagged").alias("tagged_rows"),
        F.count_if("null_flag").alias("null_flags"),
        F.sum("term_frequency").alias("term_frequency"),
        F.sum("document_frequency").alias("document_frequency"),
        F.min("first").alias("first_year"),
        F.max("last").alias("last_year"),
    )
    return per_term.groupBy("corpus", "n").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_terms"),
        F.sum("tagged_rows").alias("tagged_rows"),
        F.sum("null_flags").alias("null_flags"),
        F.sum("term_frequency").alias("term_frequency"),
        F.sum("document_frequency").alias("document_frequency"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )


TAG_USAGE_COUNTS_SQL = f"""
WITH r AS (
  SELECT corpus, term_frequency,
         list_filter(list_transform(tokens, lambda t: coalesce(
             nullif(regexp_extract(t, '^_({_TAG_ALT})_$', 1), ''),
             nullif(regexp_extract(t, '_({_TAG_ALT})$', 1), ''))), lambda x: x IS NOT NULL) AS tags
  FROM ngram_rows)
SELECT corpus, tag, CAST(SUM(len(list_filter(tags, lambda x: x = tag))) AS BIGINT) AS tokens,
       COUNT(*) AS rows, CAST(SUM(term_frequency) AS BIGINT) AS term_frequency
FROM (SELECT corpus, term_frequency, tags, UNNEST(list_distinct(tags)) AS tag FROM r)
GROUP BY corpus, tag
"""


def tag_usage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each part-of-speech or sentence marker occurs in each corpus."""
    rows = ngram_rows(spark, tables_dir).where(tags.has_tag(F.col("tokens")))
    with_tags = rows.select(
        "corpus",
        "term_frequency",
        F.filter(F.transform("tokens", tags.token_tag), lambda t: t != "").alias("tags"),
    )
    per_row = with_tags.select(
        "corpus", "term_frequency", "tags", F.explode(F.array_distinct("tags")).alias("tag")
    ).select(
        "corpus",
        "tag",
        "term_frequency",
        F.size(F.filter("tags", lambda t: t == F.col("tag"))).alias("tokens"),
    )
    return per_row.groupBy("corpus", "tag").agg(
        F.sum("tokens").cast("long").alias("tokens"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("term_frequency").alias("term_frequency"),
    )


POS_TAGS_REGEX = r"(?s)^(.+)_(" + "|".join(tags.POS_TAGS + ["ROOT"]) + r")\z"

POS_TAGGED_WORDS_SQL = f"""
WITH w AS (
  SELECT corpus, regexp_extract(tokens[1], '^(.+)_({"|".join(tags.POS_TAGS + ["ROOT"])})$', 1) AS word,
         regexp_extract(tokens[1], '^(.+)_({"|".join(tags.POS_TAGS + ["ROOT"])})$', 2) AS tag,
         term_frequency
  FROM ngram_rows WHERE n = 1 AND len(tokens) = 1
    AND regexp_matches(tokens[1], '^(.+)_({"|".join(tags.POS_TAGS + ["ROOT"])})$')),
g AS (SELECT corpus, word, tag, CAST(SUM(term_frequency) AS BIGINT) AS term_frequency FROM w GROUP BY ALL)
SELECT corpus, word, tag, term_frequency,
       CAST(term_frequency AS DOUBLE) / NULLIF(SUM(term_frequency) OVER (PARTITION BY corpus, word), 0) AS share
FROM g
"""


def pos_tagged_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split tagged words into word and part of speech; each word's frequency by part of speech.

    A word without any occurrence has no shares: they are null.
    """
    token = F.get(F.col("tokens"), 0)
    words = ngram_rows(spark, tables_dir).where(
        (F.col("n") == 1) & (F.size("tokens") == 1) & token.rlike(POS_TAGS_REGEX)
    )
    split = words.select(
        "corpus",
        F.regexp_extract(token, POS_TAGS_REGEX, 1).alias("word"),
        F.regexp_extract(token, POS_TAGS_REGEX, 2).alias("tag"),
        "term_frequency",
    )
    per_tag = split.groupBy("corpus", "word", "tag").agg(F.sum("term_frequency").alias("term_frequency"))
    # A word has at most one row per tag, so this window's groups are small.
    word_total = F.sum("term_frequency").over(Window.partitionBy("corpus", "word"))
    return per_tag.withColumn("share", F.try_divide(F.col("term_frequency").cast("double"), word_total.cast("double")))


BIGRAM_COLLOCATIONS_SQL = f"""
WITH tot AS (
  SELECT corpus, SUM(term_frequency) FILTER (WHERE n = 1) AS n1,
         SUM(term_frequency) FILTER (WHERE n = 2) AS n2
  FROM ngram_rows GROUP BY corpus),
uni AS (SELECT corpus, term AS w, SUM(term_frequency) AS f FROM ngram_rows WHERE n = 1 GROUP BY ALL),
bi AS (SELECT corpus, tokens[1] AS x, tokens[2] AS y, SUM(term_frequency) AS f
       FROM ngram_rows WHERE n = 2 AND len(tokens) = 2 AND tokens[1] <> '' AND tokens[2] <> ''
         AND {UNTAGGED_SQL}
       GROUP BY ALL)
SELECT bi.corpus, bi.x || ' ' || bi.y AS term, CAST(bi.f AS BIGINT) AS term_frequency,
       ln((CAST(bi.f AS DOUBLE) / CAST(tot.n2 AS DOUBLE))
          / ((CAST(ux.f AS DOUBLE) / CAST(tot.n1 AS DOUBLE)) * (CAST(uy.f AS DOUBLE) / CAST(tot.n1 AS DOUBLE)))) AS pmi
FROM bi JOIN tot USING (corpus)
JOIN uni ux ON ux.corpus = bi.corpus AND ux.w = bi.x
JOIN uni uy ON uy.corpus = bi.corpus AND uy.w = bi.y
WHERE bi.f > 0 AND ux.f > 0 AND uy.f > 0
"""


def bigram_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score word pairs by pointwise mutual information from stored word and pair counts.

    Word totals per (corpus, term) also give N1 by a second, small
    aggregation; pair totals are grouped with an ``eligible`` flag so the
    same aggregate gives N2 over all bigram rows. Each order is scanned once.
    """
    rows = ngram_rows(spark, tables_dir)
    words = rows.where(F.col("n") == 1).groupBy("corpus", F.col("term").alias("w")).agg(
        F.sum("term_frequency").alias("f")
    )
    n1 = words.groupBy("corpus").agg(F.sum("f").alias("n1"))
    bigrams = rows.where(F.col("n") == 2)
    x, y = F.get(F.col("tokens"), 0), F.get(F.col("tokens"), 1)
    eligible = (F.size("tokens") == 2) & tags.untagged(F.col("tokens")) & (x != "") & (y != "")
    pairs_all = bigrams.select(
        "corpus",
        eligible.alias("eligible"),
        F.when(eligible, x).alias("x"),
        F.when(eligible, y).alias("y"),
        "term_frequency",
    ).groupBy("corpus", "eligible", "x", "y").agg(F.sum("term_frequency").alias("fxy"))
    n2 = pairs_all.groupBy("corpus").agg(F.sum("fxy").alias("n2"))
    totals = n1.join(n2, "corpus")
    positive = words.where(F.col("f") > 0)
    x_counts = positive.select("corpus", F.col("w").alias("x"), F.col("f").alias("fx"))
    y_counts = positive.select("corpus", F.col("w").alias("y"), F.col("f").alias("fy"))
    pairs = pairs_all.where(F.col("eligible") & (F.col("fxy") > 0)).drop("eligible")
    scored = pairs.join(x_counts, ["corpus", "x"]).join(y_counts, ["corpus", "y"]).join(totals, "corpus")

    def share(count: str, total: str) -> Column:
        return F.col(count).cast("double") / F.col(total).cast("double")

    return scored.select(
        "corpus",
        F.concat_ws(" ", "x", "y").alias("term"),
        F.col("fxy").alias("term_frequency"),
        F.ln(share("fxy", "n2") / (share("fx", "n1") * share("fy", "n1"))).alias("pmi"),
    )


def corpus_vocabulary_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared untagged word vocabulary and Jaccard index of every two corpora.

    Terms are counted by the set of corpora that use them, so pairs are
    formed once per distinct set and not once per term. The list of corpora
    is configuration-sized and is read on the driver to name all pairs.
    """
    rows = ngram_rows(spark, tables_dir).where(F.col("n") == 1)
    names = sorted(r["corpus"] for r in rows.select("corpus").distinct().collect())
    used = _untagged(rows).groupBy("term").agg(F.array_sort(F.collect_set("corpus")).alias("corpora"))
    sets = storage.stored(used.groupBy("corpora").agg(F.count(F.lit(1)).alias("terms")), "corpora-sets")
    sizes = sets.select(F.explode("corpora").alias("corpus"), "terms").groupBy("corpus").agg(F.sum("terms").alias("size"))
    pairs = F.flatten(
        F.transform(
            "corpora",
            lambda a, i: F.transform(
                F.slice("corpora", i + 2, F.size("corpora")), lambda b: F.struct(a.alias("corpus_a"), b.alias("corpus_b"))
            ),
        )
    )
    shared = sets.select(F.explode(pairs).alias("p"), "terms").groupBy("p.corpus_a", "p.corpus_b")
    shared = shared.agg(F.sum("terms").alias("shared"))
    size = {r["corpus"]: r["size"] for r in sizes.collect()}
    every = [(a, b, size.get(a, 0) + size.get(b, 0)) for a in names for b in names if a < b]
    both = F.coalesce("shared", F.lit(0))
    jaccard = F.when(F.col("sizes") == 0, 0.0).otherwise(both / (F.col("sizes") - both))
    return (
        spark.createDataFrame(every, "corpus_a string, corpus_b string, sizes long")
        .join(shared, ["corpus_a", "corpus_b"], "left")
        .select("corpus_a", "corpus_b", both.alias("shared"), jaccard.alias("jaccard"))
    )


_OVERLAP_COUNTS_SQL = f"""
WITH corp AS (SELECT DISTINCT corpus FROM ngram_rows WHERE n = 1),
v AS (SELECT DISTINCT corpus, term FROM ngram_rows WHERE n = 1 AND {UNTAGGED_SQL}),
pairs AS (SELECT a.corpus AS corpus_a, b.corpus AS corpus_b FROM corp a JOIN corp b ON a.corpus < b.corpus)
SELECT corpus_a, corpus_b,
       (SELECT COUNT(*) FROM v x JOIN v y ON x.term = y.term WHERE x.corpus = corpus_a AND y.corpus = corpus_b) AS shared,
       (SELECT COUNT(DISTINCT term) FROM v WHERE corpus IN (corpus_a, corpus_b)) AS uni
FROM pairs
"""
CORPUS_VOCABULARY_OVERLAP_SQL = f"""
SELECT corpus_a, corpus_b, shared,
       CASE WHEN uni = 0 THEN 0.0 ELSE CAST(shared AS DOUBLE) / uni END AS jaccard
FROM ({_OVERLAP_COUNTS_SQL})
"""

CORPUS_EXCLUSIVE_TERMS_SQL = f"""
SELECT term, CAST(SUM(term_frequency) AS BIGINT) AS term_frequency
FROM ngram_rows WHERE n = 1 AND corpus = 'eng-gb' AND {UNTAGGED_SQL}
  AND term NOT IN (SELECT term FROM ngram_rows WHERE n = 1 AND corpus = 'eng-us' AND {UNTAGGED_SQL})
GROUP BY term
"""


def corpus_exclusive_terms(
    spark: SparkSession, tables_dir: str, corpus_a: str = "eng-gb", corpus_b: str = "eng-us"
) -> DataFrame:
    """Words used in ``corpus_a`` but never in ``corpus_b`` (untagged unigrams)."""
    words = _untagged(ngram_rows(spark, tables_dir).where(F.col("n") == 1))
    in_a = words.where(F.col("corpus") == corpus_a).groupBy("term").agg(
        F.sum("term_frequency").alias("term_frequency")
    )
    in_b = words.where(F.col("corpus") == corpus_b).select("term")
    return in_a.join(in_b, "term", "left_anti")


# --- row audits ------------------------------------------------------------------

TOTALS_CONSISTENCY_CHECK_SQL = """
SELECT corpus, n, term, term_frequency, document_frequency, years_tf, years_df FROM (
  SELECT corpus, n, term, term_frequency, document_frequency,
         CAST(coalesce(list_sum(list_transform(years, lambda y: y.term_frequency)), 0) AS BIGINT) AS years_tf,
         CAST(coalesce(list_sum(list_transform(years, lambda y: y.document_frequency)), 0) AS BIGINT) AS years_df
  FROM ngram_rows)
WHERE term_frequency <> years_tf OR document_frequency <> years_df
"""


def totals_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose totals disagree with the sums of their yearly counts."""
    rows = ngram_rows(spark, tables_dir).select(
        "corpus",
        "n",
        "term",
        "term_frequency",
        "document_frequency",
        year_total(F.col("years"), "term_frequency").alias("years_tf"),
        year_total(F.col("years"), "document_frequency").alias("years_df"),
    )
    return rows.where(
        (F.col("term_frequency") != F.col("years_tf")) | (F.col("document_frequency") != F.col("years_df"))
    )


TOKEN_COUNT_MISMATCH_SQL = """
SELECT corpus, n, term, CAST(len(tokens) AS INTEGER) AS tokens_found
FROM ngram_rows WHERE len(tokens) <> n
"""


def token_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose stored token list does not have n tokens."""
    rows = ngram_rows(spark, tables_dir)
    return rows.where(F.size("tokens") != F.col("n")).select(
        "corpus", "n", "term", F.size("tokens").alias("tokens_found")
    )


TAG_FLAG_AUDIT_SQL = f"""
SELECT corpus, n, term, has_tag AS stored, NOT ({UNTAGGED_SQL}) AS computed
FROM ngram_rows WHERE has_tag IS NULL OR has_tag <> NOT ({UNTAGGED_SQL})
"""


def tag_flag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose stored tag flag is missing or disagrees with their tokens."""
    rows = ngram_rows(spark, tables_dir).select(
        "corpus", "n", "term", F.col("has_tag").alias("stored"), tags.has_tag(F.col("tokens")).alias("computed")
    )
    return rows.where(F.col("stored").isNull() | (F.col("stored") != F.col("computed")))


UNTAGGED_VOCABULARY_SQL = f"SELECT corpus, n, term FROM ngram_rows WHERE {UNTAGGED_SQL}"


def untagged_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N-grams none of whose tokens carries a marker, checking tokens rather than the stored flag."""
    return _untagged(ngram_rows(spark, tables_dir)).select("corpus", "n", "term")


DUPLICATE_NGRAM_TERMS_SQL = """
SELECT corpus, n, term, SUM(c) AS rows, COUNT(*) AS versions,
       MIN(term_frequency) AS min_term_frequency, MAX(term_frequency) AS max_term_frequency
FROM (SELECT corpus, n, term, term_frequency, document_frequency, tokens, has_tag, years, COUNT(*) AS c
      FROM ngram_rows GROUP BY ALL)
GROUP BY corpus, n, term HAVING SUM(c) > 1
"""


def duplicate_ngram_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N-grams stored more than once in a corpus and order, and whether the copies agree."""
    rows = ngram_rows(spark, tables_dir)
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_term = versions.groupBy("corpus", "n", "term").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("term_frequency").alias("min_term_frequency"),
        F.max("term_frequency").alias("max_term_frequency"),
    )
    return per_term.where(F.col("rows") > 1)


CONFORM_NGRAM_ROWS_SQL = """
SELECT corpus, n, term, CASE
  WHEN term IS NULL THEN 'term'
  WHEN term_frequency IS NULL THEN 'term_frequency'
  WHEN document_frequency IS NULL THEN 'document_frequency'
  WHEN has_tag IS NULL THEN 'has_tag'
  WHEN len(list_filter(coalesce(years, []), lambda y: y IS NULL OR y.year IS NULL)) > 0 THEN 'years.year'
  WHEN len(list_filter(coalesce(years, []), lambda y: y IS NULL OR y.term_frequency IS NULL)) > 0 THEN 'years.term_frequency'
  WHEN len(list_filter(coalesce(years, []), lambda y: y IS NULL OR y.document_frequency IS NULL)) > 0 THEN 'years.document_frequency'
  END AS violation
FROM ngram_rows
WHERE term IS NULL OR term_frequency IS NULL OR document_frequency IS NULL OR has_tag IS NULL
   OR len(list_filter(coalesce(years, []), lambda y: y IS NULL OR y.year IS NULL OR y.term_frequency IS NULL
                                               OR y.document_frequency IS NULL)) > 0
"""


def conform_ngram_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that break a required field of the declared schema, naming the first one."""
    rows = ngram_rows(spark, tables_dir)
    checked = rows.select("corpus", "n", "term", ops.first_violation(rows).alias("violation"))
    return checked.where(F.col("violation").isNotNull())


# --- sanitized forms -------------------------------------------------------------


def case_folded_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of untagged n-grams that become equal after sanitizing, per corpus."""
    rows = _untagged(ngram_rows(spark, tables_dir)).select(
        "corpus", "term", sanitize(F.col("term")).alias("preprocessed_term"), "term_frequency", "document_frequency"
    )
    per_term = rows.groupBy("corpus", "preprocessed_term", "term").agg(
        F.sum("term_frequency").alias("term_frequency"),
        F.sum("document_frequency").alias("document_frequency"),
    )
    return per_term.groupBy("corpus", "preprocessed_term").agg(
        F.sum("term_frequency").alias("term_frequency"),
        F.sum("document_frequency").alias("document_frequency"),
        F.count(F.lit(1)).alias("variants"),
    )


# --- table maintenance ----------------------------------------------------------


def backfill(ngrams: DataFrame) -> DataFrame:
    """Every row with ``has_tag`` recomputed from its tokens; nothing else changes."""
    return ngrams.select(*[tags.has_tag(F.col("tokens")).alias(c) if c == "has_tag" else F.col(c) for c in ngrams.columns])


def replace_from(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Commit ``rows`` as the new version of the table at ``path`` and return that version."""
    return spark.read.parquet(tables.write_table(rows, path))


def backfill_stored(spark: SparkSession, path: str) -> DataFrame:
    """Recompute ``has_tag`` of a stored versioned table in place.

    The recomputed rows are written as a complete new version first; the
    table switches to it only after that write succeeded, so a failure
    leaves the stored table unchanged.
    """
    return replace_from(spark, path, backfill(tables.read_table(spark, path)))


def deduplicate_stored(spark: SparkSession, path: str) -> DataFrame:
    """Collapse exact repeated rows of a stored versioned table, replacing it when complete."""
    return replace_from(spark, path, tables.read_table(spark, path).distinct())


def backfill_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the has_tag flag of every n-gram row into a safely replaced table."""
    path = storage.table_path(spark, tables_dir, "ngram_rows_backfilled")
    return replace_from(spark, path, backfill(ngram_rows(spark, tables_dir)))


def deduplicate_ngram_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse exact repeated rows into one; rows of a term that differ anywhere stay."""
    path = storage.table_path(spark, tables_dir, "ngram_rows_deduplicated")
    return replace_from(spark, path, ngram_rows(spark, tables_dir).distinct())


def render_shard_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write stored rows back out in the shard text format, gzip text per corpus and order."""
    rows = ngram_rows(spark, tables_dir).select(
        "corpus", "n", render_line(F.col("term"), F.col("years")).alias("line")
    )
    out = storage.table_path(spark, tables_dir, "rendered_shards")
    tables.write_table(rows, out, partition_by=["corpus", "n"], fmt="text", compression="gzip")
    return tables.read_table(spark, out, fmt="text").select("corpus", "n", F.col("value").alias("line"))


PUBLISH_UNTAGGED_VIEW_SQL = """
SELECT corpus, n, term, term_frequency FROM ngram_rows WHERE has_tag = false
"""


def publish_view(spark: SparkSession, name: str, source_path: str) -> DataFrame:
    """Create or replace the catalog view ``name`` of untagged rows by their stored flag."""
    spark.sql(
        f"CREATE OR REPLACE VIEW `{name}` AS "
        f"SELECT corpus, n, term, term_frequency FROM parquet.`{source_path}` WHERE has_tag = false"
    )
    return spark.table(name)


def publish_untagged_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``untagged_ngrams``, a view of rows whose stored flag is false."""
    return publish_view(spark, "untagged_ngrams", f"{tables_dir.rstrip('/')}/ngram_rows.parquet")


BACKFILL_TAGS_SQL = f"""
SELECT corpus, n, term, term_frequency, document_frequency, tokens, NOT ({UNTAGGED_SQL}) AS has_tag, years
FROM ngram_rows
"""

DEDUPLICATE_NGRAM_ROWS_SQL = "SELECT DISTINCT * FROM ngram_rows"

RENDER_SHARD_LINES_SQL = """
SELECT corpus, n, array_to_string(list_concat([term], list_transform(years,
         lambda y: CAST(y.year AS VARCHAR) || ',' || CAST(y.term_frequency AS VARCHAR) || ','
                   || CAST(y.document_frequency AS VARCHAR))), chr(9)) AS line
FROM ngram_rows
"""

# Untagged n-gram rows (by stored flag) and terms table rows per corpus: a coverage check
# of the preprocessing step. Valid in Spark SQL and DuckDB alike.
TERMS_COVERAGE_SQL = """
SELECT g.corpus, g.untagged_rows, coalesce(p.term_rows, 0) AS term_rows
FROM (SELECT corpus, COUNT(*) AS untagged_rows FROM ngram_rows WHERE has_tag = false GROUP BY corpus) g
LEFT JOIN (SELECT corpus, COUNT(*) AS term_rows FROM preprocessed_terms GROUP BY corpus) p
  ON g.corpus = p.corpus
"""
QUERY_TO_TABLE_SQL = TERMS_COVERAGE_SQL


def run_statement(
    spark: SparkSession, statement: str, views: dict[str, DataFrame], destination: str | None = None
) -> DataFrame:
    """Run ``statement`` over ``views`` (registered as temporary views); optionally store the result.

    With a ``destination`` the result replaces that table and the stored
    rows are returned.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(statement)
    if destination is None:
        return result
    tables.write_table(result, destination)
    return tables.read_table(spark, destination)


def query_to_table(spark: SparkSession, tables_dir: str, statement: str = TERMS_COVERAGE_SQL) -> DataFrame:
    """Run a SQL statement over the stored n-gram and terms tables and store its result."""
    views = {name: storage.load_table(spark, tables_dir, name) for name in ("ngram_rows", "preprocessed_terms")}
    return run_statement(spark, statement, views, storage.table_path(spark, tables_dir, "query_result"))


# --- comparing corpora, and following concepts ------------------------------------------

CORPUS_KEYWORDS_SQL = f"""
WITH f AS (SELECT term, SUM(CASE WHEN corpus = 'eng-gb' THEN term_frequency ELSE 0 END) AS a,
                  SUM(CASE WHEN corpus = 'eng-us' THEN term_frequency ELSE 0 END) AS b
           FROM ngram_rows WHERE n = 1 AND corpus IN ('eng-gb', 'eng-us')
             AND len(list_filter(tokens, lambda t: {TAGGED_SQL})) = 0
           GROUP BY term),
e AS (SELECT *, CAST(SUM(a) OVER () AS DOUBLE) AS ta, CAST(SUM(b) OVER () AS DOUBLE) AS tb FROM f)
SELECT term, CAST(a AS BIGINT) AS frequency_a, CAST(b AS BIGINT) AS frequency_b,
       2 * (CASE WHEN a = 0 THEN 0 ELSE a * ln(a / (ta * (a + b) / (ta + tb))) END
          + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (tb * (a + b) / (ta + tb))) END) AS log_likelihood
FROM e WHERE a + b > 0
"""


def corpus_keywords(
    spark: SparkSession, tables_dir: str, corpus_a: str = "eng-gb", corpus_b: str = "eng-us"
) -> DataFrame:
    """How strongly each untagged word's frequency differs between two corpora, as a log-likelihood ratio."""
    rows = ngram_rows(spark, tables_dir).where((F.col("n") == 1) & F.col("corpus").isin(corpus_a, corpus_b))
    count = lambda corpus: F.sum(F.when(F.col("corpus") == corpus, F.col("term_frequency")).otherwise(0))
    words = _untagged(rows).groupBy("term").agg(count(corpus_a).alias("frequency_a"), count(corpus_b).alias("frequency_b"))
    words = storage.stored(words, "keyword-counts")
    total_a, total_b = words.agg(F.sum("frequency_a"), F.sum("frequency_b")).first()
    a, b = F.col("frequency_a"), F.col("frequency_b")

    def part(own: Column, total: int | None) -> Column:
        expected = (a + b) * F.lit((total or 0) / max((total_a or 0) + (total_b or 0), 1))
        return F.when(own == 0, 0.0).otherwise(own * F.ln(own / expected))

    return words.where(a + b > 0).select(
        "term", "frequency_a", "frequency_b", (2 * (part(a, total_a) + part(b, total_b))).alias("log_likelihood")
    )


CONCEPT_FREQUENCY_SERIES_SQL = """
WITH g AS (SELECT t.term, m.term AS member
           FROM (SELECT term_id, UNNEST(hit_id) AS hit FROM neighbor_lists) l
           JOIN term_dictionary t ON t.id = l.term_id JOIN term_dictionary m ON m.id = l.hit
           UNION SELECT term, term FROM term_dictionary),
y AS (SELECT corpus, term, UNNEST(years) AS y FROM ngram_rows)
SELECT corpus, g.term, y.y.year AS year,
       CAST(SUM(CASE WHEN y.term = g.term THEN y.y.term_frequency ELSE 0 END) AS BIGINT) AS term_frequency,
       CAST(SUM(y.y.term_frequency) AS BIGINT) AS group_frequency
FROM g JOIN y ON y.term = g.member GROUP BY corpus, g.term, y.y.year
"""


def concept_frequency_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly use of every dictionary term together with its neighbours, to follow a concept and not a spelling."""
    dictionary = storage.load_table(spark, tables_dir, "term_dictionary")
    lists = storage.load_table(spark, tables_dir, "neighbor_lists")
    hits = lists.select("term_id", F.explode("hit_id").alias("hit")).distinct()
    groups = (
        hits.join(dictionary.select(F.col("id").alias("term_id"), F.col("term").alias("concept")), "term_id")
        .join(dictionary.select(F.col("id").alias("hit"), "term"), "hit")
        .select("concept", "term")
        .unionByName(dictionary.select(F.col("term").alias("concept"), "term"))
        .distinct()
    )
    # Years are summed per term first, so each group joins one row per corpus, member and year.
    years = (
        ngram_rows(spark, tables_dir)
        .select("corpus", "term", F.inline("years"))
        .groupBy("corpus", "term", "year")
        .agg(F.sum("term_frequency").alias("f"))
    )
    own = F.when(F.col("term") == F.col("concept"), F.col("f")).otherwise(0)
    return (
        groups.join(years, "term")
        .groupBy("corpus", "concept", "year")
        .agg(F.sum(own).alias("term_frequency"), F.sum("f").alias("group_frequency"))
        .withColumnRenamed("concept", "term")
    )


def publish_corpus_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each corpus and order as a catalog table such as ``eng_us_1``, and read all of them back.

    All tables are written in one pass, a folder each; the catalog tables
    then switch to the new folders.
    """
    name = F.concat_ws("_", F.regexp_replace("corpus", "-", "_"), "n")
    columns = ["term", "term_frequency", "document_frequency", "tokens", "has_tag", "years"]
    rows = ngram_rows(spark, tables_dir).select(name.alias("table_name"), *columns)
    version = tables.write_table(rows, storage.table_path(spark, tables_dir, "corpus_tables"), ["table_name"])
    database = f"ngrams_{storage.dataset_key(tables_dir)}"
    catalog.ensure_database(spark, database)
    names = sorted(r["table_name"] for r in spark.read.parquet(version).select("table_name").distinct().collect())
    for table in names:  # one per configured corpus and order
        catalog.publish_folder(spark, database, table, f"{version}/table_name={table}")
    published = [spark.table(f"{database}.{t}").select(F.lit(t).alias("table_name"), *columns) for t in names]
    return ops.union_tables(published or [rows.limit(0)])
