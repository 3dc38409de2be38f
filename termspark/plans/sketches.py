"""Bounded-memory estimates over the n-gram table.

* :func:`approx_distinct_terms`: theta sketches (``theta_sketch_agg``) per
  corpus and order. A sketch keeps the 64-bit hashes of up to 2^lg_k values
  exactly (exact up to hash collisions, about n^2/2^65), and beyond that
  estimates with a relative standard error of 1/sqrt(2^lg_k), 0.8% for
  lg_k = 14. Sketches merge across tasks, so memory per group is bounded.
* :func:`approx_frequency_quantiles`: Greenwald-Khanna summaries
  (``percentile_approx``); with accuracy A the returned value's rank is
  within N/A of the requested one, and it is a value of the group.
* :func:`approx_heavy_terms`: weighted Misra-Gries summaries with m counters
  per corpus, built by each task over its rows and summed. Each estimate
  undercounts by at most T/(m+1) (Agarwal et al., "Mergeable Summaries",
  PODS 2012); the reporting threshold accounts for that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termspark.operators import ngrams as ops
from termspark.session import ship_package
from termspark.sources import storage

THETA_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct_terms(spark: SparkSession, tables_dir: str, lg_k: int = THETA_LG_K) -> DataFrame:
    """Estimated number of distinct terms per corpus and order."""
    rows = storage.load_table(spark, tables_dir, "ngram_rows")
    # Sketches skip the empty string; with a mark in front it counts like any other term.
    marked = F.concat(F.lit("="), "term")
    return rows.groupBy("corpus", "n").agg(
        F.round(F.theta_sketch_estimate(F.theta_sketch_agg(marked, lg_k))).cast("long").alias("distinct_terms")
    )


def approx_frequency_quantiles(
    spark: SparkSession, tables_dir: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimated median, 90th and 99th percentile of stored term frequency per corpus and order."""
    rows = storage.load_table(spark, tables_dir, "ngram_rows")
    q = rows.groupBy("corpus", "n").agg(
        F.percentile_approx("term_frequency", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        "corpus",
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def _misra_gries(counts: pd.Series, m: int) -> pd.Series:
    """Keep at most m counters: subtract the (m+1)-th largest count and drop what reaches zero."""
    if len(counts) <= m:
        return counts
    cut = counts.nlargest(m + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def _summarize(m: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict[str, pd.Series] = {}
        totals: dict[str, int] = {}
        for batch in batches:
            for corpus, part in batch.groupby("corpus", sort=False):
                totals[corpus] = totals.get(corpus, 0) + int(part["weight"].sum())
                weights = part.groupby("term", sort=False)["weight"].sum()
                current = summaries.get(corpus)
                merged = weights if current is None else current.add(weights, fill_value=0)
                summaries[corpus] = _misra_gries(merged, m) if len(merged) > 2 * m else merged
        for corpus, counters in summaries.items():
            kept = _misra_gries(counters, m)
            yield pd.DataFrame(
                {
                    "corpus": corpus,
                    "term": [None, *kept.index],
                    "estimate": [totals[corpus], *kept.to_numpy().astype("int64")],
                }
            )

    return summarize


def heavy_hitters(
    weighted: DataFrame, counters: int = 4000, report_share: float = 0.002
) -> DataFrame:
    """Terms whose weight share of their corpus may reach ``report_share``.

    ``weighted`` has corpus, term and weight (non-negative). Each task keeps
    a Misra-Gries summary of ``counters`` entries per corpus; summing the
    task summaries undercounts any term by at most T/(counters+1). Terms
    with estimate >= report_share*T - T/(counters+1) are reported, so every
    term at or above the share is included.
    """
    ship_package(weighted.sparkSession)
    # Each task's summary also carries its total weight, as a row without a term: the input is read once.
    summaries = weighted.where("term IS NOT NULL").select("corpus", "term", F.col("weight").cast("long")).mapInPandas(
        _summarize(counters), "corpus string, term string, estimate long"
    )
    merged = summaries.groupBy("corpus", "term").agg(F.sum("estimate").alias("total"))
    merged = storage.stored(merged, "summaries")
    totals = merged.where("term IS NULL").select("corpus", F.col("total").alias("_corpus_total"))
    threshold = F.col("_corpus_total") * (report_share - 1.0 / (counters + 1))
    return (
        merged.where("term IS NOT NULL")
        .join(totals, "corpus")
        .where(F.col("total") >= threshold)
        .select("corpus", "term", "total")
    )


def approx_heavy_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each corpus's most frequent untagged words (share >= 0.2%), estimated in one bounded pass."""
    words = ops.untagged_by_tokens(
        storage.load_table(spark, tables_dir, "ngram_rows").where(F.col("n") == 1)
    ).select("corpus", "term", F.col("term_frequency").alias("weight"))
    return heavy_hitters(words, counters=4000, report_share=0.002)
