"""Words that are probably misspelt or misread: a far more usual word is one character away.

Two words are one character apart if they become equal when each loses the
character at the same position, or if one of them loses a character. So words
meet by hashes of what is left of them, and no two words are ever compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termspark.functions.text import DEFAULT_FILTERS, STRIP_CHARS, sanitize
from termspark.operators.ngrams import select_untagged
from termspark.operators.vectors import assign_ids
from termspark.session import ship_package
from termspark.sources import storage

SPELLING_CORRECTIONS_SQL = f"""
WITH w AS (
  SELECT corpus, CAST(SUM(term_frequency) AS BIGINT) AS f,
         regexp_replace(trim(translate(lower(term), '{DEFAULT_FILTERS}', ''), '{STRIP_CHARS}'), ' +', ' ', 'g') AS word
  FROM ngram_rows WHERE n = 1 AND NOT has_tag GROUP BY ALL),
d AS (
  SELECT corpus, word, f, i, left(word, i - 1) || substr(word, i + 1) AS rest
  FROM (SELECT *, UNNEST(range(1, length(word) + 1)) AS i FROM w WHERE word <> '')),
p AS (
  SELECT a.corpus, a.word, b.word AS correction, a.f, b.f AS g FROM d a JOIN d b USING (corpus, i, rest)
  UNION ALL SELECT d.corpus, d.word, w.word, d.f, w.f FROM d JOIN w ON w.corpus = d.corpus AND w.word = d.rest AND w.word <> ''
  UNION ALL SELECT d.corpus, w.word, d.word, w.f, d.f FROM d JOIN w ON w.corpus = d.corpus AND w.word = d.rest AND w.word <> '')
SELECT corpus, word, correction, f AS term_frequency, g AS correction_frequency FROM p WHERE g > f
QUALIFY ROW_NUMBER() OVER (PARTITION BY corpus, word ORDER BY g DESC, correction) = 1
"""

# Odd multipliers of two independent 64-bit polynomial hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _remainders(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of each word without each of its characters, and of the whole word (position -1).

    Sums over the characters before and after give each hash, so time grows with a word's length, not its square.
    """
    for rows in frames:
        if rows.empty:
            continue
        words = rows["word"].tolist()
        lengths = np.array([len(w) for w in words])
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
        begins = np.concatenate([[0], np.cumsum(lengths)])
        of = np.repeat(np.arange(len(words)), lengths + 1)
        start, end = begins[of], begins[of + 1]
        cut = np.arange(len(of)) - of
        after = np.minimum(cut + 1, end)
        hashes = []
        for base in BASES:
            inverse = pow(base, -1, 2**64)
            values = letters * np.uint64(base)
            values = (values ^ (values >> np.uint64(29))) * np.uint64(inverse)
            total = np.zeros(len(letters) + 1, np.uint64)
            np.cumsum(values * _powers(base, len(letters) + 1)[:-1], out=total[1:])
            left = total[cut] - total[start] + (total[end] - total[after]) * np.uint64(inverse)
            hashes.append((left * _powers(inverse, len(letters) + 1)[start]).view(np.int64))
        yield pd.DataFrame(
            {
                "corpus": rows["corpus"].to_numpy()[of],
                "id": rows["id"].to_numpy()[of],
                "frequency": rows["frequency"].to_numpy()[of],
                "position": np.where(cut == end, -1, cut - start),
                "a": hashes[0],
                "b": hashes[1],
            }
        )


def corrections(words: DataFrame) -> DataFrame:
    """The most frequent word one character away from each word, where it is more frequent than the word itself.

    ``words (corpus, word, frequency)`` holds each word of a corpus once. Of
    equally frequent corrections the smallest by code point is taken.
    """
    ship_package(words.sparkSession)
    # Ids follow the words' order and stand for them until the end, so long words aren't copied.
    numbered = storage.stored(assign_ids(words.withColumn("place", F.struct("corpus", "word")), "place").drop("place"), "words")
    spread = numbered.mapInPandas(_remainders, "corpus string, id long, frequency long, position long, a long, b long")
    own, whole = F.struct("frequency", (-F.col("id")).alias("order")), F.col("position") < 0
    # Words that share a remainder differ in one character, so these windows hold few rows.
    same = Window.partitionBy("corpus", "a", "b")
    replaced = F.max(own).over(Window.partitionBy("corpus", "a", "b", "position"))
    shorter, longer = F.max(F.when(whole, own)).over(same), F.max(F.when(~whole, own)).over(same)
    near = spread.select("id", "frequency", F.when(whole, longer).otherwise(F.greatest(replaced, shorter)).alias("near"))
    best = near.groupBy("id", "frequency").agg(F.max("near").alias("best")).where("best.frequency > frequency")
    best = best.select("id", (-F.col("best.order")).alias("other"), F.col("best.frequency").alias("correction_frequency"))
    names = numbered.select(F.col("id").alias("other"), F.col("word").alias("correction"))
    return (
        numbered.join(best, "id")
        .join(names, "other")
        .select("corpus", "word", "correction", F.col("frequency").alias("term_frequency"), "correction_frequency")
    )


def spelling_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word of a corpus, the most frequent spelling one character away, if it is more usual."""
    rows = select_untagged(storage.load_table(spark, tables_dir, "ngram_rows").where("n = 1"))
    words = rows.groupBy("corpus", sanitize(F.col("term")).alias("word")).agg(F.sum("term_frequency").alias("frequency"))
    return corrections(words.where("word != '' AND frequency IS NOT NULL"))
