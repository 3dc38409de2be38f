"""Draw documents that resemble a target collection, by importance resampling over hashed n-grams.

Both collections are reduced to counts of n-gram buckets. Newlines cut texts
into lines: Spark finds the distinct lines, their n-grams are counted once and
multiplied by how often the line occurs, and n-grams that run across a newline
are added separately. The logarithm of how much commoner a bucket is in the
target is its gain; a document's gains, with Gumbel noise, decide if it is drawn.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termspark import session
from termspark.llm import words
from termspark.operators.vectors import assign_ids
from termspark.sources import storage

BUCKETS = 10_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _buckets(chunk: words.Chunk, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bucket of each span's words, joined by one space."""
    data = chunk.data.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    return np.array([zlib.crc32(b" ".join(WORD.findall(data, a, b))) % BUCKETS for a, b in spans], np.int64)


def _ngrams(first: np.ndarray, line: np.ndarray, max_words: int, across: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First and last words of the n-grams within texts: those that run across lines, or those that don't."""
    text_end = np.repeat(first[1:], np.diff(first))
    for n in range(1, max_words + 1):
        at = np.flatnonzero(np.arange(len(line)) + n <= text_end)
        at = at[(line[at] != line[at + n - 1]) == across]
        yield at, at + n - 1


def _count(max_words: int, across: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up the buckets of all texts (the last column), each text as often as the first column says."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, total = words.Memo(_buckets), np.zeros(BUCKETS)
        for rows in batches:
            times = rows.column(0).to_numpy()
            for chunk in words.chunks(rows.column(1), lower=True):
                starts, ends, first = chunk.words(words.ALPHANUMERIC)
                line = np.searchsorted(chunk.lines()[0], starts, "right")
                weight = np.repeat(times[chunk.first : chunk.first + len(chunk)], np.diff(first))
                for begin, last in _ngrams(first, line, max_words, across):
                    if len(begin):
                        found = memo.get(chunk, starts[begin], ends[last])
                        total += np.bincount(found, weight[begin], BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total.astype(np.int64))], ["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, max_words: int = 1) -> np.ndarray:
    """How often each bucket's n-grams occur in all texts (the only column of ``texts``)."""
    (column,) = texts.columns
    lines = texts.select(F.explode(F.split(column, "\n")).alias("line")).where("line <> ''")
    lines = lines.groupBy("line").agg(F.count(F.lit(1)).alias("times")).select("times", "line")
    counted = lines.mapInArrow(_count(max_words, across=False), "bucket long, n long")
    if max_words > 1:
        once = texts.where(F.contains(F.col(column), F.lit("\n"))).select(F.lit(1).cast("bigint").alias("times"), column)
        counted = counted.unionAll(once.mapInArrow(_count(max_words, across=True), "bucket long, n long"))
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # one row a bucket
        total[bucket] = n
    return total


def _weigh(gains: np.ndarray, max_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sum up the gains of each text; lines that repeat among neighbouring texts are summed up once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = words.Memo(_buckets)
        for rows in batches:
            for chunk in words.chunks(rows.column(rows.num_columns - 1), lower=True, size=1 << 20):
                starts, ends, first = chunk.words(words.ALPHANUMERIC)
                begin, end, line_first = chunk.lines()
                line = np.searchsorted(begin, starts, "right") - 1
                _, example, which = np.unique(chunk.hashes(begin, end), return_index=True, return_inverse=True)
                in_example = example[which[line]] == line
                sums = np.zeros((2, len(begin)), np.int64)
                across = np.zeros((2, len(starts) + 1), np.int64)
                for a, b in _ngrams(first, line, max_words, across=False):
                    a, b = a[in_example[a]], b[in_example[a]]
                    if len(a):
                        np.add.at(sums[0], line[a], gains[memo.get(chunk, starts[a], ends[b])])
                        sums[1] += np.bincount(line[a], minlength=len(begin))
                for a, b in _ngrams(first, line, max_words, across=True):
                    if len(a):
                        across[0, a + 1] += gains[memo.get(chunk, starts[a], ends[b])]
                        across[1, a + 1] += 1
                by_line = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(sums[:, example[which]], 1)], 1)
                total = np.diff(by_line[:, line_first]) + np.diff(np.cumsum(across, 1)[:, first])
                yield words.batch(rows, chunk, {"n_words": np.diff(first), "n_features": total[1], "weight": total[0]})

    return run


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    max_words: int = 1,
    seed: int = 2024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents, likelier the more their words resemble those of ``target``.

    Features are the runs of 1 to ``max_words`` words in lower case (A-Z only),
    repeats counted. A document's weight is the sum of its features' gains, in
    thousandths; its score adds Gumbel noise that depends on ``seed`` and the id
    alone, so a draw is repeatable and equals sampling without replacement in
    proportion to the weights' exponentials. Only documents with ``min_words``
    words take part.

    Returns one row per input row: ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank``: 1 for the highest score, equal scores by id, null
    if not drawn.

    Null and empty texts have no features, a weight of 0 and are never drawn
    (unless ``min_words`` is 0). Repeated rows each take part and get ranks of
    their own. With an empty target all gains are those of unseen features.
    Other columns are ignored.
    """
    session.ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ours, theirs = bucket_counts(docs.select(text), max_words), bucket_counts(target.select(text), max_words)
    share = (theirs + 1.0) * (ours.sum() + BUCKETS) / ((ours + 1.0) * (theirs.sum() + BUCKETS))
    gains = np.array([math.floor(1000 * math.log(x)) for x in share])

    rows = docs.select(F.col(id_column).alias("doc_id"), text)
    kind = rows.schema["doc_id"].dataType.simpleString()
    weighed = rows.mapInArrow(_weigh(gains, max_words), f"doc_id {kind}, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = storage.stored(weighed.withColumn("score", F.col("weight") + noise), "weighed")

    takes_part = F.col("n_words") >= min_words
    entered = scored.where(takes_part).withColumn("place", F.struct((-F.col("score")).alias("score"), "doc_id"))
    ranked = assign_ids(entered, "place")
    drawn = entered.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    rank = F.when(F.col("id") < drawn, F.col("id") + 1)
    return ranked.select(*columns, rank.alias("rank")).unionAll(
        scored.where(~takes_part).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    )


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of all documents, drawn for their likeness to the benchmark."""
    documents, benchmark = (storage.load_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resample(documents, benchmark)
