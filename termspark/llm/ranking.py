"""Ranked search of all documents for a set of queries, term at a time with limited accumulators.

Each task turns a block of documents into postings and takes a query's terms
from the rarest to the commonest. A document gets an accumulator when a term
first hits it. Once the terms left can't lift a new document to the kth best
score found so far, no accumulators are added; those that exist are updated to
their exact scores. Tasks return k documents a query, never postings.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termspark import session
from termspark.llm import words
from termspark.llm.frequencies import numbers
from termspark.sources import storage

#: Bytes of text that are searched at once.
BLOCK = 1 << 22


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for chunk in words.chunks(rows.column(1), lower=True):
            starts, ends, first = chunk.words(words.ALPHANUMERIC)
            yield words.batch(rows, chunk, {"terms": words.lists(chunk.hashes(starts, ends).view(np.int64), first)})


@dataclass
class Queries:
    """A block of queries: their names, and the terms of each, rarest first."""

    names: pa.Array
    begins: np.ndarray
    terms: np.ndarray
    known: np.ndarray
    weights: np.ndarray
    documents: int = 0
    length: int = 0

    @classmethod
    def of(cls, rows: pa.Table) -> Queries:
        terms = rows["terms"].combine_chunks()
        known, which = np.unique(terms.flatten().to_numpy().view(np.uint64), return_inverse=True)
        begins = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())])
        return cls(rows["query_id"].combine_chunks(), begins, which, known, np.zeros(len(known), np.int64))

    def weigh(self, texts: DataFrame) -> None:
        """Count documents, terms and the documents of each query term; then order the terms by rarity."""
        counted = texts.mapInArrow(_statistics(self.known), "place long, n long").groupBy("place").agg(F.sum("n"))
        found = np.zeros(len(self.known) + 2, np.int64)
        for place, n in counted.collect():  # one row per query term of the block
            found[place] = n
        *_, self.documents, self.length = map(int, found)
        share = [(2 * self.documents + 2) / (2 * n + 1) for n in found[:-2].tolist()]
        self.weights = np.array([math.floor(1000 * math.log(x)) for x in share], np.int64)
        query = np.repeat(np.arange(len(self.names)), np.diff(self.begins))
        self.terms = self.terms[np.lexsort([self.terms, -self.weights[self.terms], query])]


def _statistics(known: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents that hold each known term; then documents with a term, and all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(known)
        total = np.zeros(size + 2, np.int64)
        for rows in batches:
            for chunk in words.chunks(rows.column(0), lower=True):
                starts, ends, first = chunk.words(words.ALPHANUMERIC)
                found = numbers(chunk.hashes(starts, ends), known)
                at = np.flatnonzero(found >= 0)
                owner = np.searchsorted(first, at, "right") - 1
                total[:-2] += np.bincount(np.unique(owner * size + found[at]) % size, minlength=size)
                total[-2:] += np.count_nonzero(np.diff(first)), len(starts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(total)], ["place", "n"])

    return run


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, equal ones by id."""
    if len(scores) > k:
        near = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[near], ids[near]
    by_id = np.argsort(ids, kind="stable")
    order = by_id[np.argsort(-scores[by_id], kind="stable")][:k]
    return scores[order], ids[order]


@dataclass
class Postings:
    """The query terms' postings of a block of documents: a term's documents and what it adds to each one's score."""

    size: int
    begins: np.ndarray
    documents: np.ndarray
    gains: np.ndarray
    most: np.ndarray

    @classmethod
    def of(cls, chunk: words.Chunk, queries: Queries) -> Postings:
        size, known = len(chunk), len(queries.known)
        starts, ends, first = chunk.words(words.ALPHANUMERIC)
        lengths = np.diff(first)
        found = numbers(chunk.hashes(starts, ends), queries.known)
        owner = np.repeat(np.arange(size), lengths)
        pairs, times = np.unique((found * size + owner)[found >= 0], return_counts=True)
        term, document = np.divmod(pairs, size)
        norm = 10 + 90 * lengths * queries.documents // max(queries.length, 1)
        gains = queries.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[document]))
        begins = np.searchsorted(term, np.arange(known + 1))
        most = np.zeros(known, np.int64)
        np.maximum.at(most, term, gains)
        return cls(size, begins, document, gains, most)

    def search(self, terms: np.ndarray, k: int, least: int) -> np.ndarray:
        """Scores of all documents; exact for those that can be among the k best and have at least ``least``."""
        scores = np.zeros(self.size, np.int64)
        terms = terms[self.most[terms] > 0]
        left = np.cumsum(self.most[terms][::-1])[::-1]
        live = None
        for term, bound in zip(terms.tolist(), left.tolist()):
            a, b = self.begins[term], self.begins[term + 1]
            documents, gains = self.documents[a:b], self.gains[a:b]
            if live is None:
                kth = np.partition(scores, -k)[-k] if self.size >= k else 0
                if bound < max(kth, least):
                    live = np.flatnonzero(scores)
            if live is None:
                scores[documents] += gains
            elif not len(live):
                break
            else:
                at = np.minimum(np.searchsorted(documents, live), len(documents) - 1)
                hit = documents[at] == live
                scores[live[hit]] += gains[at[hit]]
        return scores


def _search(queries: Queries, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        kind = None
        for rows in batches:
            kind, ids = rows.schema.field(0).type, rows.column(0).to_numpy(zero_copy_only=False)
            for chunk in words.chunks(rows.column(1), lower=True, size=BLOCK):
                postings, own = Postings.of(chunk, queries), ids[chunk.first : chunk.first + len(chunk)]
                for query in range(len(queries.names)):
                    terms = queries.terms[queries.begins[query] : queries.begins[query + 1]]
                    scores, names = best.get(query, (np.empty(0, np.int64), own[:0]))
                    least = max(int(scores[-1]) if len(scores) == k else 1, 1)
                    found = postings.search(terms, k, least)
                    near = np.flatnonzero(found >= least)
                    if len(near):
                        best[query] = _best(
                            np.concatenate([scores, found[near]]), np.concatenate([names, own[near]]), k
                        )
        for query, (scores, names) in best.items():
            name = queries.names.take(pa.array([query] * len(scores)))
            yield pa.RecordBatch.from_arrays([name, pa.array(names, kind), pa.array(scores)], ["query_id", "doc_id", "score"])

    return run


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
    max_terms: int = 4_000_000,
) -> DataFrame:
    """The ``k`` documents that fit each query best, by an integer form of BM25.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, in
    lower case (A-Z only). A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``
    for ``df`` of the ``N`` documents with a term; it counts once a query. How
    often a document repeats it counts less and less, and less in long documents.
    Queries are searched in blocks of about ``max_terms`` terms; each block
    reads the documents twice, once for the statistics.

    Returns ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Equal
    scores are ranked by id. Documents that share no weighted term with a query
    aren't returned, so it may have fewer than ``k`` rows.

    Null and empty texts hold no terms. Documents without an id count in the
    statistics but aren't ranked. Rows of ``queries`` with the same id (or none)
    are one query; repeated documents are each ranked. Other columns are ignored.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    asked = queries.select(F.col(query_id_column).alias("query_id"), F.col(query_text_column).alias("text"))
    name, kind = (f.dataType.simpleString() for f in (asked.schema["query_id"], docs.schema[id_column]))
    terms = asked.mapInArrow(_query_terms, f"query_id {name}, terms array<long>")
    terms = terms.select("query_id", F.explode("terms").alias("term")).groupBy("query_id")
    terms = storage.stored(terms.agg(F.collect_set("term").alias("terms")), "queries")
    blocks = math.ceil((terms.agg(F.sum(F.size("terms"))).first()[0] or 0) / max_terms)

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = f"query_id {name}, doc_id {kind}, score long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = terms.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow()
        if rows.num_rows:
            some = Queries.of(rows)
            some.weigh(texts.select("text"))
            found = found.unionAll(texts.where("doc_id IS NOT NULL").mapInArrow(_search(some, k), schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most."""
    documents, benchmark = (storage.load_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return search(documents, benchmark).withColumnRenamed("query_id", "item_id")
