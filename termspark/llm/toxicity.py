"""Toxicity by averaged subword embeddings and a linear softmax, trained in numpy.

A word's vector is the mean of the vectors of its character n-grams, so a
misspelling or an inflected form that was never seen still resembles its
root. Vectors of neighbouring words are averaged and classified; a text is as
toxic as its worst passage, however long it is. Both layers learn together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termspark import session
from termspark.llm import words
from termspark.llm.words import U64
from termspark.sources import storage

BUCKETS, DIMENSIONS = 1 << 16, 8
GRAMS = (3, 4, 5)
#: Neighbouring words whose vectors are averaged.
PASSAGE = 12


def _grams(chunk: words.Chunk, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's n-grams, its beginning and itself, and where each word's begin."""
    own = [(np.arange(len(starts)), chunk.hashes(starts, ends))]
    own.append((own[0][0], chunk.hashes(starts, np.minimum(starts + 4, ends)) ^ U64(0x5555)))
    for n in GRAMS:
        counts = np.maximum(ends - starts - n + 1, 0)
        word = np.repeat(own[0][0], counts)
        at = starts[word] + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        own.append((word, chunk.hashes(at, at + n)))
    word, hashes = (np.concatenate(x) for x in zip(*own))
    order = np.argsort(word, kind="stable")
    begins = np.searchsorted(word[order], np.arange(len(starts)))
    return (hashes[order] % U64(BUCKETS)).astype(np.int32), begins


def _passages(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last words (exclusive) of all passages, and each text's first passage; only texts with words."""
    counts = np.diff(first)
    runs = np.where(counts > 0, np.maximum(counts - PASSAGE + 1, 1), 0)
    begins = np.cumsum(runs) - runs
    at = np.arange(runs.sum()) + np.repeat(first[:-1] - begins, runs)
    return at, np.minimum(at + PASSAGE, np.repeat(first[1:], runs)), begins[counts > 0]


def _means(values: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return (total[end] - total[at]) / (end - at)


class Model:
    """Embeddings of n-gram buckets and a softmax over two classes."""

    def __init__(self, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.classes = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)

    def evidence(self) -> np.ndarray:
        """What each bucket adds to the log odds of the second class."""
        return self.embeddings @ (self.classes[:, 1] - self.classes[:, 0])

    def fit(self, texts: pa.Array, labels: np.ndarray, epochs: int = 50, steps: int = 4, rate: float = 0.3) -> Model:
        """Learn from whole texts. Each epoch finds every text's worst passage, then takes a few steps on these."""
        grams, sizes, known = [], [], 0

        def number(chunk: words.Chunk, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            nonlocal known
            found, begins = _grams(chunk, starts, ends)
            grams.append(found)
            sizes.append(np.diff(np.append(begins, len(found))))
            known += len(starts)
            return np.arange(known - len(starts), known, dtype=np.int32)

        memo, numbers, counts = words.Memo(number, limit=1 << 62), [], []
        for chunk in words.chunks(pc.utf8_lower(texts), lower=True, size=1 << 20):
            starts, ends, first = chunk.words(words.ALPHANUMERIC)
            numbers.append(memo.get(chunk, starts, ends))
            counts.append(np.diff(first))
        token, counts = np.concatenate(numbers), np.concatenate(counts)
        labels = labels[counts > 0].astype(np.float32)
        first = np.concatenate([[0], np.cumsum(counts)])
        grams, sizes = np.concatenate(grams), np.concatenate(sizes)
        begins = np.cumsum(sizes) - sizes
        at, end, texts_at = _passages(first)
        # Start from how much more often toxic documents hold each bucket's words than others do.
        toxic = np.repeat(labels, np.diff(first[np.append(True, np.diff(first) > 0)]))
        seen = np.unique(np.repeat(np.arange(len(counts)), counts) * known + token, return_index=True)[1]
        odds = np.zeros(BUCKETS)
        for sign, own in ((1, toxic == 1), (-1, toxic == 0)):
            documents = np.bincount(token[seen[own[seen]]], minlength=known)
            held = np.bincount(grams, np.repeat(documents, sizes), BUCKETS)
            odds += sign * np.log((held + 1) / (held.sum() + BUCKETS))
        direction = self.classes[:, 1] - self.classes[:, 0]
        self.embeddings += PASSAGE * np.outer(odds, direction / (direction @ direction)).astype(np.float32)
        moments = [np.full(x.shape, 1e-6, np.float32) for x in (self.embeddings, self.classes, self.bias)]
        for _ in range(epochs):
            word = np.add.reduceat(self.evidence()[grams], begins) / sizes
            scores = _means(word[token], at, end)
            top = np.maximum.reduceat(scores, texts_at)
            owner = np.repeat(np.arange(len(texts_at)), np.diff(np.append(texts_at, len(at))))
            best = np.flatnonzero(scores == top[owner])
            best = best[np.unique(owner[best], return_index=True)[1]]
            spans = end[best] - at[best]
            text = np.repeat(np.arange(len(best)), spans)
            used = token[np.arange(spans.sum()) + np.repeat(at[best] - np.cumsum(spans) + spans, spans)]
            gram_text = np.repeat(text, sizes[used])
            weight = np.repeat(1 / (sizes[used] * spans[text]), sizes[used]).astype(np.float32)
            gram = grams[np.arange(len(weight)) + np.repeat(begins[used] - np.cumsum(sizes[used]) + sizes[used], sizes[used])]
            for _ in range(steps):
                vectors = np.stack(
                    [np.bincount(gram_text, weight * self.embeddings[gram, d], len(best)) for d in range(DIMENSIONS)], 1
                )
                logits = vectors @ self.classes + self.bias
                chance = 1 / (1 + np.exp(logits[:, 0] - logits[:, 1]))
                error = (chance - labels) / len(labels)
                both = np.stack([-error, error], 1)
                slope = error.astype(np.float32)[gram_text] * weight
                slope = np.bincount(gram, slope, BUCKETS)[:, None] * (self.classes[:, 1] - self.classes[:, 0])
                parameters = (self.embeddings, self.classes, self.bias)
                for x, m, g in zip(parameters, moments, (slope + 1e-7 * self.embeddings, vectors.T @ both, both.sum(0))):
                    m += g**2
                    x -= rate * (g / np.sqrt(m)).astype(np.float32) * (0.3 if x is not self.embeddings else 1)
        return self


def _score(evidence: np.ndarray, bias: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def of_words(chunk: words.Chunk, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.empty(0)
        grams, begins = _grams(chunk, starts, ends)
        return np.add.reduceat(evidence[grams], begins) / np.diff(np.append(begins, len(grams)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = words.Memo(of_words)
        for rows in batches:
            for chunk in words.chunks(pc.utf8_lower(rows.column(rows.num_columns - 1)), lower=True, size=1 << 20):
                starts, ends, first = chunk.words(words.ALPHANUMERIC)
                worst = np.zeros(len(chunk))
                if len(starts):
                    at, end, begins = _passages(first)
                    means = _means(memo.get(chunk, starts, ends), at, end)
                    worst[np.diff(first) > 0] = np.maximum.reduceat(means, begins)
                yield words.batch(rows, chunk, {"score": 1 / (1 + np.exp(-(worst + bias)))})

    return run


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    per_class: int = 3000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> DataFrame:
    """Score every text for toxicity, from its words alone.

    The model learns from documents where ``learn_from`` (a condition on
    ``doc_id``) holds and the label is 0 or 1: about ``per_class`` of each,
    picked by a hash of the id.

    Returns one row per input row: ``doc_id`` and ``score`` (0 to 1, higher
    for toxic). Null and empty texts get the score of a text that says
    nothing. If either label is missing, all scores are 0. Repeated rows get
    equal results. Other columns are ignored.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    known = labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).alias("label")).where(
        learn_from & F.col("label").isin(0, 1)
    )
    counts = dict(known.groupBy("label").count().collect())
    if len(counts) < 2:
        return texts.select("doc_id", F.lit(0.0).alias("score"))
    share = F.when(F.col("label") == 1, per_class / counts[1]).otherwise(per_class / counts[0])
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) <= share * 1_000_003)
    # At most a few thousand ids: sent to the texts, which then stay in place.
    sample = texts.join(F.broadcast(picked), "doc_id").where("text IS NOT NULL").select("doc_id", "label", "text").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("label", "ascending")]).combine_chunks()
    if len(pc.unique(sample["label"])) < 2:
        return texts.select("doc_id", F.lit(0.0).alias("score"))
    model = Model().fit(sample["text"].combine_chunks(), sample["label"].to_numpy())
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        _score(model.evidence(), float(model.bias[1] - model.bias[0])), f"doc_id {kind}, score double"
    )


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of all documents; a third of them, by checksum of the id, is held out from learning."""
    docs = storage.load_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scored = score_toxicity(docs, storage.load_table(spark, tables_dir, "labels"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
