"""Language identification by unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability.
A word's probability in a language is the sum over all ways to cut it into
pieces, found by the forward algorithm for many words at once. Each worker
scores a distinct word once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termspark import session
from termspark.llm import words
from termspark.sources import storage

#: Bytes of words: ASCII letters (lower-cased before) and characters beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[ord("a") : ord("z") + 1] = LETTERS[128:] = True
#: Longer words are scored in parts of this many bytes, and pieces are at most so long.
PART, PIECE = 32, 16
#: Words of a text that count as independent evidence in its score.
EVIDENCE = 20


def vocabulary(folder: str | None = None) -> np.ndarray:
    """Sorted hashes of the pieces: every single byte, and the lower-case letter strings of the vocabulary file."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        tokens = {base64.b64decode(line.split()[0]).strip().lower() for line in file if line.strip()}
    pieces = {bytes([b]) for b in np.flatnonzero(LETTERS)}
    pieces |= {t for t in tokens if 0 < len(t) <= PIECE and LETTERS[np.frombuffer(t, np.uint8)].all()}
    sizes = [len(p) for p in sorted(pieces)]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    chunk = words.Chunk(0, np.frombuffer(b"".join(sorted(pieces)), np.uint8), offsets)
    return np.unique(chunk.hashes(offsets[:-1], offsets[1:]))


def _parts(chunk: words.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words, long ones in parts, and each text's first (one more at the end)."""
    starts, ends, _ = chunk.words(LETTERS)
    parts = -(-(ends - starts) // PART)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + number * PART
    ends = np.minimum(starts + PART, np.repeat(ends, parts))
    return starts, ends, np.searchsorted(starts, chunk.offsets)


def _pieces(
    chunk: words.Chunk, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """All pieces in the given words: (begin, end) in the word, which words, which piece; by growing end."""
    sizes = ends - starts
    for end in range(1, int(sizes.max(initial=0)) + 1):
        long = np.flatnonzero(sizes >= end)
        for begin in range(max(0, end - PIECE), end):
            hashes = chunk.hashes(starts[long] + begin, starts[long] + end)
            at = np.minimum(np.searchsorted(pieces, hashes), len(pieces) - 1)
            found = pieces[at] == hashes
            if found.any():
                yield begin, end, long[found], at[found]


def _learn(pieces: np.ndarray, labels: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the pieces in the words of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(labels), len(pieces)))
        for rows in batches:
            label = pc.index_in(rows.column(0), pa.array(labels)).to_numpy()
            for chunk in words.chunks(pc.utf8_lower(rows.column(1)), size=1 << 20):
                starts, ends, first = _parts(chunk)
                own = np.repeat(label[chunk.first : chunk.first + len(chunk)], np.diff(first))
                for k in np.unique(own):
                    a, b = starts[own == k], ends[own == k]
                    _, example, times = np.unique(chunk.hashes(a, b), return_index=True, return_counts=True)
                    for _, _, which, piece in _pieces(chunk, a[example], b[example], pieces):
                        counts[k] += np.bincount(piece, times[which], len(pieces))
        k, piece = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(k, pa.int32()), pa.array(piece, pa.int32()), pa.array(counts[k, piece])], ["k", "piece", "n"]
        )

    return run


def _forward(pieces: np.ndarray, chances: np.ndarray) -> Callable[[words.Chunk, np.ndarray, np.ndarray], np.ndarray]:
    """Log probabilities of words in each language."""

    def run(chunk: words.Chunk, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = np.empty((len(starts), chances.shape[1]))
        for a in range(0, len(starts), 8192):
            s, e = starts[a : a + 8192], ends[a : a + 8192]
            sums = np.zeros((PART + 1, len(s), chances.shape[1]))
            sums[0] = 1
            for begin, end, which, piece in _pieces(chunk, s, e, pieces):
                sums[end, which] += sums[begin, which] * chances[piece]
            out[a : a + 8192] = np.log(sums[e - s, np.arange(len(s))])
        return out

    return run


def _score(
    pieces: np.ndarray, chances: np.ndarray, labels: list[str]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = words.Memo(_forward(pieces, chances))
        names = np.array([*labels, "und"], object)
        for rows in batches:
            text = rows.column(rows.num_columns - 1)
            for chunk in words.chunks(pc.utf8_lower(text), size=1 << 20):
                starts, ends, first = _parts(chunk)
                n = np.diff(first)
                logs = np.concatenate([np.zeros((1, len(labels))), np.cumsum(memo.get(chunk, starts, ends), 0)])
                logs = (logs[first[1:]] - logs[first[:-1]]) / np.maximum(n, 1)[:, None]
                odds = np.exp((logs - logs.max(1, keepdims=True)) * np.minimum(n, EVIDENCE)[:, None])
                best = odds.argmax(1)
                score = 1 / odds.sum(1)
                # A text without ASCII letters may hold marks only.
                for d in np.flatnonzero(chunk.count(LETTERS[chunk.data] & (chunk.data < 128)) == 0).tolist():
                    if not any(map(str.isalpha, text[chunk.first + d].as_py() or "")):
                        best[d], score[d] = len(labels), 0.0
                yield words.batch(rows, chunk, {"lang_pred": pa.array(names[best], pa.string()), "score": score})

    return run


def identify(
    docs: DataFrame,
    learn_from: Column,
    pieces: np.ndarray,
    per_language: int = 5000,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Predict the language of every text from its words alone.

    Piece probabilities are learned from rows where ``learn_from`` holds and
    the language isn't null: about ``per_language`` documents of each
    language, picked by a hash of the text. ``pieces`` comes from
    :func:`vocabulary`.

    Returns one row per input row: ``doc_id``, ``lang_pred`` and ``score``,
    the probability of that language. A text that is null or has no letter
    gets ``und`` and 0, and so do all texts if there is nothing to learn from.
    Repeated rows get equal results. Other columns are ignored.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    labelled = docs.where(learn_from & F.col(language_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(language_column).cast("string").alias("lang"), F.col(text_column).alias("text")
    )
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row per language
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    if not counts:
        return texts.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    labels = sorted(counts)
    share = F.create_map(*(F.lit(x) for k in labels for x in (k, min(1.0, per_language / counts[k]))))
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= share[F.col("lang")] * 1_000_003)
    learned = np.full((len(pieces), len(labels)), 0.1)
    for row in (
        picked.mapInArrow(_learn(pieces, labels), "k int, piece int, n double")
        .groupBy("k", "piece")
        .agg(F.sum("n").alias("n"))
        .toLocalIterator()  # at most a row per language and piece
    ):
        learned[row["piece"], row["k"]] += row["n"]
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        _score(pieces, learned / learned.sum(0), labels), f"doc_id {kind}, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Languages of all documents; a quarter of them, by checksum of the id, is held out from learning."""
    docs = storage.load_table(spark, tables_dir, "documents")
    held_out = lambda c: F.coalesce(F.crc32(F.col(c).cast("string").cast("binary")) % 4 == 2, F.lit(False))
    known = F.col("doc_id").isNotNull() & ~held_out("doc_id")
    return identify(docs, known, vocabulary(tokenizers)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score"
    )
