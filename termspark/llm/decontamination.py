"""Documents that hold benchmark passages, word by word or reworded.

A document that holds an item misses only so many of its words. So of that
many and one more of the item's rarest words, at least one is there. These
words are looked up in every text, and the longest common subsequence of words
settles each place found. No item that passes this test can be missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termspark import session
from termspark.llm import words
from termspark.llm.frequencies import document_frequencies, numbers
from termspark.sources import storage

#: Items compared in one scan, and characters at which a scan takes no more of them.
PER_SCAN, SCAN_CHARS = 8192, 1 << 24
#: Words at an item's end that count as its answer if no question mark comes before, and the share of them needed.
ANSWER, ANSWERED = 5, 0.8


def common_words(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, with one bit per word of the item."""
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for word in text:
        both = row & places.get(word, 0)
        row = (row + both) | (row - both)
    return len(item) - (row & full).bit_count()


def _anchors(own: list[int], answer: int, documents: np.ndarray, overlap: float, reworded: float) -> set[int]:
    """Words of an item of which every document that holds it has at least one.

    With an ``overlap`` of 1 that is the item's rarest word.
    """

    def rarest(part: list[int], share: float) -> set[int]:
        missing = len(part) - math.ceil(share * len(part) - 1e-9)
        return set(sorted(part, key=lambda w: (documents[w], w))[: missing + 1])

    # A reworded item has half of its words and also its answer: either can be looked up.
    whole = rarest(own, overlap)
    either = whole | rarest(own[answer:], ANSWERED), whole | rarest(own, reworded)
    return min(either, key=lambda found: sum(int(documents[w]) for w in found))


def _search(
    known: np.ndarray,
    documents: np.ndarray,
    items: list[tuple[object, list[int], int]],
    overlap: float,
    reworded: float,
    min_words: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    pairs = []
    for i, (_, own, answer) in enumerate(items):
        shares = (overlap, reworded) if len(own) >= min_words else (1, 1)
        pairs += [(w, i) for w in _anchors(own, answer, documents, *shares)]
    pairs.sort()
    anchors, anchored = np.array(pairs, np.int64).T
    # Items of each word; the last count is for words that no item has, numbered -1.
    times = np.bincount(anchors, minlength=len(known) + 1)
    begins = np.cumsum(times) - times
    contents = [frozenset(own) for _, own, _ in items]

    def settle(region: list[int], item: int) -> float:
        """The share of the item's words found in a region, in order; 0 if it isn't the item."""
        _, own, answer = items[item]
        if len(own) < min_words:
            return float(any(region[k : k + len(own)] == own for k in range(len(region) - len(own) + 1)))
        content = contents[item]
        region = [w for w in region if w in content]
        if len(region) < min(overlap, reworded) * len(own):
            return 0.0
        share = common_words(own, region) / len(own)
        if share >= overlap:
            return share
        answered = share >= reworded and common_words(own[answer:], region) >= ANSWERED * len(own[answer:])
        return share if answered else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found: dict[tuple[int, int], tuple[float, int]] = {}
            for chunk in words.chunks(rows.column(rows.num_columns - 1), lower=True):
                starts, ends, first = chunk.words(words.ALPHANUMERIC)
                text = numbers(chunk.hashes(starts, ends), known)
                at = np.flatnonzero(times[text])
                n = times[text[at]]
                which = anchored[np.arange(n.sum()) + np.repeat(begins[text[at]] - np.cumsum(n) + n, n)]
                at = np.repeat(at, n)
                owner = np.searchsorted(first, at, "right") - 1
                for p, item, d, a, b in zip(*(x.tolist() for x in (at, which, owner, first[owner], first[owner + 1]))):
                    best = found.get((chunk.first + d, item), (0.0, 0))[0]
                    if best < 1:
                        size = len(items[item][1])
                        begin = max(p - size, a)
                        share = settle(text[begin : min(p + size, b)].tolist(), item)
                        if share > best:
                            found[chunk.first + d, item] = share, begin - a
            places = sorted(found)
            yield pa.RecordBatch.from_arrays(
                [
                    *(c.take(pa.array([d for d, _ in places], pa.int64())) for c in rows.columns[:-1]),
                    pa.array([i for _, i in places], pa.int64()),
                    pa.array([found[p][0] for p in places], pa.float64()),
                    pa.array([found[p][1] for p in places], pa.int64()),
                ],
                [*rows.schema.names[:-1], "item", "overlap", "near_word"],
            )

    return run


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: float = 0.75,
    reworded: float = 0.5,
    min_words: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the documents that hold text of benchmark items.

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    in lower case. A document holds an item if ``overlap`` of the item's words
    stand in order around one place, or if ``reworded`` of them do and the
    item's answer is there too: the words after its last question mark, or
    else its last few.

    Returns one row per document and item found: ``doc_id``, ``text_key``
    (hash of the text), ``item_id``, ``overlap`` (the share of the item's words)
    and ``near_word`` (where the compared stretch of the document begins).

    Documents with a null or empty text hold nothing. Items with fewer than
    ``min_words`` words are found only where all of them stand one after
    another; items without words are left out. Equal items are found each. Repeated documents give repeated rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.xxhash64(F.coalesce(text_column, F.lit(""))).alias("text_key"), F.col(text_column).alias("text")
    )
    kind = texts.schema["doc_id"].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType
    results = spark.createDataFrame(
        [], f"doc_id {kind}, text_key long, item_id {item_kind.simpleString()}, overlap double, near_word long"
    )
    held: list[tuple[object, str]] = []
    chars = 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        held.append((row["item_id"], row["text"]))
        chars += len(row["text"])
        if len(held) == PER_SCAN or chars >= SCAN_CHARS:
            results, held = results.unionByName(_scan(texts, held, overlap, reworded, min_words, item_kind)), []
            chars = 0
    if held:
        results = results.unionByName(_scan(texts, held, overlap, reworded, min_words, item_kind))
    return results


def _scan(texts: DataFrame, held: list, overlap: float, reworded: float, min_words: int, item_kind) -> DataFrame:
    """Compare all texts with one scan's share of the items."""
    spark = texts.sparkSession
    column = pa.array([text for _, text in held])
    hashes, questions = [], []
    for chunk in words.chunks(column, lower=True):
        starts, ends, first = chunk.words(words.ALPHANUMERIC)
        own = chunk.hashes(starts, ends)
        marks = np.flatnonzero(chunk.data == ord("?"))
        for d in range(len(chunk)):
            a, b = first[d], first[d + 1]
            asked = marks[(marks >= chunk.offsets[d]) & (marks < chunk.offsets[d + 1])]
            answer = int(np.searchsorted(starts[a:b], asked[-1])) if len(asked) else b - a
            hashes.append(own[a:b])
            questions.append(answer if answer < b - a else max(int(b - a) - ANSWER, 0))
    known = np.unique(np.concatenate(hashes))
    items = [
        (item_id, numbers(h, known).tolist(), q) for (item_id, _), h, q in zip(held, hashes, questions) if len(h)
    ]
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_key long, item long, overlap double, near_word long"
    names = spark.createDataFrame([(k, i[0]) for k, i in enumerate(items)], f"item long, item_id {item_kind.simpleString()}")
    if not items:
        return spark.createDataFrame([], schema).join(names, "item").select("doc_id", "text_key", "item_id", "overlap", "near_word")
    documents = document_frequencies(texts.select("text"), known)
    found = texts.mapInArrow(_search(known, documents, items, overlap, reworded, min_words), schema)
    return found.join(F.broadcast(names), "item").select("doc_id", "text_key", "item_id", "overlap", "near_word")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that hold items of the benchmark table."""
    return find_benchmark_passages(
        storage.load_table(spark, tables_dir, "documents"), storage.load_table(spark, tables_dir, "benchmark")
    )
