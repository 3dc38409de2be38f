"""Token counts of whole texts with a byte-level BPE tokenizer.

Before the scan, every string of the vocabulary is encoded alone; those that
give one token are known to count as one wherever they stand as a piece. The
scan cuts texts at white space, counts these pieces directly, and leaves
merging to the tokenizer for the others, each distinct one once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termspark import session
from termspark.llm import pieces, words
from termspark.sources import storage

#: White space beyond ASCII, as the tokenizer's split pattern sees it.
WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def whole_tokens(definition: str) -> np.ndarray:
    """Sorted hashes of the vocabulary's strings that encode alone as one token."""
    tokenizer = Tokenizer.from_str(definition)
    ids = range(tokenizer.get_vocab_size())
    texts = [t for t in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False) if t and "\ufffd" not in t]
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    single = pa.array([t for t, e in zip(texts, encoded) if len(e.ids) == 1])
    hashes = [c.hashes(c.offsets[:-1], c.offsets[1:]) for c in words.chunks(single)]
    return np.unique(np.concatenate(hashes))


def _cut(chunk: words.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts where the tokenizer's split pattern always does.

    A word takes one space before it along. Of other white space before a
    word, the last character stands alone; at the end of a text, all white
    space is one piece.
    """
    starts, ends, first = chunk.words(words.NOT_SPACE)
    origin = np.repeat(chunk.offsets[:-1], np.diff(first))
    before = np.maximum(starts - 1, 0)
    begins = starts - ((starts > origin) & (chunk.data[before] == 32)) if len(starts) else starts
    gap = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    gap = np.maximum(gap, origin)
    lone = (begins == starts) & (starts > gap)  # a line break or tab just before the word
    rest = begins - lone
    has_words = np.diff(first) > 0
    tail = chunk.offsets[:-1].copy()
    tail[has_words] = ends[first[1:][has_words] - 1]
    a = np.concatenate([begins, begins[lone] - 1, gap[rest > gap], tail[tail < chunk.offsets[1:]]])
    b = np.concatenate([ends, begins[lone], rest[rest > gap], chunk.offsets[1:][tail < chunk.offsets[1:]]])
    return a, b


def _count(definition: str, single: np.ndarray, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces.table(definition, single)
        special = [t.content.encode() for t in table.tokenizer.get_added_tokens_decoder().values()]
        for rows in batches:
            for chunk in words.chunks(rows.column(rows.num_columns - 1), size=1 << 22):
                a, b = _cut(chunk)
                at = table.find(chunk, a, b)
                owner = np.searchsorted(chunk.offsets, a, "right") - 1
                counts = np.bincount(owner, table.counts[at], len(chunk)).astype(np.int64)
                data = chunk.data.tobytes()
                wide = WIDE_SPACE.search(data.decode("utf-8", "replace")) is not None
                if wide or any(s in data for s in special):
                    # Special strings and wide white space change how white space beside them is cut.
                    for d, (x, y) in enumerate(zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist())):
                        text = data[x:y]
                        if any(s in text for s in special) or WIDE_SPACE.search(text.decode("utf-8", "replace")):
                            counts[d] = len(table.encode([text.decode("utf-8", "replace")])[0])
                yield words.batch(
                    rows,
                    chunk,
                    {"n_bytes": np.diff(chunk.offsets), "n_tokens": counts, "over_limit": counts > limit},
                )

    return run


def count_tokens(
    docs: DataFrame, definition: str, limit: int = 512, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Count the tokens of every text as the tokenizer library does, without added special tokens.

    ``definition`` is the content of the tokenizer's JSON file, for byte-level
    BPE with its usual split pattern. Special strings inside a text count as
    the library's default counts them: one token each.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). Null and
    empty texts have no tokens. Repeated rows get equal results. Other
    columns are ignored.
    """
    session.ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        _count(definition, whole_tokens(definition), limit),
        f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean",
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents with the 50,000-entry byte-level vocabulary in the folder ``tokenizers``."""
    definition = pieces.tokenizer_file(tokenizers, "byte_bpe_50k.json")
    return count_tokens(storage.load_table(spark, tables_dir, "documents"), definition)
