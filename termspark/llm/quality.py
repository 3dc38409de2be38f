"""Quality rules for documents, with boilerplate found by counting lines across documents.

One scan measures every text and hashes its lines. Lines that many different
documents of one host carry are boilerplate; a document that has little else
is rejected. Only line hashes are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termspark import session
from termspark.llm import words
from termspark.llm.near_duplicates import near_duplicates
from termspark.llm.words import U64
from termspark.sources import storage

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
#: A text needs this many words, and at most this percentage of them in repeated five-word windows.
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
#: Each line is sampled by this many of its three-word windows, so that an edited line still resembles the original.
SAMPLES = 4


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for chunk in words.chunks(rows.column(rows.num_columns - 1)):
            n = len(chunk)
            starts, ends, first = chunk.words(words.NOT_SPACE)
            hashes = chunk.hashes(starts, ends)
            n_words = np.diff(first)

            runs, at, begins = words.windows(hashes, first, 5, whole=False)
            owner = np.repeat(np.arange(n), np.diff(begins)).astype(U64)
            _, which, times = np.unique(words.mix(runs + words.mix(owner + U64(1))), return_inverse=True, return_counts=True)
            repeated = np.zeros(len(starts) + 1, np.int64)
            for k in range(5):
                repeated[at[times[which] > 1] + k] = 1
            repeated = np.concatenate([[0], np.cumsum(repeated)])

            begin, end, line_first = chunk.lines()
            a, b = np.searchsorted(starts, begin), np.searchsorted(starts, end)
            filled = b > a
            line_owner = np.repeat(np.arange(n), np.diff(line_first))[filled]
            exact = chunk.hashes(begin[filled], end[filled])
            distinct = np.unique(np.stack([line_owner.astype(U64), exact]), axis=1)[0].astype(np.int64)
            n_lines = np.bincount(line_owner, minlength=n)

            # A line's key: its words in lower case and their order, whatever the white space.
            lowered = words.Chunk(chunk.first, words.LOWER[chunk.data], chunk.offsets).hashes(starts, ends)
            place = np.arange(len(starts)) - np.repeat(a[filled], (b - a)[filled])
            keys = words.mix(lowered + place.astype(U64) * words._WEIGHTS[0])
            keys = np.add.reduceat(keys, a[filled]) if filled.any() else np.empty(0, U64)
            line_starts = np.append(a[filled], len(starts))
            runs, _, begins = words.windows(lowered, line_starts, 3, whole=True)
            samples = np.empty((len(keys), SAMPLES), np.uint32)
            for k in range(SAMPLES if len(keys) else 0):
                samples[:, k] = np.minimum.reduceat(runs * words._WEIGHTS[k], begins[:-1]).astype(np.uint32)
            samples = words.lists(samples.view(np.int32).ravel(), np.arange(len(keys) + 1) * SAMPLES)
            number = (np.arange(len(begin)) - np.repeat(line_first[:-1], np.diff(line_first)))[filled]
            line_begins = np.concatenate([[0], np.cumsum(n_lines)])
            yield words.batch(
                rows,
                chunk,
                {
                    "n_words": n_words,
                    "word_chars": chunk.count(((chunk.data & 0xC0) != 0x80) & words.NOT_SPACE[chunk.data]),
                    "n_symbols": chunk.count(SYMBOLS[chunk.data]),
                    "n_dup_lines": n_lines - np.bincount(distinct, minlength=n),
                    "n_repeat_words": np.diff(repeated[first]),
                    "line_keys": words.lists(keys.view(np.int64), line_begins),
                    "line_words": words.lists((b - a)[filled].astype(np.int64), line_begins),
                    "line_numbers": words.lists(number, line_begins),
                    "line_samples": pa.ListArray.from_arrays(pa.array(line_begins, pa.int32()), samples),
                },
            )


def _boilerplate(measured: DataFrame, texts: DataFrame, min_documents: int) -> DataFrame:
    """The lines, by host, that enough different documents carry; a family of near copies is one."""
    different = measured.select("host", "text_key", "line_keys", "line_samples").dropDuplicates(["host", "text_key"])
    common = (
        different.select("host", F.explode(F.array_distinct("line_keys")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") > min_documents)
    )
    common = storage.stored(common, "common-lines")

    # Documents with common lines: these lines, and samples of all lines and of the others.
    lines = different.select("host", "text_key", F.explode(F.arrays_zip("line_keys", "line_samples")).alias("l"))
    lines = lines.select("host", "text_key", F.col("l.line_keys").alias("line"), F.col("l.line_samples").alias("samples"))
    is_common = F.col("documents").isNotNull()
    sharing = (
        lines.join(common, ["host", "line"], "left")
        .groupBy("host", "text_key")
        .agg(
            F.collect_set(F.when(is_common, F.col("line"))).alias("lines"),
            F.array_distinct(F.flatten(F.collect_list("samples"))).alias("samples"),
            F.flatten(F.collect_list(F.when(~is_common, F.col("samples")))).alias("rare"),
        )
        .where(F.size("lines") > 0)
    )
    sharing = storage.stored(sharing, "sharing")
    known = (
        sharing.select("host", F.explode("samples").alias("sample"))
        .groupBy("host", "sample")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > min_documents)
    )
    known = storage.stored(known, "known-samples")
    own = (
        sharing.select("host", "text_key", F.explode("rare").alias("sample"))
        .join(known, ["host", "sample"], "left")
        .groupBy("host", "text_key")
        .agg(F.count("n").alias("known"), F.count(F.lit(1)).alias("all"))
        .where(4 * F.col("known") < F.col("all"))
        .select("host", "text_key")
    )
    own = storage.stored(own, "own-text")
    # Only documents without lines of their own can be near copies.
    alike = sharing.join(own, ["host", "text_key"], "left_anti").select("host", "text_key", F.lit(True).alias("alike"))
    alike = storage.stored(alike, "without-own-text")
    compared = texts.join(alike.select("text_key").distinct(), "text_key", "left_semi")
    families = near_duplicates(compared, width=5, percent=80, id_column="text_key")
    families = families.select(F.col("doc_id").alias("text_key"), "component_id").distinct()
    voice = F.when(F.col("alike"), F.col("component_id")).otherwise(F.col("text_key"))
    return (
        sharing.join(alike, ["host", "text_key"], "left")
        .join(families, "text_key", "left")
        .select("host", F.explode("lines").alias("line"), voice.alias("voice"))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("different"))
        .join(common, ["host", "line"])
        .where((F.col("different") > min_documents) & (10 * F.col("different") >= F.col("documents")))
        .select("host", "line")
    )


def judge(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    min_documents: int = 10,
    max_removed: float = 0.8,
) -> DataFrame:
    """Measure every document and decide which to keep.

    A document fails the base rules if it has fewer than 10 words, or more
    than 20% of its words in five-word windows that occur twice in it.

    Boilerplate are the lines that more than ``min_documents`` documents of a
    host carry, however large the host. Copies of a text count once, and so does
    a family of near copies (80% of their five-word shingles), but for those
    with lines of their own: lines that few others have and that aren't edited
    versions of others' lines. Lines aren't boilerplate if families leave
    fewer than a tenth of their documents, as a few near copies are always
    edited beyond recognition. A document is depleted if
    boilerplate makes up more than ``max_removed`` of its words, or leaves
    fewer than 10.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``kept``, ``text_key`` (hash of the text), and ``removed_lines``: numbers,
    from 0, of the boilerplate lines.

    Null and empty texts have no words and fail. Rows without a host share
    one. Repeated rows get equal results. Other columns are ignored.
    """
    session.ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"),
        F.xxhash64(text).alias("text_key"),
        F.monotonically_increasing_id().alias("row"),
        text.alias("text"),
    )
    schema = ", ".join(f"{n} {t}" for n, t in texts.drop("text").dtypes) + (
        ", n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
        ", line_keys array<long>, line_words array<long>, line_numbers array<long>"
        ", line_samples array<array<int>>"
    )
    measured = storage.stored(texts.mapInArrow(_measure, schema), "measured")

    boilerplate = storage.stored(_boilerplate(measured, texts.select("text_key", "text"), min_documents), "boilerplate")
    removed = (
        measured.select("row", "host", F.explode(F.arrays_zip("line_keys", "line_words", "line_numbers")).alias("l"))
        .select("row", "host", F.col("l.line_keys").alias("line"), "l.line_words", "l.line_numbers")
        .join(boilerplate, ["host", "line"])
        .groupBy("row")
        .agg(F.sum("line_words").alias("removed_words"), F.sort_array(F.collect_list("line_numbers")).alias("removed_lines"))
    )
    words_left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    depleted = (words_left < MIN_WORDS) | (words_left < (1 - max_removed) * F.col("n_words"))
    return measured.join(removed, "row", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        "text_key",
        F.coalesce("removed_lines", F.array().cast("array<bigint>")).alias("removed_lines"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return judge(storage.load_table(spark, tables_dir, "documents"))
