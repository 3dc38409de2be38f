"""Packing documents into fixed-length token sequences with a steady mixture of sources.

Every source is a queue of tokens. Queues are served in turns of ``TURN``
tokens, each when its deficit (its share of all tokens placed so far, less
what it was given) has grown to a turn. What one sequence can't give to a
source therefore comes in one of the next, also across partitions.

On a cluster, running totals give every document its place in its queue and
every turn its time. Turns of neighbouring times form slices of about
``SLICE`` tokens, which tasks pack independently at known positions.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termspark import session
from termspark.llm import pieces, words
from termspark.llm.frames import whole_groups
from termspark.sources import storage

TURN, SLICE = 256, 1 << 20


def _tokenize(definition: str, end: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Token ids of each document, and how many tokens of its source came before it in the same task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, placed = pieces.table(definition), Counter()
        for rows in batches:
            sources = rows.column(1).to_pylist()
            for chunk in words.chunks(rows.column(rows.num_columns - 1), size=1 << 20):
                starts, ends, first = chunk.words(words.NOT_SPACE)
                at = table.find(chunk, starts, ends)
                before = np.concatenate([[0], np.cumsum(table.counts[at])])
                take = np.repeat(table.begins[at] - before[:-1], table.counts[at]) + np.arange(before[-1])
                ids = np.insert(table.ids[take], before[first[1:]], end).astype(f"<u{width}")
                counts = np.diff(before[first]) + 1
                begins = np.concatenate([[0], np.cumsum(counts)])
                place = np.empty(len(chunk), np.int64)
                for d, n in enumerate(counts.tolist()):
                    source = sources[chunk.first + d]
                    place[d] = placed[source]
                    placed[source] += n
                binary = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(chunk), [None, pa.py_buffer(begins * width), pa.py_buffer(ids)]
                )
                yield words.batch(
                    rows, chunk, {"place": place, "doc_tokens": counts, "ids": binary.cast(pa.binary())}
                )

    return run


def _pack(length: int, width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, begins in whole_groups(frames, ["slice"]):
            for a, b in zip(begins[:-1], begins[1:]):
                yield _pack_slice(frame.iloc[a:b], length, width)

    return run


def _pack_slice(parts: pd.DataFrame, length: int, width: int) -> pd.DataFrame:
    """Lay out the parts of documents of one slice, which come queue by queue."""
    sizes = parts["size"].to_numpy()
    part_begins = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    sources = pd.factorize(parts["source"])[0]
    queued = np.bincount(sources, sizes).astype(np.int64)
    queue_begins = np.cumsum(queued) - queued

    # Turns of all queues, ordered by the time at which the queue's deficit reaches them.
    turns = -(-queued // TURN)
    queue = np.repeat(np.arange(len(queued)), turns)
    number = np.arange(turns.sum()) - np.repeat(np.cumsum(turns) - turns, turns)
    turn_begins = queue_begins[queue] + number * TURN
    turn_sizes = np.minimum(TURN, (queue_begins + queued)[queue] - turn_begins)
    order = np.lexsort((queue, (number + 0.5) / turns[queue]))
    position = np.empty(len(order), np.int64)
    position[order] = parts["begin"].iloc[0] + np.cumsum(turn_sizes[order]) - turn_sizes[order]

    # Cut where a part, a turn or a sequence begins.
    room = length - position % length
    cuts = np.unique(np.concatenate([part_begins, turn_begins, (turn_begins + room)[room < turn_sizes]]))
    sizes = np.diff(np.append(cuts, total))
    part = np.searchsorted(part_begins, cuts, "right") - 1
    turn = np.searchsorted(turn_begins, cuts, "right") - 1
    position = position[turn] + cuts - turn_begins[turn]

    # Neighbours in a sequence that continue the same document are one piece.
    new = np.ones(len(cuts), bool)
    new[1:] = (part[1:] != part[:-1]) | (position[1:] != position[:-1] + sizes[:-1]) | (position[1:] % length == 0)
    sizes = np.add.reduceat(sizes, np.flatnonzero(new))
    cuts, part, position = cuts[new], part[new], position[new]

    data = np.frombuffer(b"".join(parts["ids"]), f"<u{width}").astype("<u4")
    crc = [zlib.crc32(data[x : x + n]) for x, n in zip(cuts.tolist(), sizes.tolist())]
    chosen = parts.iloc[part]
    return pd.DataFrame(
        {
            "doc_id": chosen["doc_id"].array,
            "start": chosen["skipped"].to_numpy() + cuts - part_begins[part],
            "length": sizes,
            "ids_crc32": crc,
            "doc_tokens": chosen["doc_tokens"].to_numpy(),
            "sequence_id": position // length,
            "offset": position % length,
            "source": chosen["source"].array,
        }
    )


def pack(
    docs: DataFrame,
    definition: str,
    end: int = 1,
    length: int = 2048,
    shares: dict[str, float] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Pack the tokens of all documents into sequences of ``length`` tokens.

    ``definition`` is the content of a tokenizer's JSON file whose tokens
    never span ASCII white space. A document is its token ids, then ``end``.
    ``shares`` gives the wanted share of tokens of each source; without it, or
    for a source not named, it is the source's share of all tokens, so that
    all queues end together. Every token is placed once; only the last
    sequence can be shorter.

    Returns one row per piece of a document: ``doc_id``, ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and ``source``.

    A null or empty text is just ``end``. Rows without a source share one
    queue, ``""``. Repeated rows are packed each; rows without an id too.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"),
        F.spark_partition_id().alias("task"),
        F.col(text_column).alias("text"),
    )
    kind = texts.schema["doc_id"].dataType.simpleString()
    # Ids are kept in two bytes where the vocabulary allows it.
    width = 2 if max(Tokenizer.from_str(definition).get_vocab_size(), end) < 1 << 16 else 4
    tokens = storage.stored(
        texts.mapInArrow(
            _tokenize(definition, end, width),
            f"doc_id {kind}, source string, task int, place long, doc_tokens long, ids binary",
        ),
        "tokens",
    )

    tasks = tokens.groupBy("source", "task").agg(F.sum("doc_tokens").alias("n"))
    before = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("source", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    queues = tokens.groupBy("source").agg(F.sum("doc_tokens").alias("queued"))
    wanted = F.lit(None).cast("double")
    if shares:
        wanted = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("source")].cast("double")
    total = queues.agg(F.sum("queued")).first()[0]
    # Tokens that a queue gives to each slice, and the same in whole turns.
    per_slice = SLICE * F.coalesce(wanted, F.col("queued") / F.lit(total))
    queues = queues.select("source", per_slice.alias("per_slice"))
    queues = queues.withColumn("unit", TURN * F.greatest(F.lit(1), F.floor(F.col("per_slice") / TURN)))
    # These tables are small. Stored, their size is known, and Spark sends them to the tokens instead of moving those.
    queues = storage.stored(tasks.join(queues, "source"), "queues")

    phase = F.pmod(F.xxhash64("source"), F.lit(1000)) / 1000
    first, last = F.col("first"), F.col("first") + F.col("doc_tokens")
    parts = (
        tokens.join(queues, ["source", "task"])
        .withColumn("first", F.col("earlier") + F.col("place"))
        .withColumn("k", F.explode(F.sequence(F.floor(first / F.col("unit")), F.floor((last - 1) / F.col("unit")))))
        .withColumn("from", F.greatest(first, F.col("k") * F.col("unit")))
        .withColumn("size", F.least(last, (F.col("k") + 1) * F.col("unit")) - F.col("from"))
        .withColumn("skipped", F.col("from") - first)
        .withColumn("slice", F.floor((F.col("k") + phase) * F.col("unit") / F.col("per_slice")))
    )
    slices = parts.groupBy("slice").agg(F.sum("size").alias("n"))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = storage.stored(
        slices.select("slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin")), "slices"
    )
    return (
        parts.join(slices, "slice")
        .select(
            "doc_id", "source", "slice", "begin", "from", "size", "skipped", "doc_tokens",
            F.expr(f"substring(ids, cast({width} * skipped + 1 as int), cast({width} * size as int))").alias("ids"),
        )
        .repartition("slice")
        .sortWithinPartitions("slice", "source", "from")
        .mapInPandas(
            _pack(length, width),
            f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long,"
            " source string",
        )
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens, with the 49,000-entry word vocabulary in the folder ``tokenizers``."""
    definition = pieces.tokenizer_file(tokenizers, "word_bpe_49k.json")
    return pack(storage.load_table(spark, tables_dir, "documents"), definition)
