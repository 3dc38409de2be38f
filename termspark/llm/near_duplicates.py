"""Near-duplicate documents by MinHash banding, checked on full shingle sets.

1. One scan turns every text into its set of word shingles and keeps a
   small digest: set size, set hash, band hashes and a signature. Documents
   with equal sets share a node from here on, so large groups of copies
   cost one row.
2. Nodes that share a band are compared by signature with a few leaders of
   that band; connected components of the result are *candidate groups*.
   Every link lies inside one group.
3. Texts of nodes in groups are read again and compared on full sets, in
   blocks of bounded size. A few bits for each node keep other texts from
   being shuffled. Each block emits at most one link per node, not
   all pairs.

   Bands and groups of more than one block are compared with a few leaders
   first. Only what the leaders leave open is then compared pair by pair.
4. Connected components of the confirmed links are the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termspark import session
from termspark.llm import words
from termspark.llm.frames import whole_groups
from termspark.llm.words import U64
from termspark.operators.components import connected_components
from termspark.sources import storage

HASHES = 256
SIGNATURE_BYTES = 128
#: Signature similarity at which a leader stands for a node, and at which a node joins a leader's group.
COVERED, ATTACHED = 0.75, 0.5
#: Shingles compared in one block, and nodes of a band compared in one block.
BLOCK_SHINGLES, BLOCK_NODES = 1 << 17, 1 << 11
#: Nodes of a large band or group that all its others are compared with first.
LEADERS = 16

_rng = np.random.default_rng(7)
_MULTIPLY = _rng.integers(1, 2**64, HASHES, dtype=U64) | U64(1)
_ADD = _rng.integers(0, 2**64, HASHES, dtype=U64)


def band_rows(similarity: float, miss: float = 1e-4) -> int:
    """The most minima per band at which a pair of this similarity shares no band with probability <= ``miss``."""
    fits = [r for r in range(1, 17) if (1 - similarity**r) ** (HASHES // r) <= miss]
    return max(fits, default=1)


def _sets(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk of texts: all distinct shingle hashes, text by text, and where each text's begin."""
    for chunk in words.chunks(column, lower=True):
        starts, ends, first = chunk.words(words.NOT_SPACE)
        shingles, _, begins = words.windows(chunk.hashes(starts, ends), first, width, whole=True)
        sets = [np.unique(shingles[a:b]) for a, b in zip(begins[:-1], begins[1:])]
        yield np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _digest(width: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    bands = HASHES // rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for items, begins in _sets(batch.column(2), width):
                sizes = np.diff(begins)
                full = sizes > 0
                firsts = begins[:-1][full]
                minima = np.empty((len(firsts), HASHES), U64)
                hashed = np.empty_like(items)
                if len(firsts):
                    node = np.add.reduceat(words.mix(items ^ U64(0xA5A5A5A5)), firsts)
                    for k in range(HASHES):
                        np.multiply(items, _MULTIPLY[k], out=hashed)
                        np.add(hashed, _ADD[k], out=hashed)
                        minima[:, k] = np.minimum.reduceat(hashed, firsts)
                else:
                    node = np.empty(0, U64)
                minima = words.mix(minima)
                keys = (minima[:, : bands * rows].reshape(-1, bands, rows) * words._WEIGHTS[:rows]).sum(2, dtype=U64)
                keys = words.mix(keys + np.arange(bands, dtype=U64))
                where = np.flatnonzero(full)
                at = np.full(len(sizes), -1)
                at[where] = np.arange(len(where))
                take = pa.array(at, mask=at < 0)
                signature = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(SIGNATURE_BYTES), len(where), [None, pa.py_buffer(minima[:, :SIGNATURE_BYTES].astype(np.uint8).tobytes())]
                ).cast(pa.binary())
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(where) + 1) * bands, pa.int32()), pa.array(keys.view(np.int64).ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(sizes)),
                        batch.column(1).slice(done, len(sizes)),
                        pa.array(sizes),
                        pa.array(node.view(np.int64)).take(take),
                        lists.take(take),
                        signature.take(take),
                    ],
                    ["doc_id", "text_key", "n_shingles", "node", "bands", "signature"],
                )
                done += len(sizes)

    return run


def _attach(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within each band's nodes, tie every node to leaders with a similar signature.

    If two nodes are linked and a leader covers one, the other is similar
    enough to that leader to be attached too; so both end in one group.
    """
    for frame, begins in whole_groups(frames, ["band", "i", "j"]):
        nodes = frame["node"].to_numpy()
        signatures = np.frombuffer(b"".join(frame["signature"]), np.uint8).reshape(-1, SIGNATURE_BYTES)
        u, v = [], []
        first = np.repeat(begins[:-1], np.diff(begins))
        rest, root = np.arange(len(frame)), np.arange(len(frame))
        while len(rest):
            leader = first[rest]
            alike = (signatures[rest] == signatures[leader]).mean(1)
            # Nodes that are tied already, through an earlier leader, need no second edge.
            tied = (alike >= ATTACHED) & (root[rest] != root[leader])
            u.append(nodes[leader[tied]])
            v.append(nodes[rest[tied]])
            alone = tied & (root[rest] == rest)
            root[rest[alone]] = root[leader[alone]]
            rest = rest[(alike < COVERED) & (rest != leader)]
            # Each band's first node without a leader leads its next turn.
            _, starts = np.unique(first[rest], return_index=True)
            first[rest] = np.repeat(rest[starts], np.diff(np.append(starts, len(rest))))
        yield pd.DataFrame({"u": np.concatenate(u), "v": np.concatenate(v)})


def _lead(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tie the nodes of large bands to their leaders, which come first in every block.

    A node that no leader covers is given an edge to itself: it has to be compared with others of its kind.
    """
    for frame, begins in whole_groups(frames, ["band", "i", "j"]):
        nodes, leads = frame["node"].to_numpy(), frame["leads"].to_numpy()
        signatures = np.frombuffer(b"".join(frame["signature"]), np.uint8).reshape(-1, SIGNATURE_BYTES)
        for a, b in zip(begins[:-1], begins[1:]):
            rest, u, v = np.arange(a, b), [], []
            for leader in range(a, a + int(leads[a:b].sum())):
                if leader not in rest:
                    continue
                alike = (signatures[rest] == signatures[leader]).mean(1)
                tied = rest[(alike >= ATTACHED) & (rest != leader)]
                u.append(np.full(len(tied), nodes[leader]))
                v.append(nodes[tied])
                rest = rest[alike < COVERED]
            u, v = np.concatenate([*u, nodes[rest]]), np.concatenate([*v, nodes[rest]])
            yield pd.DataFrame({"band": frame["band"].iloc[a], "u": u, "v": v})


def _confirm(percent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Within each block, find the nodes connected by links of those that lead, comparing whole sets exactly."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, begins in whole_groups(frames, ["group", "i", "j"]):
            u, v = [], []
            for a, b in zip(begins[:-1], begins[1:]):
                if b - a < 2:
                    continue
                nodes = frame["node"].to_numpy()[a:b]
                sets = [np.frombuffer(s, U64) for s in frame["shingles"].iloc[a:b]]
                sizes = np.array([len(s) for s in sets])
                firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                names, items = np.unique(np.concatenate(sets), return_inverse=True)
                present = np.zeros(len(names), bool)
                label = np.arange(b - a)
                for k in range(min(int(frame["leads"].iloc[a:b].sum()), b - a - 1)):
                    own = items[firsts[k] : firsts[k] + sizes[k]]
                    present[own] = True
                    common = np.add.reduceat(present[items[firsts[k] :]], firsts[k:] - firsts[k], dtype=np.int64)
                    present[own] = False
                    linked = 100 * common >= percent * (sizes[k] + sizes[k:] - common)
                    joined = np.unique(label[k:][linked])
                    if len(joined) > 1:
                        label[np.isin(label, joined)] = joined[0]
                        if not label.any():
                            break
                tied = label != np.arange(b - a)
                u.append(nodes[label[tied]])
                v.append(nodes[tied])
            if u:
                yield pd.DataFrame({"u": np.concatenate(u), "v": np.concatenate(v)})

    return run


def _shingles(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for items, begins in _sets(batch.column(batch.num_columns - 1), width):
                n = len(begins) - 1
                sets = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), n, [None, pa.py_buffer((begins * 8).tobytes()), pa.py_buffer(items.tobytes())]
                ).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(done, n) for c in batch.columns[:-1]), sets], [*batch.schema.names[:-1], "shingles"]
                )
                done += n

    return run


def _pairs(settled: Column, open_: Column, leads: Column) -> Column:
    """Pairs of blocks (i, j) in which a node takes part.

    Nodes that lead are dealt over ``open_`` blocks and meet every node of
    their key; the others, over ``settled`` blocks, meet only those that lead.
    """
    place, n = F.xxhash64("node"), settled + open_
    own = F.when(leads, settled + F.pmod(place, open_)).otherwise(F.pmod(place, F.greatest(settled, F.lit(1))))
    first = F.when(leads, F.lit(0).cast("long")).otherwise(settled)
    others = F.filter(F.sequence(first, n - 1), lambda b: (b != own) | (n == 1))
    return F.transform(others, lambda b: F.struct(F.least(own, b).alias("i"), F.greatest(own, b).alias("j")))


def _with_leaders(blocks: Column, leads: Column) -> Column:
    """One block for each node, and all blocks of its key for a leader."""
    own = F.array(F.pmod(F.xxhash64("node"), blocks))
    places = F.when(leads, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(own)
    return F.transform(places, lambda b: F.struct(b.alias("i"), b.alias("j")))


def _choose_leaders(df: DataFrame, key: str) -> DataFrame:
    """Mark a few nodes of each key, whatever their order."""
    order = Window.partitionBy(key).orderBy(F.xxhash64("node"), "node")
    chosen = df.select(key, "node").withColumn("n", F.row_number().over(order)).where(F.col("n") <= LEADERS)
    chosen = chosen.select(key, "node", F.lit(True).alias("leads"))
    return df.join(chosen, [key, "node"], "left").withColumn("leads", F.coalesce("leads", F.lit(False)))


def _dealt(df: DataFrame, key: str) -> DataFrame:
    """Bring the nodes of each block together, those that lead first."""
    return (
        df.select("*", F.explode("places").alias("place"))
        .select("*", "place.i", "place.j")
        .drop("places", "place")
        .repartition(key, "i", "j")
        .sortWithinPartitions(key, "i", "j", F.desc("leads"), "node")
    )


def _candidates(nodes: DataFrame) -> DataFrame:
    """Edges between nodes that share a band and resemble each other; linked nodes are always connected by them."""
    banded = nodes.select("node", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sizes = storage.stored(sizes, "bands")
    blocks = F.ceil(F.col("n") / BLOCK_NODES)
    signatures = nodes.select("node", "signature")
    everyone = F.lit(True)

    def attach(shared: DataFrame) -> DataFrame:
        places = _pairs(F.lit(0).cast("long"), blocks, everyone)
        shared = shared.select("band", "node", everyone.alias("leads"), places.alias("places")).join(signatures, "node")
        return _dealt(shared, "band").mapInPandas(_attach, "u long, v long")

    large = sizes.where(F.col("n") > BLOCK_NODES)
    if large.isEmpty():
        return attach(banded.join(sizes, "band"))
    led = _choose_leaders(banded.join(large, "band"), "band")
    led = led.select("band", "node", "leads", _with_leaders(blocks, F.col("leads")).alias("places"))
    led = _dealt(led.join(signatures, "node"), "band").mapInPandas(_lead, "band long, u long, v long")
    led = storage.stored(led, "led")
    rest = led.where("u = v").select("band", F.col("u").alias("node")).distinct()
    rest = rest.join(rest.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "band")
    small = banded.join(sizes.where(F.col("n") <= BLOCK_NODES), "band")
    return attach(small.unionByName(rest)).unionByName(led.where("u != v").select("u", "v"))


def _may_hold(keys: DataFrame, key: str) -> Callable[[Column], Column]:
    """A test that all ``keys`` pass, and at most one in 16 others; it takes two to four bytes for each of them.

    ``keys`` are hashes: their lowest bits are looked up in a bitmap.
    """
    size = 1 << max(15, (16 * keys.count() - 1).bit_length())
    place = F.col(key).bitwiseAND(F.lit(size - 1)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros((size >> 15, 1 << 12), np.uint8)
    for row in parts.toLocalIterator():
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    bitmap = bitmap.ravel()

    @F.pandas_udf("boolean")
    def known(hashes: pd.Series) -> pd.Series:
        at = hashes.to_numpy() & (size - 1)
        return pd.Series((bitmap[at >> 3] >> (at & 7)) & 1 == 1)

    return known


def _links(grouped: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges that connect exactly the nodes of each group that links connect.

    Texts are read once, and those of nodes in groups shuffled, for their sets.
    """
    blocks_of = lambda shingles: F.ceil(F.coalesce(F.sum(shingles), F.lit(0)) / BLOCK_SHINGLES)
    blocks = grouped.groupBy("group").agg(blocks_of(F.col("n_shingles")).alias("blocks"))
    grouped = storage.stored(grouped.join(blocks, "group"), "groups")
    texts = texts.where(_may_hold(grouped, "text_key")(F.col("text_key")))
    again = grouped.join(
        texts.withColumnRenamed("doc_id", "d"),
        (grouped["text_key"] == texts["text_key"]) & grouped["doc_id"].eqNullSafe(F.col("d")),
    ).select("node", "group", "blocks", "text")
    sets = again.mapInArrow(_shingles(width), "node long, group long, blocks long, shingles binary")
    sets = storage.stored(sets, "sets")
    columns = ["node", "group", "leads", "places", "shingles"]

    def compare(placed: DataFrame) -> DataFrame:
        return _dealt(placed.select(columns), "group").mapInPandas(_confirm(percent), "u long, v long")

    together = F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j")))
    small = sets.where("blocks = 1").withColumns({"leads": F.lit(True), "places": together})
    large = grouped.where("blocks > 1").select("node", "group", "blocks", "n_shingles")
    if large.isEmpty():
        return compare(small)

    of_large = sets.where("blocks > 1").select("node", "shingles")
    led = _choose_leaders(large, "group").withColumn("places", _with_leaders(F.col("blocks"), F.col("leads")))
    led = storage.stored(compare(led.join(of_large, "node")), "led-links")
    # The nodes tied to the leader with most of them are settled; all others are compared with everyone.
    tied = led.select(F.explode(F.array("u", "v")).alias("node"), "u").groupBy("node").agg(F.min("u").alias("leader"))
    large = storage.stored(large.join(tied, "node", "left"), "led-groups")
    found = large.where("leader IS NOT NULL").groupBy("group", "leader").agg(F.count(F.lit(1)).alias("n"))
    found = found.groupBy("group").agg(F.max(F.struct("n", "leader")).alias("found"))
    large = large.join(found, "group", "left").withColumn("leads", ~F.col("leader").eqNullSafe(F.col("found.leader")))
    size = lambda leads: blocks_of(F.when(F.col("leads") == leads, F.col("n_shingles")))
    sizes = large.groupBy("group").agg(size(False).alias("settled"), size(True).alias("open")).where("open > 0")
    rest = large.join(sizes, "group").withColumn("places", _pairs(F.col("settled"), F.col("open"), F.col("leads")))
    return compare(small.select(columns).unionByName(rest.join(of_large, "node").select(columns))).unionByName(led)


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text with fewer than ``width`` words has one shingle, the whole sequence.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, itself included),
    ``kept`` (the document has that id) and ``text_key`` (hash of the text).

    Texts that are null, empty or blank have no shingles and are linked with
    nothing. Repeated rows get one result each, all alike. Rows with equal
    ids and different texts are judged each by its text. A row without an id
    takes part, and gets the smallest id of its group, or null. Other columns
    of the input are ignored. A pair at exactly the threshold goes unnoticed
    with a probability below 1 in 10,000; no reported link is wrong.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("text_key"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    digest = storage.stored(
        texts.mapInArrow(
            _digest(width, band_rows(percent / 100)),
            "doc_id long, text_key long, n_shingles long, node long, bands array<long>, signature binary",
        ),
        "digest",
    )
    nodes = storage.stored(
        digest.where("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.min(F.struct("doc_id", "text_key", "n_shingles")).alias("first"),
            F.min("doc_id").alias("smallest"),
            F.any_value("bands").alias("bands"),
            F.any_value("signature").alias("signature"),
        ),
        "nodes",
    )
    groups = connected_components(_candidates(nodes))
    grouped = groups.select(F.col("id").alias("node"), F.col("component").alias("group")).join(
        nodes.select("node", "first.*"), "node"
    )
    links = _links(grouped, texts, width, percent)
    components = connected_components(links).withColumnRenamed("id", "node")

    linked = storage.stored(components.join(nodes.select("node", "smallest"), "node"), "linked")
    named = linked.groupBy("component").agg(F.min("smallest").alias("least"))
    named = linked.select("node", "component").join(named, "component").select("node", "least")
    named = nodes.select("node", "smallest").join(named, "node", "left")
    named = named.select("node", F.coalesce("least", "smallest").alias("component_id"))
    return (
        digest.select("doc_id", "n_shingles", "node", "text_key")
        .join(named, "node", "left")
        .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
            "text_key",
        )
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(storage.load_table(spark, tables_dir, "documents"), width=3, percent=85)
