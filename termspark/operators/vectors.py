"""Numbered term vectors.

* :func:`numbered_vectors` gives each distinct original term an id and the
  vector of its (recomputed) sanitized form.
* :func:`assign_ids` numbers rows gaplessly from 0 in a column's order
  without a single-partition window: range partitioning, one local row
  index per partition, and per-partition offsets.
* :func:`collapse_copies` folds identical vectors into one *unique* each, so
  that neighbour search runs once per distinct vector and a group of copies
  (however large) never becomes one search group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termspark.functions.text import sanitize
from termspark.sources import storage


def assign_ids(df: DataFrame, order_col: str = "term", partitions: int | None = None) -> DataFrame:
    """Add ``id``: the row's 0-based position in ``order_col`` order (values must be distinct).

    Rows are range-partitioned and sorted, each gets a local index, and the
    layout is checkpointed to the shared checkpoint folder so that counts
    and rows come from the same sampled ranges. The per-partition counts
    (one row per partition) are turned into offsets once and broadcast.
    """
    spark = df.sparkSession
    storage.checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (
        df.repartitionByRange(parts, order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first"))
    # One row per partition (a number we chose), so collecting and broadcasting it is bounded.
    offsets, running = [], 0
    for row in sorted(counts.collect(), key=lambda r: r["_part"]):
        offsets.append((row["_part"], row["_first"], running))
        running += row["_rows"]
    table = spark.createDataFrame(offsets, "_part int, _first long, _offset long")
    numbered = laid_out.join(F.broadcast(table), "_part")
    return numbered.select(
        (F.col("_offset") + F.col("_mono") - F.col("_first")).alias("id"),
        *[F.col(c) for c in df.columns],
    )


def numbered_vectors(terms: DataFrame, embeddings: DataFrame) -> DataFrame:
    """``(id, term, features)``, ids 0.. in code-point order of the terms.

    Terms are sorted and numbered without their vectors, which are attached afterwards.
    """
    vectors = embeddings.where(F.size("embeddings") > 0).select(
        F.col("preprocessed_term").alias("_form"), F.col("embeddings").cast("array<double>").alias("features")
    )
    forms = terms.select("term").distinct().select("term", sanitize(F.col("term")).alias("_form"))
    numbered = assign_ids(forms.join(vectors.select("_form"), "_form"), "term")
    return numbered.join(vectors, "_form").select("id", "term", "features")


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """``(uid, features)``: each distinct vector once, ``uid`` the smallest id holding it."""
    return vectors.groupBy("features").agg(F.min("id").alias("uid")).select("uid", "features")


def collapse_copies(vectors: DataFrame, k: int, path: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fold identical vectors.

    Returns ``uniques (uid, features)`` with ``uid`` the smallest id holding
    that vector, ``members (id, uid)`` for every id, and ``first_ids (uid,
    ids)``: the ``k + 1`` smallest ids of each unique, enough to fill any
    query's hit list from it. The three are read by several later steps, so
    they are stored, in the new folder ``path`` or else with the session's
    intermediate data. Ids find their unique by a 128-bit hash of the vector,
    so that vectors are shuffled only to find the distinct ones. The smallest ids come from a row-number limit that runs
    before the shuffle, so a huge group of copies sends only k + 1 ids per task.
    """
    spark = vectors.sparkSession
    path = path or f"{storage.checkpoint_root(spark)}/scratch/copies-{storage.new_token()}"
    distinct_vectors(vectors).write.parquet(f"{path}/uniques")
    uniques = spark.read.parquet(f"{path}/uniques")
    key = [F.xxhash64(F.lit(seed), "features").alias(f"_key{seed}") for seed in (1, 2)]
    vectors.select("id", *key).join(uniques.select("uid", *key), ["_key1", "_key2"]).select("id", "uid").write.parquet(f"{path}/members")
    by_id = Window.partitionBy("uid").orderBy("id")
    first = spark.read.parquet(f"{path}/members").withColumn("_r", F.row_number().over(by_id)).where(F.col("_r") <= k + 1)
    first.groupBy("uid").agg(F.array_sort(F.collect_list("id")).alias("ids")).write.parquet(f"{path}/first_ids")
    return read_copies(spark, path)


def read_copies(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three tables that :func:`collapse_copies` stored."""
    return tuple(spark.read.parquet(f"{path}/{name}") for name in ("uniques", "members", "first_ids"))
