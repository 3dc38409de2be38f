"""Streaming ingest of shard deliveries.

Shard lines arrive as files in a landing folder; a delivery may come in many
files and over several micro-batches. Each micro-batch appends the lines that
the stored table lacks (:func:`termspark.plans.ingest.new_lines`) and commits
as a whole, so running a batch again after a failure changes nothing. The
stream's checkpoint in the shared folder records which files were applied.

* :func:`stream_ingest_shards` maintains the n-gram table of all shards.
* :func:`stream_corpus_year_totals` maintains what every delivery contributes
  to the (corpus, n, year) totals; only latest deliveries count, so a new one
  retracts its shard's old contribution.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termspark import schemas
from termspark.operators import ngrams as ops
from termspark.plans import ingest
from termspark.sources import shards, storage, tables

CONTRIBUTIONS = T.StructType(
    [
        T.StructField("corpus", T.StringType(), True),
        T.StructField("n", T.IntegerType(), True),
        T.StructField("shard", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
        T.StructField("year", T.LongType(), True),
        T.StructField("term_frequency", T.LongType(), True),
        T.StructField("document_frequency", T.LongType(), True),
    ]
)


def read_deliveries(spark: SparkSession, source: str, files_per_batch: int = 100) -> DataFrame:
    """A stream of shard lines from the Parquet files at ``source`` (a folder or a glob)."""
    return (
        spark.readStream.schema(schemas.SHARD_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def run_until_caught_up(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Apply every available micro-batch with ``apply`` and stop when caught up."""
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Upsert every delivery of the stream into the n-gram table of all shards (quarantine included)."""

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            ingest.upsert_deliveries(batch, table)
        finally:
            batch.unpersist()

    run_until_caught_up(stream, apply, checkpoint)


def stream_ingest_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest shard lines as a stream into the n-gram table of all shards; restarts resume."""
    table = storage.table_path(spark, tables_dir, "stream/shard_ngrams")
    ingest_stream(
        read_deliveries(spark, f"{tables_dir.rstrip('/')}/shard_lines*.parquet"),
        table,
        storage.table_path(spark, tables_dir, "stream/_checkpoints/shard_ngrams"),
    )
    return ingest.read_shard_table(spark, table)


def shard_contributions(applied: DataFrame) -> DataFrame:
    """Per (shard, delivery, corpus, n, year) sums of the valid lines' triples."""
    rows = ops.parse_ngrams(applied, keep=["corpus", "n", "shard", "loaded_at"])
    elements = rows.select(
        "corpus", "n", "shard", "loaded_at", F.inline(F.filter("years", lambda y: y.isNotNull()))
    )
    return elements.groupBy("corpus", "n", "shard", "loaded_at", "year").agg(
        F.sum("term_frequency").alias("term_frequency"),
        F.sum("document_frequency").alias("document_frequency"),
    )


def totals_stream(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append what each micro-batch adds to the yearly totals, with the numbers of the lines it counted."""

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            found = ingest.new_lines(batch, table)
            if found:
                fresh, deliveries = found
                parts = {
                    "contributions": shard_contributions(fresh).select(*CONTRIBUTIONS.fieldNames()),
                    "rows": fresh.select(*ingest.LINE_KEY.fieldNames()),
                    "deliveries": deliveries,
                }
                tables.append_batch(parts, table)
        finally:
            batch.unpersist()

    run_until_caught_up(stream, apply, checkpoint)


def current_totals(spark: SparkSession, table: str) -> DataFrame:
    """(corpus, n, year) totals: the sum over every shard's latest delivery."""
    added = tables.read_appended(spark, table, CONTRIBUTIONS, "contributions")
    current = shards.of_deliveries(added, ingest.current_deliveries(spark, table))
    return current.groupBy("corpus", "n", "year").agg(
        F.sum("term_frequency").alias("term_frequency"),
        F.sum("document_frequency").alias("document_frequency"),
    )


def stream_corpus_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus, order and year totals kept up to date as shard deliveries stream in."""
    table = storage.table_path(spark, tables_dir, "stream/year_contributions")
    totals_stream(
        read_deliveries(spark, f"{tables_dir.rstrip('/')}/shard_lines*.parquet"),
        table,
        storage.table_path(spark, tables_dir, "stream/_checkpoints/year_contributions"),
    )
    return current_totals(spark, table)
