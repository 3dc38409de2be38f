"""Table sinks: replace-whole tables, range layouts and partition overwrites.

A *versioned table* is a folder of complete versions plus a commit log:

    {path}/data-{stamp}/...      one complete copy per write
    {path}/_commits/{stamp}      an empty marker written after the copy is complete

Readers take the greatest committed stamp. A write that fails never writes
its marker, so the stored table stays as it was; a job may therefore read a
table and replace it in the same run. Older versions are kept for readers
still using them; pruning them is a retention policy outside these jobs.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termspark.sources import storage

COMMITS = "_commits"


def _stamp() -> str:
    return f"{int(time.time() * 1000):015d}-{storage.new_token()[:12]}"


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath = storage._jvm_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the latest committed version of a table, or None."""
    names = [n for n in _list_names(spark, f"{path}/{COMMITS}") if not n.startswith(".")]
    return f"{path}/data-{names[-1]}" if names else None


def table_exists(spark: SparkSession, path: str) -> bool:
    return current_version(spark, path) is not None


def read_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The latest committed version of a versioned table."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version of table {path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if fmt == "text":
        reader = reader.option("lineSep", "\n")
    return reader.format(fmt).load(version)


def new_version(path: str) -> tuple[str, str]:
    """A fresh version stamp of a versioned table and the folder to write it to."""
    stamp = _stamp()
    return stamp, f"{path}/data-{stamp}"


def commit(spark: SparkSession, path: str, stamp: str) -> None:
    """Make a completely written version the table's current one."""
    marker_tmp = f"{path}/{COMMITS}/.{stamp}.tmp"
    fs, hmarker = storage._jvm_path(spark, marker_tmp)
    fs.create(hmarker, False).close()
    storage.rename_path(spark, marker_tmp, f"{path}/{COMMITS}/{stamp}")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    max_records_per_file: int | None = None,
    fmt: str = "parquet",
    compression: str | None = None,
    rebalance: bool = True,
) -> str:
    """Create the table if needed and replace all its rows with ``df``.

    The new copy is written completely before it is committed, so a failed
    write leaves the stored table unchanged. ``fmt`` is any Spark file
    format (Parquet by default; ``text``, ``json``). With ``rebalance`` rows are
    shuffled by the partition columns first, which gives fewer files.
    """
    spark = df.sparkSession
    stamp, version = new_version(path)
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if compression:
        writer = writer.option("compression", compression)
    try:
        writer.format(fmt).save(version)
    except Exception:
        storage.remove_own_path(spark, version)
        raise
    commit(spark, path, stamp)
    return version


def range_bucket(value: Column, start: int, end: int, interval: int) -> Column:
    """``start + ((v - start) div interval) * interval`` in ``[start, end)``; null otherwise."""
    v = value.cast("long")
    return F.when(
        (v >= start) & (v < end), F.lit(start) + F.floor((v - start) / interval).cast("long") * interval
    ).cast("int")


def write_range_partitioned(
    df: DataFrame,
    path: str,
    field: str = "token_count",
    start: int = 1,
    end: int = 6,
    interval: int = 1,
) -> str:
    """Replace a table laid out by integer ranges of ``field``.

    ``end`` is exclusive; null and out-of-range values share an overflow
    partition (the null bucket). The layout column is ``{field}_range``.
    """
    bucket = f"{field}_range"
    laid_out = df.withColumn(bucket, range_bucket(F.col(field), start, end, interval))
    return write_table(laid_out, path, partition_by=[bucket])


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], rebalance: bool = True) -> None:
    """Replace only the partitions present in ``df``; others stay untouched.

    Spark stages the new files and moves each partition into place at job
    commit, so a failed or repeated run leaves a consistent dataset. With
    ``rebalance`` rows are first shuffled by the partition columns, so each
    partition gets few files (adaptive execution still splits a very large
    one); input already clustered by those columns, such as one shard file
    per corpus and order, can skip that shuffle.
    """
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


# --- append-only tables ------------------------------------------------------------
#
#     {path}/batch-{stamp}/...     one appended batch
#     {path}/_commits/{stamp}      written after the batch is complete
#
# Readers see the union of committed batches; a batch whose writer stopped
# before committing is ignored.


def _committed(spark: SparkSession, path: str) -> list[str]:
    return [n for n in _list_names(spark, f"{path}/{COMMITS}") if not n.startswith(".")]


def append_batch(parts: dict[str, DataFrame], path: str) -> str:
    """Write a new batch of an append-only table, one subfolder per part, and commit all parts at once."""
    spark = next(iter(parts.values())).sparkSession
    stamp = _stamp()
    batch = f"{path}/batch-{stamp}"
    try:
        for name, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{batch}/{name}")
    except Exception:
        storage.remove_own_path(spark, batch)
        raise
    commit(spark, path, stamp)
    return batch


def read_appended(spark: SparkSession, path: str, schema: T.StructType, part: str = "rows") -> DataFrame:
    """The union of one part of all committed batches of an append-only table."""
    batches = [f"{path}/batch-{s}/{part}" for s in _committed(spark, path)]
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*batches)
