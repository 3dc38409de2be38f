"""Where jobs keep what they write, and how tables are replaced safely.

Outputs live under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system); a job never writes to a machine-local folder.
``termspark.warehouse`` may name another shared root for stored tables.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "termspark.warehouse"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    On a cluster it must be set (``spark.checkpoint.dir``, or
    ``setCheckpointDir``); only a single-machine ``local`` session without
    one gets a fresh folder of its own in the system's temporary directory.
    """
    sc = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or _LOCAL_ROOTS.get(sc.applicationId)
        or sc.getCheckpointDir()
    )
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder that every executor shares"
            )
        root = tempfile.mkdtemp(prefix="termspark-checkpoints-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root of stored tables: ``termspark.warehouse`` or a folder under the checkpoint root."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    return (root or checkpoint_root(spark) + "/termspark").rstrip("/")


def dataset_key(path: str) -> str:
    """A short stable key for an input folder, to keep outputs of different inputs apart."""
    return hashlib.md5(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Stored location of an output table derived from the tables in ``tables_dir``."""
    return f"{warehouse_root(spark)}/{dataset_key(tables_dir)}/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    Like ``checkpoint()``, this cuts the lineage and survives lost executors;
    as Parquet it is compact, and later steps read only the columns they use.
    """
    path = f"{checkpoint_root(df.sparkSession)}/scratch/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """True if a file-system glob matches at least one path."""
    fs, hpath = _jvm_path(spark, pattern)
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run created itself (staging copies only)."""
    fs, hpath = _jvm_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    fs, hsrc = _jvm_path(spark, src)
    _, hdst = _jvm_path(spark, dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(hsrc, hdst))


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_token() -> str:
    return uuid.uuid4().hex
