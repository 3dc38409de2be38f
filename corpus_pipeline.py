"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns the pieces of packed sequences.
Operators decide on ids and text hashes; a stage applies their decisions to
the texts with one join. Further columns, whatever their names, pass through
unchanged. Of repeated rows, one stays. Documents without a text fail the
quality rules. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termspark.llm import decontamination, near_duplicates, packing, quality, secrets
from termspark.llm.pieces import tokenizer_file
from termspark.sources import storage


def _keyed(docs: DataFrame) -> DataFrame:
    """Whole documents, so that no column's name matters, and the key of their decisions: a hash of id and text."""
    return docs.select(F.xxhash64("doc_id", F.xxhash64(F.coalesce("text", F.lit("")))).alias("key"), F.struct("*").alias("doc"))


def _decisions(decided: DataFrame, *columns: Column) -> DataFrame:
    """One decision for each id and text. Stored, so that Spark knows if it is small enough to send to the texts."""
    keyed = decided.select(F.xxhash64("doc_id", "text_key").alias("key"), *columns)
    return storage.stored(keyed.dropDuplicates(["key"]), "decisions")


def _with_text(keyed: DataFrame, text: Column, docs: DataFrame) -> DataFrame:
    """Documents with a changed text, and their length with it."""
    changed = F.col("doc").withField("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return keyed.select(changed.alias("doc")).select("doc.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, without their boilerplate lines."""
    judged = quality.judge(docs).where("kept")
    kept = _keyed(docs).join(_decisions(judged, F.col("removed_lines")), "key")
    lines = F.filter(F.split("doc.text", "\n"), lambda _, i: ~F.array_contains("removed_lines", i.cast("bigint")))
    text = F.when(F.size("removed_lines") > 0, F.array_join(lines, "\n")).otherwise(F.col("doc.text"))
    return _with_text(kept, text, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% or more of its five-word shingles."""
    groups = near_duplicates.near_duplicates(docs, width=5, percent=80)
    kept = _keyed(docs).join(_decisions(groups.where("kept")), "key")
    return kept.dropDuplicates(["key"]).select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold items of the benchmark."""
    found = decontamination.find_benchmark_passages(docs, storage.load_table(spark, sf_dir, "benchmark"))
    return _keyed(docs).join(_decisions(found), "key", "left_anti").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    found = secrets.find_secrets(docs).where(F.size("found") > 0)
    marked = _keyed(docs).join(_decisions(found, F.col("found")), "key", "left")
    text = F.when(F.col("found").isNotNull(), secrets.redact(F.col("doc.text"), F.col("found"))).otherwise(F.col("doc.text"))
    return _with_text(marked, text, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, each a mixture of all sources."""
    return packing.pack(docs, tokenizer_file(None, "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next reads it."""
    docs = storage.load_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = storage.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
