"""The probability of every next word, from counted n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termspark.operators.ngrams import select_untagged
from termspark.sources import storage

#: What is taken from each count and given to words not seen after a context.
DISCOUNT = 0.75


def language_model(ngrams: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """``(corpus, n, context, next_word, probability, backoff)`` of every untagged n-gram, by absolute discounting.

    A context keeps ``discount`` of each of its counts for its ``backoff``,
    the weight of the same context without its first word. The empty context
    falls back on all words of the corpus alike. A context that no n-gram has
    passes on everything. So the probabilities of all words after a context
    add up to 1.

    N-grams whose term doesn't have n words, and those counted less than once
    in all, are left out.
    """
    rows = select_untagged(ngrams).select("corpus", "n", F.split("term", " ", -1).alias("words"), "term_frequency")
    counts = rows.where(F.size("words") == F.col("n")).groupBy("corpus", "words").agg(F.sum("term_frequency").alias("count"))
    counts = counts.where("count >= 1").select(
        "corpus",
        F.slice("words", 1, F.size("words") - 1).alias("context"),
        F.element_at("words", -1).alias("next_word"),
        "count",
    )
    counts = storage.stored(counts, "ngram-counts")
    contexts = counts.groupBy("corpus", "context").agg(
        F.sum("count").alias("total"), (discount * F.count(F.lit(1)) / F.sum("count")).alias("backoff")
    )
    kept = F.col("count") - discount

    # Every word's probability without context; one row a corpus says how likely unseen words are.
    words = counts.select("corpus", F.explode(F.array_append("context", F.col("next_word"))).alias("word")).distinct()
    empty = contexts.where(F.size("context") == 0).select("corpus", "total", "backoff")
    corpora = words.groupBy("corpus").agg(F.count(F.lit(1)).alias("vocabulary")).join(empty, "corpus", "left")
    alone = counts.where(F.size("context") == 0).select("corpus", "next_word", kept.alias("alone"))
    base = F.coalesce(F.col("alone") / F.col("total"), F.lit(0.0)) + F.coalesce("backoff", F.lit(1.0)) / F.col("vocabulary")
    based = (
        counts.join(alone, ["corpus", "next_word"], "left")
        .join(F.broadcast(corpora), "corpus")
        .select("corpus", "context", "next_word", base.alias("base"), "backoff")
    )
    single = based.where(F.size("context") == 0).withColumnRenamed("base", "probability")

    # Each longer n-gram meets the counts of all ends of its context; these few steps are then folded, shortest first.
    size = F.size("context")
    ends = based.where(size > 0).drop("backoff").withColumn("length", F.explode(F.sequence(F.lit(1), size)))
    ends = ends.withColumn("end", F.slice("context", size - F.col("length") + 1, F.col("length")))
    seen = counts.select("corpus", F.col("context").alias("end"), "next_word", kept.alias("kept"))
    steps = ends.join(seen, ["corpus", "end", "next_word"], "left").join(
        contexts.withColumnRenamed("context", "end"), ["corpus", "end"], "left"
    )
    step = F.struct(
        "length",
        F.coalesce(F.col("kept") / F.col("total"), F.lit(0.0)).alias("share"),
        F.coalesce("backoff", F.lit(1.0)).alias("backoff"),
    )
    folded = steps.groupBy("corpus", "context", "next_word").agg(
        F.any_value("base").alias("base"), F.array_sort(F.collect_list(step)).alias("steps")
    )
    longer = folded.select(
        "corpus",
        "context",
        "next_word",
        F.aggregate("steps", F.col("base"), lambda p, s: s["share"] + s["backoff"] * p).alias("probability"),
        F.element_at("steps", -1)["backoff"].alias("backoff"),
    )
    return single.unionByName(longer).select(
        "corpus", (size + 1).alias("n"), F.array_join("context", " ").alias("context"), "next_word", "probability", "backoff"
    )


def ngram_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A smoothed language model of each corpus, from its stored n-gram counts."""
    return language_model(storage.load_table(spark, tables_dir, "ngram_rows"))
