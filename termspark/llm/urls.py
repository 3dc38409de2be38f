"""URL filtering by fixed rules and by rules mined from labelled pages.

FP-growth finds combinations of URL tokens that often come with bad pages.
Those with enough support and confidence become rules, indexed by their
rarest token; a URL is compared only with rules that share this token. Each
distinct set of tokens is judged once. All steps are DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termspark.sources import storage

#: Verdict, host (with its subdomains) and beginning of the path; the longest rule that fits decides.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
BAD = "label:bad"


def host_of(url: Column) -> Column:
    """The lower-cased host: what follows the first ``://``, up to ``/``, ``?`` or ``#``; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens_of(url: Column) -> Column:
    """Distinct tokens: host labels, path segments and parameter names, with every number as ``0``."""
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    marked = lambda mark, parts: F.transform(
        F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(mark), F.regexp_replace(p, "[0-9]+", "0"))
    )
    return F.array_sort(
        F.array_distinct(
            F.concat(
                marked("host:", F.split(host_of(url), r"\.")),
                marked("path:", F.split(path_of(url), "/")),
                marked("query:", F.transform(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1))),
            )
        )
    )


def _token_groups(pages: DataFrame, least: float) -> DataFrame:
    """``(token, tokens)``: tokens on at least ``least`` bad pages; those on exactly the same pages are one group.

    A group is named by its first token. Pages are told apart by their sets of tokens.
    """
    pages_of = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "set")).alias(f"pages{seed}")
    return (
        pages.groupBy(F.col("url_tokens").alias("set"))
        .agg(F.count_if("bad").alias("bad"))
        .select("set", "bad", F.explode("set").alias("token"))
        .groupBy("token")
        .agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("sets"), pages_of(1), pages_of(2))
        .where(F.col("bad") >= least)
        .groupBy("bad", "sets", "pages1", "pages2")
        .agg(F.array_sort(F.collect_list("token")).alias("tokens"))
        .select(F.col("tokens")[0].alias("token"), "tokens")
    )


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.6) -> DataFrame:
    """``(token, tokens, confidence)``: token combinations that mark bad pages, indexed by their rarest tokens.

    ``labelled`` has a ``url`` and a boolean ``bad``. Support is the share of
    labelled pages that are bad and hold all the tokens. Tokens that stand on
    exactly the same pages are mined as one, so a site's shared parameters
    don't multiply the rules: ``tokens`` is a list of such groups, and a URL
    fits if it holds a token of each. A rule is left out if a part of it has
    at least its confidence.
    """
    pages = labelled.where(F.col("url").isNotNull() & F.col("bad").isNotNull())
    pages = storage.stored(pages.select(tokens_of(F.col("url")).alias("url_tokens"), "bad"), "labelled-urls")
    n = pages.count()
    if n == 0:
        return labelled.sparkSession.createDataFrame([], "token string, tokens array<array<string>>, confidence double")
    groups = storage.stored(_token_groups(pages, min_support * n), "url-tokens")
    named = (
        pages.select("url_tokens")
        .distinct()
        .withColumn("token", F.explode("url_tokens"))
        .join(groups.select("token"), "token")
        .groupBy("url_tokens")
        .agg(F.collect_list("token").alias("names"))
    )
    none = F.array().cast("array<string>")
    label = F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(none)
    items = pages.join(named, "url_tokens", "left").select(F.concat(F.coalesce("names", none), label).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))).where(F.col("support") >= min_support)
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rules = rules.select(F.col("antecedent").alias("names"), "confidence", F.explode("antecedent").alias("token"))
    rarest = (
        rules.join(single, "token")
        .groupBy("names", "confidence")
        .agg(F.min(F.struct("freq", "token")).alias("rarest"))
        .select("names", "confidence", "rarest.token")
    )
    rarest = storage.stored(rarest, "mined-rules")
    part = rarest.select("token", F.col("names").alias("part"), F.col("confidence").alias("part_confidence"))
    covered = (
        rarest.select("names", "confidence", F.explode("names").alias("token"))
        .join(part, "token")
        .where(F.size("part") < F.size("names"))
        .where((F.col("part_confidence") >= F.col("confidence")) & (F.size(F.array_except("part", "names")) == 0))
    )
    rules = rarest.join(covered.select("names"), "names", "left_anti").withColumnRenamed("token", "rarest")
    is_rarest = F.col("token") == F.col("rarest")
    return (
        rules.withColumn("token", F.explode("names"))
        .join(groups, "token")
        .groupBy("names", "rarest", "confidence")
        .agg(F.collect_list("tokens").alias("tokens"), F.max(F.when(is_rarest, F.col("tokens"))).alias("index"))
        .select(F.explode("index").alias("token"), "tokens", "confidence")
    )


def judge(
    pages: DataFrame, mined: DataFrame, rules: list[tuple[str, str, str]] = RULES, id_column: str = "page_id"
) -> DataFrame:
    """Allow or block every URL: by the longest fixed rule that fits, else by the mined rules, else allow.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (host and path of the fixed rule, or null), ``verdict`` and ``confidence``
    of the best mined rule (null if none fits).

    A URL that is null or has no ``://`` has an empty host and path, and is
    allowed. Repeated rows get equal results. Other columns are ignored.
    """
    url = F.col("url")
    parsed = pages.select(
        F.col(id_column).alias("page_id"),
        host_of(url).alias("host"),
        path_of(url).alias("path"),
        F.coalesce(tokens_of(url), F.array().cast("array<string>")).alias("url_tokens"),
    )
    mined = storage.stored(mined, "url-rules")
    matches = (
        parsed.select("url_tokens")
        .distinct()
        .withColumn("token", F.explode("url_tokens"))
        .join(mined, "token")
        .where(F.forall("tokens", lambda group: F.arrays_overlap(group, "url_tokens")))
        .groupBy("url_tokens")
        .agg(F.max("confidence").alias("confidence"))
    )
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    for decision, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (F.concat(F.lit("."), F.col("host")).endswith("." + host)) & F.col("path").startswith(path)
        rule = F.when(fits, host + path).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return parsed.join(matches, "url_tokens", "left").select(
        "page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "confidence"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on all pages. A page is bad if the document whose number its path ends with is of low quality or toxic."""
    pages = storage.load_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = storage.load_table(spark, tables_dir, "labels")
    number = F.regexp_extract(path_of(F.col("url")), r"([0-9]{1,18})[^0-9]*$", 1)
    labelled = pages.where(number != "").withColumn("doc_id", number.cast("long")).join(labels, "doc_id")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return judge(pages, mine_rules(labelled.select("url", bad.alias("bad"))))
