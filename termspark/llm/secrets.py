"""Credentials in documents, judged by how many owners share them.

Everything runs as Spark SQL expressions. One scan finds the spans; only
hashes of the values are kept and counted. A value that many owners carry is
a copied example; one that stays with an owner looks like a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termspark.sources import storage

ASSIGNED = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, the group that holds the value, and the value's least length.
KINDS = [
    ("assign", ASSIGNED, 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
#: A long run of letters and digits, as most issued keys are; a span of its own only if it belongs to few owners.
KEY = r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+"
MIXED = r"^(?=(?:[^0-9]*+[0-9]){3})(?=(?:[^A-Za-z]*+[A-Za-z]){3})"
NAMES = [*(k for k, *_ in KINDS), "key"]
SPAN = "array<struct<start: bigint, kind: int, end: bigint, value: bigint, after: bigint>>"
#: Characters of a text that are cut out together when it is redacted.
BLOCK = 4096


def _matches(text: Column, kind: int, pattern: str, group: int, least: int, also: str = "") -> Column:
    """A pattern's matches in order: the gap before each, its length, its value, and if that is long enough and fits ``also``.

    Splitting the text at the matches gives the gaps between them.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), values.alias("value"))
    matches = F.transform(
        F.when(text.rlike(pattern), found),
        lambda x: F.struct(
            F.lit(kind).alias("kind"),
            F.length(x["gap"]).alias("gap"),
            F.length(x["match"]).alias("size"),
            F.xxhash64(x["value"]).alias("value"),
            ((F.length(x["value"]) >= least) & x["value"].rlike(also)).alias("fits"),
        ),
    )
    return F.coalesce(matches, F.array().cast("array<struct<kind: int, gap: int, size: int, value: bigint, fits: boolean>>"))


def _spans(matches: DataFrame) -> DataFrame:
    """Where the fitting matches of each row stand; keys that overlap a base span are left out.

    Gaps and matches laid end to end give the positions. Running sums over
    sorted rows keep this linear in the matches of a text.
    """
    rows = matches.select("row", "owner", "repository", F.posexplode("matches").alias("place", "m")).repartition("row")
    in_order = Window.partitionBy("row", "m.kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.coalesce("m.size", F.lit(0))).over(in_order)
    spans = rows.withColumn("end", end).where("m.fits")
    spans = spans.select(
        "row", "owner", "repository", (F.col("end") - F.col("m.size")).alias("start"), "m.kind", "end", "m.value"
    )
    base = F.col("kind") < len(KINDS)
    reached = F.max(F.when(base, F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    following = F.min(F.when(base, F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start")))
    spans = spans.withColumn("reached", reached).withColumn("following", following)
    overlaps = (F.col("reached") > F.col("start")) | (F.col("following") < F.col("end"))
    return spans.where(base | ~F.coalesce(overlaps, F.lit(False))).drop("reached", "following")


def _text_of(spans: Column) -> Column:
    names = F.array(*map(F.lit, NAMES))
    return F.array_join(
        F.transform(
            F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
        ),
        ",",
    )


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    owner_column: str = "source",
    repository_column: str | None = None,
    max_owners: int = 2,
    max_repositories: int = 20,
) -> DataFrame:
    """Find credentials in every text and tell live-looking ones from copied examples.

    Base spans are assignments to names such as ``password``, access key ids
    and long hexadecimal runs. Any other run of 20 or more letters and digits,
    with at least three of each, is a span of kind ``key`` if at most
    ``max_owners`` owners carry it and, given a ``repository_column``, at most
    ``max_repositories`` repositories. Without one the owners alone decide.

    Returns one row per input row: ``doc_id``, ``n_assign``, ``n_access``,
    ``n_hex``, ``base_sha256`` (of the base spans), ``spans`` (all spans as
    ``kind:start:end``, by start), ``n_live`` (spans whose value stays with few
    owners), ``text_key`` (hash of the text) and ``found`` (all spans as an
    array). Positions count characters, the end exclusive.

    Null and empty texts have no spans. Rows without an owner share one.
    Repeated rows get equal results. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    repository = F.col(repository_column).cast("string") if repository_column else F.lit(None)
    few = F.col("owners") <= max_owners
    if repository_column:
        few &= F.col("repositories") <= max_repositories
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(repository, F.lit("")).alias("repository"),
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64(text).alias("text_key"),
        text.alias("text"),
    )
    matches = [_matches(F.col("text"), i, *k[1:]) for i, k in enumerate(KINDS)]
    matches.append(_matches(F.col("text"), len(KINDS), KEY, 0, 20, MIXED))
    rows = storage.stored(rows.withColumn("matches", F.concat(*matches)).drop("text"), "secrets")
    spans = storage.stored(_spans(rows), "spans")
    owners = (
        spans.groupBy("value", "owner", "repository")
        .agg(F.lit(1))
        .groupBy("value", "owner")
        .agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
        .where(few)
        .select("value", F.lit(True).alias("live"))
    )
    earlier = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    count = lambda kind: F.count_if(F.col("kind") == kind)
    found = (
        spans.join(owners, "value", "left")
        .where((F.col("kind") < len(KINDS)) | F.col("live"))
        .withColumn("after", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .groupBy("row")
        .agg(
            *(count(i).alias(f"n_{name}") for i, (name, *_) in enumerate(KINDS)),
            F.count("live").alias("n_live"),
            F.array_sort(F.collect_list(F.struct("start", "kind", "end", "value", "after"))).alias("found"),
        )
    )
    found = rows.select("doc_id", "row", "text_key").join(found, "row", "left")
    found = found.withColumn("found", F.coalesce("found", F.array().cast(SPAN)))
    counts = [F.coalesce(n, F.lit(0)).alias(n) for n in (*(f"n_{name}" for name, *_ in KINDS), "n_live")]
    return found.select(
        "doc_id",
        *counts[:-1],
        F.sha2(_text_of(F.filter("found", lambda s: s["kind"] < len(KINDS))), 256).alias("base_sha256"),
        _text_of(F.col("found")).alias("spans"),
        counts[-1],
        "text_key",
        "found",
    )


def _between(blocks: Column, begin: Column, end: Column) -> Column:
    """The characters from ``begin`` to before ``end`` of a text in blocks, without walking through the others."""
    first, last = (F.floor(at / BLOCK).cast("int") for at in (begin, end))
    skipped = (begin % BLOCK + 1).cast("int")
    block = lambda number: F.coalesce(F.get(blocks, number), F.lit(""))
    return F.when(first == last, F.substring(block(first), skipped, (end - begin).cast("int"))).otherwise(
        F.concat(
            F.substring(block(first), skipped, F.lit(BLOCK)),
            F.array_join(F.slice(blocks, first + 2, last - first - 1), ""),
            F.substring(block(last), F.lit(1), (end % BLOCK).cast("int")),
        )
    )


def redact(text: Column, found: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with every span of ``found`` replaced by ``mark``; overlapping spans are replaced together.

    ``found`` is what ``find_secrets`` returns. The time is linear in the text and its spans.
    """
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    parts = F.struct(blocks.alias("blocks"), found.alias("found"), F.length(text).alias("size"))

    def replaced(t: Column) -> Column:
        piece = lambda s: F.concat(_between(t["blocks"], s["after"], s["start"]), F.lit(mark))
        begin = F.transform(t["found"], lambda s: F.when(s["start"] >= s["after"], piece(s)).otherwise(""))
        last = F.array_max(F.transform(t["found"], lambda s: s["end"]))
        return F.concat(F.array_join(begin, ""), _between(t["blocks"], last, t["size"]))

    # A one-element array gives the parts a name, so that they are made once and not for every span.
    return F.when(F.size(found) > 0, F.transform(F.array(parts), replaced)[0]).otherwise(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in all documents, with their source as owner."""
    return find_secrets(storage.load_table(spark, tables_dir, "documents"))
