"""Jobs over stored neighbour lists ``(term_id, hit_id[], hit_score[])`` and the term dictionary.

* :func:`resolve_neighbor_terms` replaces ids with terms, rejecting rows with
  unknown ids into a separate output.
* :func:`neighbor_lists_audit` reports broken, short, self-referencing or
  unsorted lists.
* :func:`mutual_neighbors` finds pairs that list each other.
* :func:`neighbor_components` groups ids into connected components of the
  close-neighbour graph.

Repeated identical rows are handled once: rows are grouped by their whole
content with a copy count, resolved, and repeated on output. Lookups into
the dictionary are equi-joins on the id; a popular hit id is a hot key on
the list side only, which adaptive skew handling splits.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termspark import schemas
from termspark.operators import components
from termspark.sources import jsonl, storage, tables

ROW = ["term_id", "hit_id", "hit_score"]


def _lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.load_table(spark, tables_dir, "neighbor_lists")


def _dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.load_table(spark, tables_dir, "term_dictionary").select("id", "term")


def _distinct_rows(lists: DataFrame) -> DataFrame:
    return lists.groupBy(*ROW).agg(F.count(F.lit(1)).alias("_copies"))


def _repeat(df: DataFrame) -> DataFrame:
    """Each row ``_copies`` times."""
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))).drop(
        "_copy", "_copies"
    )


def _looked_up(lists: DataFrame, dictionary: DataFrame, k: int) -> DataFrame:
    """Each distinct row with its copy count, unknown-hit count and first ``k`` hit terms.

    Hit ids are exploded with their positions, looked up by an equi-join on
    the id, and folded back per row; the copy count rides along, so no join
    back on the (array-valued) row content is needed.
    """
    rows = _distinct_rows(lists)
    positions = rows.select(*ROW, "_copies", F.posexplode_outer("hit_id").alias("pos", "hid"))
    named = positions.join(
        dictionary.select(F.col("id").alias("hid"), F.col("term").alias("hit_term")), "hid", "left"
    )
    return named.groupBy(*ROW).agg(
        F.first("_copies").alias("_copies"),
        F.count_if(F.col("hid").isNotNull() & F.col("hit_term").isNull()).alias("_unknown_hits"),
        F.array_sort(
            F.collect_list(F.when(F.col("pos") < k, F.struct("pos", F.col("hit_term").alias("term"))))
        ).alias("_named"),
    )


def resolve_lists(
    lists: DataFrame, dictionary: DataFrame, k: int = 10, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """``(term, hits)`` of lists whose ids are all known, and the rejected rows.

    Hits keep stored order, up to the first ``k``; a missing score at a
    position gives a null distance. With ``strict`` an unknown id fails the
    job instead of rejecting the row.
    """
    with_query = _looked_up(lists, dictionary, k).join(
        dictionary.select(F.col("id").alias("term_id"), F.col("term").alias("query_term")), "term_id", "left"
    )
    known = (F.col("_unknown_hits") == 0) & F.col("query_term").isNotNull()
    if strict:
        refusal = F.raise_error(F.concat(F.lit("neighbour list with an unknown id, term_id "), F.col("term_id").cast("string")))
        with_query = with_query.withColumn("query_term", F.when(known, F.col("query_term")).otherwise(refusal))
    hits = F.transform(
        "_named",
        lambda h: F.struct(h["term"].alias("term"), F.get(F.col("hit_score"), h["pos"]).alias("distance")),
    )
    kept = with_query if strict else with_query.where(known)
    accepted = _repeat(kept.select(F.col("query_term").alias("term"), hits.alias("hits"), "_copies"))
    rejected = _repeat(with_query.where(~known).select(*ROW, "_copies"))
    return accepted, rejected


def resolve_neighbor_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace ids in stored neighbour lists with terms; unknown ids go to a reject output."""
    accepted, rejected = resolve_lists(_lists(spark, tables_dir), _dictionary(spark, tables_dir))
    out = storage.table_path(spark, tables_dir, "term_neighbors")
    rejects = storage.table_path(spark, tables_dir, "term_neighbors_rejected")
    tables.write_table(rejected, rejects, fmt="json", compression="gzip")
    tables.write_table(accepted, out, fmt="json", compression="gzip")
    return jsonl.read_jsonl(spark, tables.current_version(spark, out), schemas.TERM_NEIGHBORS)


def _problem(row_unknown_hits: Column, query_known: Column) -> Column:
    ids, scores = F.col("hit_id"), F.col("hit_score")
    unsorted = F.exists(
        F.sequence(F.lit(1), F.greatest(F.size(scores) - 1, F.lit(1))),
        lambda i: (i < F.size(scores)) & (F.get(scores, i) < F.get(scores, i - 1)),
    )
    return (
        F.when(F.size(ids) != F.size(scores), F.lit("length_mismatch"))
        .when(~query_known, F.lit("unknown_query"))
        .when(row_unknown_hits > 0, F.lit("unknown_hit"))
        .when(F.array_contains(ids, F.col("term_id")), F.lit("self_hit"))
        .when(F.size(F.array_distinct(ids)) < F.size(ids), F.lit("repeated_hit"))
        .when(unsorted, F.lit("unsorted"))
        .when(F.size(ids) < 10, F.lit("short"))
    )


def neighbor_lists_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lists with a problem, the first that applies, repeated rows repeating."""
    dictionary = _dictionary(spark, tables_dir)
    checked = (
        _looked_up(_lists(spark, tables_dir), dictionary, 0)
        .join(dictionary.select(F.col("id").alias("term_id"), F.lit(True).alias("_known")), "term_id", "left")
        .withColumn("problem", _problem(F.col("_unknown_hits"), F.coalesce(F.col("_known"), F.lit(False))))
    )
    return _repeat(
        checked.where(F.col("problem").isNotNull()).select(
            "term_id", F.size("hit_id").alias("hits"), "problem", "_copies"
        )
    )


NEIGHBOR_LISTS_AUDIT_SQL = """
WITH d AS (SELECT id FROM term_dictionary),
r AS (SELECT term_id, hit_id, hit_score,
             (SELECT COUNT(*) FROM UNNEST(hit_id) AS u(h) WHERE h NOT IN (SELECT id FROM d)) AS unknown_hits,
             term_id IN (SELECT id FROM d) AS known
      FROM neighbor_lists)
SELECT term_id, CAST(len(hit_id) AS INTEGER) AS hits, CASE
  WHEN len(hit_id) <> len(hit_score) THEN 'length_mismatch'
  WHEN NOT known THEN 'unknown_query'
  WHEN unknown_hits > 0 THEN 'unknown_hit'
  WHEN list_contains(hit_id, term_id) THEN 'self_hit'
  WHEN len(list_distinct(hit_id)) < len(hit_id) THEN 'repeated_hit'
  WHEN len(list_filter(range(1, len(hit_score)), lambda i: hit_score[i + 1] < hit_score[i])) > 0 THEN 'unsorted'
  WHEN len(hit_id) < 10 THEN 'short'
  END AS problem
FROM r
WHERE len(hit_id) <> len(hit_score) OR NOT known OR unknown_hits > 0 OR list_contains(hit_id, term_id)
   OR len(list_distinct(hit_id)) < len(hit_id)
   OR len(list_filter(range(1, len(hit_score)), lambda i: hit_score[i + 1] < hit_score[i])) > 0
   OR len(hit_id) < 10
"""


def edges(lists: DataFrame) -> DataFrame:
    """``(a, b, distance)`` for each list position with a != b; repeated edges keep the smallest distance."""
    exploded = lists.select(
        F.col("term_id").alias("a"),
        F.posexplode("hit_id").alias("pos", "b"),
        "hit_score",
    ).select("a", "b", F.get(F.col("hit_score"), F.col("pos")).alias("distance"))
    return exploded.where(F.col("a") != F.col("b")).groupBy("a", "b").agg(F.min("distance").alias("distance"))


def mutual_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs a < b that list each other, both in the dictionary, with both distances."""
    e = edges(_lists(spark, tables_dir))
    forward = e.where(F.col("a") < F.col("b")).select("a", "b", F.col("distance").alias("distance_ab"))
    backward = e.where(F.col("a") > F.col("b")).select(
        F.col("b").alias("a"), F.col("a").alias("b"), F.col("distance").alias("distance_ba")
    )
    dictionary = _dictionary(spark, tables_dir)
    pairs = forward.join(backward, ["a", "b"])
    return (
        pairs.join(dictionary.select(F.col("id").alias("a"), F.col("term").alias("a_term")), "a")
        .join(dictionary.select(F.col("id").alias("b"), F.col("term").alias("b_term")), "b")
        .select(
            F.col("a").alias("a_id"), F.col("b").alias("b_id"), "a_term", "b_term", "distance_ab", "distance_ba"
        )
    )


MUTUAL_NEIGHBORS_SQL = """
WITH e AS (
  SELECT a, b, MIN(distance) AS distance FROM (
    SELECT term_id AS a, hit_id[i] AS b, hit_score[i] AS distance
    FROM (SELECT term_id, hit_id, hit_score, UNNEST(range(1, len(hit_id) + 1)) AS i FROM neighbor_lists))
  WHERE a <> b GROUP BY a, b)
SELECT f.a AS a_id, f.b AS b_id, da.term AS a_term, db.term AS b_term,
       f.distance AS distance_ab, r.distance AS distance_ba
FROM e f JOIN e r ON f.a = r.b AND f.b = r.a
JOIN term_dictionary da ON da.id = f.a
JOIN term_dictionary db ON db.id = f.b
WHERE f.a < f.b
"""


def neighbor_components(spark: SparkSession, tables_dir: str, max_distance: float = 0.6) -> DataFrame:
    """Connected components of the graph of neighbour links with distance <= ``max_distance``."""
    e = edges(_lists(spark, tables_dir)).where(F.col("distance") <= max_distance)
    labels = components.connected_components(e.select(F.col("a").alias("u"), F.col("b").alias("v")))
    labels = labels.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("id", "component", "size")
