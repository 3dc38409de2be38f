"""Physical plans: row steps stay in one stage; search never forms a Cartesian product."""

from __future__ import annotations


from termspark.operators import ngrams as ops
from termspark.plans import reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_and_flag_run_in_the_scan_stage(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/shard_lines.parquet")
    plan = plan_of(ops.conform_ngrams(ops.parse_ngrams(lines, keep=["corpus", "n"])))
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_top_k_limits_before_the_shuffle(spark, sf_small):
    plan = plan_of(reports.top_terms_per_year(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_numbering_uses_no_single_partition_step(spark):
    from termspark.operators.vectors import assign_ids

    df = spark.range(0, 500).selectExpr("cast(id * 7919 % 500 as string) as term")
    numbered = assign_ids(df, "term", partitions=4)
    numbered.collect()
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan and "Window" not in plan
