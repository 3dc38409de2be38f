"""A node with most of the edges must not end in one task of the component joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from termspark.operators import components


def test_the_partition_of_a_hub_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        hub = spark.range(1, 60_000).select(F.lit(0).cast("long").alias("u"), F.col("id").alias("v"))
        chain = spark.range(100_000, 140_000).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
        joined = components._with_smallest(hub.unionByName(chain).repartition(6).checkpoint())
        assert joined.agg(F.count_if(F.col("m") == 1)).first()[0] == 59_999
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
