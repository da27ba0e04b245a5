"""The large-dimension path gives the same answers as the broadcast path.

With the broadcast bound at zero every dimension is joined with a shuffle:
NULL and out-of-scope keys are salted, and Spark may not broadcast on its own
either.  Results must not depend on that choice nor on the partition count.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from opsmeter import jobs
from opsmeter.operators.joins import lookup_join
from opsmeter.plans.reference import reference_sql
from opsmeter.sources.tables import BROADCAST_MAX_ROWS_CONF
from tests.compare import assert_same

NAMES = ["billing_usage_enriched", "query_history_enriched", "table_lineage_enriched",
         "job_run_timeline_metrics", "cluster_dimension_versions", "edge_fanout",
         "join_inflation_report", "edge_match_rates"]


@pytest.fixture
def shuffle_only(spark):
    keys = {BROADCAST_MAX_ROWS_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "13"}
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", NAMES)
def test_shuffle_joins_match_reference(spark, sf001, shuffle_only, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan or name == "cluster_dimension_versions"
    assert_same(df, reference_sql(name), sf001)


def test_rows_without_a_key_are_spread_over_all_partitions(spark, shuffle_only):
    fact = spark.range(20_000).select("id", F.lit("w").alias("w"), F.when(F.col("id") < 0, "a").alias("k"))
    dim = spark.createDataFrame([("w", "a", 1), ("w", None, 2)], "w string, k string, v int")
    joined = lookup_join(fact, dim, name="found", fact_keys=[F.col("w"), F.col("k")],
                         dim_keys=["w", "k"], payload=F.col("v"), broadcast=False)
    # Partitions as the shuffle made them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert joined.where("found IS NOT NULL").count() == 0
    assert sum(sizes) == 20_000 and len(sizes) == 13 and max(sizes) < 2 * 20_000 / 13


def test_a_key_equal_to_a_stand_in_does_not_match(spark, shuffle_only):
    fact = spark.range(5).select("id", F.when(F.col("id") < 0, "a").alias("k"))
    dim = fact.select(F.xxhash64("id").cast("string").alias("k"), F.lit(1).alias("v"))
    joined = lookup_join(fact, dim, name="found", fact_keys=[F.col("k")], dim_keys=["k"],
                         payload=F.col("v"), broadcast=False, spread_by=[F.col("id")])
    assert [r.found for r in joined.collect()] == [None] * 5


def test_statements_are_shuffled_once_for_lineage(spark, sf001, shuffle_only):
    """Deduplicating the statements partitions them as the join needs them."""
    plan = jobs.table_lineage_enriched(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "query_history.parquet" in line)
    depth, exchanges = len(lines[scan]) - len(lines[scan].lstrip(" :+-")), 0
    for line in reversed(lines[:scan]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            depth = indent
            if "SortMergeJoin" in line:
                break
            exchanges += "Exchange" in line
    assert exchanges == 1, plan
