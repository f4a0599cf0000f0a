"""Tests for the physical plan properties that the jobs depend on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from cancelmart.audits.lookup_health import lookup_coverage
from cancelmart.operators.joins import join_on, left_join_skewed_right
from cancelmart.operators.ordered import OrderedGroups
from cancelmart.operators.skew import is_skewed
from cancelmart.plans.enrichment import (
    attribution_facet,
    enrich,
    item_facet,
    order_facet,
    order_type_classification,
)
from cancelmart.plans.orders import build_orders, load_orders, find_new_orders
from cancelmart.plans.populations import join_order_lines, get_reportable_canceled_lines
from cancelmart.plans.report import build_report
from cancelmart.quality.checks import evaluate_checks
from cancelmart.quality.quarantine import LINE_CHECKS
from cancelmart.sources import Sources
from cancelmart.storage import materialize
from tests.rows import line, record, seller
from tests.support import NO_BROADCAST, final_plan, settings, values

SMALL_PARTITIONS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def sources(spark, data_root):
    with settings(spark, NO_BROADCAST):
        yield Sources(spark, str(data_root / "sf0.001"))


def test_build_orders_shuffles_each_feed_once_after_partial_deduplication(sources):
    plan = final_plan(build_orders(sources))
    assert plan.count("Exchange hashpartitioning") == 2
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2
    assert "EqualTo(order_status,Canceled)" in plan
    assert "promotion_discount_data" not in plan


def test_facet_prunes_unused_columns(spark, sources):
    plan = final_plan(order_type_classification(spark, sources.location))
    assert "struct<hash:string,product:string>" in plan
    assert "buyer_comments" not in plan and "sellers" not in plan


def test_incremental_load_scans_each_feed_once(sources, warehouse):
    table = warehouse.table("orders")
    load_orders(sources, table)
    plan = final_plan(find_new_orders(sources, table))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (3, 3)


def test_unmatched_order_lines_are_shuffled_at_most_once(sources):
    above_join, below_join = final_plan(get_reportable_canceled_lines(sources)).split(
        "SortMergeJoin"
    )
    assert re.search("HashAggregate.*price", above_join)
    assert not re.search("(Aggregate|Exchange).*price", below_join)


def test_lookup_coverage_does_not_broadcast_even_small_lookups(run):
    feed = [
        record(1, "A"),
        record(2, "B", customer_id=2),
        record(3, "C", customer_id=None),
    ]
    coverage = run(
        lookup_coverage, order_feed=feed, sellers=[seller(1), seller(1), seller(9)]
    )
    assert "Broadcast" not in final_plan(coverage)
    assert ("sellers", 3, 1, 1, 1) in values(coverage, *coverage.columns)


def test_join_order_lines_does_not_broadcast_orders(inputs):
    tables = inputs(
        order_feed=[record(1, "A")], order_lines=[line("1", "A"), line("2", "B")]
    )
    lines = join_order_lines(tables["order_feed"].select("order_number"), tables)
    assert not re.search("BroadcastHashJoin.*Inner", final_plan(lines))
    assert values(lines, "id") == ["1"]


def test_planning_enrichment_triggers_no_spark_jobs(spark, sources):
    orders = build_orders(sources)
    facets = (order_facet(), attribution_facet(), item_facet())
    enrich(orders, sources, *facets)
    spark.sparkContext.setJobGroup("planning", "with all tables opened")
    enrich(orders, sources, *facets)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")


def test_null_join_keys_are_distributed_across_partitions(spark):
    df = spark.range(4000).withColumn("key", when(col("id") < 10, col("id")))
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        joined = join_on(
            df, spark.range(5).toDF("key"), ["key"], "left", spread_nulls_by="id"
        )
        partition_sizes = values(joined.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1200


def test_report_does_not_force_broadcasts_or_aggregate_on_comments(sources):
    plan = final_plan(build_report(materialize(build_orders(sources)), sources))
    assert not re.search("Broadcast|Cartesian|SinglePartition|EvalPython", plan)
    assert not re.search("Aggregate.*(cancel_note|buyer_comments)", plan)


def test_row_level_checks_share_one_scan(sources):
    plan = final_plan(evaluate_checks(sources["order_lines"], LINE_CHECKS))
    assert plan.count("FileScan") == 1
    assert "hashpartitioning" not in plan


def make_skewed_rows(spark, count):
    """Return a skewed DataFrame in which every third row has key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(count, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("n")
    )


def test_skew_join_applies_when_other_side_is_aggregated(spark):
    df = make_skewed_rows(spark, 60_000)
    lookup = df.groupBy("key").count()
    with settings(spark, NO_BROADCAST | SMALL_PARTITIONS):
        assert "skew=true" not in final_plan(df.join(lookup, "key", "left"))
        assert "skew=true" in final_plan(join_on(df, lookup, ["key"], "left"))


def test_skew_join_applies_to_right_side_of_left_join(spark):
    orders = spark.range(100).toDF("key")
    lookup = make_skewed_rows(spark, 60_000)
    with settings(spark, NO_BROADCAST | SMALL_PARTITIONS):
        plain_join = orders.join(lookup, "key", "left")
        skew_join = left_join_skewed_right(orders, lookup, ["key"])
        assert "skew=true" not in final_plan(plain_join)
        assert "skew=true" in final_plan(skew_join)
    assert values(skew_join, "key", "n") == values(plain_join, "key", "n")


def test_skewed_group_is_split_and_uniform_groups_are_not(spark):
    df = make_skewed_rows(spark, 400_000)
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        assert not is_skewed(df, ["n"])
        sliced = OrderedGroups(["key"], ["n"]).split(df)
    (max_size,) = (
        sliced.groupBy(*sliced.drop("n").columns).count().agg(F.max("count")).first()
    )
    assert max_size < 400_000 / 8
