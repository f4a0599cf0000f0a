"""Reports on buyer reorders and comments for canceled orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    make_dt_interval,
    min_by,
    sha2,
    struct,
    when,
)

from cancelmart.functions.columns import all_not_null, is_true
from cancelmart.functions.times import month_of
from cancelmart.operators.joins import join_on
from cancelmart.operators.ordered import OrderedGroups, next_non_null
from cancelmart.operators.ranking import top_n_per_key
from cancelmart.plans.populations import canceled_orders
from cancelmart.sources import Sources
from cancelmart.storage import materialize


def find_next_orders(cancellations: DataFrame, feed: DataFrame) -> DataFrame:
    """Find the next order placed to the same address after each cancellation.

    Returns the canceled order's number, seller and timestamp, with the next order in `reorder`.

    Cancellations and placements are unioned into one timeline per address, which avoids a
    many-to-many join. If the next placement belongs to the canceled order itself, the first
    subsequent placement of a different order is used.
    """
    # Salt null addresses with the order number so they do not form one skewed group.
    null_address_salt = when(col("shipping_address_id").isNull(), col("order_number"))
    partition_keys = ["shipping_address_id", "alone"]
    records = feed.filter(
        all_not_null("shipping_address_id", "order_number", "placed_ts")
    )
    records = records.withColumn("alone", null_address_salt)
    placements = (
        records.groupBy(*partition_keys, "order_number", col("placed_ts").alias("ts"))
        .agg(
            F.min("feed_id").alias("record"),
            min_by("customer_id", "feed_id").alias("customer_id"),
        )
        .withColumn("is_cancellation", lit(False))
    )
    cancel_events = cancellations.withColumn("alone", null_address_salt).selectExpr(
        *partition_keys,
        "order_number",
        "updated_ts AS ts",
        "feed_id AS record",
        "customer_id",
        "true AS is_cancellation",
    )

    # Placements sort first on timestamp ties, so they do not count as following the cancellation.
    timeline = OrderedGroups(partition_keys, ["ts", "is_cancellation", "record"])
    is_placement = ~col("is_cancellation")
    events = timeline.split(placements.unionByName(cancel_events), sized_by=records)
    placement = when(is_placement, struct("order_number", "ts", "customer_id"))
    events = timeline.scan(
        events.withColumn("placement", placement), next=next_non_null("placement")
    )
    next_if_different = when(
        col("next.order_number") != col("order_number"), col("next")
    )
    events = timeline.scan(
        events.withColumn("handover", when(is_placement, next_if_different)),
        next_handover=next_non_null("handover"),
    )
    reorder = coalesce(next_if_different, "next_handover").alias("reorder")
    return events.filter("is_cancellation").select(
        "order_number", "customer_id", "ts", reorder
    )


def reorder_after_cancellation(
    spark: SparkSession, location: str, within_days: int = 7
) -> DataFrame:
    """Identify recovered sales by matching cancellations to the next order to the same address.

    Returns one row per canceled order. The reorder columns are null unless another order was placed
    to the same address within `within_days` days after the cancellation.
    """
    sources = Sources(spark, location)
    in_window = col("reorder.ts") <= col("ts") + make_dt_interval(days=lit(within_days))
    same_seller = is_true(col("reorder.customer_id") == col("customer_id"))
    return find_next_orders(canceled_orders(sources), sources["order_feed"]).select(
        "order_number",
        col("ts").alias("canceled_ts"),
        when(in_window, col("reorder.order_number")).alias("reorder_number"),
        when(in_window, col("reorder.ts")).alias("reorder_placed_ts"),
        when(in_window, same_seller).alias("same_seller"),
    )


def cancellation_review_sample(
    spark: SparkSession, location: str, per_stratum: int = 20
) -> DataFrame:
    """Sample canceled orders for manual review, stratified by month and reason.

    Each row has a sampling weight for extrapolating findings. Orders are selected by a hash of the
    order number, so the sample is deterministic.
    """
    stratum_keys = ["cancel_month", "cancel_reason"]
    orders = materialize(
        canceled_orders(Sources(spark, location))
        .withColumn("cancel_month", month_of("updated_ts"))
        .select("order_number", *stratum_keys, "buyer_comments")
    )
    sample = top_n_per_key(
        orders, stratum_keys, [sha2("order_number", 256)], per_stratum, "draw"
    )
    stratum_sizes = orders.groupBy(*stratum_keys).agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    stratum_weights = stratum_sizes.withColumn("weight", weight)
    return join_on(sample.drop("draw"), stratum_weights, stratum_keys, nulls_match=True)
