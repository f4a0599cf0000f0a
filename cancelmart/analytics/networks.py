"""Graph-based cancellation reports on linked orders and company hierarchies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, min_by, when

from cancelmart.functions.columns import all_not_null
from cancelmart.functions.feed import has_canceled_status
from cancelmart.operators.graph import connected_components, find_roots
from cancelmart.operators.joins import (
    semi_join,
    join_on,
    union_all,
    with_group_totals,
    with_match_flag,
)
from cancelmart.operators.rollup import roll_up
from cancelmart.plans.populations import canceled_orders, filter_with_order_number
from cancelmart.sources import Sources
from cancelmart.storage import materialize

# Orders that share a value in one of these columns come from the same buyer.
_BUYER_LINK_COLUMNS = ("shipping_address_id", "channel_order_number")


def order_family_roots(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each order to its root order, and count the orders and cancellations per family.

    Orders whose parent chain reaches a cycle have no root and are flagged with `reaches_loop`.
    """
    orders = materialize(
        filter_with_order_number(Sources(spark, location)["order_feed"])
        .groupBy(col("order_number").alias("node"))
        .agg(
            min_by("parent_order_number", "feed_id").alias("parent"),
            bool_or(has_canceled_status()).alias("canceled"),
        )
    )
    is_root = col("parent").isNull()
    root = when(is_root, col("node")).otherwise(col("root"))
    members = orders.join(find_roots(orders.filter(~is_root)), "node", "left").select(
        col("node").alias("order_number"),
        root.alias("root_order_number"),
        when(is_root, 0).otherwise(col("depth")).cast("int").alias("depth"),
        "canceled",
    )
    family_counts = members.groupBy("root_order_number").agg(
        count("*").alias("family_size"), count_if("canceled").alias("family_canceled")
    )
    return join_on(members, family_counts, ["root_order_number"], "left").select(
        "order_number",
        "root_order_number",
        "depth",
        "family_size",
        "family_canceled",
        col("root_order_number").isNull().alias("reaches_loop"),
    )


def company_hierarchy_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Count the sellers and canceled orders under each account, at any depth.

    A seller is counted once per account, even if the hierarchy has multiple paths or cycles.
    """
    sources = Sources(spark, location)
    accounts = sources["sellers"].filter(all_not_null("account_id"))
    child_accounts = accounts.filter(all_not_null("parentid"))
    # Sellers are the leaf nodes. Each node type has its own struct field to prevent ID collisions.
    seller_node = expr("named_struct('seller', id, 'account', string(NULL))")
    account_node, parent_node = (
        expr(f"named_struct('seller', bigint(NULL), 'account', {name})")
        for name in ("account_id", "parentid")
    )
    edges = accounts.select(seller_node, account_node).union(
        child_accounts.select(account_node, parent_node)
    )
    cancel_counts = (
        canceled_orders(sources).groupBy(col("customer_id").alias("id")).count()
    )
    sellers = (
        accounts.select("id").distinct().join(cancel_counts, "id", "left").fillna(0)
    )
    leaves = sellers.select(seller_node, "count").toDF("node", "weight")
    totals = (
        roll_up(edges.toDF("node", "parent"), leaves)
        .filter(col("node.account").isNotNull())
        .selectExpr(
            "node.account AS account_id",
            "leaves AS seller_count",
            "weight AS canceled_count",
            "int(depth - 1) AS depth",
        )
    )
    flagged = with_match_flag(totals, child_accounts, ["account_id"], "has_parent")
    return flagged.withColumn("is_top", ~col("has_parent")).drop("has_parent")


def _build_order_edges(orders: DataFrame) -> DataFrame:
    """Build edges between related orders, at most one per row and link type.

    Orders that share a value are linked to the group's minimum order number rather than pairwise.
    """
    edges = []
    for column in _BUYER_LINK_COLUMNS:
        keyed_orders = orders.filter(all_not_null(column)).select("node", column)
        edges.append(
            with_group_totals(keyed_orders, [column], other=F.min("node")).drop(column)
        )
    parent_edges = orders.select("node", col("parent_order_number").alias("other"))
    edges.append(
        semi_join(parent_edges, orders.select(col("node").alias("other")), ["other"])
    )
    return union_all(edges)


def linked_order_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster orders by address, marketplace number or parent to find buyers who often cancel.

    Each cluster is a connected component, identified by its minimum order number. Orders with no
    links are excluded.
    """
    orders = materialize(
        filter_with_order_number(Sources(spark, location)["order_feed"])
        .groupBy(
            col("order_number").alias("node"),
            "parent_order_number",
            *_BUYER_LINK_COLUMNS,
        )
        .agg(bool_or(has_canceled_status()).alias("canceled"))
    )
    members = with_match_flag(
        connected_components(_build_order_edges(orders)),
        orders.filter("canceled"),
        ["node"],
        "canceled",
    )
    clusters = with_group_totals(
        members,
        ["component"],
        cluster_id=F.min("node"),
        cluster_size=count("*"),
        canceled_count=count_if("canceled"),
    )
    return clusters.drop("component", "canceled").withColumnRenamed(
        "node", "order_number"
    )
