"""Lookup table audits for duplicate keys, missing keys and unexpected values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from cancelmart.functions import channel
from cancelmart.functions.columns import all_not_null, sum_counts
from cancelmart.operators.joins import union_all
from cancelmart.plans.enrichment import Facet, channel_type_facet, enrich, label_facet
from cancelmart.plans.lookups import CHECKOUT
from cancelmart.plans.populations import canceled_orders, join_order_lines
from cancelmart.quality.checks import accepted_values
from cancelmart.quality.suites import CHANNEL_TYPES, PAYMENT_METHODS
from cancelmart.quality.verdict import WARN
from cancelmart.sources import Sources
from cancelmart.storage import materialize

LOOKUP_KEYS = {
    "order_lines": ("id",),
    "order_checkouts": ("order_number",),
    "line_discounts": ("id", "order_number", "product_id_stripped"),
    "sellers": ("id",),
    "storefronts": ("hash",),
    "dealer_accounts": ("cid",),
    "part_costs": ("part_number_stripped", "brand", "country"),
    "part_categories": ("category_code",),
    "oem_brands": ("account_id", "brand"),
}
_KEY_COLUMNS = ("key_1", "key_2", "key_3")

# Join keys for each lookup table, as {lookup column: order or line column}.
_ORDER_JOIN_KEYS = {
    "sellers": {"id": "customer_id"},
    "dealer_accounts": {"cid": "customer_id"},
    "storefronts": {"hash": "product_hash"},
    "order_checkouts": {"order_number": "order_number"},
    "ship_addresses": {"id": "shipping_address_id"},
}
_LINE_JOIN_KEYS = {
    "part_categories": {"category_code": "category_code"},
    "oem_brands": {"brand": "brand"},
    "part_costs": {"part_number_stripped": "product_id_stripped", "brand": "brand"},
}


def lookup_key_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """List the duplicate keys in each lookup table.

    Exact duplicates are harmless; `conflicting` keys have differing rows and can fan out fact rows.
    """
    sources = Sources(spark, location)
    return union_all(
        _find_duplicate_keys(name, sources[name].drop("loaded_at"), keys)
        for name, keys in LOOKUP_KEYS.items()
    )


def _find_duplicate_keys(
    table_name: str, df: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    variants = df.filter(all_not_null(*keys)).groupBy(*df.columns).count()
    key_counts = variants.groupBy(*keys).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("variant_count")
    )
    key_exprs = [col(key).cast("string") for key in keys]
    key_exprs += [lit("")] * (len(_KEY_COLUMNS) - len(keys))
    return key_counts.filter(col("row_count") > 1).select(
        lit(table_name).alias("table_name"),
        *(
            expr.alias(column)
            for expr, column in zip(key_exprs, _KEY_COLUMNS, strict=True)
        ),
        "row_count",
        "variant_count",
        (col("variant_count") > 1).alias("conflicting"),
    )


def lookup_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Count canceled orders or lines with null, matched and unmatched join keys for each lookup.

    Rows with a null or unmatched key get nulls or a default in the fact table. Lines are checked
    against the catalog and brand lookups; orders are checked against the rest.
    """
    sources = Sources(spark, location)
    orders = materialize(
        canceled_orders(sources).select(*_get_join_columns(_ORDER_JOIN_KEYS))
    )
    lines = join_order_lines(orders.select("order_number"), sources)
    lines = materialize(lines.select(*_get_join_columns(_LINE_JOIN_KEYS)))
    return union_all(
        _compute_lookup_coverage(name, df, sources[name], join_keys)
        for df, keys_by_lookup in ((orders, _ORDER_JOIN_KEYS), (lines, _LINE_JOIN_KEYS))
        for name, join_keys in keys_by_lookup.items()
    )


def _get_join_columns(keys_by_lookup: Mapping[str, Mapping[str, str]]) -> list[str]:
    return sorted(
        {column for keys in keys_by_lookup.values() for column in keys.values()}
    )


def _compute_lookup_coverage(
    name: str, df: DataFrame, lookup: DataFrame, join_keys: Mapping[str, str]
) -> DataFrame:
    """Count key matches with a union and aggregation, so no keys are collected to the driver."""
    columns = list(join_keys.values())
    lookup_keys = lookup.select(
        *(col(key).alias(column) for key, column in join_keys.items())
    )
    key_stats = (
        df.select(*columns, lit(False).alias("listed"))
        .unionByName(
            lookup_keys.filter(all_not_null(*columns)).withColumn("listed", lit(True))
        )
        .groupBy(*columns)
        .agg(count_if(~col("listed")).alias("count"), bool_or("listed").alias("found"))
    )
    has_key = all_not_null(*columns)
    is_matched = col("found")
    count = col("count")
    return key_stats.agg(
        lit(name).alias("lookup_name"),
        sum_counts(count).alias("probes"),
        sum_counts(when(~has_key, count)).alias("null_keys"),
        sum_counts(when(is_matched, count)).alias("matched"),
        sum_counts(when(has_key & ~is_matched, count)).alias("unmatched"),
    )


def accepted_value_violations(spark: SparkSession, location: str) -> DataFrame:
    """List the payment methods and channel types that fail their checks, with an example order.

    The checks only count failures; this shows which values to fix or add to the accepted values.
    """
    sources = Sources(spark, location)
    checks = (
        accepted_values("payment_method", PAYMENT_METHODS),
        accepted_values("channel_type", CHANNEL_TYPES, WARN),
    )
    payment = Facet(
        {CHECKOUT: ("payment_method",)}, {"payment_method": "checkout_payment_method"}
    )
    check_results = (
        struct(
            lit(check.column).alias("column_name"),
            when(check.fails(), col(check.column)).alias("bad_value"),
            lit(check.severity).alias("severity"),
        )
        for check in checks
    )
    return (
        enrich(canceled_orders(sources), sources, payment, channel_type_facet())
        .select("order_number", inline(array(*check_results)))
        .filter(col("bad_value").isNotNull())
        .distinct()
        .groupBy("column_name", "bad_value", "severity")
        .agg(
            F.count("*").alias("order_count"),
            F.min("order_number").alias("example_order"),
        )
    )


def channel_label_gaps(spark: SparkSession, location: str) -> DataFrame:
    """List channels with no readable label, with the setting to fix and affected order count."""
    sources = Sources(spark, location)
    columns = {
        "channel_id": channel.credited_store_attribute("hash"),
        "gap": channel.missing_label_reason(),
    }
    return (
        enrich(canceled_orders(sources), sources, Facet(label_facet().needs, columns))
        .filter(col("gap").isNotNull())
        .groupBy(*columns)
        .agg(
            F.count("*").alias("order_count"),
            F.min("order_number").alias("example_order"),
        )
    )
