"""Join enriched orders to their items, with categories, costs, discounts and franchises.

Each lookup has a different join key. Chaining the joins would shuffle and sort the items, the
report's largest row set, once per lookup and with more columns each time. Instead, only the keys
are joined to the lookups, and the results are combined with the items in a single shuffle by order
number.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode_outer, struct

from cancelmart.functions.columns import all_not_null
from cancelmart.functions.money import zero_if_null
from cancelmart.operators.joins import join_on, never_broadcast
from cancelmart.operators.ranking import first_per_key
from cancelmart.plans.enrichment import (
    cost_facet,
    enrich,
    item_discount_facet,
    item_facet,
    line_facet,
)
from cancelmart.plans.franchises import (
    FRANCHISE_COLUMNS,
    FRANCHISE_KEYS,
    with_franchises,
)
from cancelmart.plans.lookups import CATEGORY, LINE, LINE_DISCOUNT, PART_COST
from cancelmart.sources import Sources
from cancelmart.storage import materialize

# Order-level columns required by the cost and franchise lookups.
_CONTEXT_COLUMNS = ("seller_identifier", "seller_country", "channel_tier")

# Each key is a prefix of the next, so every per-order step can reuse the same sort.
_PART_KEY = ("order_number", "item_part_number")
_LINE_KEY = (*_PART_KEY, "item_identifier")


def with_items(
    orders: DataFrame, materialized_orders: DataFrame, sources: Sources
) -> DataFrame:
    """Join each row of `orders` to its distinct items, enriched for its seller, country and tier.

    `materialized_orders` must have the same order numbers, sellers, countries and tiers. All items
    of an order are processed in one task, unless lines, discounts or costs are marked as skewed.

    Lines and discounts are copied to scratch space, so prefilter `sources` to these orders.
    """
    facets = (line_facet(), item_facet(), cost_facet(), item_discount_facet())
    join_keys = ["order_number", *_CONTEXT_COLUMNS]
    orders = never_broadcast(orders)
    contexts = materialized_orders.select(*join_keys)
    if any(lookup.is_hot(sources) for lookup in (LINE, LINE_DISCOUNT, PART_COST)):
        items = enrich(contexts.distinct(), sources, *facets, keep=_CONTEXT_COLUMNS)
        items = with_franchises(items, sources, tier="channel_tier")
        joined = join_on(items, orders, join_keys, nulls_match=True)
    else:
        contexts = contexts.repartition("order_number")
        joined = _explode_amounts(_build_items(orders, contexts, sources))
    item_columns = [name for facet in facets for name in facet.columns]
    columns = [
        *FRANCHISE_KEYS,
        *join_keys,
        *item_columns,
        *FRANCHISE_COLUMNS,
        *orders.columns,
    ]
    return joined.select(*dict.fromkeys(columns))


def _line_keys(
    contexts: DataFrame, lines: DataFrame, order_col: str, *line_cols: str
) -> DataFrame:
    """Return distinct combinations of order number, `order_col` and non-null `line_cols`."""
    orders = contexts.select("order_number", order_col).distinct()
    line_keys = lines.filter(all_not_null(*line_cols)).select(
        "order_number", *line_cols
    )
    return orders.join(never_broadcast(line_keys), "order_number").distinct()


def _build_lines(sources: Sources) -> DataFrame:
    line, item = line_facet(), item_facet()
    lines = LINE.table(sources, (*line.needs[LINE], *item.needs[LINE]))
    categorized = CATEGORY.attach(lines, sources, item.needs[CATEGORY])
    return categorized.select("order_number", *line.outputs(), *item.outputs())


def _build_discounts(sources: Sources) -> DataFrame:
    facet = item_discount_facet()
    return LINE_DISCOUNT.table(sources, facet.needs[LINE_DISCOUNT]).select(
        "order_number",
        col("line_product_id_stripped").alias("item_part_number"),
        col("line_id").alias("item_identifier"),
        struct(*facet.outputs()).alias("_discount"),
    )


def _build_costs(contexts: DataFrame, lines: DataFrame, sources: Sources) -> DataFrame:
    facet = cost_facet()
    renames = {
        "item_part_number": "line_product_id_stripped",
        "item_brand_label": "line_brand",
    }
    parts = _line_keys(contexts, lines, "seller_country", *renames).withColumnsRenamed(
        renames
    )
    costs = replace(PART_COST, required=True).attach(
        parts, sources, facet.needs[PART_COST]
    )
    return costs.select(
        "order_number",
        col("line_product_id_stripped").alias("item_part_number"),
        struct("line_brand", "seller_country", *facet.outputs()).alias("_cost"),
    )


def _lines_with_amounts(lines_and_discounts: DataFrame, costs: DataFrame) -> DataFrame:
    """Deduplicate lines and collect the distinct `_discounts` per line and `_costs` per part."""
    df = lines_and_discounts.unionByName(costs, allowMissingColumns=True)
    dedup_columns = [*dict.fromkeys([*_LINE_KEY, *df.columns])]
    df = first_per_key(df.repartition("order_number"), dedup_columns, ["order_number"])
    for column, key in (("_discount", _LINE_KEY), ("_cost", _PART_KEY)):
        amounts = collect_set(column).over(Window.partitionBy(*key))
        df = (
            df.withColumn(f"{column}s", amounts)
            .filter(col(column).isNull())
            .drop(column)
        )
    return df


def _build_items(orders: DataFrame, contexts: DataFrame, sources: Sources) -> DataFrame:
    """Return one row per line, order row and franchise, with the applicable `_costs`.

    Cost keys, franchise keys and items all derive from the lines, so the lines are read once and
    materialized. The discount rows unioned with them have a null brand and produce no keys.
    """
    materialized = materialize(
        _build_lines(sources).unionByName(
            _build_discounts(sources), allowMissingColumns=True
        )
    )
    lines = _lines_with_amounts(
        materialized, _build_costs(contexts, materialized, sources)
    )
    brands = _line_keys(contexts, materialized, *FRANCHISE_KEYS)
    return with_franchises(_join_orders(lines, orders), sources, "channel_tier", brands)


def _join_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Join lines to orders and filter `_costs` to the matching brand and seller country."""
    brand = col("item_brand_label")
    country = col("seller_country")
    costs = F.filter(
        "_costs", lambda x: (x.line_brand == brand) & (x.seller_country == country)
    )
    return lines.join(orders, "order_number").withColumn("_costs", costs)


def _explode_amounts(items: DataFrame) -> DataFrame:
    """Explode items to one row per cost and discount, defaulting missing amounts to 0.00."""
    for array_col, facet in (
        ("_costs", cost_facet()),
        ("_discounts", item_discount_facet()),
    ):
        amounts = {name: zero_if_null(f"_found.{name}") for name in facet.columns}
        items = items.withColumn("_found", explode_outer(array_col)).withColumns(
            amounts
        )
    return items
