"""Lookup tables and join keys used to enrich canceled orders.

Only the address id is known to be a unique key. When a key matches several distinct rows, the join
fans out to one order row per match. Lookups are deduplicated on the selected columns before the
join, so exact duplicates do not add to the fan-out.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import DataFrame

from cancelmart.functions.columns import all_not_null
from cancelmart.operators.joins import join_on, left_join_skewed_right, never_broadcast
from cancelmart.plans.populations import identified_lines, real_sellers
from cancelmart.sources import Sources

# Comma-separated prefixes of skewed lookups, where one key has many distinct rows. These use a
# more expensive join that Spark can split across tasks. Find them with `lookup_key_duplicates`.
HOT_LOOKUPS_SETTING = "spark.cancelmart.skew.hotLookups"


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table and the configuration for joining it to orders.

    Attributes:
        prefix: columns are aliased to `<prefix>_<column>`, so one table can play several roles.
        rows: function that reads the table.
        keys: maps each join key in the lookup to the matching column in the enriched rows.
        required: use an inner join, dropping unmatched orders instead of filling in nulls.
        merge_copies: deduplicate before the join, at the cost of a shuffle.
        small: let Spark broadcast the table if it fits. For short lists or a few rows per seller.
        shared_keys: many enriched rows may share a key, so use a join that Spark can split on
            skew. Otherwise use a plain join, whose shuffle can be reused downstream.
    """

    prefix: str
    rows: Callable[[Sources], DataFrame]
    keys: Mapping[str, str]
    required: bool = False
    merge_copies: bool = True
    small: bool = False
    shared_keys: bool = True

    def is_hot(self, sources: Sources) -> bool:
        """Return whether HOT_LOOKUPS_SETTING marks this lookup as skewed."""
        return self.prefix in sources.spark.conf.get(HOT_LOOKUPS_SETTING, "").split(",")

    def table(self, sources: Sources, columns: Iterable[str]) -> DataFrame:
        """Select the join keys and `columns`, aliased for the join. Drops rows with a null key."""
        lookup_df = self.rows(sources).filter(all_not_null(*self.keys))
        return lookup_df.selectExpr(
            *(
                f"{lookup_key} AS {order_key}"
                for lookup_key, order_key in self.keys.items()
            ),
            *(f"{name} AS {self.prefix}_{name}" for name in columns),
        )

    def attach(
        self, orders: DataFrame, sources: Sources, columns: Iterable[str]
    ) -> DataFrame:
        """Join the given `columns` of this lookup to `orders`."""
        lookup_df = self.table(sources, columns)
        join_keys = [*self.keys.values()]
        if self.merge_copies:
            lookup_df = lookup_df.distinct()
        if not self.small:
            lookup_df = never_broadcast(lookup_df)
        if self.required:
            return join_on(orders, lookup_df, join_keys)
        if self.is_hot(sources):
            return left_join_skewed_right(orders, lookup_df, join_keys)
        if not self.shared_keys:
            return orders.join(lookup_df, join_keys, "left")
        return join_on(
            orders, lookup_df, join_keys, "left", spread_nulls_by="order_number"
        )


def _dealers(sources: Sources) -> DataFrame:
    return sources["dealer_accounts"].withColumn(
        "has_code", all_not_null("dealer_code")
    )


SELLER = Lookup(
    "seller", real_sellers, {"id": "customer_id"}, required=True, small=True
)
CHECKOUT = Lookup(
    "checkout", itemgetter("order_checkouts"), {"order_number": "order_number"}
)
ADDRESS = Lookup(
    "address",
    itemgetter("ship_addresses"),
    {"id": "shipping_address_id"},
    merge_copies=False,
)
STORE = Lookup("store", itemgetter("storefronts"), {"hash": "product_hash"})
STORE_OWNER = Lookup(
    "store_owner", itemgetter("sellers"), {"id": "store_customer_id"}, small=True
)
LEAD = Lookup("lead", itemgetter("storefronts"), {"hash": "checkout_source_hash"})
LEAD_OWNER = Lookup(
    "lead_owner", itemgetter("sellers"), {"id": "lead_customer_id"}, small=True
)
LISTED_TIER = Lookup(
    "lead", Sources.listed_tiers, {"hash": "checkout_source_hash"}, small=True
)
DEALER = Lookup("dealer", _dealers, {"cid": "customer_id"}, small=True)
# By far the largest lookup, so it is deduplicated after the join has dropped most of its rows.
LINE = Lookup(
    "line",
    identified_lines,
    {"order_number": "order_number"},
    required=True,
    merge_copies=False,
)
LINE_DISCOUNT = Lookup(
    "discount",
    itemgetter("line_discounts"),
    {
        "id": "line_id",
        "order_number": "order_number",
        "product_id_stripped": "line_product_id_stripped",
    },
    shared_keys=False,
)
PART_COST = Lookup(
    "catalog",
    itemgetter("part_costs"),
    {
        "part_number_stripped": "line_product_id_stripped",
        "brand": "line_brand",
        "country": "seller_country",
    },
)
CATEGORY = Lookup(
    "category",
    itemgetter("part_categories"),
    {"category_code": "line_category_code"},
    small=True,
)

# Spark does not reorder outer joins. Each lookup follows those that provide its join keys, and all
# order-level lookups precede the fan-out to lines. Added columns pass through every later shuffle,
# so the narrowest lookups come first. The discount join leaves the rows partitioned by line, so
# they can be deduplicated without another shuffle.
JOIN_ORDER = (
    ADDRESS,
    DEALER,
    CHECKOUT,
    LISTED_TIER,
    LEAD,
    LEAD_OWNER,
    SELLER,
    STORE,
    STORE_OWNER,
    LINE,
    PART_COST,
    LINE_DISCOUNT,
    CATEGORY,
)
