"""Match items to franchises: the seller's dealer accounts whose manufacturer owns the brand."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from cancelmart.functions.channel import DEALER_TIER, OTHER_TIER
from cancelmart.functions.columns import all_not_null
from cancelmart.operators.joins import join_on, never_broadcast
from cancelmart.sources import Sources

# Join keys from items to franchises.
FRANCHISE_KEYS = ("seller_identifier", "item_brand_label")

# Maps each franchise column in the report to its source dealer account column.
FRANCHISE_COLUMNS = {
    "item_brand_owner_identifier": "oem_cid",
    "item_brand_owner_label": "oem_account",
    "item_franchiser_account_identifier": "oem_account_id",
    "item_franchiser_account_label": "oem_account",
    "item_franchisee_id": "account_id",
    "item_franchisee_label": "account_name",
    "item_franchisee_code": "dealer_code",
    "item_franchisee_name": "dealer_name",
    "item_franchiser_geographic_level_1": "region",
    "item_franchiser_geographic_level_2": "area",
    "item_franchiser_geographic_level_3": "market",
}


def _dealer_accounts(sources: Sources) -> DataFrame:
    accounts = (
        sources["dealer_accounts"]
        .filter(all_not_null("cid"))
        .drop("loaded_at")
        .distinct()
    )
    has_code = all_not_null("dealer_code")
    return accounts.withColumns({"coded": has_code, "uncoded": ~has_code})


def dealer_brands(sources: Sources) -> DataFrame:
    """Return one row per distinct dealer account and `brand` owned by its manufacturer."""
    oem_brands = sources["oem_brands"].selectExpr(
        "account_id AS oem_account_id", "brand"
    )
    return join_on(_dealer_accounts(sources), oem_brands.distinct(), ["oem_account_id"])


def _franchise_rows_per_brand(sources: Sources) -> DataFrame:
    """Return the distinct franchise rows for each seller and brand.

    Each account that carries the brand gets its own row. All others collapse into one null row, so
    comparing counts avoids joining every item to every account of its seller. `coded` and `uncoded`
    flag whether a row represents accounts with and without a dealer code. Brands that no account
    carries are omitted and get their nulls from the downstream outer join.
    """
    matched = dealer_brands(sources)
    counts = struct(*(count_if(flag).alias(flag) for flag in ("coded", "uncoded")))
    counts_by_brand = matched.groupBy("cid", "brand").agg(counts.alias("carrying"))
    counts_by_seller = (
        _dealer_accounts(sources).groupBy("cid").agg(counts.alias("held"))
    )
    unmatched = join_on(counts_by_brand, counts_by_seller, ["cid"]).selectExpr(
        "cid",
        "brand",
        "carrying.coded < held.coded AS coded",
        "carrying.uncoded < held.uncoded AS uncoded",
    )
    return matched.unionByName(
        unmatched.filter("coded OR uncoded"), allowMissingColumns=True
    )


def with_franchises(
    items: DataFrame,
    sources: Sources,
    tier: str | None = None,
    brands: DataFrame | None = None,
) -> DataFrame:
    """Add FRANCHISE_COLUMNS to items, joining on `seller_identifier` and `item_brand_label`.

    Each item gets one row per franchise, plus a null row if its seller has other accounts or none.

    `tier` names the column holding the order's channel tier. If that tier depends on the presence
    of a dealer code, only accounts that produce the same tier are kept.

    `brands` holds the items' distinct order numbers, sellers and brands. If given, it drives the
    franchise lookup instead, so items already partitioned by order number are not reshuffled.
    """
    franchises = _franchise_rows_per_brand(sources).selectExpr(
        "cid AS seller_identifier",
        "brand AS item_brand_label",
        "coded",
        "uncoded",
        *(f"{source} AS {name}" for name, source in FRANCHISE_COLUMNS.items()),
    )
    if brands is None:
        joined = join_on(items, never_broadcast(franchises), FRANCHISE_KEYS, "left")
    else:
        joined = _join_by_order(
            items, join_on(brands, never_broadcast(franchises), FRANCHISE_KEYS)
        )
    if tier:
        matches_tier = coalesce(
            when(col(tier) == DEALER_TIER, col("coded")),
            when(col(tier) == OTHER_TIER, col("uncoded")),
            lit(True),
        )
        joined = joined.filter(matches_tier)
    return joined.drop("coded", "uncoded")


def _join_by_order(items: DataFrame, franchises: DataFrame) -> DataFrame:
    """Left join on order number and FRANCHISE_KEYS, partitioning by order number only."""
    key = struct(*FRANCHISE_KEYS)
    franchises = franchises.withColumn("_key", key).drop(*FRANCHISE_KEYS)
    franchises = never_broadcast(franchises.withColumnRenamed("order_number", "_order"))
    # Use `between` because an equality would become a join key and reshuffle the items.
    # The non-equi condition is cheap, as each seller has few franchises.
    cond = (col("order_number") == col("_order")) & key.between(
        col("_key"), col("_key")
    )
    return items.join(franchises, cond, "left").drop("_order", "_key")
