"""Declared schemas of the source tables."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
MONEY = DecimalType(19, 2)
TIMESTAMP = TimestampNTZType()

# Record ID column of each feed. Rows with the same ID are exact duplicates.
FEED_RECORD_IDS = {"order_feed": "feed_id", "order_extras": "extra_id"}

ORDER_AMOUNTS = (
    "shipping_amount",
    "shipping_tax_amount",
    "shipping_discount_amount",
    "admin_discount_amount",
    "handling_amount",
    "handling_tax_amount",
    "subtotal_amount",
    "total_amount",
)
ORDER_FEES = ("retail_delivery_fee", "shipping_insurance_amount")
SHIPPING_DISCOUNTS = (
    "manufacturer_shipping_discount_amount",
    "retailer_shipping_discount_amount",
)
ITEM_DISCOUNTS = ("manufacturer_item_discount_amount", "retailer_item_discount_amount")


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_ORDER_FIELDS = {
    "order_number": TEXT,
    "customer_id": BIGINT,
    "channel_order_number": TEXT,
    "placed_ts": TIMESTAMP,
    "updated_ts": TIMESTAMP,
    "order_status": TEXT,
    "cancel_reason": TEXT,
    "order_substatus": TEXT,
    "buyer_comments": TEXT,
    "product_hash": TEXT,
    "type": TEXT,
    "parent_order_number": TEXT,
    "order_currency": TEXT,
    "shipping_address_id": BIGINT,
    **dict.fromkeys(ORDER_AMOUNTS, MONEY),
}
_INGESTION_FIELDS = {
    "order_initial_source": TEXT,
    "order_final_source": TEXT,
    "partition_0": TEXT,
    "partition_1": TEXT,
    "partition_2": TEXT,
    "loaded_at": TIMESTAMP,
}

# Business columns of an order feed record, excluding ingestion metadata.
ORDER_COLUMNS = tuple(_ORDER_FIELDS)

SCHEMAS = {
    "order_feed": _build_schema(feed_id=BIGINT, **_ORDER_FIELDS, **_INGESTION_FIELDS),
    "order_extras": _build_schema(
        extra_id=BIGINT,
        order_number=TEXT,
        **dict.fromkeys(ORDER_FEES, MONEY),
        promotion_discount_data=TEXT,
        placed_ts=TIMESTAMP,
        updated_ts=TIMESTAMP,
        **_INGESTION_FIELDS,
    ),
    "order_lines": _build_schema(
        id=TEXT,
        order_number=TEXT,
        product_id_stripped=TEXT,
        brand=TEXT,
        product_type=TEXT,
        category_code=TEXT,
        car_year=INT,
        car_make=TEXT,
        car_model=TEXT,
        quantity=INT,
        price=MONEY,
        core_charge=MONEY,
        tax_amount=MONEY,
    ),
    "order_checkouts": _build_schema(
        order_number=TEXT,
        source_hash=TEXT,
        fulfillment_hash=TEXT,
        payment_method=TEXT,
        **dict.fromkeys(SHIPPING_DISCOUNTS, MONEY),
        loaded_at=TIMESTAMP,
    ),
    "line_discounts": _build_schema(
        id=TEXT,
        order_number=TEXT,
        product_id_stripped=TEXT,
        **dict.fromkeys(ITEM_DISCOUNTS, MONEY),
    ),
    "sellers": _build_schema(
        id=BIGINT,
        name=TEXT,
        is_test_account=INT,
        account_id=TEXT,
        account_name=TEXT,
        parentid=TEXT,
        parent_name=TEXT,
        country_code=TEXT,
        state=TEXT,
        loaded_at=TIMESTAMP,
    ),
    "storefronts": _build_schema(
        hash=TEXT,
        customer_id=BIGINT,
        product=TEXT,
        name=TEXT,
        domain=TEXT,
        install_customer_id=BIGINT,
        install_url=TEXT,
        tier_category=TEXT,
    ),
    "dealer_accounts": _build_schema(
        cid=BIGINT,
        account_id=TEXT,
        account_name=TEXT,
        dealer_code=TEXT,
        dealer_name=TEXT,
        oem_account_id=TEXT,
        oem_cid=BIGINT,
        oem_account=TEXT,
        region=TEXT,
        area=TEXT,
        market=TEXT,
        loaded_at=TIMESTAMP,
    ),
    "part_costs": _build_schema(
        part_number_stripped=TEXT, brand=TEXT, country=TEXT, cost=MONEY
    ),
    "ship_addresses": _build_schema(id=BIGINT, country_code=TEXT, state_code=TEXT),
    "oem_brands": _build_schema(account_id=TEXT, brand=TEXT, loaded_at=TIMESTAMP),
    "part_categories": _build_schema(
        category_code=TEXT,
        category_name=TEXT,
        sub_category_name=TEXT,
        component_name=TEXT,
    ),
}

# Schema of the manually maintained CSV of superstores and their tiers.
TIER_LIST_SCHEMA = _build_schema(hash=TEXT, category=TEXT)
