"""Random synthetic input tables that exercise the edge cases allowed by the input contract.

Values are sampled from short lists to produce duplicate keys, sort-key ties and timestamps on the
boundaries that jobs compare against. Nullable columns frequently contain nulls.
"""

import random
from datetime import datetime, timedelta

from cancelmart.sources.schemas import FEED_RECORD_IDS, MONEY, SCHEMAS

_ROW_COUNTS = {
    "order_feed": 900,
    "order_extras": 300,
    "order_lines": 350,
    "order_checkouts": 130,
    "line_discounts": 0,
    "sellers": 14,
    "storefronts": 22,
    "dealer_accounts": 16,
    "part_costs": 30,
    "ship_addresses": 0,
    "oem_brands": 8,
    "part_categories": 8,
}
_NON_NULL_COLUMNS = {
    "order_checkouts": {"order_number"},
    "sellers": {"id"},
    "storefronts": {"hash"},
    "dealer_accounts": {"account_id"},
    "part_costs": {"part_number_stripped"},
    "part_categories": {"category_code"},
}

# The last two sort differently by code point than by UTF-16 code unit.
_TEXTS = ["a", "A", " a", "", "é", "～", "\U0001f697"]
_ORDERS = [f"O{number}" for number in range(110)] + _TEXTS
_SELLERS = range(1, 8)
_STORES = [f"h{number}" for number in range(14)]
_ACCOUNTS = [f"A{number}" for number in range(7)]
_SOURCES = ["WEB", "WEB", "COUNTER", "ERP", "erp"]
_PARTS = ["P1", "P2", "P3", "p1", ""]
_AMOUNTS = ["0.00", "0.01", "-0.07", "1.00", "3.33", "10.00", "999999999.99"]

# Load cutoffs, the period end, and the start of daylight saving time in North America.
_DAYS = [
    datetime(2024, month, day)
    for month, day in [(1, 31), (3, 1), (3, 10), (5, 1), (7, 1)]
]
_TICK = timedelta(microseconds=1)
_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (-60, 0, 30, 60, 150, 1440, 10080)
]
_OFFSETS += [-_TICK, timedelta(minutes=90) + _TICK, timedelta(days=7) + _TICK]
_DELAYS = [timedelta(hours=hours) for hours in (-1, 0, 0, 0, 2, 4, 48, 168, 336, 1500)]
_DELAYS += [timedelta(hours=48) + _TICK, timedelta(milliseconds=-1500)]

_CHOICES = {
    "order_number": _ORDERS,
    "parent_order_number": [None] * 900 + _ORDERS + ["unknown"] * 10,
    "channel_order_number": [None] * 200 + _TEXTS,
    "shipping_address_id": [None] * 12 + [1, 1, 2, 3],
    "customer_id": _SELLERS,
    "install_customer_id": _SELLERS,
    "cid": _SELLERS,
    "oem_cid": [1, 2],
    "order_status": ["Canceled"] * 5 + ["canceled", "Placed", "On Hold", "Shipped"],
    "cancel_reason": [
        "Fitment Issue",
        " FITMENT ISSUE ",
        "\tfitment issue",
        "Unknown",
        " ",
        "É",
    ],
    "type": ["SALES_ORDER", "PURCHASE_ORDER"],
    "order_currency": ["USD", "CAD"],
    "order_initial_source": _SOURCES,
    "order_final_source": _SOURCES,
    "partition_0": ["2024"] * 12 + ["", "9" * 16],
    "partition_1": ["01"] * 6 + ["1", "11", "-1"],
    "partition_2": ["01", "02", "2", "12"] * 4
    + ["xx", " 3", "3\n", "٣", "a/b", "%41", ".."],
    "product_hash": _STORES,
    "hash": _STORES,
    "source_hash": _STORES,
    "fulfillment_hash": _STORES[:4],
    "product": ["SupplierStore", "VirtualPartsCounter"] * 2
    + ["Webstore", "PluginStore", "Wholesale", "eBay", "Kiosk"],
    "tier_category": ["Tier 1", "Tier 2"],
    "payment_method": ["Card", "Wallet", "card", ""],
    "is_test_account": [0, 0, 0, 1, 2],
    "account_id": _ACCOUNTS,
    "parentid": [*_ACCOUNTS, "unlisted"],
    "oem_account_id": _ACCOUNTS,
    "country": ["US", "CA"],
    "country_code": ["US", "CA"],
    "brand": ["Acme", "ACME", "Bolt"],
    "product_id_stripped": _PARTS,
    "part_number_stripped": _PARTS,
    "car_year": [2019, 2020],
    "quantity": [-1, 0, 1, 1, 3, 2_000_000_000],
    "region": ["north", "south"],
    "category_name": ["Body", "Engine"],
    "promotion_discount_data": [
        '[{"code": "ÉTÉ", "funded_by": "retailer", "applies_to": "item", "amount": 1.005}]',
        ' [{"amount": -2.675, "other": [1]}, {}, {}, {"code": null, "amount": 1e2}]\n',
        "[]",
        "",
        "  ",
        "\t",
        "null",
        '{"code": "X"}',
        '[{"code": "X"',
        '[{"code": "X"}] trailing',
        '[{"code": "X"}],[]',
        '[{"code": "X"}]]',
        "[{'code': 'X'}]",
    ],
}


def generate_messy_tables(seed):
    """Generate random rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        name: [_random_row(rng, name) for _ in range(size)]
        for name, size in _ROW_COUNTS.items()
    }
    for name, id_column in FEED_RECORD_IDS.items():
        for index, row in enumerate(tables[name]):
            row[id_column] = index
    for line in rng.choices(tables["order_lines"], k=250):
        key = {
            name: line[name] for name in ("id", "order_number", "product_id_stripped")
        }
        if None not in (key["id"], key["order_number"]):
            tables["line_discounts"].append(
                {**_random_row(rng, "line_discounts"), **key}
            )
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 6)
        rng.shuffle(rows)
    tables["ship_addresses"] = [
        {**_random_row(rng, "ship_addresses"), "id": key} for key in (1, 2)
    ]
    return tables


def _random_row(rng, table_name):
    day = rng.choice(_DAYS)
    updated_ts = day + rng.choice(_OFFSETS)
    choices = {
        **_CHOICES,
        "id": _SELLERS if table_name == "sellers" else _TEXTS,
        "placed_ts": [day + rng.choice(_OFFSETS)],
        "updated_ts": [updated_ts],
        "loaded_at": [updated_ts + rng.choice(_DELAYS)],
    }
    required_columns = {"loaded_at", *_NON_NULL_COLUMNS.get(table_name, ())}
    row = {}
    for column in SCHEMAS[table_name]:
        candidates = choices.get(
            column.name, _AMOUNTS if column.dataType == MONEY else _TEXTS
        )
        should_populate = column.name in required_columns or rng.random() > 0.1
        row[column.name] = rng.choice(candidates) if should_populate else None
    return row
