"""Builders for small test input tables. All orders, sellers and addresses are synthetic."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cancelmart.sources.schemas import ORDER_AMOUNTS, SCHEMAS

_INGESTION_DEFAULTS = {
    "placed_ts": "2024-01-10 08:00",
    "updated_ts": "2024-01-10 09:00",
    "order_initial_source": "WEB",
    "order_final_source": "WEB",
    "partition_0": "2024",
    "partition_1": "01",
    "partition_2": "10",
    "loaded_at": "2024-01-10 10:00",
}
_LOADED_AT_DEFAULT = {"loaded_at": "2024-06-30 23:00"}


def record(feed_id, order_number, **changes):
    """Build a feed record, defaulting to a canceled order for seller 1 on storefront 'own'."""
    return {
        "feed_id": feed_id,
        "order_number": order_number,
        "customer_id": 1,
        "order_status": "Canceled",
        "product_hash": "own",
        "type": "SALES_ORDER",
        "order_currency": "USD",
        **dict.fromkeys(ORDER_AMOUNTS, "10.00"),
        **_INGESTION_DEFAULTS,
        **changes,
    }


def extra(extra_id, order_number, fee="1.00", **changes):
    fees = {"retail_delivery_fee": fee, "shipping_insurance_amount": fee}
    return {
        "extra_id": extra_id,
        "order_number": order_number,
        **fees,
        **_INGESTION_DEFAULTS,
        **changes,
    }


def line(line_id, order_number, **changes):
    return {
        "id": line_id,
        "order_number": order_number,
        "product_id_stripped": "P1",
        "brand": "Acme",
        "quantity": 1,
        "price": "10.00",
        "core_charge": "0.00",
        "tax_amount": "0.00",
        **changes,
    }


def seller(seller_id, **changes):
    names = {"name": f"Seller {seller_id}", "account_name": f"Account {seller_id}"}
    return {
        "id": seller_id,
        "is_test_account": 0,
        **names,
        **_LOADED_AT_DEFAULT,
        **changes,
    }


def storefront(store_hash, product, **changes):
    names = {"name": f"{store_hash} shop", "domain": f"{store_hash}.example"}
    return {
        "hash": store_hash,
        "product": product,
        "customer_id": 1,
        **names,
        **changes,
    }


def checkout(order_number, **changes):
    return {"order_number": order_number, **_LOADED_AT_DEFAULT, **changes}


def dealer(account_id, oem_id, **changes):
    defaults = {"cid": 1, "dealer_code": "D1", **_LOADED_AT_DEFAULT}
    return {"account_id": account_id, "oem_account_id": oem_id, **defaults, **changes}


def owned_brand(oem_id, brand):
    return {"account_id": oem_id, "brand": brand, **_LOADED_AT_DEFAULT}


def write_table(path, table_name, rows):
    """Write rows to one Parquet file. Timestamps and decimals may be strings; missing values are null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    typed_rows = [
        {key: _cast_value(row[key], schema.field(key).type) for key in row}
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def write_tables(directory, tables):
    """Write all input tables, empty where no rows are given, and return their location."""
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        write_table(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def _cast_value(value, arrow_type):
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_decimal(arrow_type):
        return Decimal(value)
    return value
