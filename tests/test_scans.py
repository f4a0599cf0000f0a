"""Test how often fact table builds scan their inputs. All orders are synthetic."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from cancelmart.config import Config
from cancelmart.plans.incremental_fact import (
    FACT_TABLE,
    ORDER_TABLE,
    canceled_orders_fact_incremental,
)
from cancelmart.plans.refresh import RefreshPipeline
from tests.rows import dealer, extra, line, owned_brand, record, seller, storefront
from tests.support import Stopped, assert_matches_sql, stopping_at, values

APRIL = datetime(2024, 4, 1)
JUNE = datetime(2024, 6, 1)


@contextmanager
def counting_scans():
    """Count file scans per input table across the physical plans of all Parquet writes."""
    scan_counts = Counter()
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plan = writer._df._jdf.queryExecution().sparkPlan().toString()
        scan_counts.update(re.findall(r"FileScan .*/(\w+)\.parquet", plan))
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", parquet_spy):
        yield scan_counts


def test_refresh_scans_lines_and_discounts_once(spark, inputs, warehouse):
    sources = inputs(
        order_feed=[record(1, "A")], order_lines=[line("1", "A")], sellers=[seller(1)]
    )
    with counting_scans() as scan_counts:
        RefreshPipeline(spark, Config(sources.location, warehouse.root)).run()
    assert (scan_counts["order_lines"], scan_counts["line_discounts"]) == (1, 1)


def test_refresh_keeps_lines_with_missing_lookup_keys_and_deduplicates(
    spark, inputs, warehouse
):
    discount_col = "retailer_item_discount_amount"
    lines = [
        line("1", "A"),
        line("1", "A", brand=None),
        line("2", "A", product_id_stripped=None),
        line("", "A", brand="", product_id_stripped=""),
        line("3", "B"),
        line(None, "A"),
        line("4", None),
    ]
    sources = inputs(
        order_feed=[record(1, "A"), record(2, "B", product_hash=None), record(3, None)],
        order_lines=lines * 2,
        line_discounts=[
            {
                "id": item_id,
                "order_number": "B",
                "product_id_stripped": "P1",
                discount_col: "2",
            }
            for item_id in ("3", "no such line")
        ],
        part_costs=[
            {
                "part_number_stripped": "P1",
                "brand": "Acme",
                "country": "US",
                "cost": "5",
            }
        ],
        sellers=[seller(1, country_code="US")],
        storefronts=[storefront("own", "Webstore")],
        dealer_accounts=[dealer("D", "maker")],
        oem_brands=[owned_brand("maker", "Acme")],
    )
    pipeline = RefreshPipeline(spark, Config(sources.location, warehouse.root))
    pipeline.run(until="live")
    columns = (
        "order_id",
        "item_id",
        "item_est_dealer_net",
        discount_col,
        "franchiser_id",
    )
    assert values(pipeline.tables["live"].read(), *columns) == [
        ("A", "", 0, 0, None),
        ("A", "1", 0, 0, None),
        ("A", "1", 5, 0, "maker"),
        ("A", "2", 0, 0, "maker"),
        ("B", "3", 0, 2, "maker"),
    ]


def test_incremental_runs_share_scans_and_respect_load_cutoffs(
    spark, inputs, warehouse
):
    latest_export = {"partition_0": "2025"}
    feed = [
        record(1, "A", cancel_reason="first seen", **latest_export),
        record(2, "A", cancel_reason="too late", loaded_at=APRIL),
        record(3, "B", order_status="Placed"),
        record(4, "B", cancel_reason="malformed", partition_2=None, loaded_at=APRIL),
        record(5, "B", cancel_reason="at the cutoff", loaded_at="2024-03-01 00:00"),
        record(6, "C", shipping_address_id=8, loaded_at=JUNE),
        record(7, None),
    ]
    fees = [extra(1, "A", loaded_at=APRIL), extra(2, "B", "2.00"), extra(3, None)]
    sources = inputs(
        order_feed=feed * 2,
        order_extras=fees * 2,
        order_lines=[line("1", order) for order in ("A", "A", "B", "C", None)],
        ship_addresses=[{"id": 8, "state_code": "NY"}, {"id": 9, "state_code": "ON"}],
        sellers=[seller(1)],
    )
    with counting_scans() as scan_counts:
        fact_df = canceled_orders_fact_incremental(
            spark, sources.location, warehouse.root
        )
    assert values(
        fact_df, "order_id", "run_number", "cancel_reason", "retail_delivery_fee"
    ) == [
        ("A", 1, "first seen", None),
        ("B", 2, "at the cutoff", 2),
        ("C", 3, None, None),
    ]
    assert_matches_sql(fact_df, sources.location, "canceled_orders_fact_incremental")
    stored_rows = values(
        warehouse.table(FACT_TABLE).read(), "order_id", "shipping_state_province"
    )
    assert stored_rows == [("A", None), ("B", None), ("C", "NY")]
    shared_tables = ("order_feed", "order_extras", "order_lines", "ship_addresses")
    assert [scan_counts[name] for name in shared_tables] == [1, 1, 1, 1]


def test_interrupted_load_recovers_items_for_orders_no_longer_in_feed(
    spark, inputs, warehouse
):
    lookups = {"order_lines": [line("1", "A"), line("2", "B")], "sellers": [seller(1)]}
    old_sources = inputs(order_feed=[record(1, "A")], **lookups)
    new_sources = inputs(order_feed=[record(2, "B", loaded_at=JUNE)], **lookups)
    with stopping_at(ORDER_TABLE, after=True), pytest.raises(Stopped):
        canceled_orders_fact_incremental(
            spark, old_sources.location, warehouse.root, [None]
        )
    fact_df = canceled_orders_fact_incremental(
        spark, new_sources.location, warehouse.root, [APRIL, None]
    )
    assert values(fact_df, "order_id", "item_id", "run_number") == [
        ("A", "1", 1),
        ("B", "2", 3),
    ]
