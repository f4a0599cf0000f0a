"""Test reading source tables from folders and catalogs, and validating their schemas."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cancelmart.functions.feed import PARTITION_COLUMNS
from cancelmart.plans.enrichment import channel_tier
from cancelmart.plans.report import canceled_orders_report
from cancelmart.sources import SchemaError, Sources
from cancelmart.sources.schemas import SCHEMAS
from tests.rows import checkout, line, owned_brand, record, seller, storefront
from tests.support import settings, values


def test_schema_error_lists_all_mismatches(spark, tmp_path):
    arrow_table = pa.table({"id": ["1"], "country_code": ["US"]})
    pq.write_table(arrow_table, tmp_path / "ship_addresses.parquet")
    with pytest.raises(SchemaError) as exc_info:
        Sources(spark, str(tmp_path))["ship_addresses"]
    assert str(exc_info.value) == (
        "ship_addresses: column id is string, expected bigint; column state_code is missing"
    )


def test_stream_validates_schema_before_starting(spark, tmp_path):
    pq.write_table(pa.table({"feed_id": [1]}), tmp_path / "order_feed.parquet")
    with pytest.raises(SchemaError, match="order_number is missing"):
        Sources(spark, str(tmp_path)).stream("order_feed")


def test_partition_columns_are_read_as_strings(spark, inputs, tmp_path):
    records = [record(1, "A", partition_1="03"), record(2, "B", partition_1="3")]
    feed_df = inputs(order_feed=records)["order_feed"]
    feed_df.write.partitionBy(*PARTITION_COLUMNS).parquet(
        str(tmp_path / "order_feed.parquet")
    )
    assert values(Sources(spark, str(tmp_path))["order_feed"], "partition_1") == [
        "03",
        "3",
    ]


@pytest.mark.parametrize("in_catalog", [False, True])
def test_converts_tz_aware_timestamps_to_utc_and_drops_extra_columns(
    spark, tmp_path, in_catalog
):
    loaded_at = pa.array([datetime(2024, 3, 10, 2, 30)], pa.timestamp("us", "UTC"))
    arrow_table = pa.table(
        {"note": ["x"], "account_id": ["M"], "brand": ["Acme"], "loaded_at": loaded_at}
    )
    pq.write_table(arrow_table, tmp_path / "oem_brands.parquet")
    location = str(tmp_path)
    if in_catalog:
        spark.sql("CREATE DATABASE landing")
        spark.read.parquet(f"{location}/oem_brands.parquet").write.saveAsTable(
            "landing.oem_brands"
        )
        location = "catalog:landing"

    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        brands_df = Sources(spark, location)["oem_brands"]
        assert brands_df.schema == SCHEMAS["oem_brands"]
        assert values(brands_df, "loaded_at") == [datetime(2024, 3, 10, 2, 30)]


def test_cutoff_filters_feed_records_but_not_lookup_rows(inputs):
    sources = inputs(
        order_feed=[record(1, "A"), record(2, "B", loaded_at="2024-02-01 00:00")],
        sellers=[seller(1)],
    ).as_of(datetime(2024, 2, 1))
    assert values(sources["order_feed"], "order_number") == ["A"]
    assert values(sources["sellers"], "id") == [1]


def test_tier_list_replaces_stored_tiers(spark, inputs, tmp_path):
    storefronts = [
        storefront("a", "Webstore"),
        storefront("b", "Webstore", tier_category="Tier 1"),
    ]
    tier_list = tmp_path / "tiers.csv"
    tier_list.write_text(
        "hash,category\na,Tier 1\na,Tier 1\nunknown,Tier 1\nunknown,Tier 2\n"
    )
    leads = ["a", "b", "unknown"]
    sources = inputs(
        storefronts=storefronts,
        order_feed=[record(feed_id, lead) for feed_id, lead in enumerate(leads)],
        order_checkouts=[checkout(lead, source_hash=lead) for lead in leads],
        order_lines=[line("1", lead) for lead in leads],
        sellers=[seller(1)],
    )
    expected = [
        ("a", "Tier 1"),
        ("b", "Other"),
        ("unknown", "Other"),
        ("unknown", "Tier 1"),
    ]
    tiers_df = channel_tier(spark, sources.location, str(tier_list))
    assert values(tiers_df, "order_number", "channel_tier") == expected
    report_df = canceled_orders_report(
        spark, sources.location, tier_list=str(tier_list)
    )
    assert (
        values(report_df, "sales_order_identifier", "sales_order_channel_tier")
        == expected
    )


def test_files_added_during_job_are_visible_only_after_reopening(
    spark, inputs, tmp_path
):
    brands_df = inputs(oem_brands=[owned_brand("M", "Acme")])["oem_brands"]
    folder = str(tmp_path / "oem_brands.parquet")
    brands_df.write.parquet(folder)
    sources = Sources(spark, str(tmp_path))
    assert sources["oem_brands"].count() == 1
    brands_df.write.mode("append").parquet(folder)
    assert sources["oem_brands"].count() == 1
    assert sources.reopened()["oem_brands"].count() == 2
