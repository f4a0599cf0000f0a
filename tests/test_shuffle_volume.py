"""Test the shuffle volume of fact table builds. All orders are synthetic."""

import re
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest.mock import patch

import pytest

from cancelmart.config import Config
from cancelmart.plans.lookups import HOT_LOOKUPS_SETTING
from cancelmart.plans.mart import STAGING_TABLE, build_fact
from cancelmart.plans.publish import build_and_publish, canceled_orders_publish
from cancelmart.plans.refresh import RefreshPipeline
from cancelmart.plans.report import PREFIX, REPORT_TABLE
from cancelmart.plans.restatement import restate_tiers
from cancelmart.storage import Table
from tests.rows import dealer, line, owned_brand, record, seller, storefront
from tests.support import NO_BROADCAST, final_plan, settings, values


@pytest.fixture
def sources(spark, inputs):
    """Yield sources with lines for 500 orders, only one of which is canceled."""
    with settings(spark, NO_BROADCAST):
        yield inputs(
            order_feed=[record(1, "0")],
            order_lines=[line("1", str(order)) for order in range(500)],
            sellers=[seller(1)],
        )


def max_shuffle_rows(df):
    """Execute a DataFrame and return the row count of its largest shuffle."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return max(
        map(
            float,
            re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan.getvalue()),
        )
    )


def count_shuffles_with_column(df, column_suffix):
    """Execute a DataFrame and count shuffles with a column name ending in `column_suffix`."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    exchange_ids = re.findall(
        r" Exchange \((\d+)\)", plan.getvalue().split("== Initial Plan ==")[0]
    )
    exchange_inputs = dict(
        re.findall(r"\((\d+)\) Exchange\nInput (.*)", plan.getvalue())
    )
    return sum(
        f"{column_suffix}#" in exchange_inputs[exchange_id]
        for exchange_id in exchange_ids
    )


@contextmanager
def versions_of(table_name):
    """Capture the DataFrames passed to `Table.replace` for the given table."""
    versions, original_replace = [], Table.replace

    def replace_spy(table, df, *args):
        if table.name == table_name:
            versions.append(df)
        original_replace(table, df, *args)

    with patch.object(Table, "replace", replace_spy):
        yield versions


def test_item_deduplication_and_order_join_add_no_extra_shuffle(inputs):
    # Spark eliminates joins with empty tables, which would also remove the shuffle to be reused.
    input_tables = inputs(
        order_feed=[record(1, "A")],
        order_lines=[line("1", "A", category_code="C")],
        line_discounts=[{"id": "1", "order_number": "A", "product_id_stripped": "P1"}],
        part_categories=[{"category_code": "C"}],
        sellers=[seller(1)],
    )
    plan = final_plan(build_fact(input_tables))
    assert not re.search("Exchange.*item_amount", plan)
    assert not re.search(r"Exchange.*isnull\(", plan)


@pytest.mark.parametrize("hot", ["", "line,discount"])
def test_item_joins_only_order_rows_with_matching_country(spark, inputs, hot):
    part_key = {"part_number_stripped": "P1", "brand": "Acme"}
    state_by_country = {"US": "NY", "CA": "ON", None: "unknown"}
    input_tables = inputs(
        order_feed=[record(1, "A")],
        order_lines=[line("1", "A")] * 2,
        sellers=[
            seller(1, country_code=code, state=state)
            for code, state in state_by_country.items()
        ],
        storefronts=[
            storefront("own", "Webstore", name=name) for name in ("old", "new")
        ],
        part_costs=[
            {**part_key, "country": "US", "cost": "5"},
            {**part_key, "country": "CA", "cost": "7"},
        ],
    )
    with settings(spark, {HOT_LOOKUPS_SETTING: hot}):
        costs = values(
            build_fact(input_tables), "seller_state_province", "item_est_dealer_net"
        )
    assert costs == [("NY", 5), ("ON", 7), ("unknown", 0)]


def test_restatement_does_not_shuffle_unrelated_order_lines(
    sources, warehouse, tmp_path
):
    tier_list = tmp_path / "tiers.csv"
    tier_list.write_text("hash,category\nown,Tier 1\n")
    build_and_publish(sources, warehouse)
    with versions_of(STAGING_TABLE) as staged_dfs:
        changes_df = restate_tiers(sources, warehouse, str(tier_list))
    assert values(changes_df, *changes_df.columns) == [("0", "Other", 1, 1)]
    assert [max_shuffle_rows(df) for df in staged_dfs] == [1]


def test_refresh_does_not_shuffle_unrelated_order_lines(spark, sources, warehouse):
    with versions_of(REPORT_TABLE) as report_dfs:
        RefreshPipeline(spark, Config(sources.location, warehouse.root)).run(
            until="report"
        )
    assert values(warehouse.table(REPORT_TABLE).read(), f"{PREFIX}identifier") == ["0"]
    assert [max_shuffle_rows(df) for df in report_dfs] == [1]


def test_published_versions_do_not_shuffle_unrelated_order_lines(
    spark, sources, warehouse
):
    with versions_of(STAGING_TABLE) as staged_dfs:
        live_df = canceled_orders_publish(spark, sources.location, warehouse.root)
    assert values(live_df, "order_id") == ["0"]
    assert [max_shuffle_rows(df) for df in staged_dfs] == [1, 1]


def test_each_published_version_shuffles_items_once(spark, inputs, warehouse):
    input_tables = inputs(
        order_feed=[record(1, "A"), record(2, "B", loaded_at="2024-06-01 10:00")],
        order_lines=[line("1", order, category_code="C") for order in "AB"],
        line_discounts=[{"id": "1", "order_number": "A", "product_id_stripped": "P1"}],
        part_categories=[{"category_code": "C"}],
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
    with versions_of(STAGING_TABLE) as staged_dfs:
        live_df = canceled_orders_publish(spark, input_tables.location, warehouse.root)
    assert values(live_df, "order_id", "franchiser_id") == [
        ("A", "maker"),
        ("B", "maker"),
    ]
    assert [count_shuffles_with_column(df, "quantity") for df in staged_dfs] == [1, 1]


@pytest.mark.parametrize("hot", ["", "catalog"])
def test_item_has_one_row_per_distinct_matching_cost_and_discount(spark, inputs, hot):
    part_key = {"part_number_stripped": "P1", "brand": "Acme", "country": "US"}
    line_key = {"id": "1", "order_number": "A", "product_id_stripped": "P1"}
    discount_col = "retailer_item_discount_amount"
    input_tables = inputs(
        order_feed=[record(1, "A")],
        order_lines=[
            *(line("1", "A", category_code=unknown_code) for unknown_code in "XY"),
            line("2", "A", brand="Sister"),
            line("3", "A", brand=None, product_id_stripped=None),
        ],
        line_discounts=[
            *({**line_key, discount_col: amount} for amount in (None, "0", "2", "2")),
            {**line_key, "id": "3", "product_id_stripped": None, discount_col: "8"},
            {**line_key, "id": "4", discount_col: "9"},
        ],
        part_costs=[{**part_key, "cost": cost} for cost in (None, "0", "5", "5")],
        sellers=[seller(1, country_code="US")],
        storefronts=[storefront("own", "Webstore")],
    )
    with settings(spark, {HOT_LOOKUPS_SETTING: hot}):
        rows = values(
            build_fact(input_tables), "item_id", "item_est_dealer_net", discount_col
        )
    assert rows == [
        ("1", 0, 0),
        ("1", 0, 2),
        ("1", 5, 0),
        ("1", 5, 2),
        ("2", 0, 0),
        ("3", 0, 0),
    ]
