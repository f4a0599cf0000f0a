"""Tests for the report's business rules, using hand-computed expected results."""

from decimal import Decimal

import pytest

from cancelmart.plans import enrichment
from cancelmart.plans.mart import build_fact, to_fact
from cancelmart.plans.orders import build_orders
from cancelmart.plans.report import build_report
from cancelmart.sources import Sources
from cancelmart.storage import materialize
from tests.rows import checkout, dealer, line, owned_brand, record, seller, storefront
from tests.support import assert_matches_sql, values

ROUTING_HASHES = {"source_hash": "super", "fulfillment_hash": "elsewhere"}


@pytest.fixture
def channel_cases():
    """Return tables with one order named per case. Seller 2 owns the superstore, seller 1 the rest."""
    stores = [
        storefront("super", "Wholesale", customer_id=2, tier_category="Tier 1"),
        storefront("web", "Webstore"),
        storefront("bare", "Webstore", domain=None),
        storefront("supplier", "SupplierStore"),
        storefront("counter", "VirtualPartsCounter"),
        storefront("market", "eBay"),
        storefront(
            "plugin", "PluginStore", install_customer_id=1, install_url="shop.example/p"
        ),
        storefront(
            "sold", "PluginStore", install_customer_id=2, install_url="old.example/p"
        ),
    ]
    cases = {
        "webstore": ("web", ROUTING_HASHES),
        "no domain": ("bare", {}),
        "no domain, lead": ("bare", ROUTING_HASHES),
        "supplier": ("supplier", ROUTING_HASHES),
        "supplier, no lead": ("supplier", {}),
        "counter": ("counter", {}),
        "counter, routed": ("counter", ROUTING_HASHES),
        "counter, not routed": (
            "counter",
            {"source_hash": "super", "fulfillment_hash": "super"},
        ),
        "marketplace": ("market", {}),
        "plugin": ("plugin", {}),
        "plugin, former owner": ("sold", {}),
        "unknown": ("missing", {}),
    }
    return {
        "order_feed": [
            record(feed_id, name, product_hash=cases[name][0])
            for feed_id, name in enumerate(cases)
        ],
        "order_checkouts": [
            checkout(name, **lead) for name, (_, lead) in cases.items() if lead
        ],
        "storefronts": stores,
        "sellers": [seller(1), seller(2)],
    }


def test_supplier_store_and_routed_counter_orders_are_attributed_to_lead(
    run, channel_cases
):
    result_df = run(enrichment.channel_attribution, **channel_cases)
    attributions = {row[0]: row[1:] for row in result_df.collect()}
    superstore = ("super", "Wholesale", 2, "Account 2")
    assert {name for name in attributions if attributions[name] == superstore} == {
        "supplier",
        "counter, routed",
    }
    assert attributions["counter, not routed"] == (
        "counter",
        "VirtualPartsCounter",
        1,
        "Account 1",
    )
    assert (
        attributions["supplier, no lead"]
        == attributions["unknown"]
        == (None, None, None, None)
    )


def test_channel_label_depends_on_product_and_falls_back_to_hash(run, channel_cases):
    assert dict(run(enrichment.channel_label, **channel_cases).collect()) == {
        "webstore": "web.example",
        "no domain": "bare",
        "no domain, lead": "super",
        "supplier": "super.example",
        "supplier, no lead": "supplier",
        "counter": "VPC 1 Account 1",
        "counter, routed": "super.example",
        "counter, not routed": "VPC 1 Account 1",
        "marketplace": "market shop",
        "plugin": "shop.example/p",
        "plugin, former owner": "sold",
        "unknown": None,
    }


def test_classifies_wholesale_by_storefront_lead_or_purchase_order(run, channel_cases):
    channel_cases["order_feed"] += [
        record(101, "own", product_hash="super"),
        record(102, "bought in", type="PURCHASE_ORDER", parent_order_number="own"),
        record(103, "no parent", type="PURCHASE_ORDER"),
    ]
    result_df = run(enrichment.order_type_classification, **channel_cases)
    wholesale_orders = values(
        result_df.filter("order_type = 'Wholesale'"), "order_number"
    )
    assert wholesale_orders == ["bought in", "own", "supplier"]


def test_superstore_lead_takes_precedence_over_dealer_codes(run):
    result_df = run(
        enrichment.channel_tier,
        order_feed=[
            record(1, "lead"),
            record(2, "dealer"),
            record(3, "none", customer_id=2),
        ],
        order_checkouts=[checkout("lead", **ROUTING_HASHES)],
        storefronts=[storefront("super", "Webstore", tier_category="Tier 1")],
        dealer_accounts=[
            dealer("coded", "M"),
            dealer("uncoded", "M", dealer_code=None),
        ],
    )
    assert values(result_df, "order_number", "channel_tier") == [
        ("dealer", "Other"),
        ("dealer", "Tier 3"),
        ("lead", "Tier 1"),
        ("none", "Other"),
    ]


def test_accounts_without_matching_brand_deduplicate_to_one_null_row(run):
    result_df = run(
        enrichment.franchise_attribution,
        order_feed=[record(1, "A")],
        order_lines=[
            line(brand, "A", brand=brand) for brand in ("All", "Some", "some")
        ],
        dealer_accounts=[
            dealer("first", "M"),
            dealer("second", "N"),
            dealer("third", "N"),
        ],
        oem_brands=[
            owned_brand("M", "All"),
            owned_brand("N", "All"),
            owned_brand("M", "Some"),
        ]
        * 2,
    )
    assert values(result_df, "item_identifier", "item_franchisee_id") == [
        ("All", "first"),
        ("All", "second"),
        ("All", "third"),
        ("Some", None),
        ("Some", "first"),
        ("some", None),
    ]


def test_cost_lookup_uses_storefront_owner_country(run):
    part = {"part_number_stripped": "P1", "brand": "Acme"}
    result_df = run(
        enrichment.item_dealer_net,
        order_feed=[record(1, "A"), record(2, "B", product_hash="missing")],
        order_lines=[line("1", "A"), line("2", "B")],
        storefronts=[storefront("own", "Webstore", customer_id=2)],
        sellers=[seller(1, country_code="US"), seller(2, country_code="CA")],
        part_costs=[
            {**part, "country": "US", "cost": "5"},
            {**part, "country": "CA", "cost": "7"},
        ],
    )
    costs = values(result_df, "order_number", "item_est_dealer_net")
    assert costs == [("A", Decimal("7.00")), ("B", Decimal("0.00"))]


def test_fact_row_does_not_mix_checkouts_or_dealer_accounts(inputs):
    fact_df = build_fact(
        inputs(
            order_feed=[
                record(1, "A"),
                record(2, "test account", customer_id=2),
                record(3, "unflagged", customer_id=3),
                record(4, "no identified line"),
            ],
            order_lines=[
                *(
                    line("1", order)
                    for order in ("A", "A", "test account", "unflagged")
                ),
                line(None, "no identified line"),
            ],
            sellers=[
                seller(1),
                seller(2, is_test_account=1),
                seller(3, is_test_account=None),
            ],
            order_checkouts=[
                checkout(
                    "A", **ROUTING_HASHES, retailer_shipping_discount_amount="4.00"
                ),
                checkout("A"),
            ],
            storefronts=[storefront("super", "Webstore", tier_category="Tier 1")],
            dealer_accounts=[
                dealer("coded", "M"),
                dealer("uncoded", "N", dealer_code=None),
            ],
            oem_brands=[owned_brand("M", "Acme")],
        )
    )
    columns = (
        "franchiser_channel_tier",
        "franchisee_id",
        "retailer_shipping_discount_amount",
    )
    assert values(fact_df, "order_id", *columns) == [
        ("A", "Other", None, 0),
        ("A", "Tier 1", None, 4),
        ("A", "Tier 1", "coded", 4),
        ("A", "Tier 3", "coded", 0),
    ]


def test_duplicates_in_all_tables_do_not_cause_join_fanout(inputs):
    cost = {
        "part_number_stripped": "P1",
        "brand": "Acme",
        "country": "US",
        "cost": "5.00",
    }
    row_by_table = {
        "order_feed": record(1, "A"),
        "order_lines": line("1", "A", category_code="C"),
        "order_checkouts": checkout("A", source_hash="own"),
        "line_discounts": {"id": "1", "order_number": "A", "product_id_stripped": "P1"},
        "sellers": seller(1, country_code="US"),
        "storefronts": storefront("own", "Webstore"),
        "dealer_accounts": dealer("D", "M"),
        "oem_brands": owned_brand("M", "Acme"),
        "part_costs": cost,
        "part_categories": {"category_code": "C"},
    }
    fact_df = build_fact(
        inputs(**{name: [row] * 20_000 for name, row in row_by_table.items()})
    )
    assert values(fact_df, "order_id", "franchisee_id", "item_est_dealer_net") == [
        ("A", "D", 5)
    ]


def test_report_has_all_columns_and_fact_matches_sql(spark, messy):
    sources = Sources(spark, messy)
    report_df = materialize(build_report(materialize(build_orders(sources)), sources))
    assert len(report_df.columns) == 66
    assert report_df.distinct().count() == report_df.count() > 0
    assert_matches_sql(to_fact(report_df), messy, "fact_rows")
