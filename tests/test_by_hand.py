"""Check the full output of enrichment, audit, report and streaming jobs against hand-computed rows.

Each case includes a null, a duplicate and a boundary value. Expected rows are `|`-delimited, with
`-` for null and the year omitted from dates and timestamps in 2024.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from cancelmart.jobs import JOBS
from cancelmart.sources.schemas import ITEM_DISCOUNTS, SHIPPING_DISCOUNTS
from tests.rows import (
    checkout,
    dealer,
    extra,
    line,
    owned_brand,
    record,
    seller,
    storefront,
    write_tables,
)

CASES = {}

SELLERS = [seller(1), seller(1), seller(2), seller(3, is_test_account=1)]
ORDER_A = [record(1, "A")] * 2
placed_record = partial(record, order_status="Placed")


def register_case(job, *expected, **tables):
    CASES[job] = (expected, {"sellers": SELLERS, "order_feed": ORDER_A} | tables)


def shipping_discount(order, *amounts):
    return checkout(order, **dict(zip(SHIPPING_DISCOUNTS, amounts, strict=True)))


def item_discount(line_id, order, part, *amounts):
    keys = {"id": line_id, "order_number": order, "product_id_stripped": part}
    return keys | dict(zip(ITEM_DISCOUNTS, amounts, strict=True))


def part_cost(part, country, amount):
    return {
        "part_number_stripped": part,
        "brand": "Acme",
        "country": country,
        "cost": amount,
    }


def routed_checkout(order, source, fulfillment="own"):
    return checkout(order, source_hash=source, fulfillment_hash=fulfillment)


register_case(
    "discount_funding_split",
    "A|1|4|0|0|-1.5",
    "A|2|4|0|0|0",
    "B|1|0|0|0|0",
    order_feed=[*ORDER_A, record(2, "B")],
    order_lines=[
        line("1", "A"),
        line("1", "A"),
        line("2", "A"),
        line(None, "A"),
        line("1", "B"),
    ],
    order_checkouts=[shipping_discount("A", "4.00", None)],
    line_discounts=[
        item_discount("1", "A", "P1", None, "-1.50"),
        item_discount("2", "A", "other part", "9.00", "9.00"),
    ],
)
register_case(
    "order_attribute_lookups",
    "A|1|Seller 1|G|Group|CA|ON|US|-|Card",
    "A|1|Seller 1|G|Group|CA|ON|US|-|Wallet",
    "B|1|Seller 1|-|-|-|-|-|-|-",
    order_feed=[
        record(1, "A", shipping_address_id=7),
        record(2, "B", product_hash=None),
        record(3, "C", customer_id=3),
    ],
    sellers=[
        *SELLERS,
        seller(4, parentid="G", parent_name="Group", country_code="CA", state="ON"),
    ],
    storefronts=[storefront("own", "Webstore", customer_id=4)],
    ship_addresses=[{"id": 7, "country_code": "US"}],
    order_checkouts=[
        checkout("A", payment_method=method) for method in ("Card", "Card", "Wallet")
    ],
)
register_case(
    "canceled_order_items",
    "A|1|P1|Acme|-|10|0|0|0|2019|-|-|Brakes|-|Disc",
    "A|1|P1|Acme|-|10|0|0|0|2019|-|-|Brakes|-|Pad",
    "A|2|P1|Acme|-|-|0|0|1|-|-|-|-|-|-",
    order_feed=[*ORDER_A, record(2, "T", customer_id=3)],
    order_lines=[
        *[line("1", "A", quantity=0, car_year=2019, category_code="c")] * 2,
        *[line("2", "A", price=None), line(None, "A"), line("3", "T")],
    ],
    part_categories=[
        {"category_code": "c", "category_name": "Brakes", "component_name": name}
        for name in ("Disc", "Pad")
    ],
)
register_case(
    "storefront_roles",
    "A|own|VirtualPartsCounter|1|Account 1|big|Webstore|2|Account 2|True",
    "B|own|VirtualPartsCounter|1|Account 1|big|Webstore|2|Account 2|False",
    "C|-|-|-|-|-|-|-|-|False",
    order_feed=[*ORDER_A, record(2, "B"), record(3, "C", product_hash=None)],
    storefronts=[
        storefront("own", "VirtualPartsCounter"),
        storefront("big", "Webstore", customer_id=2),
    ],
    order_checkouts=[routed_checkout("A", "big"), routed_checkout("B", "big", None)],
)
register_case(
    "failing_fact_items",
    "A|2|quantity_positive|item_quantity|error|1",
    "A|3|not_null|item_part_number|warn|1",
    order_extras=[extra(1, "A", "0.00")],
    storefronts=[storefront("own", "Webstore")],
    order_lines=[
        line("1", "A"),
        *[line("2", "A", quantity=0)] * 2,
        line("3", "A", product_id_stripped=None),
    ],
)
register_case(
    "reinstated_orders",
    "A|01-10 09:00:00|10|01-10 09:00:01|On Hold|True",
    order_feed=[
        *ORDER_A,
        record(3, "A", order_status="Shipped", updated_ts="2024-01-10 09:00:01"),
        record(2, "A", order_status="On Hold", updated_ts="2024-01-10 09:00:01"),
        record(4, "A", updated_ts="2024-01-11"),
        *[
            record(5, "B"),
            placed_record(6, "B"),
            placed_record(7, "B", updated_ts=None),
        ],
    ],
)
register_case(
    "freshness_breach_history",
    "order_feed|06-30 14:00:00|06-30 18:00:00|14400|warn|1",
    "order_feed|06-30 18:00:00|07-01 00:00:00|21600|error|0",
    order_feed=[
        record(hour, None, loaded_at=f"2024-06-30 {hour}:00")
        for hour in (12, 14, 18, 18)
    ],
)
register_case(
    "feed_row_disposition",
    "1|A|2|20240110|kept",
    "2|A|1|-|superseded",
    "3|A|1|20240110|not_canceled",
    "4|A|1|20240101|missing_time",
    "5|A|1|20240110|erp_source",
    "6|-|1|20240110|kept",
    order_feed=[
        *ORDER_A,
        record(2, "A", partition_1="xx"),
        record(3, "A", order_status=None, placed_ts=None),
        record(4, "A", placed_ts=None, partition_2="01"),
        record(5, "A", order_initial_source="ERP", order_final_source=None),
        record(6, None),
    ],
)
register_case(
    "incremental_drift_audit",
    "A|1|1|2|-|-|order_row",
    "B|2|3|3|-|9|fee_row",
    order_feed=[
        *ORDER_A,
        record(2, "A", partition_2="01", loaded_at="2024-03-01"),
        record(3, "B", loaded_at="2024-03-01"),
        record(4, "C"),
    ],
    order_extras=[
        extra(8, "C", loaded_at="2024-02-29 23:59:59"),
        extra(9, "B", loaded_at="2024-05-01"),
    ],
)
register_case(
    "excluded_orders_audit",
    "B|1|USD|10|no_lines",
    "C|-|USD|10|unknown_seller",
    "D|3|USD|10|test_account",
    "E|4|USD|10|unflagged_account",
    order_feed=[
        record(n, "ABCDE"[n], customer_id=seller_id)
        for n, seller_id in enumerate([1, 1, None, 3, 4])
    ],
    sellers=[*SELLERS, seller(1, is_test_account=1), seller(4, is_test_account=None)],
    order_lines=[line("1", "A"), line(None, "B")],
)
register_case(
    "lookup_key_duplicates",
    "part_costs|P1|Acme|US|3|2|True",
    "sellers|1|||2|1|False",
    sellers=[seller(1), seller(1, loaded_at="2024-01-01"), seller(2)],
    part_costs=[
        part_cost("P1", "US", "1.00"),
        *[part_cost("P1", "US", None), part_cost("P1", None, "1.00")] * 2,
    ],
)
register_case(
    "lookup_coverage",
    "dealer_accounts|2|1|0|1",
    "oem_brands|2|0|1|1",
    "order_checkouts|2|0|0|2",
    "part_categories|2|2|0|0",
    "part_costs|2|0|1|1",
    "sellers|2|1|1|0",
    "ship_addresses|2|2|0|0",
    "storefronts|2|0|0|2",
    order_feed=[*ORDER_A, record(2, "B", customer_id=None)],
    order_lines=[
        line("1", "A"),
        line("1", "A"),
        line("2", "B", brand="ACME"),
        line("3", "other"),
    ],
    oem_brands=[owned_brand("M", "Acme"), owned_brand("N", "Acme")],
    part_costs=[part_cost("P1", "US", "1.00"), part_cost("P1", "CA", "2.00")],
)
register_case(
    "accepted_value_violations",
    "channel_type|Kiosk|warn|1|A",
    "payment_method|card|error|2|A",
    order_feed=[*ORDER_A, record(2, "B", product_hash=None)],
    storefronts=[storefront("own", "Kiosk")],
    order_checkouts=[
        checkout(order, payment_method=method)
        for order in "AAB"
        for method in ("Card", "card", None)
    ],
)
register_case(
    "channel_label_gaps",
    "-|unknown_storefront|1|C",
    "own|no_domain|2|A",
    order_feed=[
        *ORDER_A,
        record(2, "B"),
        record(3, "C", product_hash=None),
        record(4, "D", product_hash="blank"),
    ],
    storefronts=[
        storefront("own", "Webstore", domain=None),
        storefront("blank", "Webstore", domain=""),
    ],
)
register_case(
    "fact_fanout_audit",
    "A|1|2|2|1|1|1|30",
    "A|3|2|1|1|1|1|-5",
    order_lines=[
        line("1", "A", quantity=3),
        *[line("2", "A", brand="Other")] * 2,
        *(line("3", "A", brand="Other", price=price) for price in (None, "-5.00")),
    ],
    dealer_accounts=[dealer("D", "M"), dealer("E", "N")],
    oem_brands=[owned_brand("M", "Acme")],
)
register_case(
    "subtotal_reconciliation",
    "B|10|0|0|10|no_lines",
    "C|-|1|10|-|no_subtotal",
    "D|10|2|10|0|incomplete_line",
    "E|10|1|9.99|0.01|mismatch",
    order_feed=[*map(record, range(4), "ABDE"), record(9, "C", subtotal_amount=None)],
    order_lines=[
        *(line("1", order) for order in "AACD"),
        line("1", "D", quantity=None),
        line("1", "E", price="3.33", quantity=3),
    ],
)
register_case(
    "source_exclusion_audit",
    "ERP|-|False|1|1",
    "ERP|WEB|True|1|1",
    "WEB|WEB|True|2|1",
    order_feed=[
        *[*ORDER_A, record(2, None), placed_record(3, "B")],
        record(4, "B", order_initial_source="ERP"),
        record(5, "B", order_initial_source="ERP", order_final_source=None),
    ],
)
register_case(
    "unpadded_partition_audit",
    "A|2|03-05 00:00:00|1|01-10 09:00:00",
    order_feed=[
        *ORDER_A,
        record(2, "A", partition_1="3", partition_2="5", updated_ts="2024-03-05"),
        *[
            record(3, "B"),
            record(4, "B", partition_2="9"),
            record(5, "B", partition_2=None),
        ],
    ],
)
register_case(
    "fee_revision_audit",
    "A|01-10 09:00:00|01-11 00:00:00|1|-|1|-",
    order_feed=[*ORDER_A, record(2, "B")],
    order_extras=[
        *[extra(1, "A"), extra(2, "A", None, updated_ts="2024-01-11")] * 2,
        *[extra(3, "B"), extra(4, "B", "2.00"), extra(5, "B")],
    ],
)
register_case(
    "daily_cancellation_trend",
    "-|01-10|1|10|1|10|10",
    "USD|01-25|1|10|1|10|10",
    "USD|01-31|1|-3|2|7|7",
    "USD|02-01|1|0|2|-3|0",
    order_feed=[
        *[record(1, "A", updated_ts="2024-01-25")] * 2,
        record(2, "B", updated_ts="2024-01-31 23:59:59", total_amount="-3.00"),
        record(3, "C", updated_ts="2024-02-01", total_amount=None),
        *[record(4, "D", order_currency=None), record(5, "T", customer_id=3)],
    ],
)
register_case(
    "seller_cancellation_scorecard",
    "01-01|1|4|1|0.25|0.4|1",
    "01-01|2|1|1|1|0.4|1",
    "02-01|1|1|0|0|0|1",
    order_feed=[
        *[*ORDER_A, placed_record(2, "B"), record(3, "C", updated_ts=None)],
        placed_record(4, "D", placed_ts="2024-01-31 23:59:59"),
        placed_record(5, "E", placed_ts="2024-02-01"),
        *[
            placed_record(6, "F", customer_id=2),
            record(7, "F"),
            record(8, "T", customer_id=3),
        ],
    ],
)
register_case(
    "lead_routing_cancellations",
    "big|-|1|0|0|0.5|True",
    "big|1|1|1|1|0.5|True",
    order_feed=[*ORDER_A, placed_record(2, "B", customer_id=None), record(3, "C")],
    order_checkouts=[
        *(routed_checkout(order, "big") for order in "AAB"),
        *[routed_checkout("C", "big", "big"), routed_checkout("C", "big", None)],
    ],
    storefronts=[
        storefront("big", "Webstore", tier_category=tier) for tier in ("Tier 1", None)
    ],
)
register_case(
    "cancellation_cohorts",
    "06-24|1|2|1|0.5",
    "06-24|24|2|1|0.5",
    "06-24|168|1|1|1",
    "06-24|720|0|0|-",
    order_feed=[
        *[record(1, "A", placed_ts="2024-06-24 00:00", updated_ts="2024-06-24 01:00")]
        * 2,
        record(2, "B", placed_ts="2024-06-24 00:00:01", updated_ts=None),
    ],
)
register_case(
    "franchise_region_rollup",
    "0|USD|M|-|-|-|1|2|20",
    "1|USD|M|West|-|-|1|2|20",
    "2|USD|M|West|-|-|1|2|20",
    "3|USD|M|West|-|Bay|1|2|20",
    "3|USD|M|West|-|Hills|1|2|20",
    order_lines=[
        *[line("1", "A", quantity=2)] * 2,
        *[line("2", "A", price=None), line("3", "A", brand="acme")],
    ],
    dealer_accounts=[
        dealer(name, "M", region="West", market=name) for name in ("Bay", "Hills")
    ],
    oem_brands=[owned_brand("M", "Acme")],
)
register_case(
    "top_canceled_parts",
    "Acme|1|z|10|1|1|0.5",
    *(
        f"Acme|{rank}|{part}|1|1|1|0.05"
        for rank, part in enumerate("abcdefghi", start=2)
    ),
    order_lines=[
        *(line(part, "A", product_id_stripped=part) for part in "aabcdefghij"),
        *(
            line("1", "A", product_id_stripped="z", quantity=units)
            for units in (10, 0, -1, None)
        ),
    ],
)
register_case(
    "lost_margin_by_brand",
    "USD|-|1|0|0|10",
    "USD|Acme|2|1|8|10",
    sellers=[seller(1, country_code="US")],
    storefronts=[storefront("own", "Webstore")],
    order_lines=[
        *[line("1", "A", quantity=2)] * 2,
        line("2", "A", product_id_stripped="P2"),
        *[line("3", "A", brand=None), line("4", "A", price=None)],
    ],
    part_costs=[
        *(part_cost("P1", "US", amount) for amount in ("0.00", "6.00", "7.00")),
        part_cost("P2", "CA", "1.00"),
    ],
)
register_case(
    "promotion_funding_summary",
    "01-01|USD|2|1|5|-1|2|0",
    order_feed=[*ORDER_A, record(2, "B")],
    order_lines=[line("1", "A"), line("1", "A", price="11.00"), line("2", "A")],
    order_checkouts=[
        *[shipping_discount("A", "4.00", None), shipping_discount("A", "5.00", None)],
        shipping_discount("B", "0.00", "-1.00"),
    ],
    line_discounts=[item_discount("1", "A", "P1", "2.00", None)] * 2,
)
register_case(
    "vehicle_cancellation_rates",
    "Kar|-|-|2|1|0.5|1",
    order_feed=[
        *ORDER_A,
        record(2, "A", cancel_reason=" FITMENT Issue "),
        placed_record(3, "B", cancel_reason="Fitment issue"),
    ],
    order_lines=[
        *(line(*ids, car_make="Kar") for ids in ("1A", "2A", "3B")),
        line("4", "B"),
    ],
)
# O15 has the largest SHA-256 digest of the order numbers O0 to O20.
register_case(
    "cancellation_review_sample",
    "A|01-01|-|-|1|1",
    *(f"O{n}|01-01|Stock|-|21|1.05" for n in range(21) if n != 15),
    order_feed=[
        *ORDER_A,
        *(record(10 + n, f"O{n}", cancel_reason="Stock") for n in range(21)),
    ],
)
register_case(
    "stream_hourly_cancellations",
    "01-10 09:00:00|USD|2|1|1",
    "01-10 10:00:00|-|1|1|0",
    order_feed=[
        *ORDER_A,
        record(2, None, loaded_at="2024-01-12 09:00:00"),
        record(3, "B", loaded_at="2024-01-12 09:00:01"),
        record(4, "C", updated_ts="2024-01-10 10:00", order_currency=None),
    ],
)
register_case(
    "stream_canceled_part_totals",
    "-|P1|1|1|0",
    "Acme|P1|2|2|-2",
    order_feed=[
        *ORDER_A,
        record(2, "A"),
        record(3, "B"),
        record(4, "T", customer_id=3),
    ],
    order_lines=[
        *(line("1", order) for order in "AAT"),
        *[line("2", "B", quantity=-3), line("3", "B", brand=None, quantity=None)],
    ],
)
register_case(
    "stream_feed_quality",
    "01-10|3|1|0|1|0|1|warn",
    "01-11|1|0|0|0|0|0|pass",
    "01-12|1|0|1|0|1|0|error",
    order_feed=[
        *ORDER_A,
        record(
            2, "B", placed_ts=None, partition_0=None, loaded_at="2024-01-10 23:59:59"
        ),
        record(3, "C", total_amount="0.00", loaded_at="2024-01-11"),
        record(4, None, total_amount="-0.01", loaded_at="2024-01-12"),
    ],
)
register_case(
    "order_table_compaction",
    "before|01-01|6|1|10|5",
    "compacted|01-01|6|1|10|1",
    "loaded|01-01|7|1|10|2",
    "loaded|06-01|1|1|10|1",
    order_feed=[
        *ORDER_A,
        record(2, None, total_amount=None),
        record(3, "B", updated_ts="2024-06-01", loaded_at="2024-06-01"),
    ],
)


def written(value):
    if isinstance(value, date | datetime):
        return str(value).removeprefix("2024-")
    if isinstance(value, Decimal | float):
        return f"{float(value):g}"
    return "-" if value is None else str(value)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a completed future per selected case, run concurrently as small jobs mostly wait."""
    tests = [item for item in request.session.items if item.module is request.module]
    input_dirs = {
        test.callspec.params["job"]: tmp_path_factory.mktemp("case") for test in tests
    }

    def run_job(job):
        return JOBS[job](spark, write_tables(input_dirs[job], CASES[job][1])).collect()

    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(run_job, job) for job in input_dirs}


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(results, job):
    actual = ["|".join(map(written, row)) for row in results[job].result()]
    assert sorted(actual) == sorted(CASES[job][0])
