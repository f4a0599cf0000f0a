"""Tests for model accuracy on held-out data and for the absence of target leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from cancelmart import sql_specs
from cancelmart.models import costs, reasons, risk
from cancelmart.models.forecast import cancellation_forecast
from cancelmart.models.segments import seller_cancellation_segments
from tests.rows import line, record
from tests.support import run_duckdb_query, values

MODEL_JOBS = (
    risk.cancellation_risk_model,
    reasons.cancel_reason_prediction,
    costs.dealer_cost_estimation,
    cancellation_forecast,
    seller_cancellation_segments,
)
IN_MAY = {"placed_ts": "2024-05-10 08:00", "updated_ts": "2024-05-10 09:00"}


@pytest.fixture
def generated(data_root):
    return str(data_root / "sf0.01")


def test_risk_model_auc_and_calibration_on_holdout(spark, generated, warehouse):
    scored = risk.cancellation_risk_model(spark, generated, warehouse.root).toPandas()
    positives, negatives = (
        scored.risk[scored.canceled == label].to_numpy() for label in (1, 0)
    )
    roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert roc_auc >= 0.65
    assert scored.risk.mean() == pytest.approx(scored.canceled.mean(), abs=0.05)
    metrics = warehouse.table("risk_model_quality").read().first()
    assert metrics.roc_area == pytest.approx(roc_auc, abs=0.001)


def test_risk_model_does_not_leak_post_placement_data(run):
    train = [
        record(
            n,
            f"P{n}",
            customer_id=n % 2,
            order_status="Canceled" if n % 4 == 1 else "Placed",
        )
        for n in range(200)
    ]
    placed = {"order_status": "Placed", **IN_MAY}
    holdout = [
        record(200, "kept", **placed),
        record(201, "canceled", **placed),
        record(202, "canceled", customer_id=0, total_amount="999.00", **IN_MAY),
        record(203, "careful seller", customer_id=0, **placed),
        record(
            204, "unknown", customer_id=None, type="NEW", total_amount=None, **placed
        ),
    ]
    scored = run(risk.cancellation_risk_model, order_feed=train + holdout)
    risks = dict(values(scored, "order_number", "risk"))
    assert risks["kept"] == risks["canceled"] > risks["careful seller"]
    assert 0 <= risks["unknown"] <= 1


def test_reason_model_accuracy_on_holdout(spark, generated, warehouse):
    result = (
        reasons.cancel_reason_prediction(spark, generated, warehouse.root)
        .dropna()
        .toPandas()
    )
    accuracy = (result.known_reason == result.predicted_reason).mean()
    assert accuracy >= 0.7
    metrics = warehouse.table("reason_model_quality").read().first()
    assert metrics.accuracy == pytest.approx(accuracy)


def test_saved_reason_model_ignores_case_and_does_not_truncate_comments(
    spark, inputs, warehouse
):
    # The buyer comments are synthetic.
    train = [
        record(1, "A", cancel_reason=" Fitment ", buyer_comments="does not fit"),
        record(2, "B", cancel_reason="Stock", buyer_comments="sold out again"),
    ]
    reasons.cancel_reason_prediction(
        spark, inputs(order_feed=train).location, warehouse.root
    )

    comments = ["Does not FIT", "does not fit", "hello " * 5000 + "sold out"]
    batch = inputs(
        order_feed=[record(n, str(n), buyer_comments=c) for n, c in enumerate(comments)]
    )
    model = warehouse.table(reasons.REASON_MODEL).read()
    result = sorted(
        reasons.predict(reasons.get_commented_orders(batch), model).collect()
    )
    assert [row.predicted_reason for row in result] == ["fitment", "fitment", "stock"]
    assert result[0].confidence == result[1].confidence


def test_cost_estimates_are_close_to_catalog_costs(spark, generated, warehouse):
    result = (
        costs.dealer_cost_estimation(spark, generated, warehouse.root)
        .dropna()
        .toPandas()
    )
    error = (
        (result.estimated_cost / result.catalog_cost.astype(float) - 1).abs().median()
    )
    assert error <= 0.1
    metrics = warehouse.table("cost_model_quality").read().first()
    assert metrics.median_error == pytest.approx(error, abs=0.001)


def test_cost_model_has_no_target_leakage(run):
    def estimate_first_part_cost(catalog_cost):
        catalog = {"P0": catalog_cost} | {
            f"P{n}": f"{5 + n % 3}.00" for n in range(1, 30)
        }
        estimates = run(
            costs.dealer_cost_estimation,
            order_lines=[line(part, "A", product_id_stripped=part) for part in catalog],
            part_costs=[
                {
                    "part_number_stripped": part,
                    "brand": "Acme",
                    "country": "US",
                    "cost": cost,
                }
                for part, cost in catalog.items()
            ],
        )
        return estimates.where("product_id_stripped = 'P0'").first().estimated_cost

    assert estimate_first_part_cost("6.00") == pytest.approx(
        estimate_first_part_cost("6000.00")
    )


def test_forecast_is_accurate_for_high_volume_currency(spark, data_root):
    forecast = cancellation_forecast(spark, str(data_root / "sf0.1")).toPandas()
    usd_forecast = forecast[forecast.order_currency == "USD"]
    error = (usd_forecast.forecast_count - usd_forecast.actual_count).abs().sum()
    assert len(usd_forecast) == 28 and error <= 0.25 * usd_forecast.actual_count.sum()


def test_forecast_captures_weekly_seasonality_without_lookahead(run):
    history = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(147)]
    days = [day for day in history for _ in range(10 if day.weekday() < 5 else 2)]
    days += [date(2024, 5, 27)] * 500
    feed = [
        record(n, f"O{n}", updated_ts=day.isoformat()) for n, day in enumerate(days)
    ]
    feed.append(record(-1, "no history", order_currency="CAD", updated_ts="2024-06-01"))
    result = run(cancellation_forecast, order_feed=feed).collect()
    assert len(result) == 28 and sum(row.actual_count for row in result) == 500
    for row in result:
        expected = 10 if row.forecast_date.weekday() < 5 else 2
        assert row.forecast_count == pytest.approx(expected, rel=0.1)


def test_segments_explain_variance_and_centroid_distances_are_exact(spark, generated):
    orders = run_duckdb_query(
        generated, sql_specs.build_statement("canceled_orders")
    ).to_pandas()
    reason = orders.cancel_reason.str.strip(" ").str.lower().replace("", None)
    counts = pd.crosstab(orders.customer_id, reason)
    counts = counts[counts.sum(axis=1) >= 5]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = seller_cancellation_segments(spark, generated).toPandas()
    result = result.set_index("customer_id").sort_index()
    assert list(result.index) == list(profiles.index) and set(result.segment) <= {
        0,
        1,
        2,
        3,
    }
    centroids = profiles.groupby(result.segment.to_numpy()).transform("mean")
    expected = np.linalg.norm(profiles - centroids, axis=1)
    np.testing.assert_allclose(result.distance, expected, atol=1e-9)
    assert (result.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_reason_model_predicts_all_100_classes(run):
    samples = [
        {"cancel_reason": f"r{n}", "buyer_comments": f"because w{n}"}
        for n in range(100)
    ]
    feed = [record(n, f"P{n}", **fields) for n, fields in enumerate(samples)]
    feed += [
        record(100 + n, f"L{n}", **fields, **IN_MAY) for n, fields in enumerate(samples)
    ]
    result = run(reasons.cancel_reason_prediction, order_feed=feed)
    assert result.where("predicted_reason = known_reason").count() == 100


def test_cost_model_fits_separate_margins_for_2000_brands(run):
    parts = [(f"P{n}", f"B{n % 2000}", ("2.00", "8.00")[n % 2]) for n in range(30_000)]
    estimates = run(
        costs.dealer_cost_estimation,
        order_lines=[
            line("1", "A", product_id_stripped=part, brand=b) for part, b, _ in parts
        ],
        part_costs=[
            {
                "part_number_stripped": part,
                "brand": brand,
                "country": "US",
                "cost": cost,
            }
            for part, brand, cost in parts
        ],
    )
    assert (
        estimates.where("abs(estimated_cost / catalog_cost - 1) > 0.15").count() < 100
    )


def test_risk_model_keeps_rare_order_types_at_high_cardinality(run):
    train = [
        record(n, f"P{n}", type=f"T{n % 300}", order_status="Placed")
        for n in range(3000)
    ]
    train += [record(-n, f"R{n}", type="rare") for n in range(1, 6)]
    holdout = [
        record(5000 + n, t, type=t, **IN_MAY) for n, t in enumerate(["rare", "new"])
    ]
    scored = run(risk.cancellation_risk_model, order_feed=train + holdout)
    risks = dict(values(scored, "order_number", "risk"))
    assert risks["rare"] > 20 * risks["new"]


def test_segments_separate_sellers_that_differ_only_in_rare_reasons(run):
    common = [f"common {n}" for n in range(96)]
    orders = [
        (seller, reason)
        for seller in range(8)
        for reason in [*common, f"rare {seller % 4}"]
    ]
    feed = [
        record(n, f"O{n}", customer_id=seller, cancel_reason=reason)
        for n, (seller, reason) in enumerate(orders)
    ]
    assert (
        max(values(run(seller_cancellation_segments, order_feed=feed), "distance"))
        < 1e-6
    )


def test_forecast_uses_full_400_day_history(run):
    days = [date(2024, 5, 26) - timedelta(days=offset) for offset in range(400)]
    orders = [(day, currency) for day in days for currency in ("USD", "CAD")] + [
        (days[-1], "CAD")
    ]
    feed = [
        record(n, f"O{n}", updated_ts=day.isoformat(), order_currency=currency)
        for n, (day, currency) in enumerate(orders)
    ]
    by_currency = run(cancellation_forecast, order_feed=feed).groupBy("order_currency")
    totals = dict(by_currency.sum("forecast_count").collect())
    assert totals["USD"] == pytest.approx(28) and totals["CAD"] != pytest.approx(28)


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_outputs_are_finite_for_messy_data(spark, messy, job):
    outputs = job(spark, messy).toPandas().select_dtypes("float64").to_numpy()
    assert outputs.size and np.isfinite(outputs).all() and (outputs >= 0).all()


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_outputs_are_finite_for_zero_variance_training_data(run, job):
    attrs = {"cancel_reason": "Stock", "buyer_comments": "?"}
    feed = [record(n, f"O{n}", **attrs) for n in range(5)] + [
        record(5, "later", **attrs, **IN_MAY)
    ]
    parts = [f"P{n}" for n in range(6)]
    result = run(
        job,
        order_feed=feed,
        order_lines=[line(part, "O1", product_id_stripped=part) for part in parts],
        part_costs=[
            {
                "part_number_stripped": part,
                "brand": "Acme",
                "country": "US",
                "cost": "10.00",
            }
            for part in parts[:3]
        ],
    )
    outputs = result.toPandas().select_dtypes("float64").to_numpy()
    assert outputs.size and np.isfinite(outputs).all()


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_empty_input_returns_no_rows(run, job):
    assert run(job).isEmpty()


def test_risk_is_half_and_reason_is_null_without_training_data(run):
    feed = [record(1, "A", buyer_comments="too late", **IN_MAY)]
    assert values(run(risk.cancellation_risk_model, order_feed=feed), "risk") == [0.5]
    predictions = run(reasons.cancel_reason_prediction, order_feed=feed)
    assert values(predictions, "predicted_reason", "confidence") == [(None, None)]
