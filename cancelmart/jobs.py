"""Registry of built-in jobs by name. Each takes a SparkSession and the input tables' location."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cancelmart.analytics import (
    buyers,
    catalog,
    channels,
    estimates,
    finance,
    networks,
    sellers,
    trends,
)
from cancelmart.audits import fact_table, lookup_health, order_load, reconciliation
from cancelmart.feeds import arrival, history, landing, order_state, promotions
from cancelmart.models import costs, forecast, reasons, risk, segments
from cancelmart.plans import (
    backfill,
    compaction,
    enrichment,
    extracts,
    incremental_fact,
    mart,
    orders,
    publish,
    refresh,
    report,
)
from cancelmart.quality import freshness, quarantine, suites
from cancelmart.streaming import bursts, feed_quality, fees, hourly, new_orders
from cancelmart.streaming.job import StreamJob

_ALL_JOBS = (
    orders.canceled_order_base,
    orders.canceled_order_base_incremental,
    orders.incremental_load_restart,
    orders.pending_order_load,
    orders.strict_partition_check,
    compaction.order_table_compaction,
    report.canceled_orders_report,
    mart.canceled_orders_mart,
    publish.canceled_orders_publish,
    refresh.canceled_orders_refresh,
    extracts.manufacturer_extracts,
    enrichment.order_type_classification,
    enrichment.storefront_roles,
    enrichment.channel_attribution,
    enrichment.channel_label,
    enrichment.channel_tier,
    enrichment.franchise_attribution,
    enrichment.item_dealer_net,
    enrichment.discount_funding_split,
    enrichment.order_attribute_lookups,
    enrichment.canceled_order_items,
    backfill.late_fee_backfill,
    incremental_fact.canceled_orders_fact_incremental,
    suites.order_base_checks,
    suites.report_checks,
    suites.published_fact_checks,
    suites.failing_fact_items,
    freshness.source_freshness,
    freshness.source_file_freshness,
    quarantine.order_line_quarantine,
    landing.feed_partition_landing,
    order_state.order_state_upsert,
    history.order_status_history,
    history.reinstated_orders,
    promotions.promotion_json_extract,
    arrival.feed_arrival_lag,
    arrival.freshness_breach_history,
    order_load.feed_row_disposition,
    order_load.incremental_drift_audit,
    fact_table.fact_change_set,
    reconciliation.excluded_orders_audit,
    lookup_health.lookup_key_duplicates,
    lookup_health.lookup_coverage,
    lookup_health.accepted_value_violations,
    lookup_health.channel_label_gaps,
    fact_table.fact_fanout_audit,
    reconciliation.subtotal_reconciliation,
    order_load.source_exclusion_audit,
    order_load.unpadded_partition_audit,
    order_load.fee_revision_audit,
    trends.daily_cancellation_trend,
    trends.cancel_reason_mix,
    sellers.seller_cancellation_scorecard,
    channels.channel_cancellation_cube,
    channels.lead_routing_cancellations,
    sellers.time_to_cancel_percentiles,
    trends.cancellation_cohorts,
    buyers.reorder_after_cancellation,
    sellers.seller_cancellation_spikes,
    channels.franchise_region_rollup,
    catalog.part_category_rollup,
    catalog.top_canceled_parts,
    finance.lost_margin_by_brand,
    finance.promotion_funding_summary,
    finance.shipping_amount_allocation,
    catalog.vehicle_cancellation_rates,
    networks.order_family_roots,
    networks.company_hierarchy_rollup,
    networks.linked_order_clusters,
    estimates.approx_distinct_cancellations,
    estimates.approx_canceled_value_quantiles,
    estimates.approx_dominant_keys,
    buyers.cancellation_review_sample,
    new_orders.stream_canceled_orders,
    hourly.stream_hourly_cancellations,
    fees.stream_cancellation_fees,
    new_orders.stream_canceled_part_totals,
    feed_quality.stream_feed_quality,
    bursts.stream_cancellation_bursts,
    risk.cancellation_risk_model,
    reasons.cancel_reason_prediction,
    costs.dealer_cost_estimation,
    forecast.cancellation_forecast,
    segments.seller_cancellation_segments,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _ALL_JOBS}

STREAMS: dict[str, type[StreamJob]] = {
    stream.name: stream
    for stream in (
        new_orders.CanceledOrderStream,
        hourly.HourlyCancellationStream,
        fees.FeeMatchStream,
        new_orders.PartTotalStream,
        feed_quality.FeedQualityStream,
        bursts.BurstStream,
    )
}
