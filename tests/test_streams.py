"""Test that streaming results are independent of batch boundaries, interruptions and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from cancelmart.sources import Sources
from cancelmart.sources.schemas import FEED_RECORD_IDS
from cancelmart.streaming.bursts import BurstStream
from cancelmart.streaming.feed_quality import FeedQualityStream
from cancelmart.streaming.fees import FeeMatchStream
from cancelmart.streaming.hourly import HourlyCancellationStream
from cancelmart.streaming.new_orders import CanceledOrderStream, PartTotalStream
from tests.messy import generate_messy_tables
from tests.rows import extra, record, write_table, write_tables
from tests.support import assert_matches_sql, stopping_at, values

STATEMENTS = {
    CanceledOrderStream: "stream_canceled_orders",
    PartTotalStream: "stream_canceled_part_totals",
    HourlyCancellationStream: "stream_hourly_cancellations",
    FeeMatchStream: "stream_cancellation_fees",
    FeedQualityStream: "stream_feed_quality",
    BurstStream: "stream_cancellation_bursts",
}


class LandingZone:
    """A source folder that simulates sequential file arrivals."""

    def __init__(self, spark, folder):
        self.sources = Sources(spark, str(folder))
        self._folder = folder
        self._deliveries = 0

    def deliver(self, held_days=0, **tables):
        self._deliveries += 1
        mtime = (365 - held_days) * 86_400 + self._deliveries
        for name, rows in tables.items():
            path = self._folder / f"{name}.parquet" / f"{self._deliveries}.parquet"
            hidden_path = path.with_name(f".{path.name}")
            write_table(hidden_path, name, rows)
            os.utime(hidden_path, (mtime, mtime))
            hidden_path.rename(path)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


def wait_for_run(table, run):
    deadline = time.monotonic() + 120
    while not table.has_finished(run):
        assert time.monotonic() < deadline, f"run {run} did not finish"
        time.sleep(0.1)


def filter_feeds_by_load_time(tables, start, end):
    return {
        feed: [row for row in tables[feed] if start <= row["loaded_at"] < end]
        for feed in FEED_RECORD_IDS
    }


@pytest.mark.parametrize("stream", STATEMENTS)
def test_exactly_once_with_failures_before_and_after_commit(
    stream, landing, warehouse, tmp_path
):
    tables = generate_messy_tables(seed=2)
    # Both cutoffs fall inside a daily, an hourly and a session window.
    first_cutoff = datetime(2024, 3, 1, 0, 30)
    second_cutoff = datetime(2024, 3, 10, 1, 30)

    landing.deliver(
        **tables | filter_feeds_by_load_time(tables, datetime.min, first_cutoff)
    )
    with stopping_at(stream.name, after=True), pytest.raises(StreamingQueryException):
        stream(landing.sources, warehouse).catch_up()

    landing.deliver(**filter_feeds_by_load_time(tables, first_cutoff, second_cutoff))
    with stopping_at(stream.name), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        stream(landing.sources, warehouse).catch_up()

    landing.deliver(**filter_feeds_by_load_time(tables, second_cutoff, datetime.max))
    job = stream(landing.sources, warehouse)
    assert_matches_sql(
        job.catch_up(), write_tables(tmp_path / "whole", tables), STATEMENTS[stream]
    )
    assert job.table.last_run() >= 3


@pytest.mark.parametrize("stream", STATEMENTS)
def test_file_delayed_one_month_is_processed_after_restart(
    stream, landing, warehouse, tmp_path
):
    tables = generate_messy_tables(seed=3)
    on_time, delayed = (
        {feed: tables[feed][offset::2] for feed in FEED_RECORD_IDS} for offset in (0, 1)
    )
    # This stream needs complete loads in order; others accept records and duplicates in any order.
    if stream is CanceledOrderStream:
        cutoff = datetime(2024, 3, 5)
        on_time = filter_feeds_by_load_time(tables, datetime.min, cutoff)
        delayed = filter_feeds_by_load_time(tables, cutoff, datetime.max)
    landing.deliver(**tables | on_time)
    stream(landing.sources, warehouse).catch_up()
    landing.deliver(held_days=30, **delayed)
    result_df = stream(landing.sources, warehouse).catch_up()
    assert_matches_sql(
        result_df, write_tables(tmp_path / "whole", tables), STATEMENTS[stream]
    )


def test_publishes_order_from_first_load_and_stores_rejected_records(
    landing, warehouse
):
    landing.deliver(order_feed=[record(2, "A"), record(3, None), record(3, None)])
    landing.deliver(
        order_feed=[record(1, "A", partition_2="01", loaded_at="2024-06-01 00:00")]
    )
    job = CanceledOrderStream(landing.sources, warehouse, max_files=1)
    assert values(job.catch_up(), "feed_id") == [2]
    assert job.table.finished_runs() == [1, 2]
    assert values(job.side_table("rejects").read(), "feed_id") == [3]


def test_late_record_merges_two_sessions_into_burst(landing, warehouse):
    def canceled_record(feed_id, event_time, loaded_at="2024-01-10 12:00"):
        return record(
            feed_id,
            f"O{feed_id}",
            updated_ts=f"2024-01-10 {event_time}",
            loaded_at=loaded_at,
        )

    job = BurstStream(landing.sources, warehouse)
    landing.deliver(
        order_feed=[canceled_record(1, "09:00"), canceled_record(2, "10:00")]
    )
    assert job.catch_up().isEmpty()
    landing.deliver(
        order_feed=[
            canceled_record(3, "09:30", loaded_at="2024-01-17 09:30"),
            canceled_record(4, "09:29", loaded_at="2024-01-17 09:30"),
        ]
    )
    assert values(job.catch_up(), "burst_start", "burst_end", "order_count") == [
        (datetime(2024, 1, 10, 9), datetime(2024, 1, 10, 10), 3)
    ]


def test_emits_cancellation_immediately_and_joins_fees_within_time_window(
    landing, warehouse
):
    job = FeeMatchStream(landing.sources, warehouse)
    landing.deliver(order_feed=[record(1, "A")], order_extras=[])
    assert values(job.catch_up(), "feed_id", "extra_id") == [(1, None)]
    landing.deliver(
        order_extras=[
            extra(7, "A", loaded_at="2024-01-12 10:00:00"),
            extra(8, "A", loaded_at="2024-01-12 10:00:01"),
        ]
    )
    assert values(job.catch_up(), "feed_id", "extra_id") == [(1, 7)]


def test_quality_counts_include_late_loads_and_late_duplicates(landing, warehouse):
    job = FeedQualityStream(landing.sources, warehouse)
    landing.deliver(
        order_feed=[record(1, "A"), record(2, "B", loaded_at="2024-03-10 00:00")]
    )
    job.catch_up()
    landing.deliver(
        order_feed=[record(1, "A"), record(3, None, loaded_at="2024-03-05 23:59:59")]
    )
    columns = ("load_date", "row_count", "repeated_rows", "null_key_rows", "status")
    assert values(job.catch_up(), *columns) == [
        (date(2024, 1, 10), 2, 1, 0, "warn"),
        (date(2024, 3, 5), 1, 0, 1, "error"),
        (date(2024, 3, 10), 1, 0, 0, "pass"),
    ]


def test_running_stream_ingests_new_files(spark, landing, warehouse):
    landing.deliver(order_feed=[record(1, "A")])
    job = CanceledOrderStream(landing.sources, warehouse)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.follow, "100 milliseconds")
        try:
            wait_for_run(job.table, run=1)
            landing.deliver(order_feed=[record(2, "B")])
            wait_for_run(job.table, run=2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    future.result()
    assert values(job.result(), "order_number") == ["A", "B"]


def test_existing_table_without_checkpoint_raises(spark, landing, warehouse):
    landing.deliver(order_feed=[record(1, "A")])
    job = CanceledOrderStream(landing.sources, warehouse)
    job.table.replace(spark.range(1), run=7)
    with pytest.raises(
        StreamingQueryException, match="is at run 7, its checkpoint at run 1"
    ):
        job.catch_up()
