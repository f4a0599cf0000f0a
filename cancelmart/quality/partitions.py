"""Detect feed records whose export partition cannot be parsed as a number."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from cancelmart.functions.columns import all_not_null
from cancelmart.functions.feed import (
    PARTITION_COLUMNS,
    is_cancellation,
    is_platform_record,
    partition_ordinal,
)
from cancelmart.operators.joins import union_all
from cancelmart.quality.verdict import ValidationResult
from cancelmart.sources import Sources
from cancelmart.sources.schemas import FEED_RECORD_IDS
from cancelmart.storage import materialize

log = logging.getLogger(__name__)


def find_invalid_partition_records(sources: Sources) -> DataFrame:
    """Return records ranked by the load whose three partition values are non-null but unparsable."""
    feed_filters = {
        "order_feed": is_cancellation(),
        "order_extras": is_platform_record(),
    }
    return union_all(
        sources[feed_name]
        .filter(
            feed_filter
            & all_not_null(*PARTITION_COLUMNS)
            & partition_ordinal().isNull()
        )
        .groupBy(
            lit(feed_name).alias("feed_name"),
            col(FEED_RECORD_IDS[feed_name]).alias("record_id"),
            "order_number",
            concat(*PARTITION_COLUMNS).alias("partition_text"),
        )
        .agg(F.count("*").alias("copies"))
        for feed_name, feed_filter in feed_filters.items()
    )


def check_partitions(sources: Sources) -> ValidationResult:
    """Return the invalid partition records and, if there are any, one error with their count."""
    invalid_records = materialize(find_invalid_partition_records(sources))
    errors = []
    if count := invalid_records.count():
        errors.append(f"the partition text of {count} records is not a number")
        log.error(*errors)
    return ValidationResult("partitions", invalid_records, errors, warnings=[])
