"""Exact percentiles of integer values without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when

from cancelmart.functions.columns import any_of
from cancelmart.operators.joins import join_on

# Each bucket spans 4096 values, so a year in seconds takes about 7,700 buckets.
_BUCKET_BITS = 12


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    *,
    value: str,
    count: str,
    percents: Mapping[str, int],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Compute exact nearest-rank percentiles per key, with one column per entry in `percents`.

    `histogram` has one row per key and value, with the number of observations in `count`. Null
    values are excluded from the percentiles. The expressions in `sums` are also summed per key.

    Values are first counted in range buckets to locate the bucket containing each percentile; only
    those buckets are then searched value by value. No window partition holds more than the buckets
    of one key or the values of one bucket.
    """
    bucketed = histogram.withColumn("_band", shiftright(value, _BUCKET_BITS))
    non_null_count = when(col(value).isNotNull(), col(count)).otherwise(0)

    key_window = Window.partitionBy(*keys)
    totals = {"_total": non_null_count, **sums}
    buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(*(F.sum(expr).alias(name) for name, expr in totals.items()))
        .withColumn("_through", F.sum("_total").over(key_window.orderBy("_band")))
        .withColumn("_before", col("_through") - col("_total"))
        .withColumns({name: F.sum(name).over(key_window) for name in totals})
    )
    targets = {name: col("_total") * percent for name, percent in percents.items()}
    contains_target = any_of(
        target.between(col("_before") * 100, col("_through") * 100)
        for target in targets.values()
    )

    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value)
    return (
        join_on(
            bucketed,
            buckets.filter(contains_target),
            [*keys, "_band"],
            nulls_match=True,
        )
        .withColumn("_rank", col("_before") + F.sum(non_null_count).over(bucket_window))
        .groupBy(*keys, *sums)
        .agg(
            *(
                F.min(when(col("_rank") * 100 >= target, col(value))).alias(name)
                for name, target in targets.items()
            )
        )
    )
