"""Estimates dealer cost from the selling price for parts missing from the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    log,
    percentile_approx,
    pmod,
    struct,
    when,
    xxhash64,
)

from cancelmart.analytics.finance import get_lowest_costs
from cancelmart.functions.columns import all_not_null
from cancelmart.models.features import get_category_names
from cancelmart.models.registry import report_quality
from cancelmart.operators.joins import join_on, with_group_totals
from cancelmart.operators.ranking import most_frequent
from cancelmart.sources import Sources
from cancelmart.storage import Scratch, Warehouse, materialize

COST_MODEL = "cost_model"

_PART_KEYS = ("product_id_stripped", "brand")

_FEATURE_COLUMNS = ("brand", "category_name", "product_type")

# Pseudo-count of parts with zero residual, which shrinks each feature's effect toward zero.
_PRIOR_PARTS = 0.5


def build_part_features(sources: Sources, country: str) -> DataFrame:
    """Return one row per sold part: mean `log_price`, features, and `catalog_cost` if known."""
    lines = (
        sources["order_lines"]
        .filter(all_not_null(*_PART_KEYS) & (col("price") > 0))
        .distinct()
    )
    parts = (
        lines.groupBy(
            *_PART_KEYS, struct("product_type", "category_code").alias("kind")
        )
        .agg(count("*").alias("lines"), F.sum(log("price")).alias("log_prices"))
        .groupBy(*_PART_KEYS)
        .agg(
            (F.sum("log_prices") / F.sum("lines")).alias("log_price"),
            most_frequent("kind", "lines").alias("kind"),
        )
        .join(
            get_lowest_costs(sources).filter(col("country") == country),
            list(_PART_KEYS),
            "left",
        )
        .select(*_PART_KEYS, "log_price", "kind.*", col("cost").alias("catalog_cost"))
    )
    return join_on(
        parts, get_category_names(sources), ["category_code"], "left"
    ).select(*_PART_KEYS, "category_name", "product_type", "log_price", "catalog_cost")


def cross_fit_costs(parts: DataFrame, folds: int) -> DataFrame:
    """Compute out-of-fold cost estimates for the output of `build_part_features`.

    log(cost / price) is modeled as a global mean plus one effect per feature, each fitted in turn
    as the smoothed mean of the residuals. Effects are aggregated and joined, so this scales to any
    number of brands. Without training data, the estimate falls back to the price.
    """
    is_held_out = pmod(xxhash64(*_PART_KEYS), folds) == col("fold")
    residual = when(~is_held_out, log("catalog_cost") - col("log_cost"))
    effect = coalesce(F.sum(residual) / (count(residual) + _PRIOR_PARTS), lit(0.0))
    estimates = parts.withColumnRenamed("log_price", "log_cost")
    estimates = estimates.withColumn("fold", explode(lit(list(range(folds)))))
    with Scratch(parts.sparkSession) as scratch:
        for group_cols in ([], *([name] for name in _FEATURE_COLUMNS)):
            fitted = with_group_totals(estimates, ["fold", *group_cols], effect=effect)
            estimates = fitted.withColumn("log_cost", col("log_cost") + col("effect"))
            estimates = scratch.save(estimates.drop("effect"))
        cost = exp("log_cost").alias("estimated_cost")
        return materialize(
            estimates.filter(is_held_out).select(*_PART_KEYS, "catalog_cost", cost)
        )


def quality(estimates: DataFrame) -> DataFrame:
    """Return one row with the median and mean relative error for parts with a known cost."""
    relative_error = F.abs(col("estimated_cost") / col("catalog_cost") - 1)
    return estimates.agg(
        count("catalog_cost").alias("held_out_parts"),
        percentile_approx(relative_error, 0.5).alias("median_error"),
        avg(relative_error).alias("mean_error"),
    )


def dealer_cost_estimation(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    country: str = "US",
    folds: int = 3,
) -> DataFrame:
    """Estimate every sold part's dealer cost from its price, brand, type and category.

    Estimates are out-of-fold, so the error stored in `cost_model_quality` is the expected error
    for parts without a catalog entry.
    """
    parts = materialize(build_part_features(Sources(spark, location), country))
    estimates = cross_fit_costs(parts, folds)
    report_quality(Warehouse(spark, warehouse_dir), COST_MODEL, quality(estimates))
    return estimates
