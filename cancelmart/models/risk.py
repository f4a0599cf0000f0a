"""Predicts the probability that a new order will be canceled."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    lit,
    log1p,
    try_divide,
)

from cancelmart.analytics.rates import rate_aggregates
from cancelmart.functions.money import zero_if_null
from cancelmart.functions.times import timestamp_literal
from cancelmart.models.features import get_category_names, build_tags
from cancelmart.models.registry import load_model, report_quality, save_model
from cancelmart.operators.joins import join_on
from cancelmart.periods import TRAINING_END
from cancelmart.plans.populations import identified_lines, get_placed_orders
from cancelmart.sources import Sources
from cancelmart.storage import Scratch, Warehouse, materialize

RISK_MODEL = "risk_model"
SELLER_HISTORY_TABLE = "risk_model_sellers"

# Products, order types, payment methods and categories are hashed into this many features, which
# keeps the model size fixed without dropping rare values.
_NUM_TAG_FEATURES = 1 << 15

# Smoothing: at this many orders, a seller's cancellation rate weighs as much as the platform's.
_PRIOR_ORDERS = 20

# L2 penalty, divided by the number of training orders. It matters only for small training sets.
_PENALTY_ORDERS = 30


def build_order_features(sources: Sources) -> DataFrame:
    """Return one row per order with its outcome, and `tags` and `size` as of order placement."""
    payments = (
        sources["order_checkouts"]
        .groupBy("order_number")
        .agg(F.min("payment_method").alias("payment_method"))
    )
    lines = identified_lines(sources).select("order_number", "category_code")
    # collect_set stays small because there are only a few top-level catalog categories.
    order_categories = (
        join_on(lines, get_category_names(sources), ["category_code"])
        .groupBy("order_number")
        .agg(collect_set(concat(lit("category="), "category_name")).alias("categories"))
    )
    products = (
        sources["storefronts"]
        .groupBy(col("hash").alias("product_hash"))
        .agg(F.min("product").alias("product"))
    )
    placement_cols = (
        "placed_ts",
        "customer_id",
        "product_hash",
        "type",
        "total_amount",
    )
    orders = (
        get_placed_orders(sources["order_feed"], *placement_cols)
        .join(payments, "order_number", "left")
        .join(order_categories, "order_number", "left")
    )
    order_tags = build_tags("product", "type", "payment_method")
    log_amount = log1p(F.abs(zero_if_null("total_amount")))
    return join_on(orders, products, ["product_hash"], "left").select(
        "order_number",
        "placed_ts",
        "customer_id",
        "canceled",
        concat(order_tags, coalesce("categories", array())).alias("tags"),
        log_amount.alias("size"),
    )


def train(orders: DataFrame, warehouse: Warehouse) -> None:
    """Fit a logistic regression to rows from `build_order_features` and save it.

    Seller cardinality is too high for one-hot encoding. Seller history is stored in a separate
    table and joined to the orders, so the model size is independent of the number of sellers.
    """
    history = warehouse.table(SELLER_HISTORY_TABLE)
    history.replace(orders.groupBy("customer_id").agg(*rate_aggregates()))
    model = None
    if n_orders := orders.count():
        stages = [
            HashingTF(
                inputCol="tags", outputCol="tag_counts", numFeatures=_NUM_TAG_FEATURES
            ),
            VectorAssembler(
                inputCols=["size", "seller_rate", "seller_weight", "tag_counts"],
                outputCol="features",
            ),
            LogisticRegression(regParam=_PENALTY_ORDERS / n_orders, tol=1e-4),
        ]
        labelled = orders.withColumn("label", col("canceled").cast("double"))
        with Scratch(warehouse.spark) as scratch:
            examples = scratch.save(
                _with_seller_history(labelled, history.read(), counted=True)
            )
            model = Pipeline(stages=stages).fit(examples)
    save_model(warehouse, RISK_MODEL, model, history.last_run())


def score(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Predict `risk` for `build_order_features` rows with the saved model, or 0.5 if untrained."""
    model = load_model(warehouse, RISK_MODEL)
    if model is None:
        return orders.select("order_number", "canceled", lit(0.5).alias("risk"))
    history = warehouse.table(SELLER_HISTORY_TABLE).read(
        warehouse.table(RISK_MODEL).last_run()
    )
    examples = _with_seller_history(orders, history, counted=False)
    risk = 1 - vector_to_array("probability")[0]
    return model.transform(examples).select(
        "order_number", "canceled", risk.alias("risk")
    )


def _with_seller_history(
    orders: DataFrame, history: DataFrame, *, counted: bool
) -> DataFrame:
    """Add the seller's smoothed cancellation rate and its confidence weight.

    If the orders are already `counted` in `history`, leave-one-out encoding is used to prevent
    target leakage.
    """
    n_orders = col("order_count")
    n_canceled = col("canceled_count")
    if counted:
        n_orders = n_orders - 1
        n_canceled = n_canceled - col("label")
    n_orders = coalesce(n_orders, lit(0))
    n_canceled = coalesce(n_canceled, lit(0))
    smoothed_total = n_orders + _PRIOR_ORDERS
    return join_on(orders, history, ["customer_id"], "left").withColumns(
        {
            "seller_rate": n_canceled / smoothed_total,
            "seller_weight": n_orders / smoothed_total,
        }
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row with ROC AUC, computed over 10,001 risk bins, and calibration metrics."""
    risk_bins = predictions.groupBy(F.round("risk", 4).alias("level")).agg(
        count_if("canceled").alias("canceled"),
        count_if(~col("canceled")).alias("kept"),
        F.sum("risk").alias("risk"),
    )
    negatives_below = F.sum("kept").over(Window.orderBy("level")) - col("kept") / 2
    positives = F.sum("canceled")
    negatives = F.sum("kept")
    concordant_pairs = F.sum(col("canceled") * col("kept_below"))
    return risk_bins.withColumn("kept_below", negatives_below).agg(
        (positives + negatives).alias("scored_orders"),
        try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "roc_area"
        ),
        try_divide(F.sum("risk"), positives + negatives).alias("mean_risk"),
        try_divide(positives, positives + negatives).alias("canceled_share"),
    )


def cancellation_risk_model(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train on orders placed before `training_end` and score all later ones.

    The model is stored as `risk_model` and its holdout metrics as `risk_model_quality`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    orders = materialize(build_order_features(Sources(spark, location)))
    is_train = col("placed_ts") < timestamp_literal(training_end)
    train(orders.filter(is_train), warehouse)
    predictions = score(orders.filter(~is_train), warehouse)
    report_quality(warehouse, RISK_MODEL, quality(predictions))
    return predictions
