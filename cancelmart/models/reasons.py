"""Predicts the cancellation reason from the buyer's comment."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    concat_ws,
    count,
    exp,
    explode,
    lit,
    log,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    trim,
)

from cancelmart.functions.feed import normalized_reason
from cancelmart.functions.times import timestamp_literal
from cancelmart.models.registry import report_quality
from cancelmart.operators.joins import semi_join, join_on, with_group_totals
from cancelmart.periods import TRAINING_END
from cancelmart.plans.populations import canceled_orders
from cancelmart.sources import Sources
from cancelmart.storage import Warehouse, materialize

REASON_MODEL = "reason_model"

_SMOOTHING = 0.3


def words(comment_col: str) -> Column:
    """Tokenize a full comment into distinct words, so quoted threads are not counted repeatedly.

    An empty-string token is always added, so a comment with no words still has a feature.
    """
    tokens = regexp_extract_all(lower(comment_col), lit(r"[\p{L}\p{N}]+"), 0)
    return array_union(tokens, array(lit("")))


def get_commented_orders(sources: Sources) -> DataFrame:
    """Return canceled orders that have a comment, with its `words` and any `known_reason`."""
    return (
        canceled_orders(sources)
        .filter(trim("buyer_comments") != "")
        .select(
            "order_number",
            "updated_ts",
            normalized_reason().alias("known_reason"),
            words("buyer_comments").alias("words"),
        )
    )


def train(orders: DataFrame) -> DataFrame:
    """Fit naive Bayes to rows from `get_commented_orders` that have a known reason.

    The model is a table with one row per observed (`word`, `reason`) pair, so it scales to any
    number of words and reasons. A reason's log score is its `prior`, plus `unseen` for each
    in-vocabulary word in the comment, plus the `lift` of each such word observed with that reason.
    """
    tokens = orders.select(
        col("known_reason").alias("reason"), explode("words").alias("word")
    )
    counts = materialize(tokens.groupBy("word", "reason").count())
    smoothed_total = (
        F.sum("count") + _SMOOTHING * counts.select("word").distinct().count()
    )
    # Every order has the empty-string token, so a reason's maximum word count is its order count.
    model = with_group_totals(
        counts,
        ["reason"],
        prior=log(F.max("count")),
        unseen=log(_SMOOTHING / smoothed_total),
    )
    return model.withColumn("lift", log1p(col("count") / _SMOOTHING)).drop("count")


def predict(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the most likely reason and its probability for rows from `get_commented_orders`.

    Both are null if the model is empty. Comments are deduplicated by word set before scoring, and
    ties between reasons are broken alphabetically.
    """
    orders = orders.withColumn(
        "comment", sha2(concat_ws(" ", sort_array("words")), 256)
    )
    tokens = orders.dropDuplicates(["comment"]).select(
        "comment", explode("words").alias("word")
    )
    by_comment = Window.partitionBy("comment")
    in_vocab = semi_join(tokens, model, ["word"]).withColumn(
        "known", count("*").over(by_comment)
    )
    log_score = F.max(col("prior") + col("known") * col("unseen")) + F.sum("lift")
    predictions = (
        join_on(in_vocab, model, ["word"])
        .groupBy("comment", "reason")
        .agg(F.round(log_score, 9).alias("score"))
        .withColumn("behind", F.max("score").over(by_comment) - col("score"))
        .groupBy("comment")
        .agg(
            min_by("reason", struct("behind", "reason")).alias("predicted_reason"),
            (1 / F.sum(exp(-col("behind")))).alias("confidence"),
        )
    )
    order_comments = orders.select("order_number", "known_reason", "comment")
    return join_on(order_comments, predictions, ["comment"], "left").drop("comment")


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the prediction accuracy for orders with a known reason."""
    is_correct = (col("predicted_reason") == col("known_reason")).cast("int")
    return predictions.agg(
        count("known_reason").alias("held_out_orders"),
        avg(is_correct).alias("accuracy"),
    )


def cancel_reason_prediction(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train on labelled comments before `training_end` and predict reasons for all other comments.

    The model is stored as `reason_model` and its holdout accuracy as `reason_model_quality`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    orders = materialize(get_commented_orders(Sources(spark, location)))
    is_train = col("known_reason").isNotNull() & (
        col("updated_ts") < timestamp_literal(training_end)
    )
    model_table = warehouse.table(REASON_MODEL)
    model_table.replace(train(orders.filter(is_train)))
    predictions = materialize(predict(orders.filter(~is_train), model_table.read()))
    report_quality(warehouse, REASON_MODEL, quality(predictions))
    return predictions
