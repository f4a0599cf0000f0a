"""Clusters sellers by their distribution of cancellation reasons."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    greatest,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from cancelmart.functions.columns import all_not_null
from cancelmart.functions.feed import normalized_reason
from cancelmart.operators.joins import join_on, with_group_totals
from cancelmart.plans.populations import canceled_orders
from cancelmart.sources import Sources
from cancelmart.storage import materialize

# k-means can converge to a poor local optimum, so keep the best of several initializations.
_SEEDS = (1, 2, 3)


def compute_reason_shares(sources: Sources, min_orders: int) -> DataFrame:
    """Compute each reason's `share` for sellers with at least `min_orders` labelled cancellations."""
    counts = (
        canceled_orders(sources)
        .select("customer_id", normalized_reason().alias("reason"))
        .filter(all_not_null("customer_id", "reason"))
        .groupBy("customer_id", "reason")
        .count()
    )
    return (
        with_group_totals(counts, ["customer_id"], order_count=F.sum("count"))
        .filter(col("order_count") >= min_orders)
        .withColumn("share", col("count") / col("order_count"))
        .drop("count")
    )


def assign_segments(shares: DataFrame, segments: int) -> DataFrame:
    """Assign each seller from `compute_reason_shares` a `segment` by k-means on sparse vectors.

    Only the list of distinct reasons, the size of one centroid, is moved to a single partition.
    """
    reasons = shares.select("reason").distinct()
    feature_index = row_number().over(Window.orderBy("reason")) - 1
    indexed_reasons = materialize(reasons.withColumn("axis", feature_index))
    if not (n_features := indexed_reasons.count()):
        return shares.select("customer_id", lit(0).alias("segment"))
    entries = sort_array(collect_list(struct("axis", "share")))
    vectors = materialize(
        join_on(shares, indexed_reasons, ["reason"])
        .groupBy("customer_id")
        .agg(
            _sparse_vector(n_features, entries["axis"], entries["share"]).alias(
                "features"
            )
        )
    )
    models = (
        KMeans(k=segments, seed=seed, predictionCol="segment").fit(vectors)
        for seed in _SEEDS
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via a JSON round trip, since Spark SQL has no function for it."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector)), schema)["vector"]


def with_distances(segmented_shares: DataFrame) -> DataFrame:
    """Compute each seller's Euclidean distance to the centroid of its `segment`.

    The vectors are sparse. Starting from the centroid's squared norm and correcting for the
    seller's nonzero shares avoids a cross join of sellers and reasons.
    """
    totals = segmented_shares.groupBy("segment", "reason").agg(
        F.sum("share").alias("shares")
    )
    # Each seller's shares sum to 1, so a segment's shares sum to its seller count.
    centroids = with_group_totals(
        totals, ["segment"], sellers=F.sum("shares"), squares=F.sum(col("shares") ** 2)
    ).select(
        "segment",
        "reason",
        (col("shares") / col("sellers")).alias("center"),
        (col("squares") / col("sellers") ** 2).alias("center_length"),
    )
    correction = (col("share") - col("center")) ** 2 - col("center") ** 2
    squared_distance = greatest(F.max("center_length") + F.sum(correction), lit(0.0))
    return (
        join_on(segmented_shares, centroids, ["segment", "reason"])
        .groupBy("customer_id", "order_count", "segment")
        .agg(sqrt(F.round(squared_distance, 14)).alias("distance"))
    )


def seller_cancellation_segments(
    spark: SparkSession, location: str, segments: int = 4, min_orders: int = 5
) -> DataFrame:
    """Segment sellers by cancellation reason mix and measure how typical each is of its segment.

    Segments distinguish sellers with stock issues from those with fitment, payment or buyer issues.
    `distance` is the Euclidean distance from the seller's reason shares to the segment centroid.
    """
    shares = materialize(compute_reason_shares(Sources(spark, location), min_orders))
    return with_distances(
        join_on(shares, assign_segments(shares, segments), ["customer_id"])
    )
