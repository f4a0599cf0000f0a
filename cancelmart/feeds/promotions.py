"""Parse the promotions stored as JSON strings in the extended feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode_outer,
    sha2,
    size,
    trim,
    when,
)

from cancelmart.plans.populations import get_first_extras
from cancelmart.sources import Sources
from cancelmart.storage import Warehouse, materialize

MALFORMED_TABLE = "unreadable_promotions"

_PROMOTION_COLUMN = "promotion_discount_data"
_PROMOTION_SCHEMA = (
    "struct<code:string, funded_by:string, applies_to:string, amount:decimal(19,2)>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_promotions(extras: DataFrame) -> DataFrame:
    """Parse non-blank promotion JSON into `promotions`, keeping malformed input in `unreadable`.

    On its own, from_json accepts a single object as an array and ignores trailing content. To
    detect trailing content, the input is wrapped in an array with a sentinel as the second element.
    The sentinel holds the input's own digest, which the input cannot contain, so it is found only
    after exactly one valid JSON value.
    """
    digest = sha2(_PROMOTION_COLUMN, 256)
    wrapped = concat(
        lit("["), _PROMOTION_COLUMN, lit(',[{"code":"'), digest, lit('"}]]')
    )
    parsed = extras.filter(trim(_PROMOTION_COLUMN) != "").withColumn(
        "parsed",
        from_json(wrapped, f"array<array<{_PROMOTION_SCHEMA}>>", _STRICT_JSON_OPTIONS),
    )
    has_sentinel = get(get("parsed", 1), 0)["code"] == digest
    is_valid = col(_PROMOTION_COLUMN).rlike(r"\A\s*\[") & has_sentinel
    return parsed.select(
        "order_number",
        when(is_valid, get("parsed", 0)).alias("promotions"),
        when(is_valid, None).otherwise(col(_PROMOTION_COLUMN)).alias("unreadable"),
    )


def promotion_json_extract(
    spark: SparkSession, location: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Explode the promotions in each order's first extended record into numbered, typed rows.

    Input that is not a JSON array is quarantined for repair and yields one invalid row numbered 0.
    """
    orders = materialize(
        parse_promotions(get_first_extras(Sources(spark, location)["order_extras"]))
    )
    is_valid = col("unreadable").isNull()
    Warehouse(spark, warehouse_dir).table(MALFORMED_TABLE).replace(
        orders.filter(~is_valid).select(
            "order_number", col("unreadable").alias(_PROMOTION_COLUMN)
        )
    )
    exploded = orders.filter(~is_valid | (size("promotions") > 0)).select(
        "order_number",
        posexplode_outer("promotions").alias("position", "promotion"),
        is_valid.alias("is_valid"),
    )
    promotion_number = coalesce(col("position") + 1, lit(0)).alias("promotion_number")
    return exploded.select("order_number", promotion_number, "promotion.*", "is_valid")
