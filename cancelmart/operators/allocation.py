"""Allocates an amount across the members of a group, exact to the cent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cancelmart.functions.money import AMOUNT_TYPE
from cancelmart.operators.joins import with_group_totals
from cancelmart.operators.ordered import OrderedGroups, group_sum, sum_before

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def allocate(
    df: DataFrame,
    *,
    group: str,
    member: str,
    amount: str,
    weight: str,
    share: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add column `share`: each member's part of its group's `amount`, by largest remainder.

    Shares are proportional to the non-negative two-decimal `weight`, or equal if all weights of the
    group are 0. They are rounded down, and the cents left over go to the largest remainders, ties
    to the least `member`. A negative amount is split like its absolute value. Amount times weight
    must stay below 10^34. For `sized_by`, see `Ordering.split`.
    """
    with_totals = with_group_totals(
        df, [group], _weights=F.sum(weight), _members=count("*")
    )
    has_weights = col("_weights") > 0
    numerator = (
        when(has_weights, col(weight) * 100).otherwise(1).cast(_INTEGER_DECIMAL_TYPE)
    )
    denominator = when(has_weights, col("_weights") * 100).otherwise(col("_members"))
    denominator = denominator.cast(_INTEGER_DECIMAL_TYPE)
    cents = (F.abs(amount) * 100).cast(_INTEGER_DECIMAL_TYPE)
    remainder = (cents * numerator) % denominator
    rounded = with_totals.withColumns(
        {
            "_cents": ((cents * numerator - remainder) / denominator).cast(
                _INTEGER_DECIMAL_TYPE
            ),
            "_priority": -remainder,
            "_one": lit(1),
        }
    )

    ordered_groups = OrderedGroups([group], ["_priority", member])
    ranked = ordered_groups.scan(
        ordered_groups.split(rounded, df if sized_by is None else sized_by),
        _ahead=sum_before("_one"),
        _handed_out=group_sum("_cents"),
    )
    gets_extra_cent = col("_ahead") < cents - col("_handed_out")
    abs_share = ((col("_cents") + gets_extra_cent.cast("int")) / 100).cast(AMOUNT_TYPE)
    signed_share = when(col(amount) < 0, -abs_share).otherwise(abs_share)
    return ranked.select(*df.columns, signed_share.alias(share))
