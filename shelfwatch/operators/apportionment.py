"""Allocate whole units in proportion to claims, using the largest remainder method."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, lit, row_number

from shelfwatch.functions.numbers import floor_div, to_big_decimal


def apportion(
    claims: DataFrame,
    keys: Sequence[str],
    claim_col: str,
    supply_col: str,
    precedence: Sequence[str],
    result: str,
) -> DataFrame:
    """Allocate each key's supply across its rows as the ``result`` column, meeting all claims in full if possible.

    Otherwise each row gets its proportional share rounded down, and the remaining units go one each to the rows with
    the largest remainders, with ties broken by ``precedence``. The allocations then sum to the supply and none exceeds
    its claim. Claims and supply must be non-negative integers, and all arithmetic is exact. A single task sorts each
    key's rows, so groups must be small, such as the stores of one product.
    """
    key_window = Window.partitionBy(*keys)
    total_claims = F.sum(claim_col).over(key_window)
    numerator = to_big_decimal(least(supply_col, total_claims)) * col(claim_col)
    denominator = greatest(total_claims, lit(1))
    floored_df = claims.withColumns(
        {
            "_shared": least(supply_col, total_claims),
            "_whole": floor_div(numerator, denominator),
            "_remainder": numerator % denominator,
        }
    )
    remaining_units = col("_shared") - F.sum("_whole").over(key_window)
    gets_extra_unit = (
        row_number().over(key_window.orderBy(desc("_remainder"), *precedence))
        <= remaining_units
    )
    return floored_df.select(
        *claims.columns, (col("_whole") + gets_extra_unit.cast("int")).alias(result)
    )
