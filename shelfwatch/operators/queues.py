"""FIFO matching of withdrawals to deposits without iterating over a queue.

Each key's units are numbered in arrival order. A deposit covers a range of these offsets, as does a withdrawal,
which starts where the previous withdrawal ended. The matched quantity is the overlap of the two ranges.
Both ranges come from running sums, and sorting by start offset places overlapping ranges next to each other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from shelfwatch.operators.timeline import Timeline, previous_non_null, sum_before
from shelfwatch.sources.workspace import materialize


def match_fifo(
    movements: Timeline, amount_col: str, detail_cols: Sequence[str]
) -> DataFrame:
    """Return the ``units`` allocated from each ``deposit`` to each ``withdrawal``, both structs of ``detail_cols``.

    Positive amounts are deposits and negative amounts are withdrawals. There is one row per matched pair, and at
    least one per deposit, which may have 0 units and a null withdrawal. Any shortfall is filled from later deposits.
    The output has at most as many rows as the input, and hot keys are split across tasks.
    """
    amount, zero = col(amount_col), lit(0)
    ranges = (
        movements.scan(
            _deposited=sum_before(greatest(amount, zero)),
            _withdrawn=sum_before(greatest(-amount, zero)),
        )
        .rows()
        .where(amount != 0)
        .select(
            *movements.keys,
            when(amount > 0, col("_deposited"))
            .otherwise(col("_withdrawn"))
            .alias("_first"),
            (amount < 0).alias("_withdraws"),
            F.abs(amount).alias("_units"),
            struct(*detail_cols).alias("_move"),
        )
    )
    current = struct("_move", (col("_first") + col("_units")).alias("end"))
    is_withdrawal = col("_withdraws")
    # When two ranges overlap, the earlier one is the last range of its type before the later one.
    scanned = Timeline.of(
        materialize(ranges),
        movements.keys,
        ["_first", "_withdraws"],
        movements.most_per_key,
    ).scan(
        _deposit=previous_non_null(when(~is_withdrawal, current)),
        _withdrawal=previous_non_null(when(is_withdrawal, current)),
    )
    deposit = when(is_withdrawal, col("_deposit")).otherwise(current)
    withdrawal = when(is_withdrawal, current).otherwise(col("_withdrawal"))
    units = greatest(
        least(deposit["end"], coalesce(withdrawal["end"], zero)) - col("_first"), zero
    )
    return (
        scanned.rows()
        .where(~is_withdrawal | (deposit["end"] > col("_first")))
        .select(
            *movements.keys,
            deposit["_move"].alias("deposit"),
            when(units > 0, withdrawal["_move"]).alias("withdrawal"),
            units.alias("units"),
        )
    )
