"""Supply completeness (fill rate): the percentage of the hub's ordered quantity that was delivered."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide

from shelfwatch.periods import PERIOD, Periods, TimeWindow
from shelfwatch.plans.catalogue import PRODUCT
from shelfwatch.sources.tables import Tables


def ordered_amount() -> Column:
    """Return an order line's units: package size times package count, or the original quantity if either is null."""
    return coalesce(col("purchase_nominal") * col("package_count"), "count_original")


def is_short() -> Column:
    """Return whether an order line was under-delivered, or null if the ordered or delivered quantity is unknown."""
    return col("fact") < ordered_amount()


def fill_rate() -> Column:
    """Return total delivered units as a percentage of total ordered units, or null if nothing was ordered."""
    return try_divide(100 * F.sum("fact"), F.sum(ordered_amount()))


def get_due_order_lines(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return the order lines due within the window."""
    return tables.supply_plan.where(window.contains("date_due"))


def aggregate_supply_by_period(tables: Tables, periods: Periods) -> DataFrame:
    """Aggregate order lines by product and period into ``ordered`` and ``delivered`` units and fill rate ``supply``."""
    return (
        get_due_order_lines(tables, periods.window)
        .groupBy(PRODUCT, periods.index("date_due").alias(PERIOD))
        .agg(
            F.sum(ordered_amount()).alias("ordered"),
            F.sum("fact").alias("delivered"),
            fill_rate().alias("supply"),
        )
    )


def supply_completeness(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return the supply completeness of each product with an order line due within the window."""
    return aggregate_supply_by_period(tables, window.whole()).drop(PERIOD)
