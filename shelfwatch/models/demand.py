"""Forecast each product's daily network-wide sales for the coming week."""

import logging
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    explode,
    expm1,
    floor,
    greatest,
    lag,
    lit,
    log1p,
    pmod,
    sequence,
    tanh,
    try_divide,
    when,
)

from shelfwatch.functions.clock import WEEK, day_of
from shelfwatch.functions.columns import fill_null
from shelfwatch.models import linear
from shelfwatch.plans import catalogue, movements
from shelfwatch.plans.catalogue import ITEM, PRODUCT
from shelfwatch.sources.stored import SnapshotTable
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize

log = logging.getLogger(__name__)

# Half-lives, in days, of the exponential moving averages of ln(1 + units) that summarize a product's full history.
HALF_LIVES = {"fast_mean": 2, "medium_mean": 7, "slow_mean": 28}
# Running-sum weights are computed relative to the end of a block of this many days (an era), which keeps them within
# the range of a double for any history length. The value does not affect results.
ERA_DAYS = 1001


def forecast_demand(tables: Tables, start_date: date, output: str) -> DataFrame:
    """Forecast units per assortment product for the seven days from ``start_date``, using only earlier events.

    A regression on the moving averages is trained on every earlier week that has some history before it.
    If there is no such week, the forecast falls back to the slowest moving average.

    The result includes the actual units and overwrites the ``output`` table. The table metadata records the
    ``method``, ``n_examples``, and the mean absolute error of ln(1 + units) for both the forecast and a seasonal
    naive baseline that repeats the previous week.
    """
    sales = materialize(_aggregate_daily_sales(tables, start_date))
    history_days = -(sales.where(col("day") < 0).agg(F.min("day")).first()[0] or 0)
    examples = materialize(
        _build_examples(sales, catalogue.get_assortment_products(tables), history_days)
    )
    train_df = examples.where(col("day") < 0)
    horizon_df = examples.where(col("day") >= 0)
    n_examples = train_df.count()
    if not n_examples:
        horizon_df = horizon_df.withColumn("prediction", col("slow_mean"))
    else:
        horizon_df = linear.fit_regression(
            train_df.withColumn("label", log1p("actual_units")), "label"
        ).transform(horizon_df)
    horizon_df = horizon_df.withColumn(
        "forecast_units", expm1(greatest("prediction", lit(0.0)))
    )

    def mean_absolute_log_error(forecast_col: str) -> Column:
        return avg(F.abs(log1p(forecast_col) - log1p("actual_units")))

    errors = horizon_df.agg(
        mean_absolute_log_error("forecast_units").alias("error"),
        mean_absolute_log_error("week_before").alias("repeat_error"),
    ).first()
    log.info("The forecast's error is %s; repeating last week would give %s", *errors)
    sale_day = date_add(lit(start_date), "day").alias("sale_day")
    forecast = horizon_df.select(PRODUCT, sale_day, "actual_units", "forecast_units")
    metadata = {
        "method": "regression" if n_examples else "slow_mean",
        "n_examples": n_examples,
    }
    return SnapshotTable(tables.spark, output).replace(
        forecast, **metadata, **errors.asDict()
    )


def _aggregate_daily_sales(tables: Tables, start_date: date) -> DataFrame:
    """Sum ``units_sold`` by product and ``day``, the offset in days from the forecast start date."""
    changes = movements.compute_level_changes(
        tables, until=datetime.combine(start_date, time()) + WEEK
    )
    day = datediff(day_of("date_event"), lit(start_date)).alias("day")
    item_sales = changes.groupBy(ITEM, day).agg(movements.units_sold())
    return catalogue.sum_over_items(
        item_sales, catalogue.get_item_pairs(tables), tables, [PRODUCT, "day"]
    )


def _build_examples(
    sales: DataFrame, products: DataFrame, history_days: int
) -> DataFrame:
    """Build one feature row per product and day for the forecast week and the training weeks before it.

    A week's features come from the preceding days, so weeks with no prior history are excluded from training.
    """
    day = col("day")
    week_start = col("week_start")
    row_era = floor(-week_start / ERA_DAYS)
    # Each product has one row per calendar day, which contributes to the sums of its own era and all later eras.
    era_window = Window.partitionBy(PRODUCT, "era")
    prior_weeks_window = era_window.orderBy("week_start").rangeBetween(
        Window.unboundedPreceding, -1
    )
    moving_averages = {
        name: _exponential_moving_average(half_life, history_days, prior_weeks_window)
        for name, half_life in HALF_LIVES.items()
    }
    examples = (
        products.select(
            PRODUCT, explode(sequence(lit(-history_days), lit(6))).alias("day")
        )
        .join(sales, [PRODUCT, "day"], "left")
        .withColumns(
            {
                "actual_units": fill_null("units_sold", 0),
                "week_start": day - pmod(day, lit(7)),
            }
        )
        .withColumn("era", explode(sequence(lit(0), row_era)))
        .withColumns(
            moving_averages
            | {"week_before": lag("actual_units", 7, 0).over(era_window.orderBy("day"))}
        )
        .where(
            (col("era") == row_era) & ((week_start > -history_days) | (week_start == 0))
        )
    )
    return linear.with_features(examples, _build_features())


def _exponential_moving_average(
    half_life: int, history_days: int, prior_weeks_window: WindowSpec
) -> Column:
    decay = 0.5 ** (1 / half_life)
    era_end = -col("era") * ERA_DAYS
    week_start = col("week_start")
    running_sum = F.sum(
        log1p("actual_units") * F.pow(decay, era_end - col("day"))
    ).over(prior_weeks_window)
    total_weight = (
        F.pow(decay, era_end - week_start + 1)
        * (1 - F.pow(decay, history_days + week_start))
        / (1 - decay)
    )
    return fill_null(try_divide(running_sum, total_weight), 0.0)


def _build_features() -> dict[str, Column]:
    # Day-of-week effects are weaker for products with very low sales.
    sales_activity = tanh("slow_mean")
    return {
        **{name: col(name) for name in HALF_LIVES},
        "week_before": log1p("week_before"),
        "selling": sales_activity,
        **{
            f"weekday_{day}": when(pmod("day", lit(7)) == day, sales_activity)
            for day in range(1, 7)
        },
    }
