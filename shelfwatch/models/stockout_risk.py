"""Predict which items in stock at the end of a day will run out within the next two days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lag, lit, log, log1p, sqrt, when

from shelfwatch.functions.clock import DAY
from shelfwatch.functions.columns import is_true, fill_null
from shelfwatch.models import linear
from shelfwatch.operators.partitions import repartition_by_row_count
from shelfwatch.periods import PERIOD, Periods, TimeWindow
from shelfwatch.plans import catalogue, movements, stock_logs
from shelfwatch.plans.catalogue import ITEM, PRODUCT
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize

HORIZON_DAYS = 2
# Spline knots, in days of cover. They let the slope vary, since risk changes fastest near the horizon.
COVER_KNOTS = (1, 2, 4, 8, 16)


def train_and_evaluate(
    tables: Tables, window: TimeWindow, held_out_days: int, folder: str
) -> DataFrame:
    """Train and save a model, then return its ``risk`` and the ``ran_out`` label for the last ``held_out_days``.

    Training uses only the days whose outcome was known before the first held-out day.
    """
    examples = materialize(_get_in_stock_days(tables, window))
    held_out_start = window.by(DAY).count - held_out_days
    model = linear.RiskModel(tables.spark, folder, "ran_out")
    model.fit(examples.where(col(PERIOD) + HORIZON_DAYS < held_out_start))
    return model.evaluate(
        model.score(examples.where(col(PERIOD) >= held_out_start).drop(PERIOD))
    )


def predict(tables: Tables, window: TimeWindow, folder: str) -> DataFrame:
    """Return the saved model's ``risk`` for items in stock at the window's end, based on their levels in the window."""
    last_day_df = _get_in_stock_days(tables, window).where(
        col(PERIOD) == window.by(DAY).count - 1
    )
    return linear.RiskModel(tables.spark, folder, "ran_out").score(
        last_day_df.drop(PERIOD, "ran_out")
    )


def _get_in_stock_days(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return the features and label for each item and day in the window that closed with at least one ``quantum``."""
    days = TimeWindow(window.start, window.end + HORIZON_DAYS * DAY).by(DAY)
    is_example = (col("closing_level") >= col("quantum")) & (
        col(PERIOD) < days.count - HORIZON_DAYS
    )
    tables.count_rows(
        ["product_items", "provider_products", *stock_logs.LOG_ENTITY_KEYS]
    )
    n_rows = (
        tables.row_count("product_items") + tables.row_count("provider_products")
    ) * days.count
    item_days = repartition_by_row_count(
        _build_item_days(tables, days).where(is_example), [PRODUCT, PERIOD], n_rows
    )
    # With a shuffle hash join, each task holds only its partition of hub rows and streams the item rows unsorted.
    in_stock_df = item_days.join(
        _build_hub_days(tables, days).hint("shuffle_hash"), [PRODUCT, PERIOD], "left"
    )
    stock_day = days.first_day().alias("stock_day")
    return linear.with_features(in_stock_df, _build_features()).select(
        ITEM, stock_day, "ran_out", "features", PERIOD
    )


def _build_item_days(tables: Tables, days: Periods) -> DataFrame:
    """Build daily item rows with stock statistics as of the end of each day and the ``ran_out`` label."""
    items = catalogue.with_item_quantum(catalogue.get_item_pairs(tables), tables)
    levels = catalogue.join_items(
        movements.compute_daily_item_levels(tables, days), items, tables
    )
    # There is one row per item and day, so row offsets equal day offsets.
    item_window = Window.partitionBy(ITEM).orderBy(PERIOD)
    expanding_window = item_window.rowsBetween(Window.unboundedPreceding, 0)
    week_window = item_window.rowsBetween(-6, 0)
    level = col("closing_level").cast("double")
    decrease = col("fall")
    had_stockout = is_true(col("lowest_level") < col("quantum"))
    return levels.withColumn("fall", lag(level).over(item_window) - level).withColumns(
        {
            "ran_out": is_true(
                F.max(had_stockout).over(item_window.rowsBetween(1, HORIZON_DAYS))
            ),
            "daily_fall": avg(when(decrease >= 0, decrease)).over(expanding_window),
            "recent_fall": avg(when(decrease >= 0, decrease)).over(week_window),
            "usual_level": avg(level).over(expanding_window),
            "out_rate": avg(had_stockout.cast("int")).over(expanding_window),
            "was_out_today": had_stockout,
            "days_since_refill": col(PERIOD)
            - F.max(when(decrease < 0, col(PERIOD))).over(expanding_window),
        }
    )


def _build_hub_days(tables: Tables, days: Periods) -> DataFrame:
    level = col("closing_level")
    expanding_window = Window.partitionBy(PRODUCT).orderBy(PERIOD)
    row_counts = tables.row_count("hub_history"), tables.row_count("provider_products")
    levels = movements.compute_daily_levels(
        stock_logs.get_hub_events(tables), PRODUCT, days, *row_counts
    )
    return levels.select(
        PRODUCT,
        PERIOD,
        level.alias("hub_level"),
        avg(level).over(expanding_window).alias("usual_hub_level"),
    )


def _build_features() -> dict[str, Column]:
    def clipped_log1p(value: Column | str) -> Column:
        return log1p(greatest(value, lit(0)))

    units_to_stockout = col("closing_level") - col("quantum") + 1
    cover_days = units_to_stockout / (fill_null("daily_fall", 0) + 0.1)
    return {
        "spare": clipped_log1p(units_to_stockout),
        "cover": log(cover_days),
        **{
            f"cover_beyond_{knot}": greatest(log(cover_days / knot), lit(0))
            for knot in COVER_KNOTS
        },
        "recent_fall": clipped_log1p("recent_fall"),
        "level_against_usual": clipped_log1p("closing_level")
        - clipped_log1p("usual_level"),
        "out_rate": sqrt("out_rate"),
        "was_out_today": col("was_out_today"),
        "days_since_refill": clipped_log1p("days_since_refill"),
        "hub_is_empty": col("hub_level") <= 0,
        "hub_against_usual": clipped_log1p("hub_level")
        - clipped_log1p("usual_hub_level"),
    }
