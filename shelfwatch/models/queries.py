"""Query entry points that run the models on a folder of Parquet tables, defaulting to the reporting calendar's dates.

Models and evaluation reports are written to ``output``, which defaults to a new folder in the shared workspace.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions.clock import WEEK
from shelfwatch.models import (
    demand,
    effects,
    rule_tuning,
    segments,
    stockout_risk,
    supply_shortfall,
)
from shelfwatch.periods import TimeWindow
from shelfwatch.reporting_calendar import (
    FORECAST_START,
    HELD_OUT_ORDERS_START,
    REPORT_WINDOW,
)
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import new_folder_path


def stockout_risk_model(
    spark: SparkSession,
    folder: str,
    window: TimeWindow = REPORT_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Predict each in-stock item's two-day stockout probability for each day of the window's last week."""
    tables = Tables.from_folder(spark, folder)
    return stockout_risk.train_and_evaluate(
        tables, window, WEEK.days, output or new_folder_path(spark)
    )


def supply_shortfall_model(
    spark: SparkSession,
    folder: str,
    until: datetime = HELD_OUT_ORDERS_START,
    output: str | None = None,
) -> DataFrame:
    """Train on order lines due before ``until`` and predict the short-delivery probability of those due from then."""
    tables = Tables.from_folder(spark, folder)
    return supply_shortfall.train_and_evaluate(
        tables, until, output or new_folder_path(spark)
    )


def demand_forecast(
    spark: SparkSession,
    folder: str,
    run_date: date = FORECAST_START,
    output: str | None = None,
) -> DataFrame:
    """Return each product's forecast and actual network-wide sales for the seven days from ``run_date``."""
    return demand.forecast_demand(
        Tables.from_folder(spark, folder), run_date, output or new_folder_path(spark)
    )


def availability_segments(
    spark: SparkSession,
    folder: str,
    window: TimeWindow = REPORT_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Segment products by their weekly out-of-stock profile."""
    return segments.segment_products(
        Tables.from_folder(spark, folder), window, output or new_folder_path(spark)
    )


def store_product_effects(
    spark: SparkSession, folder: str, window: TimeWindow = REPORT_WINDOW
) -> DataFrame:
    """Return each store's in-stock share adjusted for product effects, and each product's for store effects."""
    return effects.estimate_store_product_effects(
        Tables.from_folder(spark, folder), window
    )


def correction_rule_tuning(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find the purchase multiplier thresholds and caps that maximize the gain from historical corrections."""
    return rule_tuning.tune_rule(
        Tables.from_folder(spark, folder), output or new_folder_path(spark)
    )
