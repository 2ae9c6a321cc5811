"""Live tables for on-sale share and supply completeness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, date_add, explode, sequence

from shelfwatch.functions.clock import day_of, interval_lit
from shelfwatch.periods import RUN_LAG, RUN_LENGTH, TimeWindow
from shelfwatch.plans import catalogue, sale_share, supply
from shelfwatch.plans.catalogue import ITEM, PRODUCT
from shelfwatch.sources.tables import Tables
from shelfwatch.streaming.live_table import LiveTable, RollupTable


class LiveSaleShare(RollupTable):
    """The on-sale share report for one window. Rounding is applied to the exact totals, never per batch."""

    FEEDS = ("sale_history", "oos_ticks")
    STATIC = (*catalogue.INPUTS, "providers")
    KEY = (PRODUCT,)
    SCHEMA = "id_product bigint, pv_ab double, pv double"
    DETAIL_KEY = (ITEM,)
    DETAIL_SCHEMA = (
        "id_productitem bigint, id_product bigint, id_storepoint bigint, period int, "
        "sale_micros decimal(38,0), n_ticks bigint, n_ab bigint"
    )

    def __init__(self, tables: Tables, folder: str, window: TimeWindow) -> None:
        super().__init__(tables, folder, window=str(window))
        self._periods = window.whole()

    def changes(self, tables: Tables) -> DataFrame:
        return sale_share.aggregate_item_totals(tables, self._periods)

    def roll_up(self, details: DataFrame) -> DataFrame:
        products = catalogue.get_assortment_products(self.tables)
        # The first batch reports the whole assortment, including products that never appear in the stream.
        if self.table.exists():
            products = products.join(
                details.select(PRODUCT).distinct(), PRODUCT, "left_semi"
            )
        return sale_share.compute_network_shares(
            details, products, self.tables, self._periods
        )


class LiveSupply(LiveTable):
    """Each product's supply completeness for the week before every possible run date."""

    FEEDS = ("supply_plan",)
    KEY = (PRODUCT, "run_date")
    SCHEMA = "id_product bigint, run_date date, n_lines bigint, supply double"

    def part(self) -> Column:
        return col("run_date")

    def changes(self, tables: Tables) -> DataFrame:
        # A supply line counts towards the next seven run dates. The lag shifts late-evening lines to the next day.
        effective_date = day_of(col("date_due") + interval_lit(RUN_LAG))
        run_dates = sequence(
            date_add(effective_date, 1), date_add(effective_date, RUN_LENGTH.days)
        )
        return (
            tables.supply_plan.withColumn("run_date", explode(run_dates))
            .groupBy(*self.KEY)
            .agg(count("*").alias("n_lines"), supply.fill_rate().alias("supply"))
        )
