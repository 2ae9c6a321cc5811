"""Test the physical plan properties that the jobs rely on to scale."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelfwatch import Tables, limits
from shelfwatch.jobs import load
from shelfwatch.operators.joins import lookup_join
from shelfwatch.plans import (
    availability,
    catalogue,
    co_outages,
    correction,
    outages,
    sale_share,
    supply,
)
from shelfwatch.plans.stock_logs import LOG_ENTITY_KEYS
from shelfwatch.reporting_calendar import REPORT_WINDOW, RUN_DATE
from tests.plans import recorded_queries


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(spark, messy_folder) -> Callable[..., str]:
    """Return a function that captures a report's intermediate and final query plans, with long timelines split."""
    session = spark.newSession()
    session.conf.set(limits.MAX_ROWS_PER_KEY.setting, "100")
    # Disable AQE, which would print both the initial and the final plan.
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def capture_plans(report: Callable[..., DataFrame]) -> str:
        with recorded_queries(session) as executed_plans:
            report_plan = get_executed_plan(
                report(Tables.from_folder(session, messy_folder), REPORT_WINDOW)
            )
        return "\n".join([*executed_plans, report_plan])

    return capture_plans


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def test_availability_score_counts_samples_and_sorts_each_log_once(plans):
    plan = plans(availability.availability_score)
    for log, entity_key in LOG_ENTITY_KEYS.items():
        columns = [
            re.findall(r"(\w+):\w", scan.partition("ReadSchema")[2])
            for scan in find_file_scans(plan, log)
        ]
        # The sample is cached, so its scan appears in the plans of both queries that use it.
        assert columns == [
            [],
            ["id", entity_key],
            ["id", entity_key],
            ["id", entity_key, "date_event", "instock_count"],
        ]
    assert len(find_file_scans(plan, "product_items")) == 3


def test_loading_reads_each_log_once(plans, output):
    plan = plans(lambda tables, _: load.load_stock_logs(tables, output))
    assert [len(find_file_scans(plan, log)) for log in LOG_ENTITY_KEYS] == [1, 1]


@pytest.mark.parametrize(
    "report",
    [
        availability.availability_daily,
        availability.interval_overlaps,
        co_outages.co_outage_pairs,
    ],
)
def test_plans_have_no_cartesian_joins_or_python_udfs(plans, report):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plans(report))


def test_time_window_filters_are_pushed_down(plans):
    plan = plans(sale_share.sale_share_report) + plans(supply.supply_completeness)
    for table, column in {
        "oos_ticks": "date_tick",
        "sale_history": "date_end",
        "supply_plan": "date_due",
    }.items():
        (scan,) = find_file_scans(plan, table)
        assert re.search(
            rf"PushedFilters: .*GreaterThanOrEqual\({column},2024-01-08", scan
        )


def test_worst_products_applies_window_group_limit_before_shuffle(plans):
    assert re.search(
        r"WindowGroupLimit .*Partial", plans(outages.worst_products_per_store)
    )


@pytest.fixture
def session(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled and a 10 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


def test_lookup_above_broadcast_limit_uses_skew_join(session):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1_000)
    log_df = session.range(90_000, numPartitions=8).withColumn("key", key)
    lookup_df = session.range(1_000).toDF("key")
    broadcast_limit = limits.MAX_BROADCAST_ROWS.default
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(log_df, lookup_df, "key", broadcast_limit)
    )
    joined_df = lookup_join(log_df, lookup_df, "key", broadcast_limit + 1)
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    "with_quantum", [catalogue.with_pair_quantum, catalogue.with_hub_quantum]
)
def test_quantum_lookup_uses_skew_join_for_hot_product_key(
    session, messy_folder, with_quantum
):
    ids_df = session.range(90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "id", "if(id % 3 = 0, 1, id) AS id_product", "1L AS id_storepoint"
    )
    joined_df = with_quantum(skewed_df, Tables.from_folder(session, messy_folder))
    assert len(joined_df.collect()) == 90_000
    assert re.search(r"skew=true.*LeftOuter", get_executed_plan(joined_df))


def test_correction_breakdown_uses_skew_join_for_skewed_storage_conditions(
    session, messy_folder
):
    product_col = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("id_product")
    ids_df = session.range(60_000, numPartitions=8)
    conditions_df = ids_df.select(
        product_col, lit(10).alias("id_shelflifewunit"), col("id").alias("shelflife")
    )
    tables = Tables.from_folder(session, messy_folder).replace(
        storage_conditions=conditions_df,
        weekly_dataset=ids_df.selectExpr(
            "id AS id_product", f"DATE '{RUN_DATE}' AS run_date", "1 rpr", "1 pwo_total"
        ),
    )
    scores_df = ids_df.selectExpr("id AS id_product", "0 AS period", "50 AS psb")
    breakdown_df = correction.correction_breakdown(tables, RUN_DATE, scores_df)
    assert len(breakdown_df.collect()) == 60_000 + 19_999
    assert re.search(r"skew=true.*Inner", get_executed_plan(breakdown_df))
