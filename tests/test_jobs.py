"""Test batch job outputs, failure recovery and idempotency."""

import json
from dataclasses import asdict
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shelfwatch import Tables, TimeWindow, cli
from shelfwatch.jobs import apply, backfill, integrity, load, metrics
from shelfwatch.jobs.archive import ArchivedLogs
from shelfwatch.jobs.publish import MetricsStore
from shelfwatch.jobs.refresh import WeeklyScores
from shelfwatch.plans.availability import availability_score
from shelfwatch.plans.correction import CorrectionRule
from shelfwatch.reporting_calendar import (
    ARCHIVE_CUTOFF,
    REPORT_WINDOW,
    RUN_DATE,
    RUN_WINDOW,
)
from shelfwatch.sources.stored import PartitionedTable, SnapshotTable
from shelfwatch.sources.tables import SchemaError
from tests.compare import assert_same_rows, run_reference_query
from tests.faults import stopped_at_commit
from tests.networks import Network, day


def list_write_dirs(folder: str) -> set[Path]:
    return set(Path(folder).rglob("write=*"))


def test_cli_scores_custom_window_and_reports_reversed_intervals(
    spark, messy_folder, output
):
    start, end = "2024-01-20 10:15", "2024-02-26"
    cli.main(
        [
            "run",
            "availability_score",
            "--input",
            messy_folder,
            "--output",
            output,
            "--window",
            start,
            end,
        ]
    )
    table = SnapshotTable(spark, output)
    assert_same_rows(
        table.read(),
        run_reference_query(
            messy_folder, "availability_score", TimeWindow.parse(start, end)
        ),
    )
    assert table.notes()["reversed_intervals"]["store"] > 0


def test_cli_writes_report_to_snapshot_table(spark, messy_folder, output):
    cli.main(["run", "shelf_life_days", "--input", messy_folder, "--output", output])
    assert_same_rows(
        SnapshotTable(spark, output).read(),
        run_reference_query(messy_folder, "shelf_life_days"),
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("run sale_share_report --window 2024-02-01 2024-02-01", "positive length"),
        ("run shelf_life_days --run-date 2024-02-01", "takes no --run-date"),
        ("follow sale_share --landing feeds", "needs a --window"),
    ],
)
def test_cli_rejects_invalid_options(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main([*arguments.split(), "--input", "tables", "--output", "results"])
    assert complaint in capsys.readouterr().err


@pytest.fixture
def todays_run(spark, tmp_path) -> Tables:
    """Build inputs where product 1 has two multipliers, 2 has none, 3 has no offer, and 4 has no request."""
    network = Network()
    product, _, _ = network.stocked_product()
    network.item(product, 1)
    network.offer(product, isactive=False, purchase_correctioncoef=1.1)
    network.add("store_points", isactive=True)
    for days in (1, 10):
        network.add(
            "storage_conditions",
            id_product=product,
            id_shelflifewunit=10,
            shelflife=days,
        )
    for product, pwo in {1: 5, 2: 5, 3: 50}.items():
        network.add(
            "weekly_dataset", id_product=product, run_date=date.today(), pwo_total=pwo
        )
    network.offer(2, purchase_correctioncoef=1.2)
    network.offer(4)
    return Tables.from_folder(spark, network.write(tmp_path / "input"))


def test_correction_requests_default_to_today_and_write_statements_and_findings(
    spark, todays_run, output
):
    requests = metrics.write_correction_requests(todays_run, output).collect()
    text_files = Path(
        SnapshotTable(spark, f"{output}/statements").current_folder()
    ).glob("part-*")
    lines = [line for file in text_files for line in file.read_text().splitlines()]
    assert len(requests) == 4
    assert sorted(lines) == sorted(row.request for row in requests)
    assert sorted(
        map(tuple, SnapshotTable(spark, f"{output}/findings").read().collect())
    ) == [(1, 2, 0), (2, 1, 1)]


def test_apply_corrections_is_atomic_and_idempotent(spark, todays_run, output):
    target = SnapshotTable(spark, f"{output}/provider_products")
    with stopped_at_commit(3):
        apply.apply_corrections(todays_run, date.today(), output)
    assert_same_rows(target.read(), todays_run.provider_products)

    expected = [
        (1, 1, None, 2.0, True),
        (2, 1, 1.1, 2.0, True),
        (3, 2, 1.2, 1.2, False),
        (4, 4, None, None, False),
    ]
    for _ in range(2):
        assert (
            sorted(
                map(
                    tuple,
                    apply.apply_corrections(todays_run, date.today(), output).collect(),
                )
            )
            == expected
        )
    assert_same_rows(
        target.read().drop(apply.COEFFICIENT),
        todays_run.provider_products.drop(apply.COEFFICIENT),
    )
    rejected_df = SnapshotTable(spark, f"{output}/set_aside").read()
    assert dict(rejected_df.select("id_product", "reason").collect()) == {
        2: "null_k",
        3: "no_offer",
    }


def test_later_run_picks_up_offer_changes_and_preserves_coefficients(
    spark, todays_run, output
):
    offers_df = todays_run.provider_products
    today = date.today()
    earlier_offers_df = (
        offers_df.where("id <> 3")
        .withColumn("weight", lit(99.0))
        .fillna(7, [apply.COEFFICIENT])
    )
    apply.apply_corrections(
        todays_run.replace(provider_products=earlier_offers_df), today, output
    )
    result_df = apply.apply_corrections(todays_run, today + timedelta(weeks=1), output)
    expected = [
        (1, 1, None, 2.0, False),
        (2, 1, 1.1, 2.0, False),
        (3, 2, 1.2, 1.2, False),
        (4, 4, None, None, False),
    ]
    assert sorted(map(tuple, result_df.collect())) == expected
    target_df = SnapshotTable(spark, f"{output}/provider_products").read()
    assert_same_rows(
        target_df.drop(apply.COEFFICIENT), offers_df.drop(apply.COEFFICIENT)
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [("correction_requests", "requests"), ("metrics_run_publish", "metrics")],
)
def test_cli_accepts_stored_rule(spark, todays_run, tmp_path, output, query, table):
    rule_path = str(tmp_path / "rule")
    input_path = str(tmp_path / "input")
    SnapshotTable(spark, rule_path).replace(
        spark.range(1), rule=asdict(CorrectionRule(caps=(1.25, 1.25, 3.0, 3.5)))
    )
    cli.main(
        ["run", query, "--input", input_path, "--output", output, "--rule", rule_path]
    )
    assert {
        row.k
        for row in spark.read.parquet(f"{output}/{table}")
        .where("id_product = 1")
        .collect()
    } == {1.25}


def test_interrupted_publish_exposes_no_partial_results_and_resumes(
    spark, messy, messy_folder, output
):
    store = MetricsStore(spark, output)
    earlier_run = store.publish(messy, RUN_DATE - timedelta(weeks=1)).toArrow()
    flawed_run = store.publish(
        messy.replace(hub_history=messy.hub_history.limit(0)), RUN_DATE
    ).toArrow()
    flawed_scores = store.result("availability_score", RUN_DATE).toArrow()

    with stopped_at_commit(3):
        store.publish(messy, RUN_DATE)
    assert_same_rows(store.metrics().where(col("run_date") == RUN_DATE), flawed_run)
    assert_same_rows(store.result("availability_score", RUN_DATE), flawed_scores)

    completed_writes = list_write_dirs(
        f"{output}/availability_score"
    ) | list_write_dirs(f"{output}/sale_share_report")
    assert_same_rows(
        store.publish(messy, RUN_DATE),
        run_reference_query(messy_folder, "metrics_run_publish"),
    )
    assert completed_writes == list_write_dirs(
        f"{output}/availability_score"
    ) | list_write_dirs(f"{output}/sale_share_report")
    expected_scores = run_reference_query(
        messy_folder, "availability_score", RUN_WINDOW
    )
    assert_same_rows(store.result("availability_score", RUN_DATE), expected_scores)
    assert_same_rows(store.metrics().where(col("run_date") < RUN_DATE), earlier_run)


def test_publish_writes_nothing_on_schema_mismatch(spark, messy, output):
    invalid_tables = messy.replace(
        supply_plan=messy.supply_plan.withColumn("fact", col("fact").cast("string"))
    )
    with pytest.raises(SchemaError):
        MetricsStore(spark, output).publish(invalid_tables, RUN_DATE)
    assert not Path(output).exists()


def test_backfill_processes_only_missing_run_dates(messy, messy_folder, output):
    with stopped_at_commit(1, after=True):
        backfill.backfill_corrections(messy, output)
    assert len(list_write_dirs(output)) == 1
    for _ in range(2):
        history_df = backfill.backfill_corrections(messy, output)
        assert_same_rows(
            history_df, run_reference_query(messy_folder, "correction_backfill")
        )
        assert len(list_write_dirs(output)) == 2


LOW_CAPS = CorrectionRule(caps=(1.25, 1.25, 1.25, 1.25))


def get_max_k(df) -> float:
    return df.agg(F.max("k")).first()[0]


def test_backfill_with_changed_rule_recomputes_dates_or_raises(todays_run, output):
    assert get_max_k(backfill.backfill_corrections(todays_run, output)) > 1.25
    for _ in range(2):
        assert (
            get_max_k(backfill.backfill_corrections(todays_run, output, LOW_CAPS))
            == 1.25
        )
        assert len(list_write_dirs(output)) == 2
    without_old_weeks = todays_run.replace(
        weekly_dataset=todays_run.weekly_dataset.limit(0)
    )
    assert (
        get_max_k(backfill.backfill_corrections(without_old_weeks, output, LOW_CAPS))
        == 1.25
    )
    with pytest.raises(ValueError, match="under another rule"):
        backfill.backfill_corrections(without_old_weeks, output)


def test_resume_with_changed_rule_recomputes_only_multipliers(
    spark, todays_run, output
):
    store = MetricsStore(spark, output)
    today = date.today()
    with stopped_at_commit(4):
        store.publish(todays_run, today)
    assert get_max_k(store.publish(todays_run, today, LOW_CAPS)) == 1.25
    assert (
        get_max_k(store.result("correction_requests", today)) == 1.25
        and store.rule(today) == LOW_CAPS
    )
    assert [
        len(list_write_dirs(f"{output}/{name}"))
        for name in ("availability_score", "correction_requests")
    ] == [1, 2]


def test_run_dates_are_grouped_only_for_consecutive_weeks():
    dates = [date(2024, 1, 1) + timedelta(days=days) for days in (14, 0, 7, 2, 9, 35)]
    groups = backfill.group_consecutive_runs(dates, longest=2)
    assert [[run_date.day for run_date in group] for group in groups] == [
        [1, 8],
        [15],
        [5],
        [3, 10],
    ]


def test_refresh_recomputes_only_products_with_new_events(spark, tmp_path, output):
    network = Network()
    items = [network.stocked_product()[1] for _ in range(2)]
    for item in items:
        network.store_levels(item, (0, 5))
    initial_tables = Tables.from_folder(spark, network.write(tmp_path / "before"))
    network.store_levels(items[0], (4.5, 0))
    updated_tables = Tables.from_folder(spark, network.write(tmp_path / "after"))
    scores = WeeklyScores(spark, output, TimeWindow(day(1), day(15)))

    scores.refresh(initial_tables)
    with stopped_at_commit(1):
        scores.refresh(updated_tables)
    assert scores.highest_ids() == {"stock_history": 2, "hub_history": None}

    earlier_writes = list_write_dirs(output)
    for tables in (updated_tables, updated_tables, initial_tables):
        scores.refresh(tables)
    (new_write,) = list_write_dirs(output) - earlier_writes
    assert pq.read_table(new_write)["id_product"].to_pylist() == [1, 1]
    assert [
        row.psb for row in scores.read().orderBy("id_product", "week_start").collect()
    ] == [75, 50, 100, 100]
    with pytest.raises(ValueError, match="holds the scores of"):
        WeeklyScores(spark, output, REPORT_WINDOW).refresh(updated_tables)


def test_refresh_recomputes_only_weeks_from_earliest_new_event(spark, tmp_path, output):
    network = Network()
    scores = WeeklyScores(spark, output, TimeWindow(day(1), day(22)))
    _, item, offer = network.stocked_product()
    network.store_levels(item, (0, 0))
    scores.refresh(Tables.from_folder(spark, network.write(tmp_path / "before")))
    earlier_writes = list_write_dirs(output)

    network.store_levels(item, (20, 5))
    network.hub_levels(offer, (11.5, 5))
    scores.refresh(Tables.from_folder(spark, network.write(tmp_path / "after")))
    (new_write,) = list_write_dirs(output) - earlier_writes
    assert sorted(pq.read_table(new_write)["week_start"].to_pylist()) == [
        day(8).date(),
        day(15).date(),
    ]
    assert [row.psb for row in scores.read().orderBy("week_start").collect()] == [
        50,
        100,
        100,
    ]


def test_catch_up_after_uneven_table_growth_matches_full_recompute(
    spark, messy, messy_folder, output
):
    def take_first_fraction(table_name: str, fraction: float):
        return getattr(messy, table_name).where(
            col("id") <= fraction * messy.row_count(table_name)
        )

    scores = WeeklyScores(spark, output, REPORT_WINDOW)
    earlier_products_df = take_first_fraction("products", 0.9).withColumn(
        "deleted", lit(False)
    )
    logs = {
        "stock_history": take_first_fraction("stock_history", 0.5),
        "hub_history": take_first_fraction("hub_history", 0.8),
    }
    scores.refresh(messy.replace(products=earlier_products_df, **logs))
    scores.catch_up(messy)
    assert_same_rows(
        scores.read(),
        run_reference_query(messy_folder, "availability_incremental_refresh"),
    )


def test_incremental_archiving_preserves_all_rows_and_scores_after_cutoff(
    spark, messy, messy_folder, output
):
    logs = ArchivedLogs(spark, output)
    with stopped_at_commit(2):
        logs.archive(
            messy.replace(stock_history=messy.stock_history.where("id < 500")), day(20)
        )
    logs.archive(
        messy.replace(stock_history=messy.stock_history.where("id > 100")),
        ARCHIVE_CUTOFF,
    )
    assert_same_rows(
        logs.counts(), run_reference_query(messy_folder, "stock_log_archive")
    )
    assert_same_rows(
        logs.live("stock_history").union(logs.archived("stock_history")),
        messy.stock_history,
    )
    window = TimeWindow(ARCHIVE_CUTOFF, REPORT_WINDOW.end)
    expected = run_reference_query(messy_folder, "availability_score", window)
    assert_same_rows(availability_score(logs.in_place_of(messy), window), expected)
    with pytest.raises(ValueError, match="already archived"):
        logs.archive(messy, day(20))


def test_reloading_logs_writes_no_duplicates(spark, messy, messy_folder, output):
    with stopped_at_commit(1, after=True):
        load.load_stock_logs(messy, output)
    assert_same_rows(
        load.load_stock_logs(messy, output),
        run_reference_query(messy_folder, "stock_log_load"),
    )
    rejected_df = load.LoadedLogs(spark, output).quarantine()
    stored_df = load.LoadedLogs(spark, output).events().unionByName(rejected_df)
    assert_same_rows(
        stored_df.where("log_name = 'hub'").select(*messy.hub_history.columns),
        messy.hub_history,
    )
    assert {row.load_status for row in rejected_df.collect()} == {
        "unknown_owner",
        "unknown_product",
    }


def test_snapshot_rerun_overwrites_only_its_own_partitions(
    spark, messy, messy_folder, output
):
    first_half = TimeWindow(REPORT_WINDOW.start, day(32))
    second_half = TimeWindow(day(32), REPORT_WINDOW.end)
    corrupted_tables = messy.replace(
        stock_history=messy.stock_history.withColumn("instock_count", lit(77))
    )
    for tables, window in (
        (corrupted_tables, first_half),
        (messy, second_half),
        (messy, first_half),
    ):
        load.write_daily_snapshot(tables, window, output)
    stored_df = PartitionedTable(spark, output, "stock_day").read()
    assert_same_rows(
        stored_df, run_reference_query(messy_folder, "daily_stock_snapshot")
    )


def test_sale_interval_upsert_is_idempotent_and_order_independent(
    spark, messy, messy_folder, output
):
    intervals = load.SaleIntervals(spark, output)
    batch_col = pmod(xxhash64("id_productitem", "date_end"), lit(3))
    for batch_id in (2, 0, 2, 1, 0):
        intervals.merge(messy.sale_history.where(batch_col == batch_id))
    assert_same_rows(
        intervals.read(), run_reference_query(messy_folder, "sale_history_upsert")
    )
    assert_same_rows(
        intervals.quarantined(),
        messy.sale_history.where("date_end < date_start").distinct(),
    )


def test_integrity_audit_records_each_violating_row_once_per_rule(
    spark, tmp_path, output
):
    network = Network()
    network.store_levels(404, (1.5, -1))
    counts_df = integrity.audit_sources(
        Tables.from_folder(spark, network.write(tmp_path / "input")), output
    )
    violations = sorted(SnapshotTable(spark, output).read().collect())
    assert counts_df.count() == 17
    assert [row.rule_name for row in violations] == [
        "stock_history.id_productitem",
        "stock_history.instock_count",
    ]
    (event,) = network.rows["stock_history"]
    assert json.loads(violations[0].record) == event | {
        "date_event": "2024-01-01 12:00:00.000000"
    }
