"""Weekly job that computes all three metrics for a run date and publishes them atomically."""

import logging
from collections.abc import Callable
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfwatch.periods import PERIOD, TimeWindow
from shelfwatch.plans import availability, correction, sale_share
from shelfwatch.plans.catalogue import PRODUCT
from shelfwatch.plans.correction import (
    STANDARD_RULE,
    CorrectionRule,
    correction_requests,
)
from shelfwatch.sources.stored import PartitionedTable, SnapshotTable
from shelfwatch.sources.tables import Tables

log = logging.getLogger(__name__)


class MetricsStore:
    """Versioned storage for published runs.

    Each metric is first staged under ``<metric>/run_date=<date>`` and tagged with the run's version (``edition`` in
    the metadata), which is the last published version for that date plus one. A restarted run skips metrics already
    staged for its version, unless they depend on the correction rule and the rule has changed.

    The final step writes the joined rows to the ``metrics`` table and records the version's result paths and rule
    in the same atomic commit. Readers resolve results through that commit, so they never see a mix of versions.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._folder = base_dir
        self._metrics = PartitionedTable(spark, f"{base_dir}/metrics", "run_date")

    def metrics(self) -> DataFrame:
        """Return the joined metrics of all published runs, with one row per run date and product."""
        return self._metrics.read()

    def result(self, metric: str, run_date: date) -> DataFrame:
        """The published result of ``availability_score``, ``sale_share_report`` or ``correction_requests``."""
        result_paths = self._metrics.notes()["runs"][str(run_date)]["folders"]
        return self._spark.read.parquet(f"{self._folder}/{result_paths[metric]}")

    def rule(self, run_date: date) -> CorrectionRule:
        """Return the correction rule used to compute a run's published multipliers."""
        return CorrectionRule.from_fields(
            self._metrics.notes()["runs"][str(run_date)]["rule"]
        )

    def publish(
        self, tables: Tables, run_date: date, rule: CorrectionRule = STANDARD_RULE
    ) -> DataFrame:
        """Start or resume the run for ``run_date``, overwrite its published results and return the joined rows."""
        tables.check({*correction.INPUTS, *sale_share.INPUTS})
        window = TimeWindow.for_run(run_date)
        runs = self._metrics.notes().get("runs", {})
        version = runs.get(str(run_date), {}).get("edition", 0) + 1
        result_paths = {}

        def stage_metric(
            metric: str, compute: Callable[[], DataFrame], uses_rule: bool = False
        ) -> DataFrame:
            table = SnapshotTable(
                self._spark, f"{self._folder}/{metric}/run_date={run_date}"
            )
            metadata = table.notes()
            if metadata.get("edition") == version and (
                not uses_rule or CorrectionRule.from_fields(metadata["rule"]) == rule
            ):
                log.info("Resuming the run of %s after %s", run_date, metric)
            else:
                table.replace(compute(), edition=version, rule=asdict(rule))
            result_paths[metric] = table.current_folder().removeprefix(
                f"{self._folder}/"
            )
            return table.read()

        scores = stage_metric(
            "availability_score",
            lambda: availability.availability_score(tables, window),
        )
        shares = stage_metric(
            "sale_share_report", lambda: sale_share.sale_share_report(tables, window)
        )
        week_scores = scores.withColumn(PERIOD, lit(0))
        requests = stage_metric(
            "correction_requests",
            lambda: correction_requests(tables, run_date, week_scores, rule),
            uses_rule=True,
        )
        joined = (
            scores.select(PRODUCT, "psb")
            .join(shares.select(PRODUCT, "pv_ab", "pv"), PRODUCT, "full")
            .join(requests.groupBy(PRODUCT).agg(F.min("k").alias("k")), PRODUCT, "full")
            .select(lit(run_date).alias("run_date"), "*")
        )
        runs[str(run_date)] = {
            "edition": version,
            "folders": result_paths,
            "rule": asdict(rule),
        }
        self._metrics.replace_partitions(joined, [run_date], runs=runs)
        return self.metrics().where(col("run_date") == lit(run_date))
