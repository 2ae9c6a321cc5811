"""Helpers for capturing Spark query plans and shuffle metrics."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def recorded_queries(session: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each query executed in the block."""
    plans, job_description = [], uuid.uuid4().hex
    session.conf.set("spark.sql.ui.explainMode", "simple")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.sparkContext.setJobDescription(job_description)
    try:
        yield plans
    finally:
        session.sparkContext.setJobDescription(None)
    session.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = session._jsparkSession.sharedState().statusStore().executionsList()
    for execution in map(executions.apply, range(executions.size())):
        if execution.description() == job_description:
            plans.append(execution.physicalPlanDescription())


def count_shuffle_rows_per_task(
    session: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run an action and return the number of shuffle records read by each task."""
    sc = session.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker, counts = sc.statusTracker(), []
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = sc._jsc.sc().statusStore().taskList(stage, 0, 10_000)
        counts += [
            tasks.apply(i).taskMetrics().get().shuffleReadMetrics().recordsRead()
            for i in range(tasks.size())
        ]
    return counts
