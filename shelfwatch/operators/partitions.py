"""Repartitioning that bounds the number of rows per task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfwatch.limits import ROWS_PER_TASK


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys`` for downstream steps that will process about ``n_rows`` rows in total.

    Adaptive query execution sizes partitions by compressed input bytes. That is a poor estimate of memory use when
    tasks then explode the rows or sort them several times, so the partition count scales with the row count instead.
    """
    spark = df.sparkSession
    n_partitions = math.ceil(n_rows / ROWS_PER_TASK.of(spark))
    if n_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )
