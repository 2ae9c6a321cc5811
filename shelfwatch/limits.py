"""Row-count thresholds that select a job's execution strategy. All are configurable per session; none affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A row-count threshold with its Spark config key and default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured on the session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# A timeline key with more rows than this is treated as skewed and split into segments across tasks.
MAX_ROWS_PER_KEY = Limit("spark.shelfwatch.longestKey", 150_000)

# A lookup table with more rows than this is not broadcast.
MAX_BROADCAST_ROWS = Limit("spark.shelfwatch.largestBroadcast", 1_000_000)

# If a log has more events than this before a window, that history is compacted before the rest is sorted.
MAX_HISTORY_ROWS = Limit("spark.shelfwatch.longestPast", 1_000_000)

# Target rows per task for steps that explode rows, such as filling in every day.
ROWS_PER_TASK = Limit("spark.shelfwatch.rowsPerTask", 500_000)
