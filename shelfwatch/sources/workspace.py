"""Working data that has to outlive any executor. It goes under the shared folder ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, fall back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = sc.getCheckpointDir()
    # Spark applies this setting automatically only if it was set at session startup.
    if current_dir is None or (
        configured_dir and urlparse(configured_dir).path.rstrip("/") not in current_dir
    ):
        checkpoint_dir = configured_dir or _get_local_folder(sc.master)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def _get_local_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all machines of the cluster share"
        )
    return tempfile.mkdtemp(prefix="shelfwatch-")


def new_folder_path(spark: SparkSession) -> str:
    """Return a unique output path under the shared folder."""
    return f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that later steps can reuse it without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
