"""Random sampling with an exact sample size."""

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

# Rows are counted in 2**14 hash buckets; only these counts are collected to the driver.
BAND_BITS = 14


def exact_sample(rows: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows uniformly, or return all rows if there are fewer. The same seed selects the same keys.

    Rows are hashed by ``key``, which must be unique, and those with the lowest hashes are selected. Only the hash
    bucket containing the cutoff needs to be sorted. ``rows`` is read three times.
    """
    key_hash = xxhash64(lit(seed), key)
    bucket = shiftrightunsigned(key_hash, 64 - BAND_BITS)
    bucket_counts = sorted(rows.groupBy(bucket).count().collect())
    offsets = [0, *accumulate(count for _, count in bucket_counts)]
    n_full_buckets = bisect_right(offsets, size) - 1
    if n_full_buckets == len(bucket_counts):
        return rows
    cutoff_bucket, _ = bucket_counts[n_full_buckets]
    cutoff_rows = (
        rows.where(bucket == cutoff_bucket)
        .orderBy(key_hash, key)
        .limit(size - offsets[n_full_buckets])
    )
    return rows.where(bucket < cutoff_bucket).unionByName(cutoff_rows)
