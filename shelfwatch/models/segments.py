"""Cluster products with similar weekly out-of-stock profiles into segments, such as healthy, episodic or chronic."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, get, lit, when

from shelfwatch.functions.clock import WEEK
from shelfwatch.functions.columns import fill_null
from shelfwatch.periods import PERIOD, Periods, TimeWindow
from shelfwatch.plans import catalogue, outages
from shelfwatch.plans.catalogue import PRODUCT
from shelfwatch.sources.stored import SnapshotTable
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize

N_SEGMENTS = 5
# k-means can converge to a poor local optimum, so run it once per seed and keep the best result.
SEEDS = (1, 2, 3)


def build_outage_profiles(tables: Tables, weeks: Periods) -> DataFrame:
    """Build each assortment product's ``profile``: its weekly percentage of time out of stock across its stores."""
    share = 100 * col("out_micros").cast("double") / weeks.micros / col("n_stores")
    weekly_shares = [
        fill_null(F.max(when(col(PERIOD) == week, share)), 0.0)
        for week in range(weeks.count)
    ]
    return (
        catalogue.get_assortment_products(tables)
        .join(outages.sum_outage_time(tables, weeks, [PRODUCT]), PRODUCT, "left")
        .groupBy(PRODUCT)
        .agg(
            array(*weekly_shares).alias("profile"),
            (sum(weekly_shares) / weeks.count).alias("mean_out_share"),
        )
    )


def segment_products(tables: Tables, window: TimeWindow, output: str) -> DataFrame:
    """Assign each assortment product a k-means ``segment``, numbered by ascending mean out-of-stock share.

    Overwrite the ``output`` table with each segment's size and mean profile.
    """
    weeks = window.by(WEEK)
    segmented_df = _with_segment(materialize(build_outage_profiles(tables, weeks)))
    mean_profile = array(*[avg(col("profile")[week]) for week in range(weeks.count)])
    summary = segmented_df.groupBy("segment").agg(
        count("*").alias("n_products"), mean_profile.alias("mean_profile")
    )
    SnapshotTable(tables.spark, output).replace(summary, window=str(window))
    return segmented_df.select(PRODUCT, "mean_out_share", "segment")


def _with_segment(profiles: DataFrame) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    # Unlike the block solver, the row solver handles inputs with fewer distinct profiles than segments.
    models = (
        KMeans(k=N_SEGMENTS, seed=seed, maxIter=50, solver="row").fit(features_df)
        for seed in SEEDS
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    cluster_ranks = np.argsort(
        np.argsort([centroid.mean() for centroid in best_model.clusterCenters()])
    ).tolist()
    return best_model.transform(features_df).withColumn(
        "segment", get(lit(cluster_ranks), col("prediction"))
    )
