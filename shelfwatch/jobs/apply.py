"""Apply a run's purchase multipliers to a stored copy of the provider offers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from shelfwatch.plans import correction
from shelfwatch.plans.catalogue import PRODUCT
from shelfwatch.plans.correction import STANDARD_RULE, CorrectionRule
from shelfwatch.sources.stored import KeyedTable, SnapshotTable
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize

COEFFICIENT = "purchase_correctioncoef"


def apply_corrections(
    tables: Tables, run_date: date, output: str, rule: CorrectionRule = STANDARD_RULE
) -> DataFrame:
    """Set each offer's coefficient to its product's minimum multiplier, as executing the update requests would.

    The target ``<output>/provider_products`` is atomically overwritten with the current input offers, each with
    the latest coefficient assigned to its id by this or an earlier run. Assignments are upserted into
    ``<output>/assigned``. Requests with a null multiplier or no matching offer are written to
    ``<output>/set_aside`` with a rejection reason.

    Return each target offer with its input coefficient and a flag for whether this run assigned it a coefficient.
    """
    tables.check(correction.INPUTS)
    spark = tables.spark
    offers = tables.provider_products
    target = SnapshotTable(spark, f"{output}/provider_products")
    if not target.exists():
        target.replace(offers)
    requests = materialize(correction.correction_requests(tables, run_date, rule=rule))
    SnapshotTable(spark, f"{output}/set_aside").replace(
        _find_invalid_requests(requests, offers), run_date=str(run_date)
    )

    multipliers = materialize(
        requests.groupBy(PRODUCT).agg(F.min("k").alias("k")).where(col("k").isNotNull())
    )
    assignments = KeyedTable(spark, f"{output}/assigned", ["id"], "id bigint, k double")
    assignments.upsert(offers.join(multipliers, PRODUCT), run_date=str(run_date))
    merged = offers.join(assignments.read(), "id", "left").withColumn(
        COEFFICIENT, coalesce("k", COEFFICIENT)
    )
    input_coefficients = tables.provider_products.select(
        "id", col(COEFFICIENT).alias("previous_coef")
    )
    return (
        target.replace(merged.select(*offers.columns), run_date=str(run_date))
        .join(multipliers, PRODUCT, "left")
        .join(input_coefficients, "id", "left")
        .select(
            "id",
            PRODUCT,
            "previous_coef",
            COEFFICIENT,
            col("k").isNotNull().alias("updated"),
        )
    )


def _find_invalid_requests(requests: DataFrame, offers: DataFrame) -> DataFrame:
    reason = when(col("k").isNull(), "null_k").when(col("count").isNull(), "no_offer")
    with_offer_counts = requests.join(offers.groupBy(PRODUCT).count(), PRODUCT, "left")
    return with_offer_counts.select(*requests.columns, reason.alias("reason")).where(
        col("reason").isNotNull()
    )
