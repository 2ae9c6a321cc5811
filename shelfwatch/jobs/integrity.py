"""Audit the input tables for orphaned foreign keys and invalid values, which the metrics silently drop or default."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    to_json,
    when,
)

from shelfwatch.functions.clock import MICROSECOND, epoch_micros
from shelfwatch.functions.columns import is_true
from shelfwatch.operators.joins import lookup_join
from shelfwatch.plans.correction import DAYS_PER_UNIT
from shelfwatch.plans.sale_share import TICK
from shelfwatch.sources.stored import SnapshotTable
from shelfwatch.sources.tables import Tables
from shelfwatch.sources.workspace import materialize

# Maps each table to its foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    "product_items": {
        "id_product": "products",
        "id_storepoint": "store_points",
        "id_provider": "providers",
    },
    "provider_products": {"id_product": "products"},
    "stock_history": {"id_productitem": "product_items"},
    "hub_history": {"id_providerproduct": "provider_products"},
    "sale_history": {"id_productitem": "product_items"},
    "oos_ticks": {"id_productitem": "product_items"},
    "storage_conditions": {"id_product": "products"},
    "weekly_dataset": {"id_product": "products"},
    "supply_plan": {"id_product": "products", "id_provider": "providers"},
}


def _invalid_value_conditions() -> dict[str, dict[str, Column]]:
    """Return the predicates that flag invalid values, keyed by table and column."""
    is_invalid_level = ~is_true(col("instock_count") >= 0)
    return {
        "stock_history": {"instock_count": is_invalid_level},
        "hub_history": {"instock_count": is_invalid_level},
        "sale_history": {"date_end": col("date_end") < col("date_start")},
        "oos_ticks": {
            "date_tick": pmod(epoch_micros("date_tick"), lit(TICK // MICROSECOND)) != 0
        },
        "storage_conditions": {
            "id_shelflifewunit": ~is_true(col("id_shelflifewunit").isin(*DAYS_PER_UNIT))
        },
    }


def audit_sources(tables: Tables, output: str) -> DataFrame:
    """Return the total and violating row counts for each rule, named ``table.column``.

    The table at ``output`` is overwritten with the violating rows, serialized as JSON alongside the rule name.
    """
    tables.check(FOREIGN_KEYS)
    invalid_conditions = _invalid_value_conditions()
    orphan_ids = materialize(_find_orphan_ids(tables))
    n_orphans = orphan_ids.count()
    violations, row_counts = [], []
    for name, foreign_keys in FOREIGN_KEYS.items():
        source_df = flagged_df = getattr(tables, name)
        rules = {
            f"{name}.{column}": is_invalid
            for column, is_invalid in invalid_conditions.get(name, {}).items()
        }
        for column in foreign_keys:
            column_orphans = orphan_ids.where(
                col("rule_name") == f"{name}.{column}"
            ).toDF(f"{column}_rule", column)
            flagged_df = lookup_join(
                flagged_df, column_orphans, column, n_orphans, "left"
            )
            rules[f"{name}.{column}"] = col(f"{column}_rule").isNotNull()
        violations.append(_find_violations(flagged_df, source_df.columns, rules))
        row_count = source_df.agg(count("*").alias("n_rows"))
        row_counts.append(
            row_count.select(explode(lit(list(rules))).alias("rule_name"), "n_rows")
        )
    stored_violations = SnapshotTable(tables.spark, output).replace(
        reduce(DataFrame.union, violations)
    )
    violation_counts = stored_violations.groupBy("rule_name").agg(
        count("*").alias("n_bad")
    )
    return (
        reduce(DataFrame.union, row_counts)
        .join(violation_counts, "rule_name", "left")
        .fillna(0, ["n_bad"])
    )


def _find_orphan_ids(tables: Tables) -> DataFrame:
    """Return the distinct orphaned foreign keys per rule. The result is usually small enough to broadcast."""
    orphan_dfs = [
        getattr(tables, name)
        .select(col(column).alias("id"))
        .dropna()
        .distinct()
        .join(getattr(tables, parent_table), "id", "left_anti")
        .select(lit(f"{name}.{column}").alias("rule_name"), "id")
        for name, foreign_keys in FOREIGN_KEYS.items()
        for column, parent_table in foreign_keys.items()
    ]
    return reduce(DataFrame.union, orphan_dfs)


def _find_violations(
    df: DataFrame, columns: list[str], rules: dict[str, Column]
) -> DataFrame:
    """Return one row per input row and violated rule, with ``columns`` serialized as JSON in ``record``."""
    failed_rules = [
        when(is_invalid, rule_name) for rule_name, is_invalid in rules.items()
    ]
    record = to_json(
        struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    invalid_df = df.where(coalesce(*failed_rules).isNotNull())
    return invalid_df.select(
        explode(array_compact(array(*failed_rules))).alias("rule_name"),
        record.alias("record"),
    )
