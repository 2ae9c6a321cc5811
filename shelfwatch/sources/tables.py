"""Loading and schema validation of the store network's input tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from shelfwatch.functions.numbers import decimal_sum
from shelfwatch.sources.schemas import SCHEMAS

T = TypeVar("T")


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


class Tables:
    """The input tables as attributes, such as ``tables.stock_history``. Each is loaded and validated on first use."""

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[str], DataFrame],
        catalog_names: Mapping[str, str] | None = None,
    ) -> None:
        """``read`` loads a table by name. ``catalog_names`` maps catalog-backed tables to their qualified names."""
        self.spark = spark
        self.catalog_names = dict(catalog_names or {})
        self._read = read
        self._derived: dict[str, Any] = {}
        self._row_counts: dict[str, int] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Tables:
        """Load tables from ``<folder>/<name>.parquet``, where each path is a file or a folder."""
        return cls(
            spark,
            lambda name: _select_declared_columns(
                name, spark.read.parquet(f"{folder}/{name}.parquet")
            ),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Tables:
        """Load tables or views registered as ``<database>.<name>``."""
        names = {name: f"{database}.{name}" for name in SCHEMAS}
        return cls(
            spark,
            lambda name: _select_declared_columns(name, spark.table(names[name])),
            names,
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"There is no input table named {name!r}")
        df = self._read(name)
        setattr(self, name, df)
        return df

    def once(self, name: str, compute: Callable[[], T]) -> T:
        """Memoize, under ``name``, a value that requires a Spark job to compute from these tables."""
        if name not in self._derived:
            self._derived[name] = compute()
        return self._derived[name]

    def row_count(self, name: str) -> int:
        """Return the number of rows in a table."""
        self.count_rows([name])
        return self._row_counts[name]

    def count_rows(self, names: Iterable[str]) -> None:
        """Count the rows of several tables in one query and cache the results for :meth:`row_count`."""
        if uncached := [name for name in names if name not in self._row_counts]:
            tagged_dfs = [
                getattr(self, name).select(lit(name).alias("name")) for name in uncached
            ]
            counts = (
                reduce(DataFrame.union, tagged_dfs).groupBy("name").count().collect()
            )
            self._row_counts |= dict.fromkeys(uncached, 0) | dict(counts)

    def fingerprint(self, names: Sequence[str]) -> str:
        """Return an order-independent checksum of the rows in the named tables."""
        if not names:
            return ""
        hashes = [
            getattr(self, name).select(xxhash64(to_json(struct("*"))).alias("hash"))
            for name in names
        ]
        return str(reduce(DataFrame.union, hashes).agg(decimal_sum("hash")).first()[0])

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by batch or streaming DataFrames."""
        if unknown := overrides.keys() - SCHEMAS.keys():
            raise ValueError(f"There are no input tables named {sorted(unknown)}")
        names = {
            name: sql_name
            for name, sql_name in self.catalog_names.items()
            if name not in overrides
        }
        return Tables(
            self.spark,
            lambda name: overrides[name] if name in overrides else getattr(self, name),
            names,
        )

    def for_products(self, products: DataFrame) -> Tables:
        """Return a copy with the product catalogue filtered to the ``id_product`` values in ``products``.

        Metrics are independent across products, so the results match those of a full run. For a small selection,
        the items can be broadcast and the remaining log rows are never shuffled.
        """
        product_ids = products.select("id_product")
        return self.replace(
            products=self.products.join(product_ids.toDF("id"), "id", "left_semi"),
            product_items=self.product_items.join(
                product_ids, "id_product", "left_semi"
            ),
            provider_products=self.provider_products.join(
                product_ids, "id_product", "left_semi"
            ),
        )

    def check(self, names: Iterable[str]) -> None:
        """Load the named tables concurrently and validate them, so a job fails fast with a :class:`SchemaError`."""
        with ThreadPoolExecutor() as pool:
            futures = {name: pool.submit(getattr, self, name) for name in names}
        for name, future in futures.items():
            _check_schema(name, future.result().schema)


def _select_declared_columns(name: str, df: DataFrame) -> DataFrame:
    # Reading with the declared schema instead would fill a missing column with nulls and silently empty a metric.
    _check_schema(name, df.schema)
    return df.select(*_get_declared_types(name))


def _check_schema(name: str, schema: StructType) -> None:
    actual = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        (
            f"{name}.{column} is {actual[column]}, not {expected}"
            if column in actual
            else f"{name}.{column} is missing"
        )
        for column, expected in _get_declared_types(name).items()
        if actual.get(column) != expected
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def _get_declared_types(name: str) -> dict[str, str]:
    return dict(column.split() for column in SCHEMAS[name].split(","))
