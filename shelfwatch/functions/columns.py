"""Small helpers for nullable columns."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_true(flag: ColumnOrName) -> Column:
    """Apply SQL's ``IS TRUE``. Null evaluates to false, so filtering on ``~is_true(flag)`` keeps nulls."""
    return column(flag).eqNullSafe(True)


def fill_null(value: ColumnOrName, default: float) -> Column:
    """Replace nulls with a constant default."""
    return coalesce(column(value), lit(default))
