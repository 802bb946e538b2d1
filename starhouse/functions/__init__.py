"""Table-agnostic column expressions composed of Spark built-ins. They accept columns or column names."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
