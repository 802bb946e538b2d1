"""Data-quality checks that span multiple rows."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from starhouse.functions.text import normalize_text
from starhouse.operators.joins import flag_matches


def normalize_for_comparison(df: DataFrame, column: str) -> Column:
    """Normalize a string column for comparison. Columns of other types are returned unchanged."""
    return (
        normalize_text(column) if dict(df.dtypes)[column] == "string" else col(column)
    )


def find_duplicate_keys(
    df: DataFrame, key: str, nulls_offend: bool = False
) -> DataFrame:
    """Return each duplicate ``key_value`` with its ``count``.

    Nulls are grouped as one value. Set ``nulls_offend`` to also report a single null, as for a primary key.
    """
    counts_df = df.groupBy(normalize_for_comparison(df, key).alias("key_value")).count()
    return counts_df.filter(
        (col("count") > 1) | (col("key_value").isNull() & nulls_offend)
    )


def find_invalid_values(
    df: DataFrame, columns: Sequence[str], is_invalid: Callable[[str], Column]
) -> DataFrame:
    """Return ``column_name`` and ``found_value`` for every invalid value in ``columns``, in a single scan."""
    return df.unpivot([], list(columns), "column_name", "found_value").filter(
        is_invalid("found_value")
    )


def get_distinct_text_values(
    df: DataFrame, column: str, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate a text column by normalized value, keeping the lexicographically smallest variant."""
    variants_df = df.select(*group_columns, column).distinct()
    return (
        variants_df.groupBy(*group_columns, normalize_text(column))
        .agg(F.min(column).alias(column))
        .select(*group_columns, column)
    )


def profile_value_domains(
    df: DataFrame, allowed_values: Mapping[str, Collection[str] | None]
) -> DataFrame:
    """Return each distinct ``found_value`` per column, with an ``expected`` flag.

    ``allowed_values`` maps each column to its allowed values. If these are ``None``, ``expected`` is null.
    """
    unpivoted_df = df.unpivot([], list(allowed_values), "column_name", "found_value")
    column_checks = (
        when(col("column_name") == name, is_allowed_value("found_value", values))
        for name, values in allowed_values.items()
        if values is not None
    )
    is_expected = coalesce(*column_checks, lit(None).cast("boolean"))
    return get_distinct_text_values(
        unpivoted_df, "found_value", ["column_name"]
    ).withColumn("expected", is_expected)


def is_allowed_value(column: str, values: Collection[str]) -> Column:
    """Check whether a text column matches one of ``values`` after normalizing both. Null evaluates to false."""
    return (
        normalize_text(column)
        .isin(*(value.rstrip(" ").upper() for value in values))
        .eqNullSafe(True)
    )


def flag_orphans(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    flag_column: str,
    null_aware: bool = True,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag_column``, marking child rows whose ``foreign_key`` has no matching ``parent_key``.

    With ``null_aware``, this follows SQL NOT IN semantics, where null means unknown: no rows are
    flagged if any parent key is null, and a null foreign key is flagged only if the parent is empty.
    Spark runs NOT IN by broadcasting the parent regardless of size; two counts give the same result.
    Without ``null_aware``, every unmatched child row is flagged.
    """
    is_orphan = ~col(flag_column)
    if null_aware:
        row_count, non_null_count = parent_df.agg(count("*"), count(parent_key)).first()
        if row_count == 0 or non_null_count < row_count:
            return child_df.withColumn(flag_column, lit(row_count == 0))
        is_orphan &= col(foreign_key).isNotNull()
    parent_keys_df = parent_df.select(normalize_for_comparison(parent_df, parent_key))
    return flag_matches(
        child_df,
        normalize_for_comparison(child_df, foreign_key),
        parent_keys_df,
        flag_column,
        keys_like,
    ).withColumn(flag_column, is_orphan)


def find_orphans(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    null_aware: bool = True,
) -> DataFrame:
    """Return the child rows flagged by ``flag_orphans``, including duplicates."""
    return (
        flag_orphans(
            child_df, foreign_key, parent_df, parent_key, "_orphan", null_aware
        )
        .filter("_orphan")
        .drop("_orphan")
    )
