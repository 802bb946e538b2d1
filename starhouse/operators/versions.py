"""Deduplication, effective dating, as-of joins and SCD Type 2 history for versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    to_date,
    when,
)

from starhouse.functions import ColumnOrName, all_not_null

# Versions with the same key and start date are distributed across up to this many tasks.
_NUM_SALT_BUCKETS = 256


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values. Rows with a null key are dropped.

    Nulls sort lowest, and ties go to the highest values in the remaining columns, so input order never matters.
    Using an aggregation reduces hot keys before the shuffle and also supports streaming DataFrames.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = (
        df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.max(struct(*order_by, *other_cols)).alias("_row"))
    )
    return latest_df.select(*keys, "_row.*").select(df.columns)


def add_validity_end(
    df: DataFrame,
    key: ColumnOrName,
    start_col: str,
    tiebreakers: Sequence[str],
    end_col: str,
) -> DataFrame:
    """Add ``end_col``: the day before the key's next version starts, or null if there is no next start date.

    Versions are ordered by ``start_col`` and then ``tiebreakers``, nulls first. Null keys are treated as one entity.

    A plain window would sort all versions of a hot key in one task. However, the end date of a version
    superseded on the same day follows from its own start date. Each day's versions are therefore ordered
    within salt buckets first, and only the last in each bucket enters the per-key window. That window holds
    at most ``_NUM_SALT_BUCKETS`` rows per calendar day, regardless of the number of versions.
    """
    order_by = [start_col, *tiebreakers]
    start_date = to_date(start_col)
    is_superseded = col("_followed")
    same_day_window = Window.partitionBy(key, start_date, "_salt").orderBy(*order_by)
    key_window = Window.partitionBy(
        key, when(is_superseded, start_date), when(is_superseded, col("_salt"))
    ).orderBy(*order_by)
    return (
        df.withColumn("_salt", spark_partition_id() % _NUM_SALT_BUCKETS)
        .withColumn("_followed", lead("_salt").over(same_day_window).isNotNull())
        .withColumn(
            end_col,
            date_sub(
                when(is_superseded, start_date).otherwise(
                    lead(start_date).over(key_window)
                ),
                1,
            ),
        )
        .drop("_salt", "_followed")
    )


def filter_current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Return the current versions, those with a null ``end_col``."""
    return df.filter(col(end_col).isNull())


def join_as_of(
    df: DataFrame, versions_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Join each row to its key's latest version on or before ``date_col``. Unmatched rows get nulls.

    Same-day versions are deduplicated to the one with the highest values, and null keys or dates never
    match. Both sides are unioned and windowed by key, which avoids comparing each row with multiple
    versions. Aggregate ``df`` by key and date first so that a window holds at most two rows per calendar day.
    """
    value_cols = [name for name in versions_df.columns if name not in (key, date_col)]
    daily_versions = get_latest_per_key(versions_df, [key, date_col]).select(
        key, date_col, struct(date_col, *value_cols).alias("_version")
    )
    unioned_df = df.withColumn("_is_row", lit(True)).unionByName(
        daily_versions, allowMissingColumns=True
    )
    filled_df = unioned_df.withColumn(
        "_version", F.max("_version").over(Window.partitionBy(key).orderBy(date_col))
    )
    return filled_df.filter("_is_row").select(
        *df.columns, *(f"_version.{name}" for name in value_cols)
    )


def build_scd2_history(
    snapshots_df: DataFrame, key: str, date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history with ``valid_from`` and ``valid_to`` from one snapshot per key and date.

    A snapshot starts a new version if its attributes differ from the previous snapshot's. Each window
    holds at most one row per calendar day.
    """
    key_window = Window.partitionBy(key).orderBy(date_col)
    state = struct(*attributes)
    changes_df = snapshots_df.withColumn(
        "_same", state.eqNullSafe(lag(state).over(key_window))
    ).filter("NOT _same")
    valid_to = date_sub(lead(date_col).over(key_window), 1)
    return changes_df.select(
        key, col(date_col).alias("valid_from"), valid_to.alias("valid_to"), *attributes
    )
