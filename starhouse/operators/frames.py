"""Helpers for combining and summarising DataFrames."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_label_columns(df: DataFrame, **labels: Any) -> DataFrame:
    """Prepend literal columns that identify the source of each row in a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def count_nulls(df: DataFrame) -> Column:
    """Return an aggregate expression that counts nulls across all columns."""
    return expr(" + ".join(f"count_if(`{name}` IS NULL)" for name in df.columns))


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records without starting Python workers, as creating it from a list would."""
    parsed = from_json(
        lit(json.dumps(list(records), default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))
