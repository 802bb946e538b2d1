"""Sort-based exact deduplication using only native Spark expressions.

The normalized bytes are range-partitioned on sampled splitters. Spark's external sort makes duplicates
within a range adjacent, and each row's full content is compared with the previous row's, so hash
collisions cannot cause false matches. A large duplicate group can span multiple ranges; the few runs
split at a range boundary are merged afterwards, again by comparing full content.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc_nulls_last,
    first,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    lower,
    regexp_replace,
    row_number,
    sha2,
    split,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from starhouse.llm.expressions import let
from starhouse.llm.tasks import select_id_and_text, split_by_ids, store

Normalizer = Callable[[Column], Column]
KeepPolicy = Literal["smallest", "largest"]

_PREFIX_BYTES = 24
_RANGES_PER_PARTITION = 8
_SAMPLES_PER_RANGE = 8
# Caps the sample size, the splitter list and the broadcast of boundary runs. Larger ranges spill to disk when sorted.
_MAX_RANGES = 2**17


def identity(text: Column) -> Column:
    return text


def normalize_case_and_whitespace(text: Column) -> Column:
    return trim(regexp_replace(lower(text), r"\s+", " "))


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = identity,
    keep: KeepPolicy = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Among rows with the same normalized text, exactly one is kept: the one with the smallest or largest
    id, depending on ``keep``. Null text is treated as empty. Identical rows all count toward the group
    size, but at most one is kept. Null ids rank last. Empty input returns no rows.
    """
    sort_order, keep_agg = {
        "smallest": (asc_nulls_last, F.min),
        "largest": (desc_nulls_last, F.max),
    }[keep]
    normalized = select_id_and_text(docs, id_column, text_column).select(
        "id", _normalize_content("text", normalize).alias("content")
    )
    runs = store(_number_duplicate_runs(_assign_ranges(normalized), sort_order("id")))

    # Each range has at most two boundary runs, so the broadcast row count is bounded by the number of ranges.
    content_window = Window.partitionBy("cut_content")
    merged_runs = runs.filter(col("cut_content").isNotNull()).select(
        "range",
        "run",
        keep_agg("keep_id").over(content_window).alias("overall_keep_id"),
        F.sum("run_size").over(content_window).alias("overall_size"),
        (
            row_number().over(content_window.orderBy(sort_order("keep_id"), "range"))
            == 1
        ).alias("holds_kept"),
    )
    return runs.join(broadcast(merged_runs), ["range", "run"], "left").select(
        col("id").alias(id_column),
        coalesce("overall_keep_id", "keep_id").alias("keep_id"),
        coalesce("overall_size", "run_size").alias("group_size"),
        (col("is_first") & coalesce("holds_kept", lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = identity,
    keep: KeepPolicy = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their original columns."""
    flags = find_exact_duplicates(docs, normalize, keep, id_column, text_column)
    candidates, passthrough = split_by_ids(
        docs, id_column, flags.filter("NOT kept").select(id_column)
    )
    # Ids may be duplicated or null, so also match on the digest to determine which row, if any, to keep.
    candidates = candidates.union(docs.filter(isnull(id_column)))
    passthrough = passthrough.filter(isnotnull(id_column))
    keep_keys = flags.filter("kept").select(
        col(id_column).alias("kept_id"), "text_sha256"
    )
    hashed = candidates.select(
        col(id_column).alias("id"),
        sha2(_normalize_content(text_column, normalize), 256).alias("digest"),
        struct("*").alias("row"),
    )
    join_cond = col("id").eqNullSafe(col("kept_id")) & (
        col("digest") == col("text_sha256")
    )
    return passthrough.union(
        hashed.join(keep_keys, join_cond, "left_semi")
        .dropDuplicates(["digest"])
        .select("row.*")
    )


def _normalize_content(text_column: str, normalize: Normalizer) -> Column:
    return normalize(coalesce(text_column, lit(""))).cast("binary")


def _assign_ranges(df: DataFrame) -> DataFrame:
    """Add each row's ``range`` and an ``is_cut`` flag for rows whose duplicates may span a range boundary.

    The range key is the content prefix, with the content hash and then the id hash as tie-breakers. This
    keeps splitters short while still splitting texts with a common prefix and duplicates of a single text.
    """
    content_key = concat_ws(
        " ", F.hex(substring("content", 1, _PREFIX_BYTES)), F.hex(xxhash64("content"))
    )
    keyed_df = df.withColumn("content_key", content_key)
    range_key = concat_ws(" ", "content_key", F.hex(xxhash64("id")))
    splitter_keys = _sample_splitters(keyed_df.select(range_key.alias("key")))
    splitters = split(lit(",".join(splitter_keys)), ",")

    def bisect_splitters(value: Column) -> Column:
        steps = lit(
            [2**power for power in reversed(range(len(splitter_keys).bit_length() + 1))]
        )
        return aggregate(
            steps,
            lit(0),
            lambda n, step: when(
                get(splitters, n + step - 1) <= value, n + step
            ).otherwise(n),
        )

    at_lower, at_upper = (
        get(splitters, col("range") + offset).startswith(col("content_key"))
        for offset in (-1, 0)
    )
    ranged_df = keyed_df.withColumn("range", let(range_key, bisect_splitters))
    return ranged_df.select(
        "id", "content", "range", (at_lower | at_upper).alias("is_cut")
    )


def _sample_splitters(keys: DataFrame) -> list[str]:
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(_RANGES_PER_PARTITION * num_partitions, _MAX_RANGES) * _SAMPLES_PER_RANGE
    )
    sample = keys.sample(min(1.0, sample_size / max(keys.count(), 1)), seed=0)
    return sorted(row.key for row in sample.collect())[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _number_duplicate_runs(ranged_df: DataFrame, id_order: Column) -> DataFrame:
    """Sort each range and number its runs of equal content. Only a boundary run's first row retains its content."""
    range_window = Window.partitionBy("range").orderBy("content", id_order)
    is_first = ~lag("content").over(range_window).eqNullSafe(col("content"))
    flagged_df = ranged_df.withColumns(
        {"place": row_number().over(range_window), "is_first": is_first}
    ).select(
        "id",
        "range",
        "place",
        "is_first",
        sha2("content", 256).alias("text_sha256"),
        when(col("is_first") & col("is_cut"), col("content")).alias("cut_content"),
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy("range", "run")
    return flagged_df.withColumn(
        "run", count_if("is_first").over(cumulative_window)
    ).withColumns(
        {
            "keep_id": first("id").over(run_window.orderBy("place")),
            "run_size": count("*").over(run_window),
        }
    )
