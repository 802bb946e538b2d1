"""Left joins that handle key skew on either side.

The lookup side is broadcast if it passes a size check. Otherwise both sides are shuffled and hot keys
are salted. Adaptive query execution (AQE) alone is not enough: it cannot split the right side of a
left join, and it skips skew handling when the next operator reuses the join's partitioning.

Three session settings tune this: ``spark.starhouse.maxBroadcastBytes``, ``spark.starhouse.maxRowsPerTask``
and ``spark.starhouse.minRowsPerSalt``. Disabling ``spark.sql.autoBroadcastJoinThreshold`` is honoured.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextvars import copy_context
from functools import cached_property, reduce
from itertools import product
from math import ceil, inf, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starhouse.functions import ColumnOrName, as_column, all_not_null
from starhouse.sources.scratch import materialize

JoinKeys = str | Sequence[str] | Mapping[str, ColumnOrName]

_MAX_BROADCAST_BYTES = 128 * 2**20
_MAX_ROWS_PER_TASK = 1_000_000
# Scan the input at most this many times to avoid a shuffle. Hash slices are uneven, so size them below the limit.
_MAX_PASSES = 12
_SLICE_FILL_FACTOR = 0.95
# Salt buckets are sized so that this many fit in an average task, subject to the minimum row count.
_SALT_BUCKETS_PER_TASK = 8
_MIN_ROWS_PER_SALT = 2000
# The sample is just large enough to include this many rows from the smallest bucket.
_MIN_SAMPLED_ROWS = 20
# A key is salted only if it has more than 1 / _MAX_HOT_KEYS of all rows, which bounds the hot key broadcast.
_MAX_HOT_KEYS = 100_000


class Lookup:
    """A lookup table that is prepared once and can be reused across joins.

    ``on`` names the join key columns shared by both sides, or maps each key column of ``table`` to an
    expression over the left side of the join.
    """

    def __init__(self, table: DataFrame, on: JoinKeys):
        if not isinstance(on, Mapping):
            on = {name: name for name in ([on] if isinstance(on, str) else on)}
        key_aliases = {name: f"_key_{index}" for index, name in enumerate(on)}
        self.row_keys = {key_aliases[name]: as_column(key) for name, key in on.items()}
        self.keys = list(self.row_keys)
        self.rows = table.withColumnsRenamed(key_aliases)
        self.columns = [name for name in self.rows.columns if name not in self.keys]
        if not _is_auto_broadcastable(self.rows) and not _is_file_scan(self.rows):
            # Spark greatly overestimates the size of joins and aggregations; materializing gives the actual size.
            self.rows = materialize(self.rows.filter(all_not_null(*self.keys)))
        self._scratch_context = copy_context()

    def is_broadcast_to(self, df: DataFrame) -> bool:
        """Return whether to broadcast this table when joining it to ``df``.

        A broadcast is built on one machine, so a large one is only worthwhile if it avoids shuffling a larger side.
        """
        return (
            _is_auto_broadcastable(self.rows)
            or _estimate_size_bytes(df) >= _estimate_size_bytes(self.rows)
            and self._is_small
        )

    @cached_property
    def most_repeated(self) -> DataFrame:
        """The duplicate keys with the highest join fan-out, with their row counts in ``_matches``."""
        counts = (
            self.rows.groupBy(self.keys)
            .agg(count("*").alias("_matches"))
            .filter("_matches > 1")
        )
        return self._scratch_context.run(
            materialize, counts.orderBy(desc("_matches")).limit(_MAX_HOT_KEYS)
        )

    def slices_for(self, df: DataFrame) -> float:
        """Return the number of slices needed to broadcast each to ``df``, or infinity if slicing does not help."""
        if self.is_broadcast_to(df):
            return 1
        # Equal keys of different types have different hashes.
        key_types_match = (
            df.withColumns(self.row_keys).select(self.keys).dtypes
            == self.rows.select(self.keys).dtypes
        )
        max_bytes = _get_max_broadcast_bytes(df)
        should_slice = (
            key_types_match
            and max_bytes > 0
            and _estimate_size_bytes(df) >= _estimate_size_bytes(self.rows)
            and self._bytes < inf
        )
        return (
            ceil(self._bytes / (_SLICE_FILL_FACTOR * max_bytes))
            if should_slice
            else inf
        )

    def sliced(self, num_slices: int) -> list[tuple[Column, "Lookup"]]:
        """Hash-partition the table by join key and return a (left-side filter, lookup) pair for each slice."""
        if num_slices == 1:
            return [(lit(True), self)]
        left_slice, right_slice = (
            pmod(xxhash64(*keys), num_slices)
            for keys in (self.row_keys.values(), self.keys)
        )
        return [
            (
                left_slice == index,
                Lookup(self.rows.filter(right_slice == index), self.row_keys),
            )
            for index in range(num_slices)
        ]

    @property
    def _is_small(self) -> bool:
        return self._bytes <= _get_max_broadcast_bytes(self.rows)

    @cached_property
    def _bytes(self) -> float:
        return _measure_broadcast_bytes(self.rows)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df`` onto ``df``. See ``Lookup`` for ``on``.

    Unmatched rows get nulls, multiple matches produce one row each, and null keys never match.
    Hot keys are detected by sampling ``df``. If it is expensive to compute, pass a cheaper DataFrame
    with a similar key distribution as ``keys_like``.
    """
    return join_lookups(df, [Lookup(lookup_df, on)], keys_like)


def join_lookups(
    df: DataFrame, lookups: Sequence[Lookup], keys_like: DataFrame | None = None
) -> DataFrame:
    """Left join several lookups, each keyed on columns of ``df``.

    Shuffle joins run first, starting with the narrowest lookup, to minimize the added columns being shuffled.
    A single sample detects hot keys for all of them, including skew caused by an earlier join's fan-out.
    """
    probe_df = df if keys_like is None else keys_like
    salted_lookups = sorted(
        (lookup for lookup in lookups if not lookup.is_broadcast_to(probe_df)),
        key=lambda lookup: len(lookup.columns),
    )
    broadcast_lookups = [lookup for lookup in lookups if lookup not in salted_lookups]
    joined_df = df
    for lookup, sample_df in zip(
        salted_lookups,
        _sample_join_keys(probe_df, salted_lookups) if salted_lookups else [],
        strict=True,
    ):
        right = lookup.rows.filter(all_not_null(*lookup.keys))
        hot_keys, row_count = _find_hot_keys(sample_df, right, lookup.keys)
        salted_df = _salted_left_join(
            joined_df.withColumns(lookup.row_keys),
            right,
            lookup.keys,
            hot_keys,
            row_count,
        )
        joined_df = salted_df.select(*joined_df.columns, *lookup.columns)
    for lookup in broadcast_lookups:
        join_conditions = [key == col(name) for name, key in lookup.row_keys.items()]
        joined_df = joined_df.join(
            broadcast(lookup.rows), join_conditions, "left"
        ).drop(*lookup.keys)
    return (
        joined_df.select(
            *df.columns, *(name for lookup in lookups for name in lookup.columns)
        )
        if salted_lookups
        else joined_df
    )


def join_lookups_in_passes(
    df: DataFrame, lookups: Sequence[Lookup]
) -> Iterator[DataFrame]:
    """Yield the result of ``join_lookups`` in batches, to be written sequentially.

    Rescanning files is much cheaper than shuffling them, so a lookup a few times larger than the broadcast
    limit is split into broadcastable slices. Each batch covers one combination of slices, one per lookup.
    Falls back to a single shuffled batch if that would take too many passes or ``df`` is not a file scan.
    """
    slice_counts = [lookup.slices_for(df) for lookup in lookups]
    if prod(slice_counts) > _MAX_PASSES or not _is_file_scan(df):
        slice_counts = [1] * len(lookups)
    for slices in product(*map(Lookup.sliced, lookups, slice_counts)):
        conditions, sliced_lookups = zip(*slices, strict=True)
        yield join_lookups(
            reduce(lambda acc, condition: acc.filter(condition), conditions, df),
            sliced_lookups,
        )


def flag_matches(
    df: DataFrame,
    key: ColumnOrName,
    reference_df: DataFrame,
    flag_col: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether ``key`` is in single-column ``reference_df``. Never duplicates rows."""
    return join_lookups(
        df, [build_existence_lookup(reference_df, key, flag_col)], keys_like
    ).withColumn(flag_col, col(flag_col).isNotNull())


def build_existence_lookup(
    reference_df: DataFrame, key: ColumnOrName, flag_col: str
) -> Lookup:
    """Build a lookup whose ``flag_col`` is true if ``key`` is in single-column ``reference_df``, otherwise null."""
    return Lookup(
        reference_df.toDF("_known").distinct().withColumn(flag_col, lit(True)),
        {"_known": key},
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a step that fans out rows.

    The explicit partition count stops AQE from coalescing partitions that are still small at this point.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_num_partitions(df: DataFrame, row_count: float) -> int:
    """Return the number of partitions needed to use every core and keep each task within the row limit."""
    spark = df.sparkSession
    max_rows_per_task = int(
        spark.conf.get("spark.starhouse.maxRowsPerTask", str(_MAX_ROWS_PER_TASK))
    )
    return max(
        spark.sparkContext.defaultParallelism, ceil(row_count / max_rows_per_task)
    )


def find_hot_key_values(df: DataFrame, row_count: int, key: Column) -> list:
    """Sample ``df`` and return the values of ``key`` that would each fill over half a shuffle partition."""
    num_tasks = max(
        estimate_num_partitions(df, row_count),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    threshold = max(_get_min_rows_per_salt(df), row_count / (2 * num_tasks))
    if row_count <= threshold:
        return []
    fraction = min(1.0, _MIN_SAMPLED_ROWS / threshold)
    sample_counts = (
        df.select(key.alias("key")).sample(fraction, seed=0).groupBy("key").count()
    )
    return [
        row.key
        for row in sample_counts.filter(col("count") > threshold * fraction).collect()
    ]


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that it is cheap to reread, unless it is already a plain file scan."""
    return df if _is_file_scan(df) else materialize(df)


def salt_for_self_join(
    df: DataFrame, key: str, salt_by: str, rows_per_bucket: int
) -> DataFrame:
    """Add ``tile``, a salted hash to use as the self-join key in place of a potentially skewed ``key``.

    Each key's rows are hashed on ``salt_by`` into buckets of about ``rows_per_bucket`` rows, then replicated
    so that every pair of buckets shares a tile. A key that fits in one bucket has one tile and is not replicated.
    """
    bucket_counts = df.groupBy(key).agg(
        F.ceil(count("*") / rows_per_bucket).alias("_pieces")
    )
    num_buckets = coalesce("_pieces", lit(1))
    bucket = pmod(xxhash64(salt_by), num_buckets)
    return (
        join_lookup(df, materialize(bucket_counts.filter("_pieces > 1")), key)
        .withColumn("_partner", explode(sequence(lit(0), num_buckets - 1)))
        .select(
            *df.columns,
            xxhash64(
                key, least(bucket, "_partner"), greatest(bucket, "_partner")
            ).alias("tile"),
        )
    )


def _is_auto_broadcastable(side: DataFrame) -> bool:
    """Return whether ``side`` is within the session's auto-broadcast threshold, so a plain join is enough."""
    return _estimate_size_bytes(side) <= _get_auto_broadcast_threshold(side)


def _is_file_scan(side: DataFrame) -> bool:
    """Return whether ``side`` is a file scan with only projections and filters applied."""
    plan = side._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def _estimate_size_bytes(side: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return side._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_auto_broadcast_threshold(side: DataFrame) -> int:
    return side.sparkSession._jconf.autoBroadcastJoinThreshold()


def _measure_broadcast_bytes(side: DataFrame) -> float:
    """Return the uncompressed size of ``side``, or infinity if it has nested types or broadcasting is disabled."""
    has_nested_types = any("<" in dtype for _, dtype in side.dtypes)
    if has_nested_types or _get_auto_broadcast_threshold(side) < 0:
        return inf
    byte_lengths = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in side.dtypes
        if dtype in ("string", "binary")
    ]
    return (
        side.agg(F.sum(sum(byte_lengths, lit(8 + 8 * len(side.columns))))).first()[0]
        or 0
    )


def _get_max_broadcast_bytes(side: DataFrame) -> int:
    return int(
        side.sparkSession.conf.get(
            "spark.starhouse.maxBroadcastBytes", str(_MAX_BROADCAST_BYTES)
        )
    )


def _get_min_rows_per_salt(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            "spark.starhouse.minRowsPerSalt", str(_MIN_ROWS_PER_SALT)
        )
    )


def _get_sample_fraction(df: DataFrame) -> float:
    return min(1.0, _MIN_SAMPLED_ROWS / _get_min_rows_per_salt(df))


def _sample_join_keys(df: DataFrame, lookups: Sequence[Lookup]) -> list[DataFrame]:
    """Sample the join keys for each lookup. ``_rows`` is the number of rows each sampled key represents at that join.

    Rows that fan out in an earlier join are always included, since a single one can create a hot key.
    """
    fraction = _get_sample_fraction(df)
    fanout = lit(1.0)
    key_structs = []
    for step, lookup in enumerate(lookups):
        keys = (key.alias(name) for name, key in lookup.row_keys.items())
        key_structs.append(
            struct(*keys, (col("_weight") * fanout).alias("_rows")).alias(
                f"step_{step}"
            )
        )
        if lookup is not lookups[-1]:
            duplicate_keys = lookup.most_repeated.withColumnRenamed(
                "_matches", f"_matches_{step}"
            )
            df = df.withColumns(lookup.row_keys).join(
                broadcast(duplicate_keys), lookup.keys, "left"
            )
            fanout *= coalesce(f"_matches_{step}", lit(1))
    weight = when(fanout > 1, 1.0).when(rand(0) < fraction, 1 / fraction)
    sample_df = (
        df.withColumn("_weight", weight)
        .filter(all_not_null("_weight"))
        .select(key_structs)
    )
    sample_df = materialize(sample_df) if len(lookups) > 1 else sample_df
    return [sample_df.select(f"{name}.*") for name in sample_df.columns]


def _find_hot_keys(
    left_sample: DataFrame, right: DataFrame, keys: list[str]
) -> tuple[DataFrame, float]:
    """Return the hot keys with each side's salt bucket count, and the estimated total row count of both sides."""
    fraction = _get_sample_fraction(right)
    right_sample = right.select(*keys, lit(1 / fraction), lit(0.0)).sample(
        fraction, seed=0
    )
    key_counts = materialize(
        left_sample.filter(all_not_null(*keys))
        .withColumn("_left_rows", col("_rows"))
        .union(right_sample)
        .groupingSets([keys, []], *keys)
        .agg(F.sum("_rows").alias("rows"), F.sum("_left_rows").alias("left_rows"))
        .filter(col("rows") > _get_min_rows_per_salt(right))
    )
    total_rows = key_counts.agg(F.max("rows")).first()[0] or 0
    num_tasks = int(right.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_bucket = max(
        _get_min_rows_per_salt(right), total_rows / (_SALT_BUCKETS_PER_TASK * num_tasks)
    )

    def count_salt_buckets(row_count: Column) -> Column:
        return greatest(lit(1), F.ceil(row_count / rows_per_bucket)).cast("int")

    hot_keys = key_counts.filter(
        all_not_null(*keys)
        & (col("rows") > max(rows_per_bucket, total_rows / _MAX_HOT_KEYS))
    ).select(
        *keys,
        count_salt_buckets(col("left_rows")).alias("_left_salts"),
        count_salt_buckets(col("rows") - col("left_rows")).alias("_right_salts"),
    )
    return hot_keys, total_rows


def _salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    hot_keys: DataFrame,
    row_count: float,
) -> DataFrame:
    """Left join by splitting hot keys into salt buckets and replicating the other side's matching rows to each.

    The salt comes from the input partition ID rather than a random number: identical rows are still
    distributed, and a retried task assigns each row to the same bucket.
    """

    def add_salt_columns(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        has_null_key = greatest(lit(False), *(col(key).isNull() for key in keys))
        salt = spark_partition_id() % coalesce(f"_{this_side}_salts", lit(1))
        other_salts = sequence(lit(0), coalesce(f"_{other_side}_salts", lit(1)) - 1)
        return (
            df.join(broadcast(hot_keys), keys, "left")
            .withColumn(
                f"_{this_side}_salt",
                when(has_null_key, spark_partition_id()).otherwise(salt),
            )
            .withColumn(f"_{other_side}_salt", explode(other_salts))
        )

    right = (
        add_salt_columns(right, "right", "left")
        .drop("_left_salts", "_right_salts")
        .withColumn("_met", lit(True))
    )
    left = add_salt_columns(left, "left", "right")
    salted_keys = [*keys, "_left_salt", "_right_salt"]
    spark = left.sparkSession
    num_tasks = estimate_num_partitions(left, row_count)
    if num_tasks > spark.sparkContext.defaultParallelism:
        # Spark sizes partitions by compressed bytes, which gives a task more rows than it can sort in memory.
        left = left.repartition(
            max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))),
            *salted_keys,
        )
    joined_df = left.join(right, salted_keys, "left")
    # A key that is hot on the right always has a match, so drop unmatched replicas caused by empty salt buckets.
    return joined_df.filter(
        col("_met").isNotNull() | (coalesce("_right_salts", lit(1)) == 1)
    )
