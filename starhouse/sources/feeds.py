"""Strict, positional parsing of CSV feeds against a declared schema.

The exports are comma-delimited with one header line and no quoting; an empty field is null. They are
read as text and split here, because Spark's CSV reader skips empty lines, which loses the line numbers
needed for quarantine, and accepts dates that the feeds do not allow. Large files are still read
in parallel splits, and no step collects a whole file into one task.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    replace,
    size,
    split,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from starhouse.operators.joins import join_lookup
from starhouse.sources.schemas import Schema
from starhouse.sources.scratch import materialize

MAX_TEXT_LENGTH = 50
MAX_BAD_LINES = 10
FIRST_DATA_LINE = 2

# Identifies a file in fewer bytes than its path, so that a lookup of a million splits can still be broadcast.
_FILE_KEY_COLUMNS = ["path_hash", "uri_name"]

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Required format for each data type. Numeric range and calendar validity are checked by the cast.
_TYPE_PATTERNS = {
    "string": "[^,]+",
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + "(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}


@dataclass(frozen=True)
class FeedResult:
    """The valid lines, rejected lines and per-file statistics from reading a feed."""

    lines: DataFrame
    """Valid lines from accepted files: ``file_name``, ``line_no`` and the typed columns."""
    rejects: DataFrame
    """Invalid lines: ``file_name``, ``line_no``, ``line_text``, ``reason`` and ``file_refused``."""
    files: DataFrame
    """One row per file: ``file_name``, ``good_lines``, ``bad_lines`` and ``file_refused``."""

    @property
    def rows(self) -> DataFrame:
        """The valid lines with only their typed columns."""
        return self.lines.drop("file_name", "line_no")


def read_feed(
    spark: SparkSession,
    path: str,
    schema: Schema,
    first_line: int = FIRST_DATA_LINE,
    last_line: int | None = None,
    max_bad_lines: int | None = MAX_BAD_LINES,
) -> FeedResult:
    """Read a CSV file or a folder of CSV files. See ``split_rejects`` for the options."""
    return split_rejects(
        scan_lines(spark.read, path), schema, first_line, last_line, max_bad_lines
    )


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines of the files at ``path`` in file order, with metadata identifying each line's file split."""
    return reader.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("path_hash"),
        col("_metadata.file_name").alias("uri_name"),
        "_metadata.file_block_start",
        col("value").alias("line_text"),
    )


def split_rejects(
    raw_df: DataFrame,
    schema: Schema,
    first_line: int = FIRST_DATA_LINE,
    last_line: int | None = None,
    max_bad_lines: int | None = MAX_BAD_LINES,
) -> FeedResult:
    """Split the output of ``scan_lines`` into typed rows and rejected lines.

    Only non-empty lines from ``first_line`` to ``last_line`` of each file are considered. A file with
    more than ``max_bad_lines`` invalid lines is rejected and yields no rows; ``None`` disables the limit.
    """
    lines_df = _add_line_numbers(
        parse_and_validate_lines(
            raw_df.withColumn("_position", monotonically_increasing_id()), schema
        )
    )
    in_range = col("line_no") >= first_line
    if last_line is not None:
        in_range &= col("line_no") <= last_line
    is_valid = in_range & ~col("is_empty") & col("reason").isNull()
    is_invalid = in_range & col("reason").isNotNull()
    exceeds_limit = (
        lit(False) if max_bad_lines is None else count_if(is_invalid) > max_bad_lines
    )
    file_stats_df = materialize(
        lines_df.groupBy(_FILE_KEY_COLUMNS).agg(
            count_if(is_valid).alias("good_lines"),
            count_if(is_invalid).alias("bad_lines"),
            exceeds_limit.alias("file_refused"),
        )
    )
    rejected_files_df = file_stats_df.filter("file_refused").select(
        *_FILE_KEY_COLUMNS, "file_refused"
    )
    lines_df = join_lookup(lines_df, rejected_files_df, _FILE_KEY_COLUMNS).fillna(
        {"file_refused": False}
    )
    file_name = url_decode(replace("uri_name", lit("+"), lit("%2B"))).alias("file_name")
    return FeedResult(
        lines=lines_df.filter(is_valid & ~col("file_refused")).select(
            file_name, "line_no", *schema
        ),
        rejects=lines_df.filter(is_invalid).select(
            file_name, "line_no", "line_text", "reason", "file_refused"
        ),
        files=file_stats_df.select(
            file_name, "good_lines", "bad_lines", "file_refused"
        ),
    )


def parse_and_validate_lines(lines_df: DataFrame, schema: Schema) -> DataFrame:
    """Parse ``line_text`` into the schema's typed columns and add a rejection reason for invalid lines.

    ``reason`` is the first of ``field_count``, ``bad_value`` and ``too_long`` that applies, and null
    for valid and empty lines. Only invalid lines keep their text, without the trailing carriage return.
    """
    text = col("line_text")
    fields = col("_fields")
    raw_values = {
        name: nullif(get(fields, index), lit("")) for index, name in enumerate(schema)
    }
    line_pattern = (
        "^"
        + ",".join(f"(?:{_TYPE_PATTERNS[dtype]})?" for dtype in schema.values())
        + r"\z"
    )
    cast_failures = [
        raw_values[n].isNotNull() & col(n).isNull()
        for n, dtype in schema.items()
        if dtype != "string"
    ]
    length_violations = [
        length(n) > MAX_TEXT_LENGTH for n, dtype in schema.items() if dtype == "string"
    ]
    reason = (
        when(text == "", None)
        .when(size(fields) != len(schema), "field_count")
        .when(reduce(or_, cast_failures, ~text.rlike(line_pattern)), "bad_value")
        .when(reduce(or_, length_violations, lit(False)), "too_long")
    )
    return (
        lines_df.withColumn(
            "line_text",
            when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text),
        )
        .withColumn("_fields", split(text, ","))
        .withColumns(
            {name: raw_values[name].try_cast(dtype) for name, dtype in schema.items()}
        )
        .withColumns({"is_empty": text == "", "reason": reason})
        .withColumn("line_text", when(col("reason").isNotNull(), text))
        .drop("_fields")
    )


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no``: a line's position within its split plus the line count of the file's preceding splits.

    The input is materialized first, so the text is parsed once and positions are stable across reads.
    """
    lines_df = materialize(lines_df)
    split_keys = [*_FILE_KEY_COLUMNS, "file_block_start"]
    cumulative_window = Window.partitionBy(_FILE_KEY_COLUMNS).orderBy(
        "file_block_start"
    )
    offsets_df = (
        lines_df.groupBy(split_keys)
        .agg(count("*").alias("lines"), F.max("_position").alias("last_position"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - col("last_position")).alias(
                "_shift"
            ),
        )
    )
    return join_lookup(lines_df, materialize(offsets_df), split_keys).withColumn(
        "line_no", col("_position") + col("_shift")
    )
