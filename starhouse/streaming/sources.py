"""Streaming file sources. Each file must be added atomically (e.g. by a rename) and is read only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from starhouse.sources.feeds import scan_lines
from starhouse.sources.schemas import FEEDS, to_ddl

# By default Spark skips files over a week older than the newest it has seen. Late files must still be processed.
_MAX_FILE_AGE = "36500d"


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder using the raw table's declared schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(to_ddl(FEEDS[table]))
        .parquet(folder)
    )


def read_feed_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of CSV files from a landing folder. A file is never split across micro-batches."""
    return scan_lines(_create_stream_reader(spark, files_per_batch), folder)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
