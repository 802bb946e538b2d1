"""Parquet exports at a fixed path, for tools that cannot read commit files."""

from uuid import uuid4

from pyspark.sql import DataFrame

from starhouse.sources.files import Folder

UNUSED_FOLDER = "_unused"
_MARKER_FILE = "_starhouse_export"


def overwrite_export(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite ``path`` with ``df``, partitioned by ``partition_by``, and read the result back.

    Data is written to a staging folder and then renamed into place, so a failed write leaves the previous
    export intact. That export is moved to the hidden ``_unused`` folder next to ``path``, not deleted.
    Raises ``ValueError`` if ``path`` contains data that is not a previous export.
    """
    spark = df.sparkSession
    parent_path, _, name = Folder(spark, path).path.rpartition("/")
    parent = Folder(spark, f"{parent_path}/")
    staging_folder = f"{UNUSED_FOLDER}/{name}-{uuid4().hex}"
    if parent.names(name) and not parent.exists(f"{name}/{_MARKER_FILE}"):
        raise ValueError(f"{path} holds something other than an earlier export")
    df.write.option("compression", "zstd").partitionBy(partition_by).parquet(
        f"{parent_path}/{staging_folder}"
    )
    parent.write_text(f"{staging_folder}/{_MARKER_FILE}", "")
    if parent.exists(name):
        parent.move(name, f"{staging_folder}-replaced")
    parent.move(staging_folder, name)
    return (
        spark.read.schema(df.schema).parquet(f"{parent_path}/{name}").select(df.columns)
    )
