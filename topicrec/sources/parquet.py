"""Batch and streaming Parquet readers with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from topicrec.session import task_slots
from topicrec.sources.files import is_directory, require_paths_exist, get_size_in_bytes

# Default Parquet row group size. A row group is the smallest unit a task can read.
_ROW_GROUP_BYTES = 128 << 20
# Minimum compressed text size that justifies the overhead of a task.
_MIN_TEXT_BYTES = 256 << 10


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory; raise ``FileNotFoundError`` with the path if missing."""
    require_paths_exist(spark, path)
    return spark.read.schema(schema).parquet(path)


def read_text_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table of text records keyed by its first column.

    Parsing text costs far more than shuffling it, so a table with too few row groups to fill
    every task slot is repartitioned after reading.
    """
    df = read_table(spark, path, schema)
    size_bytes = get_size_in_bytes(spark, path)
    n_slots = task_slots(spark)
    n_partitions = min(n_slots, size_bytes // _MIN_TEXT_BYTES)
    if n_partitions > 1 and size_bytes < n_slots * _ROW_GROUP_BYTES:
        return df.repartition(n_partitions, df.columns[0])
    return df


def stream_table(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a Parquet file or a directory of incoming files as a stream."""
    require_paths_exist(spark, path)
    if not is_directory(spark, path):
        # The streaming source requires a directory or glob, so use a glob matching only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(path)
