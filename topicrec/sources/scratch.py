"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from topicrec.sources.files import ManagedDirectory

# Spark local properties are thread-local and inherited by child job threads.
_SCOPE_PROPERTY = "topicrec.scratch.folder"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="topicrec-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the current scratch scope or the shared directory."""
    base_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or _shared_folder(
        spark
    )
    return f"{base_dir}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit.

    DataFrames backed by those tables become invalid, so write results elsewhere before exiting.
    """
    sc = spark.sparkContext
    previous_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    scratch_dir = ManagedDirectory(spark, new_scratch_path(spark, "run"))
    sc.setLocalProperty(_SCOPE_PROPERTY, scratch_dir.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, previous_scope)
        scratch_dir.remove()


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, failing if the path already exists."""
    rows.write.parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a scratch table to avoid recomputation.

    Unlike a cache, the table survives executor loss, needs no ``unpersist`` call, and gives the
    query planner accurate size statistics.
    """
    return write_and_reload(rows, new_scratch_path(rows.sparkSession, label))
