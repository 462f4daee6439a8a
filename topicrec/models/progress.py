"""Checkpointing for iterative fits, to truncate lineage and allow resuming."""

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicrec.models.blocks import MESSAGE_SCHEMA, write_packed
from topicrec.sources.outputs import OutputStore
from topicrec.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Increment when the block or message storage format changes, so older checkpoints are not misread.
_CHECKPOINT_FORMAT_VERSION = 3


def fingerprint(*columns: str) -> Column:
    """Return an order-independent aggregate hash of a set of distinct rows."""
    return F.bit_xor(F.xxhash64(*columns))


def open_checkpoint_store(
    spark: SparkSession, path: str | None, identity: dict[str, Any]
) -> OutputStore:
    """Open a checkpoint store (new by default), rejecting one created for other data or settings."""
    store = OutputStore(spark, path or new_scratch_path(spark, "progress"))
    store.claim(identity | {"format": _CHECKPOINT_FORMAT_VERSION})
    return store


def iterate_with_checkpoints(
    progress: OutputStore,
    plan_iterations: Callable[[DataFrame | None, range], DataFrame],
    iterations: int,
    save_every: int,
    has_converged: Callable[[DataFrame, int], bool] = lambda state, completed: False,
) -> tuple[int, DataFrame]:
    """Iterate from the latest checkpoint until ``iterations`` are complete or the fit converges.

    The state is a DataFrame of messages. ``plan_iterations`` lazily applies a range of 1-based
    iterations to it (None on a fresh start). Returns the completed iteration count and final state.
    """
    reader = progress.spark.read.schema(MESSAGE_SCHEMA)
    checkpoints = progress.numbered("iteration")
    completed = max(
        (iteration for iteration in checkpoints if iteration <= iterations), default=0
    )
    state = reader.parquet(f"{checkpoints[completed]}/parcels") if completed else None

    while completed < iterations and not (
        completed and has_converged(state, completed)
    ):
        next_checkpoint = min(completed + save_every, iterations)
        state = _save_checkpoint(
            progress,
            next_checkpoint,
            plan_iterations(state, range(completed + 1, next_checkpoint + 1)),
        )
        progress.discard(f"iteration-{completed}")
        completed = next_checkpoint
        log.info(
            "Saved iteration %d of at most %d in %s",
            completed,
            iterations,
            progress.root,
        )
    return completed, state


def _save_checkpoint(
    progress: OutputStore, iteration: int, state: DataFrame
) -> DataFrame:
    folder = progress.write_once(
        f"iteration-{iteration}", lambda path: write_packed(state, f"{path}/parcels")
    )
    return progress.spark.read.schema(MESSAGE_SCHEMA).parquet(f"{folder}/parcels")
