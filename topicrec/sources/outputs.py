"""Atomically committed outputs that let an interrupted job restart safely."""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicrec.sources import files

_COMMIT_MARKER_DIR = "_finished"


def compute_table_fingerprint(df: DataFrame) -> dict[str, Any]:
    """Return a table's row count and order-independent digest for ``OutputStore.claim``."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)")
    n_rows, digest = df.agg(F.count("*"), F.sum(row_hash).cast("string")).first()
    return {"rows": n_rows, "digest": digest}


class OutputStore:
    """Named outputs under a root directory, written by one job at a time.

    Each attempt writes to its own directory, ``<name>.<attempt>``, then creates a commit marker
    under ``_finished``. Failed attempts have no marker and are never read. Nothing is renamed or
    overwritten, so the commit protocol is also safe on object stores.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._written: dict[str, list[files.ManagedDirectory]] = {}

    def finished(self) -> dict[str, str]:
        """Return the paths of committed outputs, keyed by name."""
        attempts = files.list_directory(self.spark, f"{self.root}/{_COMMIT_MARKER_DIR}")
        return {
            attempt.rpartition(".")[0]: f"{self.root}/{attempt}" for attempt in attempts
        }

    def numbered(self, prefix: str) -> dict[int, str]:
        """Return the paths of committed outputs named ``<prefix>-<number>``, keyed by number."""
        return {
            int(name.removeprefix(f"{prefix}-")): path
            for name, path in self.finished().items()
            if name.startswith(f"{prefix}-")
        }

    def write_once(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Run ``write_fn`` on a new directory unless already committed; return the output path."""
        if committed_path := self.finished().get(name):
            return committed_path
        attempt = f"{name}.{uuid.uuid4().hex[:12]}"
        output_dir = files.ManagedDirectory(self.spark, f"{self.root}/{attempt}")
        write_fn(output_dir.path)
        marker = files.ManagedDirectory(
            self.spark, f"{self.root}/{_COMMIT_MARKER_DIR}/{attempt}"
        )
        self._written[name] = [marker, output_dir]
        return output_dir.path

    def discard(self, name: str) -> None:
        """Delete an output written by this instance. Outputs from earlier runs are preserved."""
        for directory in self._written.pop(name, []):
            directory.remove()

    def claim(self, run_metadata: dict[str, Any]) -> None:
        """Record the run's input metadata, raising ``ValueError`` if an earlier run's differs."""
        metadata_dir = self.write_once(
            "identity",
            lambda path: files.write_json(self.spark, f"{path}/run.json", run_metadata),
        )
        saved_metadata = files.read_json(self.spark, f"{metadata_dir}/run.json")
        if saved_metadata != json.loads(json.dumps(run_metadata)):
            raise ValueError(
                f"{self.root} belongs to a run with {saved_metadata}, not {run_metadata}"
            )
