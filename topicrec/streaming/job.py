"""Base classes that manage output paths, checkpoints and triggers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicrec.session import shuffle_cleanup_scope
from topicrec.sources.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``path``.

    When restarted with the same path and source, it resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. "5 minutes"), or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then return the output table."""
        self.start(stream_df).awaitTermination()
        return self.read()


class MicroBatchJob(StreamJob):
    """A streaming job that writes a new version of its tables for each micro-batch.

    Spark replays an interrupted batch on restart. Writes are idempotent: committed versions are
    skipped and uncommitted ones are rewritten, so no rows are lost or duplicated.
    """

    def _before_batches(self, stream_df: DataFrame) -> DataFrame:
        """Apply any stateful transformations before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The batch uses the streaming query's own session, which has a separate configuration.
            with (
                scratch_scope(self.spark),
                shuffle_cleanup_scope(self.spark),
                shuffle_cleanup_scope(batch_df.sparkSession),
            ):
                self._write_batch(batch_df, batch_id)

        return self._before_batches(stream_df).writeStream.foreachBatch(process_batch)
