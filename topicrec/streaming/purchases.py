"""Streaming jobs that maintain tables from purchases already filtered by category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicrec.functions.strings import trim_spaces_and_controls
from topicrec.operators.dictionaries import (
    Dictionaries,
    Lookup,
    has_both_ids,
    build_new_user_entries,
)
from topicrec.operators.documents import count_per_user
from topicrec.operators.ratings import USER_ITEM_KEYS
from topicrec.sources import schemas
from topicrec.sources.scratch import materialize, new_scratch_path
from topicrec.sources.tables import AppendTable, KeyedTable
from topicrec.streaming.job import MicroBatchJob, StreamJob


class SnapshotStream(StreamJob):
    """Appends unmodified purchases to the snapshot table."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.format("parquet").option(
            "path", f"{self.path}/snapshot"
        )

    def read(self) -> DataFrame:
        """Return the purchase snapshot."""
        return self.spark.read.schema(schemas.PURCHASES_SCHEMA).parquet(
            f"{self.path}/snapshot"
        )


class InteractionStream(MicroBatchJob):
    """Maintains the user-item matrix. Purchases that fail the ID lookup go to ``unknown_keys``."""

    def __init__(
        self, spark: SparkSession, path: str, dictionaries: Dictionaries
    ) -> None:
        super().__init__(spark, path)
        self._lookup = Lookup.of(dictionaries).stored()
        self.unknown_keys = AppendTable(
            spark, f"{path}/unknown_keys", schemas.PURCHASES_SCHEMA
        )
        self._pairs = KeyedTable(
            spark,
            f"{path}/pairs",
            "user_id bigint, item_id bigint, n_purchases bigint, first_ordered_at timestamp_ntz",
            USER_ITEM_KEYS,
            {"n_purchases": F.sum, "first_ordered_at": F.min},
        )

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        encoded = materialize(self._lookup.encode(batch_df), "encoded")
        self.unknown_keys.append(encoded.where(~has_both_ids()), batch_id)
        interactions = (
            encoded.where(has_both_ids())
            .groupBy(*USER_ITEM_KEYS)
            .agg(
                F.count("*").alias("n_purchases"),
                F.min("ordered_at").alias("first_ordered_at"),
            )
        )
        self._pairs.upsert(interactions, batch_id)

    def read(self) -> DataFrame:
        """Return user_id, item_id, n_purchases and first_ordered_at for each user-item pair."""
        return self._pairs.read()


class UserDictionaryStream(MicroBatchJob):
    """Assigns the next available ID to each new user. The dictionary is seeded from ``users``."""

    def __init__(self, spark: SparkSession, path: str, users: DataFrame) -> None:
        super().__init__(spark, path)
        self._first_entries = users
        self._entries = AppendTable(spark, f"{path}/users", schemas.USER_INDEX_SCHEMA)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self._entries.append(self._first_entries, version=0)
        return super()._writer(stream_df)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._entries.append(
            build_new_user_entries(batch_df, self._entries.read()), version=batch_id + 1
        )

    def read(self) -> DataFrame:
        """Return each ``uid`` with its resolved ``user_id`` and an ``is_new`` flag."""
        return (
            self._entries.read(versions=True)
            .groupBy("uid")
            .agg(
                F.max("user_id").alias("user_id"),
                (F.min("version") > 0).alias("is_new"),
            )
        )


class UserTermStream(MicroBatchJob):
    """Adds a book's terms to a user's profile on their first purchase of that book.

    ``item_terms`` has columns item_id, term and n. Deduplication uses Spark's state store, which
    should be RocksDB for large datasets (``create_session_builder`` configures this).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dictionaries: Dictionaries,
        item_terms: DataFrame,
    ) -> None:
        super().__init__(spark, path)
        self._lookup = Lookup.of(dictionaries).stored()
        self._item_terms = item_terms
        self._profiles = KeyedTable(
            spark,
            f"{path}/profiles",
            "user_id bigint, term string, n bigint",
            ["user_id", "term"],
            {"n": F.sum},
        )

    def _before_batches(self, stream_df: DataFrame) -> DataFrame:
        # Deduplicate on the natural keys, which map one-to-one to IDs. Defer the ID lookup to the
        # batch, where adaptive query execution (AQE) can handle skewed user or book keys.
        return (
            stream_df.select("uid", trim_spaces_and_controls("title").alias("title"))
            .dropna()
            .distinct()
        )

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Writing the batch updates the state store even if its table version already exists.
        # Reloading it in the job's own session restores AQE, which stateful streams disable.
        path = new_scratch_path(self.spark, "first-purchases")
        batch_df.write.parquet(path)
        first_purchases = self.spark.read.schema(batch_df.schema).parquet(path)
        ratings = self._lookup.encode(first_purchases).where(has_both_ids())
        self._profiles.upsert(
            count_per_user(ratings, self._item_terms, "term"), batch_id
        )

    def read(self) -> DataFrame:
        """Return the user profiles with columns user_id, term and n."""
        return self._profiles.read()
