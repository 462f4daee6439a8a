"""Incremental noun counts from a stream of fetched description records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicrec.operators.descriptions import extract_record_texts
from topicrec.operators.documents import count_terms_per_record, aggregate_term_counts
from topicrec.operators.joins import repartition_for_parallelism
from topicrec.operators.text import NounFinder
from topicrec.sources.tables import KeyedTable
from topicrec.streaming.job import MicroBatchJob


class TermCountStream(MicroBatchJob):
    """Accumulates noun counts. A newer record for an item does not retract earlier counts."""

    def __init__(self, spark: SparkSession, path: str, find_nouns: NounFinder) -> None:
        super().__init__(spark, path)
        self._find_nouns = find_nouns
        self._counts = KeyedTable(
            spark,
            f"{path}/counts",
            "term string, n bigint, n_records bigint",
            ["term"],
            {"n": F.sum, "n_records": F.sum},
        )

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        nouns = self._find_nouns(
            repartition_for_parallelism(extract_record_texts(batch_df), "record_id")
        )
        self._counts.upsert(
            aggregate_term_counts(count_terms_per_record(nouns)), batch_id
        )

    def read(self) -> DataFrame:
        """Return the term counts with columns term, n and n_records."""
        return self._counts.read()
