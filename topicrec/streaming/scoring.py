"""Score incoming purchases with a saved model to monitor its predictive performance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicrec.models.factors import FactorModel
from topicrec.operators.dictionaries import Dictionaries, Lookup
from topicrec.operators.joins import skew_join, repartition_for_parallelism
from topicrec.operators.ratings import USER_ITEM_KEYS, filter_by_category
from topicrec.plans.intake import parse_once
from topicrec.settings import CATEGORIES
from topicrec.sources.purchase_csv import MALFORMED_LINES, good_records, malformed_lines
from topicrec.sources.tables import AppendTable
from topicrec.streaming.job import MicroBatchJob

_SCORES_SCHEMA = "line_id bigint, user_id bigint, item_id bigint, already_rated boolean, score double"


class ScoreStream(MicroBatchJob):
    """Scores a stream of CSV lines with ``model``, which was trained on ``ratings``.

    Purchases with a cold-start user or item are not scored. Malformed lines are written to
    ``quarantine``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dictionaries: Dictionaries,
        model: FactorModel,
        ratings: DataFrame,
        categories: Sequence[str] = CATEGORIES,
    ) -> None:
        super().__init__(spark, path)
        self._lookup = Lookup.of(dictionaries).stored()
        self._model = model
        self._rated = ratings.select(
            *USER_ITEM_KEYS, F.lit(True).alias("already_rated")
        )
        self._categories = categories
        self._scores = AppendTable(spark, f"{path}/scores", _SCORES_SCHEMA)
        self.quarantine = AppendTable(spark, f"{path}/quarantine", MALFORMED_LINES)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_once(repartition_for_parallelism(batch_df, "line_id"))
        self.quarantine.append(malformed_lines(parsed), batch_id)
        purchases = filter_by_category(good_records(parsed), self._categories)
        pairs = self._lookup.encode(purchases).select("line_id", *USER_ITEM_KEYS)
        flagged_pairs = skew_join(pairs, self._rated, USER_ITEM_KEYS, "left").fillna(
            False, "already_rated"
        )
        self._scores.append(self._model.score(flagged_pairs), batch_id)

    def read(self) -> DataFrame:
        """Return the scores with columns line_id, user_id, item_id, already_rated and score."""
        return self._scores.read()
