"""Implicit-feedback factor models that score user-item pairs by the dot product of their vectors."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicrec.functions.vectors import dot
from topicrec.models.als_steps import ITEM, USER
from topicrec.models.block_als import fit_in_blocks, solve_users
from topicrec.models.item_groups import get_approx_top_items, find_similar_items
from topicrec.models.retrieval import get_top_items
from topicrec.operators.joins import skew_join
from topicrec.session import shuffle_cleanup_scope
from topicrec.settings import FactorSettings
from topicrec.sources import files
from topicrec.sources.parquet import read_table
from topicrec.sources.scratch import materialize, new_scratch_path, scratch_scope

_VECTORS_SCHEMA = (
    "model_id int, side string, id bigint, n_ratings bigint, factors array<double>"
)


def _model_id(by: str | None) -> Column:
    return (F.col(by).cast("int") if by else F.lit(0)).alias("model_id")


def _with_model_id(pairs: DataFrame, by: str | None) -> DataFrame:
    id_columns = (F.col(name).cast("bigint") for name in ("user_id", "item_id"))
    return pairs.select(_model_id(by), *id_columns)


@dataclass(frozen=True)
class FactorModel:
    """A single fitted model, or one model per value of the integer column ``by``.

    ``vectors`` has columns model_id, side, id, n_ratings and factors.
    """

    vectors: DataFrame
    settings: FactorSettings
    by: str | None = None

    @property
    def users(self) -> DataFrame:
        """User vectors, with columns model_id, user_id, n_ratings and factors."""
        return self._side(USER).withColumnRenamed("id", "user_id").drop("side")

    @property
    def items(self) -> DataFrame:
        """Item vectors, with columns model_id, item_id, n_ratings and factors."""
        return self._side(ITEM).withColumnRenamed("id", "item_id").drop("side")

    def model_ids(self) -> list[int]:
        """Return the values of ``by`` that have a fitted model."""
        return [
            row.model_id for row in self.items.select("model_id").distinct().collect()
        ]

    def _side(self, side: str) -> DataFrame:
        return self.vectors.where(F.col("side") == side)

    def _as_named(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumnRenamed("model_id", self.by)
            if self.by
            else df.drop("model_id")
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a ``score`` column, dropping pairs whose user or item is unknown to the model."""
        scored = pairs
        for side, vectors in ((ITEM, self.items), (USER, self.users)):
            factors_df = self._as_named(
                vectors.select("model_id", f"{side}_id", "factors")
            )
            join_keys = factors_df.columns[:-1]
            scored = skew_join(
                scored, factors_df.withColumnRenamed("factors", f"_{side}"), join_keys
            )
        score = dot(f"_{USER}", f"_{ITEM}", self.settings.n_factors)
        return scored.select(*pairs.columns, score.alias("score"))

    def recommend(self, n: int = 10, exclude: DataFrame | None = None) -> DataFrame:
        """Return each user's top ``n`` items, omitting ``exclude`` pairs; see ``get_top_items``."""
        excluded = None if exclude is None else _with_model_id(exclude, self.by)
        ranked = get_top_items(
            self.users, self.items, self.settings.n_factors, n, excluded
        )
        return self._as_named(ranked)

    def recommend_roughly(self, n: int = 10, recall: float = 0.96) -> DataFrame:
        """Return approximate top ``n`` items at the target ``recall``, with far fewer comparisons."""
        self._require_single()
        return get_approx_top_items(self.users, self.items, n, recall).drop("model_id")

    def similar_items(self, n: int = 10) -> DataFrame:
        """Return each item's top ``n`` neighbors by cosine similarity; see ``find_similar_items``."""
        self._require_single()
        return find_similar_items(self.items, n)

    def _require_single(self) -> None:
        if self.by:
            raise ValueError(f"This needs a single model, not one per {self.by}")

    def for_users(self, ratings: DataFrame) -> "FactorModel":
        """Return a model with the same item vectors and its users replaced by those in ``ratings``.

        Each user's vector is fitted to their ratings. Unknown items are ignored, and users who
        rated only unknown items are dropped.
        """
        pairs = _with_model_id(ratings, self.by)
        known_item_ratings = skew_join(
            pairs, self.items, ["model_id", "item_id"], "left_semi"
        )
        items = self._side(ITEM)
        with shuffle_cleanup_scope(ratings.sparkSession):
            users = solve_users(
                materialize(known_item_ratings, "ratings"), items, self.settings
            )
        return replace(self, vectors=users.unionByName(items))

    def for_known_users(self, users: DataFrame) -> "FactorModel":
        """Return the model with its user vectors filtered to the ids in ``users``."""
        selected_users = self._side(USER).join(
            users.select("user_id").toDF("id"), "id", "left_semi"
        )
        return replace(self, vectors=self._side(ITEM).unionByName(selected_users))

    def save(self, path: str) -> "FactorModel":
        """Write the vectors, then the settings, to a new directory and return the reloaded model."""
        spark = self.vectors.sparkSession
        files.require_paths_absent(spark, path)
        self.vectors.write.partitionBy("side").parquet(f"{path}/vectors")
        files.write_json(
            spark, f"{path}/model.json", {**asdict(self.settings), "by": self.by}
        )
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load a model written by ``save``."""
        metadata = files.read_json(spark, f"{path}/model.json")
        by = metadata.pop("by")
        vectors = read_table(spark, f"{path}/vectors", _VECTORS_SCHEMA)
        return cls(
            vectors.to(StructType.fromDDL(_VECTORS_SCHEMA)),
            FactorSettings(**metadata),
            by,
        )


def fit_factors(
    ratings: DataFrame,
    settings: FactorSettings,
    by: str | None = None,
    path: str | None = None,
    checkpoint_path: str | None = None,
) -> FactorModel:
    """Fit a model on distinct (user_id, item_id) pairs, or an independent one per value of ``by``.

    ``ratings`` is scanned several times, so it should be materialized. The result is reproducible
    across clusters. The model is saved to ``path`` (a scratch path by default) and reloaded from
    there. An interrupted fit resumes from its checkpoint under ``checkpoint_path``.
    All other intermediate files are removed.
    """
    spark = ratings.sparkSession
    path = path or new_scratch_path(spark, "model")
    files.require_paths_absent(spark, path)
    with scratch_scope(spark), shuffle_cleanup_scope(spark):
        fit = fit_in_blocks(_with_model_id(ratings, by), settings, checkpoint_path)
        return FactorModel(fit.vectors, settings, by).save(path)


def fit_factors_reproducibly(
    ratings: DataFrame,
    settings: FactorSettings,
    checkpoint_path: str,
    save_every: int = 1,
) -> tuple[FactorModel, DataFrame]:
    """Fit a single model and return it with the ``loss`` after each ``iteration``."""
    ratings = materialize(_with_model_id(ratings, None), "ratings")
    fit = fit_in_blocks(ratings, settings, checkpoint_path, save_every)
    return FactorModel(fit.vectors, settings), fit.losses.drop("model_id")
