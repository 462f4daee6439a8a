"""Alternating least squares (ALS) over cached blocks.

Unlike ``pyspark.ml``'s ALS, it fits many independent models in the same Spark stages, supports
64-bit ids, splits skewed users and items across tasks, initializes vectors deterministically, and
resumes from checkpoints. Ratings have columns model_id, user_id and item_id; vectors have model_id,
side, id, n_ratings and factors.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from itertools import groupby
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicrec.functions.hashing import HASH_RANGE, bucket, seeded_hash
from topicrec.models import als_steps
from topicrec.models.als_steps import ITEM, USER
from topicrec.models.blocks import Blocks, cached_blocks, plan_partitions, write_blocks
from topicrec.models.progress import (
    fingerprint,
    iterate_with_checkpoints,
    open_checkpoint_store,
)
from topicrec.session import shuffle_cleanup_scope, run_concurrently, task_slots
from topicrec.settings import FactorSettings
from topicrec.sources import files
from topicrec.sources.scratch import new_scratch_path, scratch_scope, write_and_reload

# A block receives at most one vector per rating: 240 MB with 30 factors.
BLOCK_RATINGS = 1_000_000
# Planning the layout collects one row per model to the driver.
MAX_MODELS = 10_000
# Maximum fan-out of a block's Gram matrix. Does not affect the aggregated result.
DIRECT_BLOCKS = 16
# Shuffle budget per task slot. Checkpoints free shuffle files, so large fits checkpoint more often.
SHUFFLE_BYTES_PER_SLOT = 2**30


@dataclass(frozen=True)
class BlockFit:
    """The fitted ``vectors`` and the training ``losses`` (model_id, iteration, loss)."""

    vectors: DataFrame
    losses: DataFrame


def max_ratings_per_block(n_factors: int) -> int:
    """Return how many ratings fit in the memory used by ``BLOCK_RATINGS`` ratings at 30 factors.

    A vector is sent once to each block that needs it, so fewer blocks mean less shuffle. Below ten
    factors the ratings use more memory than the vectors.
    """
    return BLOCK_RATINGS * 30 // max(n_factors, 10)


def max_concurrent_models(spark: SparkSession, n_ratings: int) -> int:
    """Return how many models of this size saturate the task slots. More would only use more disk."""
    return max(1, task_slots(spark) * BLOCK_RATINGS // max(1, n_ratings))


def fit_in_blocks(
    ratings: DataFrame,
    settings: FactorSettings,
    checkpoint_path: str | None = None,
    save_every: int = 5,
    block_limit: int | None = None,
) -> BlockFit:
    """Fit one model per ``model_id``. The result is independent of cluster size.

    Rerunning with the same ``checkpoint_path`` resumes from the latest checkpoint.
    Checkpoints are at most ``save_every`` iterations apart.
    """
    spark = ratings.sparkSession
    model_stats = _aggregate_per_model(
        ratings, F.count("*"), fingerprint("user_id", "item_id")
    )
    identity = {**asdict(settings), "iterations": None, "ratings": model_stats}
    checkpoint_store = open_checkpoint_store(spark, checkpoint_path, identity)
    sizes = {model_id: size for model_id, size, _ in model_stats}
    block_limit = block_limit or max_ratings_per_block(settings.n_factors)
    folder = checkpoint_store.write_once(
        "blocks", partial(_write_rating_blocks, ratings, sizes, block_limit)
    )
    # An iteration shuffles at most two vectors of doubles per rating.
    iteration_bytes = 16 * settings.n_factors * max(1, sum(sizes.values()))
    max_checkpoint_interval = (
        SHUFFLE_BYTES_PER_SLOT * task_slots(spark) // iteration_bytes
    )
    save_every = min(save_every, max(1, max_checkpoint_interval))

    with _open_solver(spark, folder, settings) as solver:

        def plan_iterations(messages: DataFrame | None, iterations: range) -> DataFrame:
            if messages is None:
                messages = solver.announce(_init_item_vectors(ratings, settings))
            else:
                messages = solver.resume(messages)
            for iteration in iterations:
                for side in (USER, ITEM):
                    messages = solver.solve(
                        side, messages, iteration, iteration == iterations[-1]
                    )
            return messages

        _, state = iterate_with_checkpoints(
            checkpoint_store, plan_iterations, settings.iterations, save_every
        )
        return BlockFit(solver.vectors(state), solver.losses(state))


def solve_users(
    ratings: DataFrame,
    items: DataFrame,
    settings: FactorSettings,
    block_limit: int = BLOCK_RATINGS,
) -> DataFrame:
    """Return the user vectors that minimize the loss for fixed ``items`` (model_id, id, factors).

    ``items`` must contain every rated item.
    """
    spark = ratings.sparkSession
    # Unrated items count toward block size too, since they contribute to the Gram matrix.
    entries = ratings.select("model_id").unionByName(items.select("model_id"))
    path = new_scratch_path(spark, "user-vectors")
    with scratch_scope(spark), shuffle_cleanup_scope(spark):
        folder = new_scratch_path(spark, "blocks")
        _write_rating_blocks(
            ratings,
            dict(_aggregate_per_model(entries, F.count("*"))),
            block_limit,
            folder,
        )
        with _open_solver(spark, folder, settings) as solver:
            messages = solver.solve(
                USER, solver.announce(items), iteration=1, keep=True
            )
            return write_and_reload(solver.vectors(messages), path)


def _count_ratings_per_member(ratings: DataFrame) -> DataFrame:
    """Count ratings per user and per item, returning model_id, side, id and n_ratings."""
    user_counts, item_counts = (
        ratings.groupBy("model_id", F.col(f"{side}_id").alias("id")).agg(
            F.lit(side).alias("side"), F.count("*").alias("n_ratings")
        )
        for side in (USER, ITEM)
    )
    return user_counts.unionByName(item_counts)


def _init_item_vectors(ratings: DataFrame, settings: FactorSettings) -> DataFrame:
    """Initialize item vectors with values between -0.5 and 0.5, determined by the seed and id."""
    factors = F.transform(
        F.sequence(F.lit(0), F.lit(settings.n_factors - 1)),
        lambda component: seeded_hash(settings.seed, "item_id", component) / HASH_RANGE
        - 0.5,
    )
    items = ratings.groupBy("item_id").agg(F.collect_set("model_id").alias("models"))
    return items.withColumn("factors", factors).select(
        F.explode("models").alias("model_id"), F.col("item_id").alias("id"), "factors"
    )


def _aggregate_per_model(rows: DataFrame, *aggregates: Column) -> list[tuple]:
    summaries = (
        rows.groupBy("model_id")
        .agg(*aggregates)
        .orderBy("model_id")
        .take(MAX_MODELS + 1)
    )
    if len(summaries) > MAX_MODELS:
        raise ValueError(f"At most {MAX_MODELS} models can be fitted at once")
    return [tuple(summary) for summary in summaries]


@dataclass(frozen=True)
class _Layout:
    """Assigns each model a block range proportional to its rating count, shared by both sides."""

    model_of_block: list[int]
    partitions: int

    @classmethod
    def plan(cls, sizes: dict[int, int], partitions: int) -> "_Layout":
        total = sum(sizes.values())
        models_by_size = sorted(
            sizes, key=lambda model_id: (-sizes[model_id], model_id)
        )
        model_of_block = [
            m
            for m in models_by_size
            for _ in range(ceil(partitions * sizes[m] / total))
        ]
        return cls(model_of_block, partitions)

    @cached_property
    def runs(self) -> dict[int, range]:
        """The contiguous block range of each model, keyed by model id."""
        block_ranges, end = {}, 0
        for model_id, blocks in groupby(self.model_of_block):
            block_ranges[model_id] = range(end, end + len(list(blocks)))
            end = block_ranges[model_id].stop
        return block_ranges

    def home(self, id_column: str) -> Column:
        """Hash a user or item id to a block within its model's range."""

        def lookup_by_model(values: list[int]) -> Column:
            return F.map_from_arrays(
                _int_array_literal(list(self.runs)), _int_array_literal(values)
            )[F.col("model_id")]

        first_block = lookup_by_model([blocks.start for blocks in self.runs.values()])
        return first_block + bucket(
            lookup_by_model([len(blocks) for blocks in self.runs.values()]), id_column
        )

    def model_id(self) -> Column:
        """Look up the model id for the ``block`` column."""
        return _int_array_literal(self.model_of_block)[F.col("block")].alias("model_id")


def _int_array_literal(values: list[int]) -> Column:
    return F.lit(values).cast("array<int>")


def _find_hot_ids(
    ratings: DataFrame, sizes: dict[int, int], hot_above: int
) -> dict[str, list[int]]:
    """Collect the user and item ids that are hot keys in any model (at most a few per block)."""
    if max(sizes.values(), default=0) <= hot_above:
        return {}
    hot_keys = _count_ratings_per_member(ratings).where(F.col("n_ratings") > hot_above)
    return dict(hot_keys.groupBy("side").agg(F.collect_set("id")).collect())


def _write_rating_blocks(
    ratings: DataFrame, sizes: dict[int, int], block_limit: int, folder: str
) -> None:
    """Write the ratings twice: partitioned into user blocks and into item blocks."""
    spark = ratings.sparkSession
    plan = plan_partitions(spark, sum(sizes.values()), block_limit)
    layout = _Layout.plan(sizes, plan.n_blocks)
    hot_ids = _find_hot_ids(ratings, sizes, plan.hot_above)

    def write_side(side: str, other_side: str) -> None:
        member_id = F.col(f"{side}_id")
        partner_id = F.col(f"{other_side}_id")
        is_member_hot = member_id.isin(hot_ids.get(side, []))
        is_partner_hot = partner_id.isin(hot_ids.get(other_side, []))
        routing_columns = [
            layout.home(f"{side}_id").alias("block"),
            member_id.alias("id"),
            layout.home(f"{other_side}_id").alias("partner_block"),
            (is_partner_hot & ~is_member_hot).alias("sum_for_partner"),
        ]
        is_aggregated_remotely = is_member_hot & ~is_partner_hot
        local_ratings = ratings.where(~is_aggregated_remotely).select(
            *routing_columns, partner_id.alias("partner")
        )
        remote_routes = (
            ratings.where(is_aggregated_remotely).select(*routing_columns).distinct()
        )
        entries = local_ratings.unionByName(remote_routes, allowMissingColumns=True)
        write_blocks(
            entries, als_steps.pack_block, layout.partitions, f"{folder}/{side}"
        )

    run_concurrently(
        spark, partial(write_side, USER, ITEM), partial(write_side, ITEM, USER)
    )
    files.write_json(spark, f"{folder}/layout.json", asdict(layout))


@dataclass(frozen=True)
class _Solver:
    layout: _Layout
    sides: dict[str, Blocks]
    settings: FactorSettings

    def _step(self, side: str, messages: DataFrame, step_fn: Callable) -> DataFrame:
        """Apply an ``als_steps`` function to each block, passing its model's block range."""
        peers = [self.layout.runs[model_id] for model_id in self.layout.model_of_block]
        return self.sides[side].step(
            messages,
            lambda block, arrays, inbox: step_fn(block, arrays, inbox, peers[block]),
        )

    def _publishing_step(
        self, side: str, messages: DataFrame, step_fn: Callable
    ) -> DataFrame:
        direct = all(
            len(blocks) <= DIRECT_BLOCKS for blocks in self.layout.runs.values()
        )
        outgoing = self._step(side, messages, partial(step_fn, direct=direct))
        return (
            outgoing
            if direct
            else self._step(side, outgoing, als_steps.forward_messages)
        )

    def announce(self, items: DataFrame) -> DataFrame:
        items_with_block = items.select(self.layout.home("id"), "id", "factors").toDF(
            "block", "id", "values"
        )
        messages = self.sides[ITEM].wrap(items_with_block, als_steps.GIVEN)
        return self._publishing_step(ITEM, messages, als_steps.announce)

    def resume(self, state: DataFrame) -> DataFrame:
        messages = state.where(F.col("kind").isin(ITEM, als_steps.GRAM, als_steps.LOSS))
        return self.sides[ITEM].step(messages, als_steps.resume)

    def solve(
        self, side: str, messages: DataFrame, iteration: int, keep: bool
    ) -> DataFrame:
        hyperparams = {"reg": self.settings.reg, "alpha": self.settings.alpha}
        step_fn = partial(
            als_steps.solve, side=side, iteration=iteration, keep=keep, **hyperparams
        )
        return self._publishing_step(side, messages, step_fn)

    def vectors(self, messages: DataFrame) -> DataFrame:
        n_factors = self.settings.n_factors
        vector_rows = self.sides[USER].unwrap(messages, [USER, ITEM])
        return vector_rows.select(
            self.layout.model_id(),
            F.col("kind").alias("side"),
            "id",
            F.col("values")[n_factors].cast("bigint").alias("n_ratings"),
            F.slice("values", 1, n_factors).alias("factors"),
        )

    def losses(self, messages: DataFrame) -> DataFrame:
        partial_losses = self.sides[USER].unwrap(messages, [als_steps.LOSS])
        iteration = F.col("id").cast("int").alias("iteration")
        return partial_losses.groupBy(self.layout.model_id(), iteration).agg(
            F.sum(F.col("values")[0]).alias("loss")
        )


@contextmanager
def _open_solver(
    spark: SparkSession, folder: str, settings: FactorSettings
) -> Iterator[_Solver]:
    layout = _Layout(**files.read_json(spark, f"{folder}/layout.json"))
    with (
        cached_blocks(spark, f"{folder}/{USER}", layout.partitions) as user_blocks,
        cached_blocks(spark, f"{folder}/{ITEM}", layout.partitions) as item_blocks,
    ):
        yield _Solver(layout, {USER: user_blocks, ITEM: item_blocks}, settings)
