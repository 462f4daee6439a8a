import json
import random
import time
from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import (
    SimulatedInterruption,
    create_df,
    collect_sorted_rows,
    list_shuffle_files,
)
from topicrec.models import block_als, progress
from topicrec.models.factors import FactorModel, fit_factors, fit_factors_reproducibly
from topicrec.settings import FactorSettings

SETTINGS = FactorSettings(n_factors=4, iterations=3, reg=0.05, alpha=0.5)
PAIRS = "user_id bigint, item_id bigint"
MODEL_PAIRS = f"model_id int, {PAIRS}"
BULK_BUYER, BESTSELLER = 2**40, -7
# Block size small enough for BULK_BUYER and BESTSELLER to be treated as hot keys.
TINY_BLOCKS = 40


def generate_skewed_pairs(seed=0, n_users=40, n_items=30):
    """Generate (user, item) pairs with one hot user and one hot item."""
    rng = random.Random(seed)
    pairs = {
        (u, i) for u in range(n_users) for i in rng.sample(range(n_items), 1 + u % 6)
    }
    pairs |= {(BULK_BUYER, item) for item in range(2, n_items + 3)}
    pairs |= {(user, BESTSELLER) for user in [*range(3, n_users + 2), BULK_BUYER]}
    return sorted(pairs)


def collect_vectors(df, model_id=0):
    return {(r.side, r.id): r.factors for r in df.collect() if r.model_id == model_id}


def assert_same_vectors(actual, expected):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], [*expected.values()], atol=1e-9
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_factors(create_df(spark, PAIRS, generate_skewed_pairs()), SETTINGS)


@pytest.mark.parametrize("block_limit", [block_als.BLOCK_RATINGS, TINY_BLOCKS, 8])
def test_block_als_matches_dense_solution_for_any_block_size(spark, block_limit):
    pairs = generate_skewed_pairs()
    ratings_df = create_df(spark, MODEL_PAIRS, [(0, *pair) for pair in pairs])
    fit = block_als.fit_in_blocks(
        ratings_df, SETTINGS, save_every=2, block_limit=block_limit
    )

    vectors, losses = brute_force.fit_als(pairs, SETTINGS)
    assert_same_vectors(collect_vectors(fit.vectors), vectors)
    assert [loss for _, _, loss in collect_sorted_rows(fit.losses)] == pytest.approx(
        losses, rel=1e-10
    )
    counts = {(r.side, r.id): r.n_ratings for r in fit.vectors.collect()}
    assert counts["user", BULK_BUYER] == sum(user == BULK_BUYER for user, _ in pairs)
    assert counts["item", BESTSELLER] == sum(item == BESTSELLER for _, item in pairs)


def test_user_blocks_exclude_hot_user_ratings(spark, tmp_path):
    pairs = [(0, 0, item) for item in range(300)] + [
        (0, 1 + i, i % 300) for i in range(600)
    ]
    settings = replace(SETTINGS, iterations=1)
    limit = 150
    block_als.fit_in_blocks(
        create_df(spark, MODEL_PAIRS, pairs), settings, str(tmp_path), 1, limit
    )

    (blocks_dir,) = tmp_path.glob("blocks.*")
    rows = (
        spark.read.parquet(f"{blocks_dir}/user")
        .where("name = 'held_partners'")
        .collect()
    )
    block_sizes = [len(np.frombuffer(row.data, row.dtype)) for row in rows]
    assert sum(block_sizes) == 600 and max(block_sizes) <= limit


def test_models_fitted_together_are_independent(spark):
    clusters = {
        0: generate_skewed_pairs(1),
        2: generate_skewed_pairs(2, n_users=12),
        19: [(5, 5)],
    }
    rows = [(cluster, *pair) for cluster, pairs in clusters.items() for pair in pairs]
    ratings_df = create_df(spark, MODEL_PAIRS, rows)
    fit = block_als.fit_in_blocks(ratings_df, SETTINGS, block_limit=TINY_BLOCKS)
    for cluster, pairs in clusters.items():
        assert_same_vectors(
            collect_vectors(fit.vectors, cluster),
            brute_force.fit_als(pairs, SETTINGS)[0],
        )


def test_small_ids_without_hot_keys_use_same_solver(spark):
    pairs = [(user % 1000, item) for user, item in generate_skewed_pairs()]
    actual = collect_vectors(
        fit_factors(create_df(spark, PAIRS, pairs), SETTINGS).vectors
    )
    assert_same_vectors(actual, brute_force.fit_als(pairs, SETTINGS)[0])


@pytest.mark.parametrize(("n_blocks", "per_block"), [(4, 4), (64, 1)])
def test_gram_matrix_count_per_block_is_bounded(spark, tmp_path, n_blocks, per_block):
    pairs = [(user, (user * 7 + k) % 800) for user in range(1600) for k in (0, 3)]
    ratings_df = create_df(spark, MODEL_PAIRS, [(0, *pair) for pair in pairs])
    settings = replace(SETTINGS, iterations=1)
    fit = block_als.fit_in_blocks(
        ratings_df, settings, str(tmp_path), 1, len(pairs) // n_blocks
    )
    (state_dir,) = tmp_path.glob("iteration-1.*/parcels")
    assert (
        spark.read.parquet(str(state_dir)).where("kind = 'gram'").count()
        == per_block * n_blocks
    )
    assert_same_vectors(
        collect_vectors(fit.vectors), brute_force.fit_als(pairs, settings)[0]
    )


def test_fit_supports_64_bit_ids(model):
    assert_same_vectors(
        collect_vectors(model.vectors),
        brute_force.fit_als(generate_skewed_pairs(), SETTINGS)[0],
    )


def test_interrupted_fit_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    ratings_df = create_df(spark, PAIRS, generate_skewed_pairs())
    original_write = progress.write_packed
    checkpoints = []

    def interrupt_after_second_write(df, path):
        original_write(df, path)
        checkpoints.append(path.split("/")[-2].split(".")[0])
        if len(checkpoints) == 2:
            raise SimulatedInterruption

    monkeypatch.setattr(progress, "write_packed", interrupt_after_second_write)
    with pytest.raises(SimulatedInterruption):
        fit_factors_reproducibly(ratings_df, SETTINGS, str(tmp_path))
    resumed_model, losses_df = fit_factors_reproducibly(
        ratings_df, SETTINGS, str(tmp_path)
    )

    assert checkpoints == ["iteration-1", "iteration-2", "iteration-2", "iteration-3"]
    expected_vectors, expected_losses = brute_force.fit_als(
        generate_skewed_pairs(), SETTINGS
    )
    assert_same_vectors(collect_vectors(resumed_model.vectors), expected_vectors)
    assert [loss for _, loss in collect_sorted_rows(losses_df)] == pytest.approx(
        expected_losses
    )

    with pytest.raises(ValueError, match="belongs to a run"):
        fit_factors_reproducibly(ratings_df, replace(SETTINGS, reg=1.0), str(tmp_path))
    with pytest.raises(ValueError, match="belongs to a run"):
        fit_factors_reproducibly(
            create_df(spark, PAIRS, generate_skewed_pairs(1)), SETTINGS, str(tmp_path)
        )


def test_score_computes_dot_products_and_drops_unknown_ids(spark, model):
    rows = [(1, 2, "a"), (1, 2, "b"), (999, 2, "c"), (1, 999, "d"), (None, 2, "e")]
    pairs_df = create_df(spark, f"{PAIRS}, note string", rows)
    vectors = collect_vectors(model.vectors)
    score = pytest.approx(np.dot(vectors["user", 1], vectors["item", 2]))
    assert collect_sorted_rows(model.score(pairs_df)) == [
        (1, 2, "a", score),
        (1, 2, "b", score),
    ]


def test_user_fold_in_solves_optimal_vectors_for_fixed_items(spark, model):
    pairs = [
        (500, 1),
        (500, 2),
        (501, 1),
        (501, 2),
        *((502, item) for item in range(3, 25)),
    ]
    new_user_model = model.for_users(
        create_df(spark, PAIRS, [*pairs, (500, 999), (503, 999)])
    )

    items = {
        key: v
        for key, v in sorted(collect_vectors(model.vectors).items())
        if key[0] == "item"
    }
    user_ids, _, rating_matrix = brute_force.build_rating_matrix(
        pairs, [item for _, item in items]
    )
    user_factors = brute_force.solve_factors(
        rating_matrix, np.array([*items.values()]), SETTINGS
    )
    users = {
        ("user", user): vector
        for user, vector in zip(user_ids, user_factors, strict=True)
    }
    assert_same_vectors(collect_vectors(new_user_model.vectors), users | items)

    ratings_df = create_df(spark, MODEL_PAIRS, [(0, *pair) for pair in pairs])
    item_vectors_df = model.vectors.where("side = 'item'")
    user_vectors_df = block_als.solve_users(
        ratings_df, item_vectors_df, SETTINGS, block_limit=4
    )
    assert_same_vectors(collect_vectors(user_vectors_df), users)


def test_model_save_load_round_trips_and_rejects_overwrite(spark, model, tmp_path):
    path = str(tmp_path / "model")
    model.save(path)
    loaded = FactorModel.load(spark, path)
    assert loaded.settings == SETTINGS
    assert collect_sorted_rows(loaded.vectors) == collect_sorted_rows(model.vectors)
    with pytest.raises(FileExistsError):
        model.save(path)
    with pytest.raises(FileNotFoundError):
        FactorModel.load(spark, str(tmp_path / "other"))


@pytest.mark.parametrize("change", [{"n_factors": 0}, {"iterations": 0}, {"reg": 0.0}])
def test_rejects_non_positive_settings(change):
    with pytest.raises(ValueError, match="must be positive"):
        replace(SETTINGS, **change)


def test_checkpoint_cleans_up_shuffle_files_and_restores_session_config(
    spark, tmp_path
):
    initial_files = list_shuffle_files(spark)
    progress.write_packed(spark.range(1000).repartition(3), f"{tmp_path}/state")
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - initial_files
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_high_shuffle_volume_triggers_early_checkpoint(spark, monkeypatch):
    original_write, calls = progress.write_packed, []
    monkeypatch.setattr(block_als, "SHUFFLE_BYTES_PER_SLOT", 1)
    monkeypatch.setattr(
        progress, "write_packed", lambda *args: calls.append(original_write(*args))
    )
    fit_factors(
        create_df(spark, PAIRS, generate_skewed_pairs()),
        replace(SETTINGS, iterations=2),
    )
    assert len(calls) == 2


def test_checkpoint_stores_each_vector_once(spark, tmp_path):
    ratings_df = create_df(spark, PAIRS, generate_skewed_pairs())
    fit_factors_reproducibly(ratings_df, replace(SETTINGS, iterations=1), str(tmp_path))
    (state_dir,) = tmp_path.glob("iteration-1.*/parcels")
    kinds = {row.kind for row in spark.read.parquet(str(state_dir)).collect()}
    assert kinds == {"user", "item", "gram", "loss"}


def test_low_rank_fit_uses_fewer_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(block_als, "BLOCK_RATINGS", 10)
    ratings_df = create_df(spark, MODEL_PAIRS, [(0, n, n % 40) for n in range(120)])
    block_als.fit_in_blocks(
        ratings_df, replace(SETTINGS, n_factors=10, iterations=1), str(tmp_path)
    )
    (layout_path,) = tmp_path.glob("blocks.*/layout.json")
    assert json.loads(layout_path.read_text())["partitions"] == 4
