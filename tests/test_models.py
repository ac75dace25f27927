import time
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml.recommendation import ALS

from tastemill import schemas
from tastemill.models import als, blocks, ridge
from tastemill.models.als import AlsSettings
from tastemill.models.factors import FactorModel, predict
from tastemill.models.online import OnlineLearner
from tastemill.scratch import new_scratch_path, scratch_scope
from tastemill.vectors.tiles import BLOCK_BYTES_SETTING, Vectors
from tests import brute_force
from tests.brute_force import vectors_of
from tests.compare import assert_rows_equal, with_settings
from tests.odd_tables import ITEM_VECTORS, RATINGS, USER_VECTORS

STORED_USERS = vectors_of(USER_VECTORS)
STORED_ITEMS = vectors_of(ITEM_VECTORS)
NON_NULL_RATINGS = [row for row in RATINGS if row[2] is not None]
SEEN_PAIRS = {(user, item) for user, item, _, _ in RATINGS}


def collect_vectors(vectors: Vectors) -> dict[int, np.ndarray]:
    return vectors_of(vectors.frame.select("id", "features").collect())


def assert_vectors_close(actual: dict, expected: dict, tolerance: float) -> None:
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        assert actual[key] == pytest.approx(vector, abs=tolerance)


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(list(errors)))))


def test_settings_must_be_positive():
    with pytest.raises(ValueError):
        AlsSettings(reg=0)


def test_retrain_with_multi_step_merge_and_chunking_matches_brute_force(
    spark, odd, monkeypatch
):
    monkeypatch.setattr(blocks, "SLICES_PER_MERGE", 2)
    monkeypatch.setattr(ridge, "PAIRS_PER_PIECE", 5)
    with with_settings(spark, {BLOCK_BYTES_SETTING: "1024"}):
        layout = blocks.RatingBlocks(als.aggregate_rating_pairs(odd.ratings), 8)
        assert all(
            partitioning.most_slices > 2 for partitioning in layout._cuts.values()
        )
        model = als.retrain(
            odd.ratings, Vectors.of(odd.item_vectors, "item_id"), iterations=1
        )

    users, items = brute_force.retrain(RATINGS, STORED_ITEMS, iterations=1)
    assert_vectors_close(collect_vectors(model.users), users, 1e-9)
    assert_vectors_close(collect_vectors(model.items), items, 1e-9)


def test_retrain_in_multiple_waves_matches_brute_force(spark, odd, monkeypatch):
    monkeypatch.setattr(blocks, "_VECTOR_BLOCKS_PER_WAVE", 0)
    monkeypatch.setattr(blocks, "task_slots", lambda _: 2)
    with with_settings(spark, {BLOCK_BYTES_SETTING: "4096"}):
        layout = blocks.RatingBlocks(als.aggregate_rating_pairs(odd.ratings), 8)
        assert all(len(layout._waves(side)) > 1 for side in schemas.USER_ITEM_KEY)
        model = als.retrain(
            odd.ratings, Vectors.of(odd.item_vectors, "item_id"), iterations=1
        )

    users, items = brute_force.retrain(RATINGS, STORED_ITEMS, iterations=1)
    assert_vectors_close(collect_vectors(model.users), users, 1e-9)
    assert_vectors_close(collect_vectors(model.items), items, 1e-9)


def test_disk_usage_does_not_grow_with_iterations(spark, odd):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(directory.getPath()) for directory in disk_manager.localDirs()]

    def get_shuffle_ids() -> set[str]:
        return {
            file.name.split("_")[1]
            for root in local_dirs
            for file in root.rglob("shuffle_*.data")
        }

    def count_disk_artifacts(iterations: int) -> tuple[int, int]:
        with scratch_scope(spark):
            layout = blocks.RatingBlocks(als.aggregate_rating_pairs(odd.ratings), 4)
            settings = AlsSettings(4)
            initial_factors = als._init_item_factors(layout, [settings])
            shuffles_before = get_shuffle_ids()
            model = als._run_als_iterations(
                layout, initial_factors, als._ridge([settings]), iterations
            )
            assert collect_vectors(model.items)
            # Spark removes shuffle files asynchronously.
            time.sleep(0.5)
            scratch_dir = Path(urlparse(new_scratch_path(spark, "any")).path).parent
            return len(get_shuffle_ids() - shuffles_before), len(
                list(scratch_dir.rglob("_SUCCESS"))
            )

    # Only three ratings tables and the final user and item factors should remain.
    assert count_disk_artifacts(1) == count_disk_artifacts(6) == (0, 5)


def test_item_factors_are_optimal_given_user_factors(odd):
    model = als.train(odd.ratings, AlsSettings(factors=12, iterations=7))
    optimal_items = brute_force.fit_side(
        RATINGS, collect_vectors(model.users), 0.01, by_item=True
    )
    assert_vectors_close(collect_vectors(model.items), optimal_items, 1e-5)
    rating_counts = Counter(user for user, *_ in NON_NULL_RATINGS)
    assert_rows_equal(
        model.users.frame.select("id", "n_ratings"), rating_counts.items()
    )


def test_model_is_invariant_to_partitioning_row_order_and_task_retries(
    request, spark, odd
):
    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")
        yield from batches

    settings = AlsSettings(factors=6, iterations=2, reg=0.1)
    baseline_items = collect_vectors(als.train(odd.ratings, settings).items)
    request.getfixturevalue("as_if_large")
    reversed_df = spark.createDataFrame(RATINGS[::-1], schemas.RATINGS)
    retried_model = als.train(
        reversed_df.mapInArrow(fail_first_attempt, schemas.RATINGS), settings
    )
    assert_vectors_close(collect_vectors(retried_model.items), baseline_items, 1e-4)


def test_training_rmse_is_comparable_to_mllib_als(spark):
    rng = np.random.default_rng(2)
    true_ratings = rng.normal(1, 0.6, (80, 3)) @ rng.normal(1, 0.6, (3, 50))
    observed_pairs = np.argwhere(rng.random(true_ratings.shape) < 0.5).tolist()
    rows = [
        (user, item, float(true_ratings[user, item]), 0)
        for user, item in observed_pairs
    ]
    ratings_df = spark.createDataFrame(rows, schemas.RATINGS)

    scored_df = predict(
        als.train(ratings_df, AlsSettings(factors=3, iterations=10, reg=0.05)),
        ratings_df,
    )
    estimator = ALS(
        rank=3, maxIter=10, regParam=0.05, userCol="user_id", itemCol="item_id", seed=1
    )
    mllib_df = (
        estimator.setNumBlocks(2)
        .setCheckpointInterval(-1)
        .fit(ratings_df)
        .transform(ratings_df)
    )
    actual_rmse = rmse(row.score - row.rating for row in scored_df.collect())
    assert actual_rmse <= 1.1 * rmse(
        row.prediction - row.rating for row in mllib_df.collect()
    )


def test_implicit_item_factors_match_dense_solution(odd, either_size):
    model = als.train_implicit(
        odd.ratings, AlsSettings(4, iterations=1, reg=0.2), confidence=3.0
    )
    users = collect_vectors(model.users)
    user_matrix = np.array(list(users.values()))
    expected = {}
    for item in {item for _, item in SEEN_PAIRS}:
        preferences = np.array([(user, item) in SEEN_PAIRS for user in users], float)
        weighted_factors = user_matrix.T * (1 + 3.0 * preferences)
        normal_matrix = (
            weighted_factors @ user_matrix + 0.2 * preferences.sum() * np.eye(4)
        )
        expected[item] = np.linalg.solve(normal_matrix, weighted_factors @ preferences)
    assert_vectors_close(collect_vectors(model.items), expected, 1e-5)


def test_trained_factors_compact_to_float32_without_changing_predictions(spark, odd):
    model = als.train(odd.ratings, AlsSettings(factors=40, iterations=1))
    assert dict(model.users.compact.dtypes)["features"] == "array<float>"
    users = collect_vectors(model.users)
    items = collect_vectors(model.items)
    expected = [
        (user, item, float(users[user] @ items[item]))
        for user, item, *_ in NON_NULL_RATINGS
    ]
    with with_settings(spark, {BLOCK_BYTES_SETTING: "2048"}):
        pairs_df = odd.ratings.filter("rating IS NOT NULL").select(
            *schemas.USER_ITEM_KEY
        )
        assert_rows_equal(predict(model, pairs_df), expected, tolerance=1e-12)


def test_online_step_updates_only_rated_vectors_and_reduces_rmse(spark, odd):
    learner = OnlineLearner.for_model(
        FactorModel.of(odd.user_vectors, odd.item_vectors)
    )
    batch = [
        (110, 21, 9.0, 0),
        (110, 35, 2.0, 0),
        (120, 21, 7.0, 0),
        (31337, 31338, 8.0, 0),
    ]
    ratings_df = spark.createDataFrame(batch, schemas.RATINGS)
    updated = learner.learn(odd.user_vectors, odd.item_vectors, ratings_df)
    users = collect_vectors(updated.users)
    items = collect_vectors(updated.items)
    assert (users.keys(), items.keys()) == ({110, 120, 31337}, {21, 35, 31338})

    old_users = STORED_USERS | {31337: np.mean(list(STORED_USERS.values()), axis=0)}
    old_items = STORED_ITEMS | {31338: np.mean(list(STORED_ITEMS.values()), axis=0)}
    rmse_before = rmse(
        old_users[user] @ old_items[item] - rating for user, item, rating, _ in batch
    )
    rmse_after = rmse(
        users[user] @ items[item] - rating for user, item, rating, _ in batch
    )
    assert rmse_after < 0.8 * rmse_before


def test_online_step_solves_least_squares_regularised_towards_prior(odd, either_size):
    def solve_side(
        side: int, prior: dict, fixed_factors: dict, reference_factors: dict
    ) -> dict:
        reg = 2.0 * np.mean([vector @ vector for vector in reference_factors.values()])
        solutions = {}
        for key in {row[side] for row in NON_NULL_RATINGS}:
            rows = [
                (fixed_factors[row[1 - side]], row[2])
                for row in NON_NULL_RATINGS
                if row[side] == key
            ]
            design, target = map(np.array, zip(*rows))
            normal_matrix = design.T @ design + reg * np.eye(design.shape[1])
            solutions[key] = np.linalg.solve(
                normal_matrix, design.T @ target + reg * prior[key]
            )
        return solutions

    def with_mean_fallback(vectors: dict) -> dict:
        return defaultdict(lambda: np.mean(list(vectors.values()), axis=0), vectors)

    learner = OnlineLearner.for_model(
        FactorModel.of(odd.user_vectors, odd.item_vectors), 2.0
    )
    updated = learner.learn(odd.user_vectors, odd.item_vectors, odd.ratings)
    users = solve_side(
        0,
        with_mean_fallback(STORED_USERS),
        with_mean_fallback(STORED_ITEMS),
        STORED_ITEMS,
    )
    items = solve_side(1, with_mean_fallback(STORED_ITEMS), users, STORED_USERS)
    assert_vectors_close(collect_vectors(updated.users), users, 1e-9)
    assert_vectors_close(collect_vectors(updated.items), items, 1e-9)
