"""Accuracy and recall tests for model-based and approximate reports on the provided tables."""

import numpy as np
import pandas as pd
import pytest

from tastemill.models.content import vectors_from_tags
from tastemill.models.factors import FactorModel, predict
from tastemill.models.online import OnlineLearner
from tastemill.recommenders.by_model import recommend, recommend_approximately
from tastemill.sources.tables import Tables
from tests import brute_force
from tests.odd_tables import MID_2023

USER_ITEM_KEY = ["user_id", "item_id"]


@pytest.fixture(scope="module")
def ratings(given_folder) -> pd.DataFrame:
    return pd.read_parquet(f"{given_folder}/ratings.parquet")


@pytest.fixture(scope="module")
def pair_means(ratings) -> pd.DataFrame:
    return (
        ratings.dropna(subset="rating")
        .groupby(USER_ITEM_KEY, as_index=False)["rating"]
        .mean()
    )


@pytest.fixture(scope="module")
def split(ratings) -> tuple[pd.DataFrame, pd.DataFrame]:
    valid_pdf = ratings.dropna().query("rating != -1")
    train_pdf = valid_pdf[valid_pdf.ts < MID_2023]
    test_pdf = valid_pdf[valid_pdf.ts >= MID_2023]
    return (
        train_pdf,
        test_pdf[
            test_pdf.user_id.isin(train_pdf.user_id)
            & test_pdf.item_id.isin(train_pdf.item_id)
        ],
    )


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def assert_valid_ranking(recs_pdf: pd.DataFrame) -> None:
    sorted_pdf = recs_pdf.sort_values(
        ["user_id", "score", "item_id"], ascending=[True, False, True]
    )
    assert (sorted_pdf["rank"] == sorted_pdf.groupby("user_id").cumcount() + 1).all()
    assert sorted_pdf["rank"].max() <= 20 and np.isfinite(recs_pdf.score).all()
    assert not recs_pdf.duplicated(USER_ITEM_KEY).any()


def test_online_learning_reduces_held_out_rmse(spark, given_folder, split):
    def compute_held_out_rmse(model: FactorModel) -> float:
        predictions_pdf = (
            predict(model, spark.createDataFrame(split[1])).dropna().toPandas()
        )
        return rms(predictions_pdf.score - predictions_pdf.rating)

    tables = Tables(spark, given_folder)
    baseline_model = FactorModel.of(tables.user_vectors, tables.item_vectors)
    train_df = tables.ratings.where(f"rating <> -1 AND ts < {MID_2023}")
    updated_model = OnlineLearner.for_model(baseline_model).learn(
        tables.user_vectors, tables.item_vectors, train_df
    )
    assert compute_held_out_rmse(updated_model) <= 0.85 * compute_held_out_rmse(
        baseline_model
    )


def test_tags_predict_held_out_vectors_better_than_mean_baseline(spark, given_folder):
    tables = Tables(spark, given_folder)
    true_vectors = brute_force.vectors_of(tables.item_vectors.collect())
    held_out_ids = sorted(true_vectors)[::4]
    train_df = tables.item_vectors.where(
        ~tables.item_vectors.item_id.isin(held_out_ids)
    )
    predicted_vectors = brute_force.vectors_of(
        vectors_from_tags(train_df, tables.item_tags).collect()
    )
    item_tags = {(item, tag.lower()) for item, tag in tables.item_tags.collect() if tag}
    train_ids = true_vectors.keys() - held_out_ids
    train_tags = {tag for item, tag in item_tags if item in train_ids}
    assert (
        predicted_vectors.keys()
        == {item for item, tag in item_tags if tag in train_tags} - train_ids
    )

    eval_ids = predicted_vectors.keys() & held_out_ids
    mean_vector = np.mean([true_vectors[item] for item in train_ids], axis=0)
    errors = [predicted_vectors[item] - true_vectors[item] for item in eval_ids]
    assert rms(errors) < rms([mean_vector - true_vectors[item] for item in eval_ids])


def assert_approximates_exact(
    approx_pdf: pd.DataFrame, exact_pdf: pd.DataFrame
) -> None:
    assert_valid_ranking(approx_pdf)
    matched_pdf = approx_pdf.merge(exact_pdf, on=USER_ITEM_KEY)
    assert len(matched_pdf) >= 0.9 * len(exact_pdf) and (approx_pdf.score > 0).all()
    assert matched_pdf.score_x.to_numpy() == pytest.approx(
        matched_pdf.score_y.to_numpy()
    )


def test_approximate_recall_with_many_cells_on_edge_case_vectors(odd, as_if_large):
    model = FactorModel.of(odd.user_vectors, odd.item_vectors)
    approx_df = recommend_approximately(model, k=5)
    assert_approximates_exact(approx_df.toPandas(), recommend(model, k=5).toPandas())
