"""Batch jobs that train and publish factor models, recommendations and similar items."""

from collections.abc import Mapping
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.models import als
from tastemill.models.als import AlsSettings
from tastemill.models.factors import FactorModel
from tastemill.operators.ranking import collect_recs
from tastemill.recommenders.by_model import recommend, recommend_approximately
from tastemill.recommenders.lists import LIST_LENGTH
from tastemill.scratch import materialise, scratch_scope
from tastemill.sources.store import ProgressMarker, Replace, Store
from tastemill.sources.tables import Tables
from tastemill.vectors.cells import indexed_similar_pairs
from tastemill.vectors.similarity import (
    SIMILARITY_THRESHOLD,
    build_neighbour_lists,
    similar_pairs,
)
from tastemill.vectors.tiles import Vectors

USER_RECS = "user_recs"
SIMILAR_ITEMS = "similar_items"
USER_VECTORS = "user_vectors"
ITEM_VECTORS = "item_vectors"
MODEL_SETTINGS = "model_settings"

# Items with the same few raters get parallel vectors, whose cosine scores differ only by noise.
_TRAINED_SCORE_DECIMALS = 9


def build_user_recs_table(recs: DataFrame) -> dict[str, Replace]:
    """Build one row per user in ``recs``, with a ranked array of ``item_id`` and ``score``."""
    return {USER_RECS: Replace(collect_recs(recs, ["user_id"]))}


def _build_similar_items_table(
    items: Vectors, threshold: float, approximate: bool, decimals: int | None = None
) -> dict[str, Replace]:
    """Build one row per item with neighbours, listing them all in ``recs``, most similar first."""
    pairs = (indexed_similar_pairs if approximate else similar_pairs)(items, threshold)
    if decimals is not None:
        pairs = pairs.withColumn(
            "score", F.rint(F.col("score") * 10**decimals) / 10**decimals
        )
    return {SIMILAR_ITEMS: Replace(build_neighbour_lists(pairs))}


def _build_model_tables(
    model: FactorModel, settings: AlsSettings
) -> dict[str, Replace]:
    """Build the tables for a model's user vectors, item vectors and training settings."""
    settings_cols = [
        F.lit(value).alias(name) for name, value in asdict(settings).items()
    ]
    return {
        USER_VECTORS: Replace(model.users.named("user_id")),
        ITEM_VECTORS: Replace(model.items.named("item_id")),
        MODEL_SETTINGS: Replace(
            model.users.spark.range(1, numPartitions=1).select(*settings_cols)
        ),
    }


def load_model(spark: SparkSession, location: str) -> FactorModel:
    """Load a factor model from the vectors stored in ``location``."""
    tables = Tables(spark, location).opened(USER_VECTORS, ITEM_VECTORS)
    return FactorModel.of(tables.user_vectors, tables.item_vectors)


def load_settings(spark: SparkSession, location: str) -> AlsSettings:
    """Load the training settings of the model published in ``location``."""
    return AlsSettings(**Store(spark, location).read(MODEL_SETTINGS).first().asDict())


def run_offline(
    spark: SparkSession,
    source: str,
    output: str,
    settings: AlsSettings = AlsSettings(),
    k: int = LIST_LENGTH,
    catalogue_only: bool = False,
    threshold: float | None = None,
    approximate: bool = False,
    progress_markers: Mapping[str, ProgressMarker] | None = None,
) -> Store:
    """Train once on all ratings, then publish the model and each user's top ``k`` items.

    Already rated items are included. With ``catalogue_only``, only catalogue items are recommended.
    If ``threshold`` is set, item neighbours from the same model are also published. Both searches
    are exact unless ``approximate`` is set.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    with scratch_scope(spark):
        model = als.train(tables.ratings, settings)
        output_tables = _build_model_tables(model, settings)
        if threshold is not None:
            similar_items = _build_similar_items_table(
                model.items, threshold, approximate, _TRAINED_SCORE_DECIMALS
            )
            # Materialise first so the two searches never have shuffle files on disk at once.
            output_tables[SIMILAR_ITEMS] = Replace(
                materialise(similar_items[SIMILAR_ITEMS].rows)
            )
        if catalogue_only:
            model = replace(model, items=model.items.among(tables.catalogue, "item_id"))
        recs = (recommend_approximately if approximate else recommend)(model, k)
        store.commit(build_user_recs_table(recs) | output_tables, progress_markers)
    return store


def run_similar_items(
    spark: SparkSession,
    source: str,
    output: str,
    settings: AlsSettings = AlsSettings(),
    threshold: float = SIMILARITY_THRESHOLD,
    approximate: bool = False,
) -> Store:
    """Train on all ratings and publish the model and every item's neighbours."""
    tables = Tables(spark, source)
    store = Store(spark, output)
    with scratch_scope(spark):
        model = als.train(tables.ratings, settings)
        similar_items = _build_similar_items_table(
            model.items, threshold, approximate, _TRAINED_SCORE_DECIMALS
        )
        store.commit(similar_items | _build_model_tables(model, settings))
    return store


def run_training(
    spark: SparkSession, source: str, output: str, settings: AlsSettings = AlsSettings()
) -> Store:
    """Train on all ratings and publish the model for downstream scoring and similarity jobs."""
    tables = Tables(spark, source)
    store = Store(spark, output)
    with scratch_scope(spark):
        store.commit(_build_model_tables(als.train(tables.ratings, settings), settings))
    return store


def run_retraining(
    spark: SparkSession,
    source: str,
    output: str,
    iterations: int = AlsSettings.iterations,
    reg: float = AlsSettings.reg,
) -> Store:
    """Warm-start training from the item vectors in ``source`` and publish the new model."""
    tables = Tables(spark, source)
    store = Store(spark, output)
    initial_vectors = Vectors.of(tables.item_vectors, "item_id")
    with scratch_scope(spark):
        model = als.retrain(tables.ratings, initial_vectors, iterations, reg)
        store.commit(
            _build_model_tables(
                model, AlsSettings(max(initial_vectors.width, 1), iterations, reg)
            )
        )
    return store


def run_recommendation(
    spark: SparkSession,
    source: str,
    output: str,
    k: int = LIST_LENGTH,
    unseen_only: bool = False,
) -> Store:
    """Publish each user's top ``k`` items using the vectors in ``source``, without training.

    Only users and items present in the ratings are considered. With ``unseen_only``, items that
    the user has already watched or rated are excluded.
    """
    ratings = Tables(spark, source).ratings
    store = Store(spark, output)
    model = load_model(spark, source).active_in(ratings)
    store.commit(
        build_user_recs_table(
            recommend(model, k, seen=ratings if unseen_only else None)
        )
    )
    return store


def run_neighbours(
    spark: SparkSession,
    source: str,
    output: str,
    threshold: float = SIMILARITY_THRESHOLD,
    approximate: bool = False,
) -> Store:
    """Publish every item's neighbours using the vectors in ``source``, without training."""
    items = Vectors.of(Tables(spark, source).item_vectors, "item_id")
    store = Store(spark, output)
    with scratch_scope(spark):
        store.commit(_build_similar_items_table(items, threshold, approximate))
    return store
