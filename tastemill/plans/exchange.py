"""Export loaded tables and results to the serving systems, and import snapshots from them."""

from pyspark.sql import DataFrame, SparkSession

from tastemill import schemas
from tastemill.plans.load import CATALOGUE, ITEM_TAGS, RATINGS, SEARCH_INDEX
from tastemill.plans.offline import SIMILAR_ITEMS, USER_RECS
from tastemill.plans.statistics import (
    GENRE_CHARTS,
    MEAN_RATING,
    MONTHLY_POPULARITY,
    POPULARITY,
)
from tastemill.sources.external import DocumentDatabase, DocumentFolder, SearchIndex
from tastemill.sources.store import TableNotFoundError, Replace, Store

COLLECTION_SCHEMAS = {
    CATALOGUE: schemas.CATALOGUE,
    RATINGS: schemas.RATINGS,
    ITEM_TAGS: schemas.ITEM_TAGS,
}
LOOKUP_INDEXES = (
    (CATALOGUE, "item_id"),
    (RATINGS, "user_id"),
    (RATINGS, "item_id"),
    (ITEM_TAGS, "item_id"),
)
# Maps each serving collection to its published result table.
RESULT_TABLES = {
    "popularity": POPULARITY,
    "monthly": MONTHLY_POPULARITY,
    "average": MEAN_RATING,
    "genre_top": GENRE_CHARTS,
    "user_recs": USER_RECS,
    "item_recs": SIMILAR_ITEMS,
}


def _read_published_results(store: Store) -> dict[str, DataFrame]:
    return {
        name: store.read(table)
        for name, table in RESULT_TABLES.items()
        if table in store.tables()
    }


def run_result_export(
    spark: SparkSession, source: str, target: DocumentFolder | DocumentDatabase
) -> list[str]:
    """Overwrite the collection for each result published in ``source`` and return their names."""
    results = _read_published_results(Store(spark, source))
    if not results:
        raise TableNotFoundError(source, "' or '".join(RESULT_TABLES.values()))
    target.replace(results)
    return list(results)


def run_export(
    spark: SparkSession,
    source: str,
    database: DocumentDatabase,
    search_index: SearchIndex,
) -> None:
    """Overwrite the loaded and result collections, create indexes and replace the search index."""
    store = Store(spark, source)
    database.replace(
        {name: store.read(name) for name in COLLECTION_SCHEMAS}
        | _read_published_results(store)
    )
    database.create_indexes(LOOKUP_INDEXES)
    search_index.replace(store.read(SEARCH_INDEX), "item_id")


def run_import(spark: SparkSession, database: DocumentDatabase, output: str) -> Store:
    """Publish a snapshot of the three collections so downstream jobs don't query the database."""
    snapshots = {
        collection: Replace(
            database.read(spark, collection, schema).select(*schema.names)
        )
        for collection, schema in COLLECTION_SCHEMAS.items()
    }
    store = Store(spark, output)
    store.commit(snapshots)
    return store
