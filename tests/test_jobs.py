from pathlib import Path

import pytest

from tastemill import schemas
from tastemill.models.als import AlsSettings
from tastemill.operators.ranking import explode_recs
from tastemill.plans import offline
from tastemill.sources.delivery import Delivery
from tastemill.sources.store import Store
from tests import brute_force, odd_tables
from tests.compare import assert_rows_equal, to_sorted_rows

TINY_ALS_SETTINGS = AlsSettings(factors=3, iterations=1)

ITEMS = [
    "1,First,TV,12,8.1,900",
    "2,Second,Movie,1,7.0,50",
    "1,First again,TV,13,8.2,901",
]
RATINGS = ["10,1,9,0", "11,1,-1,2678400", "10,2,7,0", "11,3,8,0"]
TAGS = ["1,War", "1, Drama ", "1,War", "3,Drama"]


@pytest.fixture
def delivery(tmp_path):
    def write_input_files(name, items=ITEMS, ratings=RATINGS, tags=TAGS) -> Delivery:
        paths = [
            tmp_path / f"{name}-{kind}.csv" for kind in ("items", "ratings", "tags")
        ]
        for path, lines in zip(paths, (items, ratings, tags)):
            path.write_text("".join(f"{line}\n" for line in lines))
        return Delivery(*map(str, paths))

    return write_input_files


def read_all_tables(store: Store) -> dict[str, list]:
    return {name: to_sorted_rows(store.read(name)) for name in store.tables()}


def test_recommendations_can_be_restricted_to_catalogue(spark, odd_folder, store):
    offline.run_offline(
        spark, odd_folder, store.root.path, TINY_ALS_SETTINGS, 99, catalogue_only=True
    )
    recommended_ids = {
        rec.item_id
        for row in store.read(offline.USER_RECS).collect()
        for rec in row.recs
    }
    catalogue_ids = {row[0] for row in odd_tables.CATALOGUE}
    assert recommended_ids and recommended_ids <= catalogue_ids
    assert not {item for _, item, _, _ in odd_tables.RATINGS} <= catalogue_ids


def test_loads_stored_model_and_settings(spark, odd_folder, store):
    offline.run_training(spark, odd_folder, store.root.path, TINY_ALS_SETTINGS)
    assert offline.load_settings(spark, store.root.path) == TINY_ALS_SETTINGS
    model = offline.load_model(spark, store.root.path)
    non_null_ratings = [row for row in odd_tables.RATINGS if row[2] is not None]
    assert (model.users.rows, model.items.width) == (
        len({row[0] for row in non_null_ratings}),
        3,
    )


def test_user_recs_and_similar_items_match_stored_model(spark, odd_folder, store):
    offline.run_offline(
        spark, odd_folder, store.root.path, TINY_ALS_SETTINGS, threshold=0.9
    )
    user_vectors, item_vectors = (
        brute_force.vectors_of(store.read(table).collect())
        for table in (offline.USER_VECTORS, offline.ITEM_VECTORS)
    )
    assert_rows_equal(
        explode_recs(store.read(offline.USER_RECS)),
        brute_force.top_k_per_query(user_vectors, item_vectors),
    )
    expected_pairs = [
        (*pair, score)
        for pair, score in brute_force.similar_pairs(item_vectors, 0.9).items()
    ]
    assert_rows_equal(
        explode_recs(store.read(offline.SIMILAR_ITEMS)).drop("rank"), expected_pairs
    )


def make_lines_df(spark, *lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), schemas.LINES)
