"""Compare streaming and batch results under late data, restarts and micro-batch replays."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import count

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tastemill.operators import statistics as batch
from tastemill.operators.ranking import explode_recs
from tastemill.queries import genres, loading
from tastemill.sources import store as store_module
from tastemill.sources.store import Store
from tastemill.streaming import ingest, personal, statistics
from tastemill.streaming.jobs import start_stream
from tests import brute_force, odd_tables
from tests.compare import assert_rows_equal
from tests.odd_tables import ITEM_VECTORS, RATINGS, USER_VECTORS

TIMESTAMPED_RATINGS = [row for row in RATINGS if row[3] is not None]


@pytest.fixture
def feed(spark, store, odd_folder, tmp_path):
    """Return a helper that writes one file per table kwarg and runs a stream until caught up."""
    file_ids = count()

    def write_and_run(stream: str, **rows_by_table: list[tuple]) -> None:
        for table, rows in rows_by_table.items():
            path = tmp_path / "inbox" / table / f"{next(file_ids)}.parquet"
            odd_tables.write_table(path, table, rows)
        query = start_stream(
            spark, stream, str(tmp_path / "inbox"), store.root.path, odd_folder
        )
        query.awaitTermination()

    return write_and_run


@pytest.fixture
def stream_ratings(feed):
    """Return a helper that streams all ratings in two batches, with older ratings arriving late."""

    def run(stream: str) -> None:
        newest_first = sorted(RATINGS, key=lambda row: -(row[3] or 0))
        feed(stream, ratings=newest_first[:500])
        feed(stream, ratings=newest_first[500:])

    return run


@pytest.mark.parametrize("stop", ["before", "after"])
@pytest.mark.parametrize("stream", ["load-ratings", "item-statistics"])
def test_output_is_exactly_once_with_failure_before_or_after_commit(
    spark, odd, odd_folder, store, feed, monkeypatch, stream, stop
):
    table = "rating_lines"
    rows = odd_tables.RATING_LINES
    if stream == "item-statistics":
        table, rows = "ratings", RATINGS
    original_commit = Store.commit

    def inject_commit_failure(*args):
        if stop == "after":
            original_commit(*args)
        raise OSError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "commit", inject_commit_failure)
        feed(stream, **{table: rows[::2]})
    feed(stream, **{table: rows[1::2]})

    if stream == "item-statistics":
        expected_df = batch.compute_popularity(odd.ratings).join(
            batch.compute_mean_rating(odd.ratings), "item_id"
        )
        assert_rows_equal(store.read(statistics.LIVE_ITEM_STATISTICS), expected_df)
    else:
        loaded_df = store.read(ingest.LIVE_RATINGS)
        assert_rows_equal(loaded_df, loading.parse_ratings(spark, odd_folder))
        assert loaded_df.count() + store.read(ingest.LIVE_QUARANTINE).count() == len(
            rows
        )


def test_search_index_handles_early_tags_and_out_of_order_lines(
    spark, odd_folder, store, feed
):
    items = odd_tables.ITEM_LINES
    tags = odd_tables.TAG_LINES
    feed("search-index", item_lines=[], tag_lines=tags[::2])
    feed("search-index", item_lines=items[40:])
    feed("search-index", item_lines=items[:40], tag_lines=tags[1::2])
    expected_df = loading.search_index_rebuild(spark, odd_folder)
    assert_rows_equal(store.read(ingest.LIVE_SEARCH_INDEX), expected_df)


def test_late_rating_does_not_overwrite_newer_rating(store, stream_ratings):
    def recency_key(row):
        return tuple(-np.inf if value is None else value for value in (row[3], row[2]))

    stream_ratings("current-ratings")
    latest_ratings = {row[:2]: row for row in sorted(RATINGS, key=recency_key)}
    assert_rows_equal(store.read(ingest.LIVE_CURRENT_RATINGS), latest_ratings.values())


def test_late_ratings_update_their_event_time_month(odd, store, stream_ratings):
    stream_ratings("monthly-popularity")
    expected_df = batch.compute_monthly_popularity(odd.ratings)
    assert_rows_equal(store.read(statistics.LIVE_MONTHLY_POPULARITY), expected_df)


def test_genre_charts_match_batch_result(spark, odd_folder, store, stream_ratings):
    stream_ratings("genre-charts")
    expected_df = explode_recs(genres.genre_top10(spark, odd_folder))
    assert_rows_equal(store.read(statistics.LIVE_GENRE_CHARTS), expected_df)


def test_trending_uses_seven_day_sliding_window(store, feed, stream_ratings):
    feed("trending", ratings=[(1, 1, 5.0, None)])
    stream_ratings("trending")
    counts = defaultdict(Counter)
    for _, item, _, ts in TIMESTAMPED_RATINGS:
        for day_offset in range(7):
            counts[date(1970, 1, 1) + timedelta(ts // 86_400 + day_offset)][item] += 1
    expected = [
        (day, *entry) for day in counts for entry in brute_force.top_k(counts[day], 10)
    ]
    assert_rows_equal(store.read(statistics.LIVE_TRENDING), expected)


def test_backlog_is_processed_one_file_per_micro_batch(spark, odd, store, tmp_path):
    num_batches = 5
    for i in range(num_batches):
        path = tmp_path / "inbox" / "ratings" / f"{i}.parquet"
        odd_tables.write_table(path, "ratings", RATINGS[i::num_batches])
    input_dir = str(tmp_path / "inbox")
    output_dir = store.root.path
    start_stream(
        spark, "monthly-popularity", input_dir, output_dir, files_per_batch=1
    ).awaitTermination()
    assert store.mark("stream/live_monthly_popularity") == num_batches - 1
    assert len(list((tmp_path / "store").rglob("*.parquet"))) == 1
    expected_df = batch.compute_monthly_popularity(odd.ratings)
    assert_rows_equal(store.read(statistics.LIVE_MONTHLY_POPULARITY), expected_df)


def test_recent_items_are_ranked_by_latest_rating_timestamp(store, feed):
    oldest_first = sorted(TIMESTAMPED_RATINGS, key=lambda row: row[3])
    feed("recent-items", ratings=oldest_first[200:600])
    feed("recent-items", ratings=oldest_first[600:] + oldest_first[:200])
    latest_ts = defaultdict(dict)
    for user, item, _, ts in oldest_first:
        latest_ts[user][item] = ts
    expected = [
        (user, *entry)
        for user in latest_ts
        for entry in brute_force.top_k(latest_ts[user], 20)
    ]
    assert_rows_equal(store.read(personal.LIVE_RECENT_ITEMS), expected)


def test_liked_recs_use_latest_like_and_are_deleted_when_all_items_are_seen(
    store, feed
):
    vectors = {
        item: v for item, v in brute_force.vectors_of(ITEM_VECTORS).items() if v.any()
    }
    pairs = brute_force.similar_pairs(vectors)

    def compute_expected_recs(ratings):
        seen = {row[:2] for row in ratings}
        likes = [
            r
            for r in ratings
            if r[3] is not None and (r[2] or 0) >= 8 and r[1] in vectors
        ]
        latest_likes = {r[0]: r[1] for r in sorted(likes, key=lambda r: (r[3], -r[1]))}
        for user, liked_item in latest_likes.items():
            scores = {
                b: s
                for (a, b), s in pairs.items()
                if a == liked_item and (user, b) not in seen
            }
            for entry in brute_force.top_k(scores, 20, rounded=True):
                yield user, liked_item, *entry

    feed("liked-recs", ratings=RATINGS[::2])
    initial_recs = list(compute_expected_recs(RATINGS[::2]))
    assert_rows_equal(explode_recs(store.read(personal.LIVE_LIKED_RECS)), initial_recs)

    target_user = initial_recs[0][0]
    second_batch = RATINGS[1::2] + [(target_user, item, -1.0, None) for item in vectors]
    feed("liked-recs", ratings=second_batch)
    recs_df = store.read(personal.LIVE_LIKED_RECS)
    assert_rows_equal(
        explode_recs(recs_df), compute_expected_recs(RATINGS[::2] + second_batch)
    )
    assert recs_df.filter(f"user_id = {target_user}").isEmpty()


@pytest.mark.parametrize(
    "stream, state",
    [("recent-items", "live_recent_items"), ("liked-recs", "live_liked_recs_seen")],
)
def test_single_user_batch_scans_one_state_file(
    store, feed, monkeypatch, stream, state
):
    items = [item for item, _ in ITEM_VECTORS]
    history = [
        (user**3, items[user * ts % 40], 9.0, ts)
        for user in range(6000)
        for ts in (1, 2, 3)
    ]
    monkeypatch.setattr(store_module, "BYTES_PER_BUCKET", 4000)
    feed(stream, ratings=history)
    original_scan, scanned_files = Store._scan, set()

    def spy_scan(store, name, *args):
        df = original_scan(store, name, *args)
        scanned_files.update(df.inputFiles() if name == state else ())
        return df

    files_before = store.read(state).inputFiles()
    monkeypatch.setattr(Store, "_scan", spy_scan)
    feed(stream, ratings=[(8, items[0], 9.0, 7)])
    assert len(scanned_files) == 1 and len(files_before) > 10
    assert set(files_before) - set(store.read(state).inputFiles()) < scanned_files


def test_model_stream_reduces_error_and_leaves_no_stale_scores(store, feed):
    def compute_mse(users, items):
        scorable_rows = [
            r for r in rated_rows if r[0] in stored_users and r[1] in stored_items
        ]
        errors = [
            users[user] @ items[item] - rating
            for user, item, rating, _ in scorable_rows
        ]
        return np.mean(np.square(errors))

    def read_model_outputs():
        tables = (personal.LIVE_USER_VECTORS, personal.LIVE_ITEM_VECTORS)
        vectors = (
            brute_force.vectors_of(store.read(table).collect()) for table in tables
        )
        return *vectors, explode_recs(store.read(personal.LIVE_MODEL_RECS)).collect()

    stored_users, stored_items = map(
        brute_force.vectors_of, (USER_VECTORS, ITEM_VECTORS)
    )
    rated_rows = [row for row in RATINGS if row[2] is not None]
    feed("model", ratings=[(1, 1, None, 0)])
    feed("model", ratings=RATINGS)
    users, items, recs = read_model_outputs()
    assert compute_mse(users, items) < 0.6 * compute_mse(stored_users, stored_items)
    assert (users[4242] == stored_users[4242]).all()
    assert_rows_equal(
        recs,
        brute_force.top_k_per_query(
            {user: users[user] for user, *_ in rated_rows}, items
        ),
    )

    [(top_item, _)] = Counter(row.item_id for row in recs).most_common(1)
    feed("model", ratings=[(rated_rows[0][0], top_item, -1.0, 0)])
    users, updated_items, recs = read_model_outputs()
    assert (updated_items[top_item] != items[top_item]).any()
    expected_scores = [users[row.user_id] @ updated_items[row.item_id] for row in recs]
    assert [row.score for row in recs] == pytest.approx(expected_scores, abs=1e-9)
    expected_index_rows = [(row.item_id, row.user_id, True) for row in recs]
    assert_rows_equal(store.read("live_model_recs_by_item"), expected_index_rows)


def test_stream_with_static_tables_requires_source_path(spark, tmp_path):
    with pytest.raises(ValueError, match="static tables"):
        start_stream(spark, "model", str(tmp_path), str(tmp_path))
