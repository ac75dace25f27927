"""Test the jobs' disk, memory and compute usage in addition to their correctness."""

import re
import time
import tracemalloc
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tastemill import session
from tastemill.models import als, blocks
from tastemill.queries import genres
from tastemill.scratch import materialise
from tastemill.sources.store import LookupLayout, Replace
from tastemill.streaming import personal
from tastemill.vectors import arrays, search, similarity
from tastemill.vectors.search import ScoringConfig, find_top_matches
from tastemill.vectors.tiles import BLOCK_BYTES_SETTING, Grid, Vectors
from tests import brute_force
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    with_settings,
)
from tests.test_vectors import to_arrow_table, make_vectors

POSITIVE_SCORING = ScoringConfig(positive_only=True)


@contextmanager
def leaving_no_shuffles(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(directory.getPath()) for directory in disk_manager.localDirs()]

    def get_shuffle_files() -> set[Path]:
        return {file for root in local_dirs for file in root.rglob("shuffle_*.data")}

    files_before = get_shuffle_files()
    yield
    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 3
    while get_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not get_shuffle_files() - files_before


def test_materialise_cleans_up_shuffle_files(spark):
    with leaving_no_shuffles(spark):
        materialised_df = materialise(spark.range(100).repartition(3))
    assert materialised_df.count() == 100


def test_large_search_runs_in_multiple_waves(spark, monkeypatch, as_if_large):
    tiles_per_wave = []
    original_stream_per_tile = search.stream_per_tile

    def spy_stream_per_tile(*args, **kwargs):
        tiles_per_wave.append(args[2])
        return original_stream_per_tile(*args, **kwargs)

    monkeypatch.setattr(search, "stream_per_tile", spy_stream_per_tile)
    monkeypatch.setattr(search, "_BLOCKS_PER_WAVE", 0, raising=False)
    rng = np.random.default_rng(1)
    queries, candidates = (dict(enumerate(rng.normal(size=(n, 8)))) for n in (600, 250))
    matches_df = find_top_matches(
        make_vectors(spark, queries),
        make_vectors(spark, candidates),
        3,
        POSITIVE_SCORING,
    )
    assert_rows_equal(matches_df, brute_force.top_k_per_query(queries, candidates, 3))
    assert tiles_per_wave == [4, 2]


def test_inverted_index_upsert_avoids_shuffle_on_item_id(spark, store):
    def make_recs_df(items_by_user: dict):
        rows = [
            (user, [(item, 1.0) for item in items])
            for user, items in items_by_user.items()
        ]
        schema = "user_id long, recs array<struct<item_id: long, score: double>>"
        return spark.createDataFrame(rows, schema)

    store.commit(
        {personal.LIVE_MODEL_RECS: Replace(make_recs_df({1: [5, 6], 2: [5], 4: [9]}))}
    )
    users_df = spark.range(1, 4).toDF("user_id")
    changes_df = personal._build_inverted_index_upsert(
        store, users_df, make_recs_df({1: [7, 5], 3: [6]})
    ).rows
    assert_rows_equal(
        changes_df, [(7, 1, True), (6, 1, False), (5, 2, False), (6, 3, True)]
    )
    assert "hashpartitioning(item_id" not in get_physical_plan(changes_df)


def test_commit_cleans_up_shuffle_files(spark, store):
    df = spark.range(100)
    with leaving_no_shuffles(spark):
        store.commit(
            {"a": Replace(df, LookupLayout("id", 2)), "b": Replace(df.repartition(3))}
        )
    assert store.read("a").count() == store.read("b").count() == 100


def test_search_prunes_low_norm_candidates(monkeypatch):
    score_counts, original_matmul = [], np.matmul

    def spy_matmul(left, right, out):
        score_counts.append(out.size)
        return original_matmul(left, right, out=out)

    monkeypatch.setattr(np, "matmul", spy_matmul)
    rng = np.random.default_rng(2)
    left = rng.normal(size=(12, 8))
    right = rng.normal(size=(20_000, 8)) * rng.lognormal(0, 0.5, (20_000, 1))
    high_norm_ids = np.argsort(-np.linalg.norm(right, axis=1))[:15_000]
    exclusions = pa.table(
        {"id": np.full(len(high_norm_ids), 7), "match_id": high_norm_ids}
    )
    batches = search._TopKSearcher(5, POSITIVE_SCORING, to_arrow_table(right))(
        to_arrow_table(left), exclusions
    )
    matches = [row for batch in batches for row in batch.to_pylist()]
    excluded_pairs = {(7, match_id) for match_id in high_norm_ids.tolist()}
    queries = dict(enumerate(left))
    candidates = dict(enumerate(right))
    assert_rows_equal(
        matches, brute_force.top_k_per_query(queries, candidates, 5, excluded_pairs)
    )
    assert sum(score_counts) < 0.3 * len(left) * len(right)


@pytest.mark.parametrize(
    "scoring", [POSITIVE_SCORING, ScoringConfig(cosine=True, rounded=True)]
)
def test_search_keeps_one_copy_of_candidates_per_precision(scoring):
    matrix = np.random.default_rng(3).normal(size=(40_000, 64))
    table = pa.Table.from_batches(to_arrow_table(matrix).to_batches(1000))
    tracemalloc.start()
    try:
        matches = pa.Table.from_batches(
            search._TopKSearcher(1, scoring, table)(table[:20])
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert matches["match_id"].to_pylist() == list(range(20))
    assert peak_bytes < 1.9 * matrix.nbytes


def test_genre_popularity_partition_count_scales_with_input(
    spark, odd, odd_folder, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", odd.ratings.count() // 11)
    result_df = genres.genre_monthly_popularity(spark, odd_folder)
    assert re.search(
        r"hashpartitioning\(user_id#\w+, yearmonth#\w+, 12\)",
        get_physical_plan(result_df),
    )
    assert_matches_sql(result_df, genres.GENRE_MONTHLY_POPULARITY_SQL, odd_folder)


def test_blocks_in_same_task_share_one_vector_copy(spark):
    ratings_df = spark.range(4000).selectExpr(
        "id % 80 user_id", "id div 80 item_id", "1D rating"
    )
    with with_settings(spark, {BLOCK_BYTES_SETTING: "8192"}):
        layout = blocks.RatingBlocks(als.aggregate_rating_pairs(ratings_df), 4)
    for side, rated_df in layout._rated.items():
        assert layout._cuts[side].blocks == 16
        assert rated_df.selectExpr("max(size(readers))").first()[0] == 4


def profile_kernel_on_duplicates(kernel, half_labels: list[int]) -> tuple[list, float]:
    """Run ``kernel`` on 4,000 near-duplicate pairs; return its edges and memory-to-input ratio."""
    rng = np.random.default_rng(5)
    matrix = np.repeat(rng.normal(size=(4000, 256)), 2, axis=0) + rng.normal(
        0, 0.1, (8000, 256)
    )
    batches = (
        to_arrow_table(matrix)
        .append_column("half", pa.array(half_labels * 4000))
        .to_batches(500)
    )
    baseline_bytes = pa.total_allocated_bytes()
    output_batches = kernel(
        0.9, pa.Table.from_batches(batch.take(np.arange(500)) for batch in batches)
    )
    tracemalloc.start()
    try:
        first_batch = next(output_batches)
        used_bytes = (
            tracemalloc.get_traced_memory()[1]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    edges = pa.Table.from_batches([first_batch, *output_batches]).to_pylist()
    return [
        (edge["item_id"], edge["other_id"]) for edge in edges
    ], used_bytes / matrix.nbytes


@pytest.mark.parametrize("halves, limit", [([0, 0], 1.9), ([1, -1], 1.65)])
def test_similar_pair_search_avoids_second_tile_copy(monkeypatch, halves, limit):
    monkeypatch.setattr(similarity, "_ROWS_PER_COMPARISON", 500)
    pairs, memory_ratio = profile_kernel_on_duplicates(
        similarity._find_pairs_in_tile, halves
    )
    assert_rows_equal(pairs, [(i, i + 1) for i in range(0, 8000, 2)])
    assert memory_ratio < limit


def test_grid_partitions_candidates_across_spare_tasks_for_small_query_set(spark):
    rng = np.random.default_rng(6)
    queries, candidates = (
        dict(enumerate(rng.normal(size=(n, 4)))) for n in (260, 1300)
    )
    query_vectors = make_vectors(spark, queries)
    candidate_vectors = make_vectors(spark, candidates)
    with with_settings(spark, {BLOCK_BYTES_SETTING: str(260 * 4 * 8)}):
        assert Grid.over(
            query_vectors, candidate_vectors, span=search._BLOCKS_PER_TILE
        ) == Grid(1, 4)
        assert Grid.over(
            candidate_vectors, candidate_vectors, span=search._BLOCKS_PER_TILE
        ) == Grid(2, 2)
        matches_df = find_top_matches(
            query_vectors, candidate_vectors, 3, POSITIVE_SCORING
        )
    assert_rows_equal(matches_df, brute_force.top_k_per_query(queries, candidates, 3))


@pytest.mark.parametrize("rows, pairs, parts", [(1 << 17, 0, 8), (1000, 1 << 22, 8)])
def test_queries_and_exclusions_are_chunked_within_each_tile(spark, rows, pairs, parts):
    queries = Vectors(spark.range(rows), rows, 64)
    grid = Grid(2, 1)
    assignments_df = queries.frame.select(
        grid.row_start("id"), grid.part_of_left(queries, pairs)
    )
    sizes = (
        assignments_df.toDF("tile", "part").groupBy("tile", "part").count().collect()
    )
    assert (
        len(sizes) == parts and max(row["count"] for row in sizes) < 1.25 * rows / parts
    )


def test_spanning_forest_avoids_concatenating_tile_batches(monkeypatch):
    allocated_bytes = []
    original_flattened = arrays.flattened
    baseline_bytes = pa.total_allocated_bytes()

    def spy_flattened(lists):
        elements = original_flattened(lists)
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        return elements

    monkeypatch.setattr(arrays, "flattened", spy_flattened)
    monkeypatch.setattr(similarity, "_ROWS_PER_COMPARISON", 500)
    edges, memory_ratio = profile_kernel_on_duplicates(
        similarity._build_spanning_forest, [1, -1]
    )
    assert_rows_equal(edges, [(i + 1, i) for i in range(0, 8000, 2)])
    assert memory_ratio < 1.65 and max(allocated_bytes) < 1.5 * 8000 * 256 * 8
