import random
import tracemalloc
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemill import schemas
from tastemill.sources.tables import Tables
from tastemill.vectors import arrays, search, similarity
from tastemill.vectors.clusters import cluster_items
from tastemill.vectors.search import Comparison, ScoringConfig, find_top_matches
from tastemill.vectors.tiles import BLOCK_BYTES_SETTING, Grid, Vectors
from tests import brute_force, odd_tables
from tests.compare import assert_rows_equal, with_settings


def make_vectors(spark, vectors: dict) -> Vectors:
    rows = [(item_id, list(map(float, vector))) for item_id, vector in vectors.items()]
    return Vectors.of(spark.createDataFrame(rows, schemas.ITEM_VECTORS), "item_id")


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_pack_unpack_round_trips_sliced_and_chunked_arrays(dtype):
    matrix = np.arange(24, dtype=dtype).reshape(6, 4)
    packed = arrays.pack_rows(matrix)
    assert (arrays.unpack(packed.slice(2, 3), dtype) == matrix[2:5]).all()
    assert (
        arrays.unpack(pa.chunked_array([packed[:1], packed[1:]]), dtype) == matrix
    ).all()


def test_rejects_vectors_with_mismatched_dimensions(spark):
    with pytest.raises(ValueError, match="1 to 2 features"):
        make_vectors(spark, {1: [1.0], 2: [1.0, 2.0]})


def test_block_size_stays_bounded_as_tables_grow(spark):
    df = spark.createDataFrame([], "id long, features array<double>")
    grid = Grid.over(Vectors(df, 10**9, 64), Vectors(df, 10**7, 64))
    assert max(10**9 / grid.height, 10**7 / grid.width) * 64 * 8 <= 32 << 20
    small_vectors = Vectors(df, 50_000, 64)
    assert (
        10**9 / Grid.over(small_vectors, small_vectors, pairs=10**9).tiles * 16
        <= 32 << 20
    )


def test_ranking_is_exact_for_scores_tied_in_float32(spark, either_size):
    rng = np.random.default_rng(1)
    base = rng.normal(size=8)
    candidates = {i: base + 1e-10 * rng.normal(size=8) for i in range(90)}
    candidates |= {100: base * 1e-30, 101: -base, 102: np.zeros(8)}
    queries = {i: (base + rng.normal(size=8)) * 10.0 ** (i - 6) for i in range(12)}
    matches_df = find_top_matches(
        make_vectors(spark, queries),
        make_vectors(spark, candidates),
        5,
        ScoringConfig(positive_only=True),
    )
    assert_rows_equal(matches_df, brute_force.top_k_per_query(queries, candidates, 5))


def test_returns_k_matches_when_most_duplicates_are_excluded(spark, either_size):
    candidates = {i: np.ones(8) if i % 4 else np.full(8, 0.5) for i in range(120)}
    queries = {i: np.ones(8) for i in (1, 2, 3)}
    excluded = (
        [(1, i) for i in range(110)] * 2 + [(2, i) for i in range(120)] + [(9, 1)]
    )
    matches_df = find_top_matches(
        make_vectors(spark, queries),
        make_vectors(spark, candidates),
        9,
        ScoringConfig(positive_only=True),
        spark.createDataFrame(excluded, "a long, b long"),
    )
    assert_rows_equal(
        matches_df, brute_force.top_k_per_query(queries, candidates, 9, excluded)
    )


def test_batching_queries_keeps_tile_replication_low(spark, monkeypatch, as_if_large):
    replication_factors = []
    original_sent_to = Vectors.sent_to

    def spy_sent_to(vectors, tile):
        replication_factors.append(
            original_sent_to(vectors, tile).count() / vectors.rows
        )
        return original_sent_to(vectors, tile)

    monkeypatch.setattr(Vectors, "sent_to", spy_sent_to)
    rng = np.random.default_rng(7)
    queries, candidates = (dict(enumerate(rng.normal(size=(n, 8)))) for n in (600, 250))
    excluded = {(a, b) for a, b in rng.integers(250, size=(3000, 2)).tolist()}
    matches_df = find_top_matches(
        make_vectors(spark, queries),
        make_vectors(spark, candidates),
        3,
        ScoringConfig(positive_only=True),
        spark.createDataFrame(list(excluded), "a long, b long"),
    )
    assert_rows_equal(
        matches_df, brute_force.top_k_per_query(queries, candidates, 3, excluded)
    )
    assert replication_factors == [2, 3]


def to_arrow_table(matrix: np.ndarray) -> pa.Table:
    return pa.table(
        {"id": np.arange(len(matrix)), "features": arrays.matrix_to_list_array(matrix)}
    )


@pytest.mark.parametrize("k", [1, 5, 40])
@pytest.mark.parametrize("rounded", [False, True])
def test_threshold_pruning_across_panels_preserves_top_k(monkeypatch, k, rounded):
    monkeypatch.setattr(search, "_PANEL_COLUMNS", 16)
    monkeypatch.setattr(search, "_MAX_SLAB_ROWS", 7)
    monkeypatch.setattr(search, "_MAX_CONTENDERS", 50)
    rng = np.random.default_rng(8)
    near_duplicates = 2 + 1e-8 * rng.normal(size=(100, 8))
    right = np.vstack(
        [
            rng.normal(size=(200, 8)),
            near_duplicates,
            -np.ones((90, 8)),
            np.zeros((3, 8)),
        ]
    )
    left = rng.normal(size=(30, 8))
    right = rng.permutation(right)
    ids, match_ids = np.nonzero(
        rng.random((30, len(right))) < np.linspace(0, 1, 30)[:, None]
    )
    scoring = ScoringConfig(positive_only=True, rounded=rounded)
    searcher = search._TopKSearcher(
        k, scoring, to_arrow_table(right).take(rng.permutation(len(right)))
    )
    batches = searcher(
        to_arrow_table(left), pa.table({"id": ids, "match_id": match_ids})
    )
    matches = [row for batch in batches for row in batch.to_pylist()]
    queries = dict(enumerate(left))
    candidates = dict(enumerate(right))
    excluded = set(zip(ids.tolist(), match_ids.tolist()))
    assert_rows_equal(
        matches,
        brute_force.top_k_per_query(queries, candidates, k, excluded, rounded=rounded),
    )


def test_single_precision_vectors_are_tiled_as_float32_with_same_neighbours(spark):
    matrix = np.random.default_rng(10).normal(size=(120, 8)).astype(np.float32)
    double = make_vectors(spark, dict(enumerate(matrix)))
    single = replace(double, single=True)
    with with_settings(spark, {BLOCK_BYTES_SETTING: "2048"}):
        tiled_df, num_tiles = similarity._build_triangular_tiles(single)
        assert (dict(tiled_df.dtypes)["features"], num_tiles) == ("array<float>", 3)
        assert_rows_equal(
            similarity.similar_pairs(single),
            similarity.similar_pairs(double),
            tolerance=0,
        )


def test_similarity_threshold_is_exclusive_and_scale_invariant(spark):
    vectors = {1: [1, 0], 2: [3, 4], 3: [2.0**-700, 0], 4: [2.0**700, 0], 5: [0, 0]}
    pairs_df = similarity.similar_pairs(make_vectors(spark, vectors))
    assert_rows_equal(
        pairs_df, [(a, b, 1.0) for a in (1, 3, 4) for b in (1, 3, 4) if a != b]
    )


def test_duplicate_vectors_match_each_other_and_share_neighbours(spark, either_size):
    rng = np.random.default_rng(2)
    unique_vectors = 0.8 + rng.normal(size=(12, 8))
    vectors = {
        i: unique_vectors[0 if i % 3 == 0 else rng.integers(12)] for i in range(100)
    }
    expected = [
        (*pair, score) for pair, score in brute_force.similar_pairs(vectors).items()
    ]
    assert_rows_equal(similarity.similar_pairs(make_vectors(spark, vectors)), expected)


def test_tile_comparison_deduplicates_vectors_and_bounds_batch_size(monkeypatch):
    shapes = []

    def spy_comparison(left, right, cosine):
        shapes.append((len(left), len(right)))
        return Comparison(left, right, cosine)

    monkeypatch.setattr(similarity, "Comparison", spy_comparison)
    monkeypatch.setattr(similarity, "_PAIRS_PER_BATCH", 500)
    features = arrays.matrix_to_list_array(
        np.array([[1.0, 0.0]] * 200 + [[1.0, 0.1], [0.0, 1.0]])
    )
    tile = pa.table(
        {"id": np.arange(202), "half": np.zeros(202, int), "features": features}
    )
    batch_sizes = [len(batch) for batch in similarity._find_pairs_in_tile(0.6, tile)]
    assert (
        shapes == [(3, 3)]
        and sum(batch_sizes) == 201 * 200 // 2
        and max(batch_sizes) <= 500
    )


@pytest.mark.parametrize("halves", [[0, 0], [-1, 1]])
def test_chunked_tile_comparison_bounds_peak_memory(monkeypatch, halves):
    monkeypatch.setattr(similarity, "_ROWS_PER_COMPARISON", 700, raising=False)
    rng = np.random.default_rng(11)
    matrix = np.repeat(rng.normal(size=(4000, 128)), 2, axis=0) + rng.normal(
        0, 0.1, (8000, 128)
    )
    tile = to_arrow_table(matrix).append_column("half", pa.array(halves * 4000))
    tracemalloc.start()
    try:
        pairs = pa.Table.from_batches(similarity._find_pairs_in_tile(0.9, tile))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert_rows_equal(
        pairs.drop("score").to_pylist(), [(i, i + 1) for i in range(0, 8000, 2)]
    )
    assert peak_bytes < 3.25 * matrix.nbytes


def test_long_chain_forms_one_connected_component(spark, as_if_large):
    ids = random.Random(5).sample(range(1000), 70)
    chain = {
        item_id: np.eye(72)[i] + np.eye(72)[i + 1] for i, item_id in enumerate(ids)
    }
    with with_settings(spark, {BLOCK_BYTES_SETTING: "16000"}):
        items = make_vectors(spark, chain | {5000: np.zeros(72)})
        components_df = similarity.find_connected_components(items, threshold=0.4)
        assert_rows_equal(
            components_df,
            [*((item_id, min(ids), 70) for item_id in ids), (5000, 5000, 1)],
        )


def make_clustered_vectors(rng: np.random.Generator, count: int) -> np.ndarray:
    """Generate noisy clusters of five vectors with cosine similarities near the threshold."""
    centroids = np.repeat(rng.normal(size=(count // 5, 64)), 5, axis=0)
    return centroids + 0.75 * rng.normal(size=centroids.shape)


def test_clusters_are_compact_and_converged(spark, given_folder):
    vectors_df = Tables(spark, given_folder).item_vectors
    vectors = brute_force.vectors_of(vectors_df.collect())
    rows = cluster_items(vectors_df).collect()
    assert sorted(row.item_id for row in rows) == sorted(
        i for i in vectors if vectors[i].any()
    )

    points = arrays.unit_rows(np.array([vectors[row.item_id] for row in rows]))
    labels, assignments = np.unique([row.cluster for row in rows], return_inverse=True)
    centroids = np.array(
        [points[assignments == i].mean(axis=0) for i in range(len(labels))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    actual_distances = np.array([row.distance for row in rows])
    assert 0 <= labels.min() and labels.max() < 20
    assert actual_distances == pytest.approx(
        distances[np.arange(len(rows)), assignments]
    )
    assert np.mean(actual_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert actual_distances.sum() <= 0.92 * ((points - points.mean(axis=0)) ** 2).sum()


def test_clustering_handles_fewer_distinct_directions_than_clusters(spark):
    rows = [(1, [2.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 5.0]), (4, [0.0, 0.0])]
    clusters_df = cluster_items(spark.createDataFrame(rows, schemas.ITEM_VECTORS))
    assert_rows_equal(
        clusters_df.select("item_id", "distance"), [(1, 0.0), (2, 0.0), (3, 0.0)]
    )


def make_skewed_sets(seed: int) -> dict[int, set]:
    """Generate skewed sets: three hot elements, one very large set, and some with only hot elements."""
    rng = random.Random(seed)
    sets = {
        set_id: {
            *rng.sample(range(3), rng.randint(1, 3)),
            *rng.sample(range(3, 60), set_id % 12),
        }
        for set_id in range(70)
    }
    return sets | {-1: set(range(1, 400)), 70: {1000}}


def test_neighbour_graph_collapses_duplicate_vectors_into_one_node(odd):
    graph = similarity.NeighbourGraph.of(Vectors.of(odd.item_vectors, "item_id"))
    ids_by_vector = defaultdict(list)
    for item_id, features in odd_tables.ITEM_VECTORS:
        if any(features):
            ids_by_vector[tuple(features)].append(item_id)
    expected_members = [
        (item_id, min(ids), len(ids))
        for ids in ids_by_vector.values()
        for item_id in ids
    ]
    assert_rows_equal(graph.members, expected_members)
    assert graph.links.agg(F.count_distinct("family")).first()[0] == len(ids_by_vector)
