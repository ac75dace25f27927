import random
import re

import pytest
from pyspark.sql import functions as F

from tastemill.operators import ranking
from tastemill.operators.components import connected_components
from tastemill.operators.skew import skew_join
from tests.compare import assert_rows_equal, get_physical_plan, with_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_top_k_breaks_ties_and_limits_before_shuffle(spark):
    rows = [("a", 3, 0.1 + 0.2), ("a", 2, 0.3), ("a", 1, 0.1), ("b", 9, -1.0)]
    scores_df = spark.createDataFrame(rows, "g string, item_id long, score double")
    exact_df, rounded_df = (
        ranking.top_k_per_group(
            scores_df,
            ["g"],
            ranking.order_by_score_desc("score", "item_id", rounded),
            1,
        )
        for rounded in (False, True)
    )
    assert_rows_equal(exact_df.select("item_id"), [(3,), (9,)])
    assert_rows_equal(rounded_df.select("item_id"), [(2,), (9,)])
    assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(exact_df))


def test_collect_and_explode_recs_round_trip(spark):
    rows = [(1, 2, 10, 0.5), (1, 1, 30, 0.9), (2, 1, 10, 0.1)]
    ranked_df = spark.createDataFrame(
        rows, "user_id long, rank int, item_id long, score double"
    )
    nested_df = ranking.collect_recs(ranked_df, ["user_id"])
    assert_rows_equal(nested_df, [(1, [(30, 0.9), (10, 0.5)]), (2, [(10, 0.1)])])
    assert_rows_equal(ranking.explode_recs(nested_df), rows)


def test_group_positions_are_consecutive_across_partitions(spark):
    df = spark.range(900).selectExpr("if(id < 700, 0, id % 3 + 1) AS g", "id")
    with with_settings(spark, NO_COALESCE_CONF):
        numbered = ranking.add_group_position(df, "g", [F.desc("id")]).collect()
    for group in range(4):
        group_rows = sorted(
            (row for row in numbered if row.g == group), key=lambda row: -row.id
        )
        assert [row.position for row in group_rows] == list(
            range(1, len(group_rows) + 1)
        )
        assert {row.length for row in group_rows} == {len(group_rows)}


def test_skew_join_splits_hot_key_despite_aggregation_on_join_key(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "id"
    )
    lookup_df = spark.range(60_000).selectExpr("id AS key").distinct()
    force_skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with with_settings(spark, force_skew_conf):
        sums_df = skew_join(skewed_df, lookup_df, "key").groupBy("key").agg(F.sum("id"))
        assert len(sums_df.collect()) == 20_000
        assert "skew=true" in get_physical_plan(sums_df)


@pytest.mark.parametrize("edges", ["chain", "random"])
def test_connected_components_match_min_label_propagation(spark, edges):
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 120)
    if edges == "chain":
        edge_list = list(zip(nodes, nodes[1:]))
    else:
        edge_list = [tuple(rng.choices(nodes, k=2)) for _ in range(80)] * 2
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edge_list):
        for a, b in edge_list:
            roots[a] = roots[b] = min(roots[a], roots[b])
    result_df = connected_components(spark.createDataFrame(edge_list, "a long, b long"))
    assert_rows_equal(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )
