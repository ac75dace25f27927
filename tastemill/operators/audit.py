"""Data quality checks to review before running statistics and training jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill import schemas
from tastemill.functions.ratings import MAX_SCORE, MIN_SCORE, is_score

# Check name -> (per-item row count column of the checked table, failed row count expression).
_CHECKS = {
    "rating_null": ("ratings", "rating_null"),
    "ts_null": ("ratings", "ts_null"),
    "rating_off_scale": ("ratings", "off_scale"),
    "rating_repeated": ("ratings", "ratings - distinct_ratings"),
    "pair_repeated": ("ratings", "ratings - raters"),
    "rating_unknown_item": ("ratings", "if(entries IS NULL, ratings, 0)"),
    "tag_blank": ("tags", "blank_tags"),
    "tag_unknown_item": ("tags", "if(entries IS NULL, tags, 0)"),
    "item_repeated": ("entries", "entries - 1"),
    "item_unrated": ("entries", "if(ratings IS NULL, entries, 0)"),
    "item_untagged": ("entries", "if(tags IS NULL, entries, 0)"),
}


def _rating_stats_per_item(ratings: DataFrame) -> DataFrame:
    is_out_of_range = is_score() & ~F.col("rating").between(MIN_SCORE, MAX_SCORE)
    distinct_rows = ratings.groupBy(*schemas.RATINGS.names).agg(
        F.count("*").alias("copies")
    )
    return distinct_rows.groupBy("item_id").agg(
        F.expr("sum(copies) AS ratings"),
        F.expr("count(*) AS distinct_ratings"),
        F.expr("count(DISTINCT user_id) AS raters"),
        F.expr("sum(if(rating IS NULL, copies, 0)) AS rating_null"),
        F.expr("sum(if(ts IS NULL, copies, 0)) AS ts_null"),
        F.sum(F.when(is_out_of_range, F.col("copies"))).alias("off_scale"),
    )


def audit_collections(
    ratings: DataFrame, catalogue: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return one row per ``check_name`` with the checked table's ``n_rows`` and ``n_failed``.

    Each table is scanned once and aggregated per item before the three are joined.
    """
    tags_per_item = tags.groupBy("item_id").agg(
        F.expr("count(*) AS tags"),
        F.expr("count_if(tag IS NULL OR tag = '') AS blank_tags"),
    )
    entries_per_item = catalogue.groupBy("item_id").agg(F.expr("count(*) AS entries"))
    item_stats = (
        _rating_stats_per_item(ratings)
        .join(tags_per_item, "item_id", "full")
        .join(entries_per_item, "item_id", "full")
    )
    checks_sql = ", ".join(
        f"struct('{name}' AS check_name, coalesce(sum({count_col}), 0) AS n_rows, "
        f"coalesce(sum({failed_expr}), 0) AS n_failed)"
        for name, (count_col, failed_expr) in _CHECKS.items()
    )
    return item_stats.agg(F.expr(f"array({checks_sql}) AS checks")).select(
        F.inline("checks")
    )
