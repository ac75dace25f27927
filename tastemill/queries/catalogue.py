"""Reports on the catalogue and its tags."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import catalogue
from tastemill.operators.audit import audit_collections
from tastemill.operators.parsing import TAG_LINE_FORMAT
from tastemill.queries import fragments as sql
from tastemill.sources.delivery import Delivery, read_lines
from tastemill.sources.tables import Tables


def tag_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate each item's tags into a genre string and an array."""
    return catalogue.aggregate_tags(Tables(spark, location).item_tags)


TAG_ROLLUP_SQL = f"SELECT * FROM {sql.tag_rollup_sql('item_tags')}"


def items_scored(spark: SparkSession, location: str) -> DataFrame:
    """Enrich the catalogue with genre strings and mean ratings, filling nulls as the charts do."""
    tables = Tables(spark, location).opened("catalogue", "item_tags", "ratings")
    return catalogue.enrich_catalogue(
        tables.catalogue, tables.item_tags, tables.ratings
    )


ITEMS_SCORED_SQL = f"SELECT * FROM {sql.SCORED_ITEMS}"


def genre_changes(spark: SparkSession, location: str) -> DataFrame:
    """Find items whose tags changed in the new tag file, so their documents need rewriting."""
    new_tags = TAG_LINE_FORMAT.parse(
        read_lines(spark, Delivery.in_folder(location).tags)
    )
    return catalogue.diff_genres(Tables(spark, location).item_tags, new_tags)


GENRE_CHANGES_SQL = f"""
SELECT item_id, [tag FOR tag IN new IF NOT list_contains(old, tag)] AS added,
       [tag FOR tag IN old IF NOT list_contains(new, tag)] AS removed, genre
FROM (SELECT item_id, coalesce(o.tags, []) AS old, coalesce(n.tags, []) AS new, n.genre
      FROM {sql.tag_rollup_sql("item_tags")} o
      FULL JOIN {sql.tag_rollup_sql(sql.PARSED_TAGS)} n USING (item_id))
WHERE old <> new"""


def catalogue_score_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Parse numeric catalogue fields and compare each published score with the mean user score."""
    tables = Tables(spark, location)
    return catalogue.score_gaps(tables.catalogue, tables.ratings)


CATALOGUE_SCORE_GAPS_SQL = rf"""
SELECT item_id,
       CASE WHEN regexp_full_match(episodes, '[0-9]{{1,18}}') THEN episodes::BIGINT END AS episodes,
       CASE WHEN regexp_full_match(members, '[0-9]{{1,18}}') THEN members::BIGINT END AS members,
       CASE WHEN regexp_full_match(rating, '[0-9]{{1,18}}(\.[0-9]+)?')
            THEN rating::DOUBLE END AS published,
       avg, avg - published AS gap
FROM catalogue LEFT JOIN {sql.ITEM_SCORES} USING (item_id)"""


def collection_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count missing values, duplicates and unknown ids in the three stored collections."""
    tables = Tables(spark, location).opened("catalogue", "item_tags", "ratings")
    return audit_collections(tables.ratings, tables.catalogue, tables.item_tags)


COLLECTION_AUDIT_SQL = """
SELECT 'rating_null' AS check_name, count(*) AS n_rows, count(*) - count(rating) AS n_failed
    FROM ratings
UNION ALL SELECT 'ts_null', count(*), count(*) - count(ts) FROM ratings
UNION ALL SELECT 'rating_off_scale', count(*),
    count(*) FILTER (rating <> -1 AND (rating < 1 OR rating > 10)) FROM ratings
UNION ALL SELECT 'rating_repeated', count(*),
    count(*) - count(DISTINCT (user_id, item_id, rating, ts)) FROM ratings
UNION ALL SELECT 'pair_repeated', count(*),
    count(*) - count(DISTINCT (user_id, item_id)) FROM ratings
UNION ALL SELECT 'rating_unknown_item', count(*),
    count(*) FILTER (item_id NOT IN (SELECT item_id FROM catalogue)) FROM ratings
UNION ALL SELECT 'tag_blank', count(*), count(*) FILTER (coalesce(tag, '') = '') FROM item_tags
UNION ALL SELECT 'tag_unknown_item', count(*),
    count(*) FILTER (item_id NOT IN (SELECT item_id FROM catalogue)) FROM item_tags
UNION ALL SELECT 'item_repeated', count(*), count(*) - count(DISTINCT item_id) FROM catalogue
UNION ALL SELECT 'item_unrated', count(*),
    count(*) FILTER (item_id NOT IN (SELECT item_id FROM ratings)) FROM catalogue
UNION ALL SELECT 'item_untagged', count(*),
    count(*) FILTER (item_id NOT IN (SELECT item_id FROM item_tags)) FROM catalogue"""
