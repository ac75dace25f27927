"""Charts and profiles by genre and by tag."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import genres
from tastemill.operators.ranking import collect_recs
from tastemill.operators.statistics import compute_mean_rating
from tastemill.queries import fragments as sql
from tastemill.recommenders.by_history import recommend_by_genre
from tastemill.sources.tables import Tables

_MEMBER_TABLES = ("item_tags", "genres")
_CHART_TABLES = (*_MEMBER_TABLES, "catalogue", "ratings")


def _members(tables: Tables) -> DataFrame:
    return genres.genre_members(tables.item_tags, tables.genres)


def _build_chart_entries(tables: Tables) -> DataFrame:
    return genres.chart_entries(tables.catalogue, tables.item_tags, tables.genres)


def genre_top10(spark: SparkSession, location: str) -> DataFrame:
    """Return each genre's top ten catalogue entries by mean rating, as an array."""
    tables = Tables(spark, location).opened(*_CHART_TABLES)
    return collect_recs(
        genres.genre_charts(
            _build_chart_entries(tables), compute_mean_rating(tables.ratings)
        ),
        ["genre"],
    )


GENRE_TOP10_SQL = f"""
SELECT genre, list(struct_pack(item_id, score) ORDER BY rank) AS recs
FROM {sql.GENRE_CHARTS} GROUP BY genre"""


def unscored_mark_effect(spark: SparkSession, location: str) -> DataFrame:
    """Compare genre charts computed with and without the watched-only sentinel rating (-1)."""
    tables = Tables(spark, location).opened(*_CHART_TABLES)
    return genres.compare_unscored_handling(
        _build_chart_entries(tables), tables.ratings
    )


UNSCORED_MARK_EFFECT_SQL = f"""
WITH rivals AS (
    SELECT DISTINCT g.genre, item_id, score AS with_mark, coalesce(avg, 0.0) AS without_mark
    FROM genres g JOIN {sql.SCORED_ITEMS} i ON contains(lower(i.genre), lower(g.genre))
    LEFT JOIN {sql.ITEM_SCORES} USING (item_id)),
places AS (
    SELECT *, row_number() OVER (PARTITION BY genre ORDER BY with_mark DESC, item_id) AS a,
           row_number() OVER (PARTITION BY genre ORDER BY without_mark DESC, item_id) AS b
    FROM rivals)
SELECT genre, item_id,
       if(a <= 10, a, NULL)::INTEGER AS rank_with_mark,
       if(a <= 10, with_mark, NULL) AS score_with_mark,
       if(b <= 10, b, NULL)::INTEGER AS rank_without_mark,
       if(b <= 10, without_mark, NULL) AS score_without_mark
FROM places WHERE least(a, b) <= 10"""


def genre_name_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count the items each genre name matches by substring, and how many match on a whole tag."""
    tables = Tables(spark, location)
    return genres.audit_genre_names(tables.item_tags, tables.genres)


GENRE_NAME_AUDIT_SQL = """
SELECT genre, count(DISTINCT item_id) AS n_items,
       count(DISTINCT item_id) FILTER (lower(tag) = lower(genre) AND tag <> '') AS n_whole_tag
FROM genres LEFT JOIN item_tags ON contains(lower(tag), lower(genre)) GROUP BY genre"""


def weighted_genre_top10(spark: SparkSession, location: str) -> DataFrame:
    """Return each genre's top ten items by Bayesian average, with the global mean as the prior."""
    tables = Tables(spark, location).opened(*_CHART_TABLES)
    return genres.weighted_genre_charts(
        _members(tables), tables.catalogue, tables.ratings
    )


WEIGHTED_GENRE_TOP10_SQL = f"""
WITH scores AS (SELECT * FROM ratings WHERE rating <> -1),
damped AS (
    SELECT item_id, count(*) AS n_scores,
           (sum(rating) + 25 * (SELECT avg(rating) FROM scores)) / (count(*) + 25) AS score
    FROM scores SEMI JOIN catalogue USING (item_id) GROUP BY item_id)
SELECT genre, {sql.rank_sql("genre", "round(score, 9) DESC, item_id")}, item_id, n_scores, score
FROM {sql.GENRE_MEMBERS} JOIN damped USING (item_id) QUALIFY rank <= 10"""


def tag_top10(spark: SparkSession, location: str) -> DataFrame:
    """Return each tag's top ten catalogue items by mean score, matching whole tags only."""
    tables = Tables(spark, location).opened("item_tags", "catalogue", "ratings")
    return genres.tag_charts(tables.item_tags, tables.catalogue, tables.ratings)


TAG_TOP10_SQL = f"""
SELECT tag, {sql.rank_sql("tag", "avg DESC, item_id")}, item_id, avg AS score
FROM (SELECT DISTINCT item_id, lower(tag) AS tag FROM item_tags WHERE tag <> '')
JOIN {sql.ITEM_SCORES} USING (item_id) SEMI JOIN catalogue USING (item_id)
QUALIFY rank <= 10"""


def genre_monthly_popularity(spark: SparkSession, location: str) -> DataFrame:
    """Compute the rating count, distinct user count and mean rating per genre and month."""
    tables = Tables(spark, location).opened(*_MEMBER_TABLES, "ratings")
    return genres.monthly_genre_popularity(_members(tables), tables.ratings)


GENRE_MONTHLY_POPULARITY_SQL = f"""
SELECT genre, {sql.YEARMONTH} AS yearmonth, count(*) AS count, count(DISTINCT user_id) AS n_users,
       avg(rating) AS avg
FROM ratings JOIN {sql.GENRE_MEMBERS} USING (item_id) WHERE ts IS NOT NULL GROUP BY ALL"""


def user_genre_profile(spark: SparkSession, location: str) -> DataFrame:
    """Compute the item count, share of watched items and mean score per user and genre."""
    tables = Tables(spark, location).opened(*_MEMBER_TABLES, "ratings")
    return genres.build_user_genre_profiles(_members(tables), tables.ratings)


USER_GENRE_PROFILE_SQL = f"""
SELECT user_id, genre, count(DISTINCT item_id) AS n_items, n_items / any_value(n_seen) AS share,
       avg(rating) FILTER (rating <> -1) AS avg
FROM ratings JOIN {sql.GENRE_MEMBERS} USING (item_id)
JOIN (SELECT user_id, count(DISTINCT item_id) AS n_seen FROM ratings GROUP BY ALL) USING (user_id)
GROUP BY user_id, genre"""


def genre_based_recs(spark: SparkSession, location: str) -> DataFrame:
    """Recommend the ten top-rated unseen items in each user's most watched genre (no model)."""
    tables = Tables(spark, location).opened(*_MEMBER_TABLES, "ratings")
    return recommend_by_genre(_members(tables), tables.ratings)


GENRE_BASED_RECS_SQL = f"""
WITH favourites AS (
    SELECT DISTINCT ON (user_id) user_id, genre
    FROM ({USER_GENRE_PROFILE_SQL}) ORDER BY user_id, n_items DESC, genre),
offers AS (
    SELECT user_id, genre, item_id, coalesce(avg, 0.0) AS score
    FROM favourites JOIN {sql.GENRE_MEMBERS} USING (genre)
    LEFT JOIN {sql.ITEM_MEANS} USING (item_id))
SELECT user_id, genre, {sql.rank_sql("user_id", "score DESC, item_id")}, item_id, score
FROM offers ANTI JOIN ratings USING (user_id, item_id) QUALIFY rank <= 10"""
