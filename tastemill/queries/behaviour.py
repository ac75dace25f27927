"""Reports on user behaviour over time."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import behaviour
from tastemill.queries import fragments as sql
from tastemill.sources.tables import Tables


def rating_bursts(spark: SparkSession, location: str) -> DataFrame:
    """Find one-minute windows in which a user rated ten or more items (bulk imports, scripts)."""
    return behaviour.find_rating_bursts(Tables(spark, location).ratings)


RATING_BURSTS_SQL = """
SELECT user_id, floor(ts / 60)::BIGINT * 60 AS start_ts, count(*) AS n_ratings,
       count(DISTINCT item_id) AS n_items, avg(rating) AS avg, stddev_pop(rating) AS spread
FROM ratings WHERE ts IS NOT NULL GROUP BY user_id, start_ts HAVING n_items >= 10"""


def monthly_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly retention, with users grouped into cohorts by their first rating month."""
    return behaviour.monthly_cohort_retention(Tables(spark, location).ratings)


MONTHLY_COHORTS_SQL = f"""
WITH active AS (
    SELECT user_id, {sql.YEARMONTH} AS yearmonth, epoch_ms(ts::BIGINT * 1000) AS moment
    FROM ratings WHERE ts IS NOT NULL),
starts AS (
    SELECT user_id, min(yearmonth) AS cohort, min(moment) AS first_moment,
           count(*) OVER (PARTITION BY min(yearmonth)) AS cohort_size
    FROM active GROUP BY user_id)
SELECT cohort, date_diff('month', first_moment, moment)::INTEGER AS months_later,
       count(DISTINCT user_id) AS n_users, n_users / any_value(cohort_size) AS share
FROM active JOIN starts USING (user_id) GROUP BY cohort, months_later"""


def watched_next(spark: SparkSession, location: str) -> DataFrame:
    """Return the ten items most often watched immediately after each item."""
    return behaviour.top_next_items(Tables(spark, location).ratings)


WATCHED_NEXT_SQL = f"""
WITH steps AS (
    SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY min(ts), item_id) AS next_id
    FROM ratings WHERE ts IS NOT NULL GROUP BY user_id, item_id)
SELECT item_id, {sql.rank_sql("item_id", "count(*) DESC, next_id")}, next_id, count(*) AS n_users,
       count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS share
FROM steps WHERE next_id IS NOT NULL GROUP BY item_id, next_id QUALIFY rank <= 10"""
