"""Reports on popularity, mean ratings and activity."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.sql import register_rating_views
from tastemill.operators import sketches, statistics
from tastemill.operators.ranking import explode_recs
from tastemill.plans import statistics as job
from tastemill.queries import fragments as sql
from tastemill.scratch import new_scratch_path
from tastemill.sources.tables import Tables

REPORTING_DATE = date(2024, 1, 1)


def popularity_all_time(spark: SparkSession, location: str) -> DataFrame:
    """Count ratings per item."""
    return statistics.compute_popularity(Tables(spark, location).ratings)


POPULARITY_ALL_TIME_SQL = (
    "SELECT item_id, count(*) AS count FROM ratings GROUP BY item_id"
)


def popularity_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Count ratings per item and calendar month."""
    return statistics.compute_monthly_popularity(Tables(spark, location).ratings)


POPULARITY_MONTHLY_SQL = f"""
SELECT item_id, count(*) AS count, {sql.YEARMONTH} AS yearmonth FROM ratings GROUP BY ALL"""


def mean_rating(spark: SparkSession, location: str) -> DataFrame:
    """Compute each item's mean rating, including the watched-only sentinel (-1)."""
    return statistics.compute_mean_rating(Tables(spark, location).ratings)


MEAN_RATING_SQL = f"SELECT * FROM {sql.ITEM_MEANS}"


def mean_rating_no_sentinel(spark: SparkSession, location: str) -> DataFrame:
    """Compute each item's mean rating, excluding the watched-only sentinel (-1)."""
    return statistics.compute_mean_score(Tables(spark, location).ratings)


MEAN_RATING_NO_SENTINEL_SQL = f"SELECT * FROM {sql.ITEM_SCORES}"


def rating_months(spark: SparkSession, location: str) -> DataFrame:
    """Register the SQL functions and views, then query each rating with its month."""
    register_rating_views(Tables(spark, location).ratings)
    return spark.sql("SELECT item_id, rating, yearmonth FROM rating_months")


RATING_MONTHS_SQL = f"SELECT item_id, rating, {sql.YEARMONTH} AS yearmonth FROM ratings"


def published_statistics(spark: SparkSession, location: str) -> DataFrame:
    """Run the statistics job and union its four output tables, with each metric in ``value``."""
    store = job.run_statistics(spark, location, new_scratch_path(spark, "store"))
    metrics = {
        "popularity": (store.read(job.POPULARITY), "count"),
        "monthly": (store.read(job.MONTHLY_POPULARITY), "count"),
        "average": (store.read(job.MEAN_RATING), "avg"),
        "genre_top": (explode_recs(store.read(job.GENRE_CHARTS)), "score"),
    }
    labelled_dfs = [
        df.withColumns(
            {"table_name": F.lit(name), "value": F.col(metric_col).cast("double")}
        )
        for name, (df, metric_col) in metrics.items()
    ]
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled_dfs
    )
    return combined_df.select(
        "table_name", "item_id", "yearmonth", "genre", "rank", "value"
    )


PUBLISHED_STATISTICS_SQL = f"""
SELECT 'popularity' AS table_name, item_id, NULL::INTEGER AS yearmonth, NULL::VARCHAR AS genre,
       NULL::INTEGER AS rank, count::DOUBLE AS value FROM ({POPULARITY_ALL_TIME_SQL})
UNION ALL SELECT 'monthly', item_id, yearmonth, NULL, NULL, count FROM ({POPULARITY_MONTHLY_SQL})
UNION ALL SELECT 'average', item_id, NULL, NULL, NULL, avg FROM {sql.ITEM_MEANS}
UNION ALL SELECT 'genre_top', item_id, NULL, genre, rank, score FROM {sql.GENRE_CHARTS}"""


def item_rating_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Compute each item's score distribution and its count of watched-only ratings."""
    return statistics.compute_rating_distribution(Tables(spark, location).ratings)


ITEM_RATING_DISTRIBUTION_SQL = f"""
SELECT item_id, count(*) FILTER (rating = -1) AS n_unscored,
       count(*) FILTER (rating <> -1) AS n_scores,
       [{", ".join(f"count(*) FILTER (floor(rating) = {k})" for k in range(1, 11))}] AS histogram,
       median(rating) FILTER (rating <> -1) AS median
FROM ratings GROUP BY item_id"""


def recent_popularity(
    spark: SparkSession, location: str, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Rank items by rating count over the three months before the reporting date."""
    return statistics.recent_popularity(Tables(spark, location).ratings, reporting_date)


RECENT_POPULARITY_SQL = f"""
SELECT item_id, count(*) AS count, count(DISTINCT user_id) AS n_users,
       row_number() OVER (ORDER BY count(*) DESC, item_id) AS rank
FROM ratings WHERE {sql.YEARMONTH} BETWEEN 202310 AND 202312 GROUP BY item_id"""


def monthly_top10(spark: SparkSession, location: str) -> DataFrame:
    """Return each month's top ten items by rating count."""
    return statistics.build_monthly_charts(Tables(spark, location).ratings)


MONTHLY_TOP10_SQL = f"""
SELECT yearmonth, {sql.rank_sql("yearmonth", "count DESC, item_id")}, item_id, count,
       count / sum(count) OVER (PARTITION BY yearmonth) AS share
FROM ({POPULARITY_MONTHLY_SQL}) WHERE yearmonth IS NOT NULL QUALIFY rank <= 10"""


def monthly_trend(spark: SparkSession, location: str) -> DataFrame:
    """Compute each item's month-over-month popularity change and cumulative count and mean."""
    return statistics.compute_monthly_trend(Tables(spark, location).ratings)


MONTHLY_TREND_SQL = f"""
WITH months AS (
    SELECT item_id, {sql.YEARMONTH} AS yearmonth, count(*) AS n, count(rating) AS n_rated,
           sum(rating) AS total
    FROM ratings WHERE ts IS NOT NULL GROUP BY ALL)
SELECT item_id, yearmonth, n AS count, (n - coalesce(sum(n) OVER last_month, 0))::BIGINT AS change,
       (sum(n) OVER so_far)::BIGINT AS count_to_date,
       sum(total) OVER so_far / sum(n_rated) OVER so_far AS avg_to_date
FROM months
WINDOW so_far AS (PARTITION BY item_id ORDER BY yearmonth),
       last_month AS (PARTITION BY item_id ORDER BY yearmonth // 100 * 12 + yearmonth % 100
                      RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""


def user_activity(spark: SparkSession, location: str) -> DataFrame:
    """Summarise each user's rating history and count the unseen items left to recommend."""
    return statistics.compute_user_activity(Tables(spark, location).ratings)


USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items,
       (SELECT count(DISTINCT item_id) FROM ratings) - n_items AS n_unseen,
       count(*) FILTER (rating = -1) AS n_unscored, avg(rating) FILTER (rating <> -1) AS avg,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id"""


def approx_distinct_raters(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each item's distinct rater count per month and over all time."""
    return sketches.estimate_distinct_raters(Tables(spark, location).ratings)


def approx_popular_items(spark: SparkSession, location: str) -> DataFrame:
    """Find items that account for more than 0.1% of all ratings, with approximate counts."""
    return sketches.find_frequent_items(Tables(spark, location).ratings)


def approx_activity_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate percentiles of the rating counts per user and per item to show sparsity and skew."""
    return sketches.estimate_activity_quantiles(Tables(spark, location).ratings)
