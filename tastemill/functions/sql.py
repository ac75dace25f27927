"""Functions and temporary views for querying ratings in Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.functions.dates import SECONDS_PER_DAY

_DATE_SQL = f"date_from_unix_date(CAST(floor(seconds / {SECONDS_PER_DAY}) AS INT))"

_FUNCTION_DEFINITIONS = (
    f"year_month(seconds BIGINT) RETURNS INT RETURN year({_DATE_SQL}) * 100 + month({_DATE_SQL})",
    """dot_product(a ARRAY<DOUBLE>, b ARRAY<DOUBLE>) RETURNS DOUBLE
       RETURN aggregate(zip_with(a, b, (x, y) -> x * y), 0D, (total, x) -> total + x)""",
    """cosine_similarity(a ARRAY<DOUBLE>, b ARRAY<DOUBLE>) RETURNS DOUBLE
       RETURN try_divide(dot_product(a, b), sqrt(dot_product(a, a)) * sqrt(dot_product(b, b)))""",
)


def register_functions(spark: SparkSession) -> None:
    """Register ``year_month``, ``dot_product`` and ``cosine_similarity`` for this session.

    These are SQL UDFs that the optimiser inlines, so there is no per-row Python overhead.
    """
    for definition in _FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def register_rating_views(ratings: DataFrame) -> None:
    """Register the views ``ratings`` and ``rating_months``, which adds a ``yearmonth`` column."""
    register_functions(ratings.sparkSession)
    ratings.createOrReplaceTempView("ratings")
    ratings.selectExpr("*", "year_month(ts) AS yearmonth").createOrReplaceTempView(
        "rating_months"
    )
