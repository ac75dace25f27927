from datetime import date

import pytest
from pyspark.sql import functions as F

from tastemill.functions import dates, vectors
from tastemill.functions.sql import register_functions, register_rating_views
from tests.compare import assert_rows_equal, get_physical_plan, with_settings

YEARMONTH_CASES = [
    (0, 197001),
    (-1, 196912),
    (1_260_759_144, 200912),
    (2**31 - 1, 203801),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_year_month_uses_utc_regardless_of_session_time_zone(spark, zone):
    timestamps_df = spark.createDataFrame(
        [(ts,) for ts, _ in YEARMONTH_CASES], "ts int"
    )
    register_functions(spark)
    with with_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_rows_equal(
            timestamps_df.select("ts", dates.year_month(F.col("ts"))), YEARMONTH_CASES
        )
        assert_rows_equal(
            timestamps_df.selectExpr("ts", "year_month(ts)"), YEARMONTH_CASES
        )


def test_previous_month_handles_year_boundary(spark):
    months_df = spark.createDataFrame([(202401,), (202402,)], "yearmonth int")
    assert_rows_equal(
        months_df.select(dates.previous_month(F.col("yearmonth"))),
        [(202312,), (202401,)],
    )


def test_subtract_months_clamps_to_month_end():
    assert dates.subtract_months(date(2024, 1, 1), 3) == date(2023, 10, 1)
    assert dates.subtract_months(date(2024, 5, 31), 3) == date(2024, 2, 29)


def test_cosine_of_zero_vector_is_null(spark):
    rows = [([3.0, 4.0], [4.0, 3.0]), ([0.0, -0.0], [1.0, 0.0])]
    pairs_df = spark.createDataFrame(rows, "a array<double>, b array<double>")
    a, b = F.col("a"), F.col("b")
    columns = (
        vectors.dot(a, b),
        vectors.cosine(a, b),
        vectors.norm(a),
        vectors.is_nonzero(a),
    )
    assert_rows_equal(
        pairs_df.select(*columns), [(24.0, 0.96, 5.0, True), (0.0, None, 0.0, False)]
    )
    register_functions(spark)
    sql_result_df = pairs_df.selectExpr("dot_product(a, b)", "cosine_similarity(a, b)")
    assert_rows_equal(sql_result_df, [(24.0, 0.96), (0.0, None)])


def test_sql_views_do_not_use_python_udfs(spark, odd):
    register_rating_views(odd.ratings)
    months_df = spark.sql("SELECT yearmonth FROM rating_months")
    assert months_df.count() == spark.table("ratings").count()
    assert "Python" not in get_physical_plan(months_df)
