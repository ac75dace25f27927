"""Validate each report against its reference SQL query, where one exists."""

import pytest

from tastemill.queries.index import REPORTS, get_report_sql
from tests import odd_tables
from tests.compare import assert_matches_sql, get_physical_plan

REPORTS_WITH_SQL = [name for name in REPORTS if get_report_sql(name)]


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_provided_tables(spark, given_folder, name):
    result_df = REPORTS[name](spark, given_folder)
    assert_matches_sql(result_df, get_report_sql(name), given_folder)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_edge_cases_with_large_data_conf(
    spark, odd_folder, as_if_large, name
):
    result_df = REPORTS[name](spark, odd_folder)
    plan = get_physical_plan(result_df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, get_report_sql(name), odd_folder)


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    empty_tables = dict.fromkeys(odd_tables.TABLES, [])
    return odd_tables.write(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.mark.parametrize("name", REPORTS)
def test_report_handles_empty_tables(spark, empty_folder, name):
    fixed_row_counts = {"collection_audit": 11, "compared_settings": 7}
    assert len(REPORTS[name](spark, empty_folder).collect()) == fixed_row_counts.get(
        name, 0
    )


def test_every_report_has_docstring():
    assert all(report.__doc__ for report in REPORTS.values())
