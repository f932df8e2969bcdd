"""Tests that every job with a SQL definition matches the output of that reference query."""

import pytest

from tests.support.compare import assert_same_rows, run_reference_sql
from wearcast.catalog import discover_jobs
from wearcast.definitions import has_sql_definition

parametrize_sql_jobs = pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if has_sql_definition(name)]
)


@parametrize_sql_jobs
def test_matches_sql_on_sample_data(spark, small_dir, name):
    assert_same_rows(
        discover_jobs()[name](spark, small_dir), run_reference_sql(name, small_dir)
    )


@parametrize_sql_jobs
def test_matches_sql_on_edge_cases_across_many_slices(
    spark, awkward_dir, tight_limits, name
):
    assert_same_rows(
        discover_jobs()[name](spark, awkward_dir), run_reference_sql(name, awkward_dir)
    )


@parametrize_sql_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        discover_jobs()[name](spark, empty_dir), run_reference_sql(name, empty_dir)
    )
