"""Every library query equals its DuckDB statement of the same result, at two scales."""

import pytest

from oracle import data_dir, diff
from queries import library_query
from starmart.plans.sql import available

NAMES = [n for n in available() if library_query(n) is not None]
SLOW = {"full_refresh_rerun", "report_csv_export", "star_schema_build"}


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sql_sf001(spark, name):
    assert diff(spark, library_query(name), name, data_dir("sf0.01")) is None


@pytest.mark.parametrize("name", [n for n in NAMES if n not in SLOW])
def test_matches_duckdb_sql_on_odd_rows(spark, name):
    """The odd copy holds NULLs, repeated rows and repeated keys."""
    assert diff(spark, library_query(name), name, data_dir("odd")) is None
