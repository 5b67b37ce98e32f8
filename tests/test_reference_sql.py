"""Every job with a reference SQL statement returns the same rows as DuckDB."""

import pytest

from gridcast.plans import jobs, pipelines, reference_sql
from tests.frames import assert_same_rows, duckdb_result

NAMES = sorted(reference_sql.all_queries())


def job(name):
    return getattr(jobs, name, None) or getattr(pipelines, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, small_dir, name):
    expected = duckdb_result(reference_sql.all_queries()[name], small_dir)
    assert_same_rows(job(name)(spark, small_dir), expected)


@pytest.mark.parametrize("name", ["ingest_telemetry", "build_feature_table", "grid_limit_sweep",
                                  "data_quality_report", "charger_utilization", "daily_energy_balance", "telemetry_outages",
                                  "charging_sessions"])
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    expected = duckdb_result(reference_sql.all_queries()[name], odd_dir)
    assert_same_rows(job(name)(spark, odd_dir), expected)
