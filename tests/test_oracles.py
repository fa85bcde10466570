"""Every job with expected-result SQL must return exactly what DuckDB returns for it.

The SQL states staging with window imputation and ROW_NUMBER deduplication;
the jobs use donor aggregates, broadcast lookups and partial aggregates. Run
over a small delivery and over the odd copy with NULLs and repeated keys.
"""

from __future__ import annotations

import pytest

from faregate.plans import jobs
from faregate.plans.oracle_sql import ORACLE_SQL
from faregate.streaming.revenue import daily_revenue_updates

from conftest import duckdb_result, rows_of

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_expected_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    if name == "stream_daily_revenue":
        # The stream's final result, computed by its own update plan in batch.
        df = daily_revenue_updates(jobs.read_taps(spark, path))
    else:
        df = getattr(jobs, name)(spark, path)
    columns, expected = duckdb_result(path, ORACLE_SQL[name])
    assert df.columns == columns
    assert rows_of(df.collect()) == expected
