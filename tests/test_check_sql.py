"""Every report that has check SQL returns the same rows as DuckDB running
that SQL over the same extracts, on the regular extracts and on the small
copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from phasekit import jobs
from phasekit.plans.sql import check_sql
from tests.compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark
from tests.conftest import data_dir

CHECKS = check_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_report_matches_check_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    cols, got = rows_of_spark(df)
    dcols, want = rows_of_duckdb(duckdb_over(root), CHECKS[name])
    assert cols == dcols
    problem = diff(got, want)
    assert not problem, problem
