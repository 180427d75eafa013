"""Every report with a plain-SQL statement returns exactly the rows of that statement.

Run over the small stored tables and over the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from lotlens import jobs
from lotlens.plans import report_sql, reports_with_sql

from test_support import assert_same_rows, duckdb_for


@pytest.mark.parametrize("name", reports_with_sql())
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_report_matches_sql(spark, request, name, which):
    source_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, source_dir)
    con = duckdb_for(source_dir)
    assert_same_rows(df, con, report_sql(name), label=f"{name}@{which}")
