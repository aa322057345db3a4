"""Every job with a DuckDB statement returns exactly the statement's rows.

Run at sf0.01, and on the small table set with extra NULLs, repeated rows and
repeated keys when it is present next to the scale folders.
"""

import pytest

from pricepanel import jobs, sql
from tests.oracle import assert_same_rows, duckdb_over


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"{path} is not present")
    return str(path)


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


@pytest.mark.parametrize("name", sql.available())
def test_job_matches_sql(spark, folder, con, name):
    job = getattr(jobs, f"{name}_job")
    assert_same_rows(job(spark, folder), con, sql.statement(name))
