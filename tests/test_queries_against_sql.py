"""Check that every built-in job with a SQL reference matches it exactly."""

import importlib.util

import pytest

from askframe.queries.catalogue import JOB_MODULES, discover_jobs
from tests.comparison import assert_same_table, connect


def _iter_jobs_with_sql():
    for module in JOB_MODULES:
        if importlib.util.find_spec(f"{module.__name__}_sql"):
            statements = vars(importlib.import_module(f"{module.__name__}_sql"))
            for name, job in discover_jobs(module).items():
                if statement := statements.get(f"{name.upper()}_SQL"):
                    yield pytest.param(job, statement, id=name)


@pytest.mark.parametrize(("job", "statement"), list(_iter_jobs_with_sql()))
@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(spark, request, tables, job, statement):
    data_dir = request.getfixturevalue(tables)
    with connect(data_dir) as conn:
        assert_same_table(
            job(spark, data_dir).toArrow(), conn.sql(statement).to_arrow_table()
        )
