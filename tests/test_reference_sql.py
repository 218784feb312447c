"""Every job with reference SQL returns exactly the rows that SQL states."""

import importlib
import os

import pytest

from staylens.jobs import reference_sql, reference_sql_names
from support import compare

JOB_MODULES = ["features", "prepare", "reports", "ingest", "modeling", "streams"]


def job(name):
    for module in JOB_MODULES:
        mod = importlib.import_module(f"staylens.jobs.{module}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    problems = compare(job(name)(spark, base), reference_sql(name), base)
    assert not problems, problems
