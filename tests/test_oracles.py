"""Every job with reference SQL returns what the SQL returns, on the smallest
scale and on the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from compare import diff, duck, duck_rows, spark_rows
from courtline.plans import jobs
from courtline.plans.oracles import ORACLES

_CONNECTIONS = {}


def _duck(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_root, dataset, name):
    folder = f"{data_root}/{dataset}"
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duck_rows(_duck(folder), ORACLES[name])
    assert diff(got, want) is None, diff(got, want)
