"""Every query with reference SQL returns exactly what the SQL returns (as multisets), at two sizes."""

import os

import pytest

from ledgerline.plans import gold, landing, monitor, pipelines, quality, reports, streams, workbooks
from ledgerline.plans.oracle import load_all
from oracle_compare import compare, duck

MODULES = [gold, landing, monitor, pipelines, quality, reports, streams, workbooks]
SQL = load_all()


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def data_dir(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables under TEST_DATA_DIR")
    return path


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, name):
    ok, msg = compare(job(name)(spark, data_dir), SQL[name], data_dir, duck(data_dir))
    assert ok, msg
