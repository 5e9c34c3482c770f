"""Every job with reference SQL also agrees on the odd tables: nulls, repeats and repeated keys."""

import os

import pytest

from marquee.plans import catalog_jobs, ingest_jobs, request_jobs, store_jobs
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

MODULES = [catalog_jobs, ingest_jobs, request_jobs, store_jobs]
CASES = sorted(
    (m.__name__.rsplit(".", 1)[1], n.lower()[: -len("_SQL")])
    for m in MODULES
    for n in dir(m)
    if n.endswith("_SQL") and not n.startswith("_")
)


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("module, name", CASES)
def test_job_matches_sql_on_odd_tables(spark, odd_dir, odd_duck, module, name):
    m = {x.__name__.rsplit(".", 1)[1]: x for x in MODULES}[module]
    assert_same(getattr(m, name)(spark, odd_dir), odd_duck, getattr(m, f"{name.upper()}_SQL"))
