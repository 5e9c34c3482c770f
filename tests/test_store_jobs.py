"""Storing and exporting jobs against their reference SQL on the sf0.01 tables."""

import pytest

from marquee.plans import store_jobs
from tests.compare import assert_same

JOBS = sorted(n.lower()[: -len("_SQL")] for n in dir(store_jobs) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, sf_dir, duck, name):
    df = getattr(store_jobs, name)(spark, sf_dir)
    assert_same(df, duck, getattr(store_jobs, f"{name.upper()}_SQL"))
