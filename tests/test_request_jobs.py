"""Console-request jobs against their reference SQL on the sf0.01 tables."""

import pytest

from marquee.plans import request_jobs
from tests.compare import assert_same

JOBS = sorted(n.lower()[: -len("_SQL")] for n in dir(request_jobs) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, sf_dir, duck, name):
    df = getattr(request_jobs, name)(spark, sf_dir)
    assert_same(df, duck, getattr(request_jobs, f"{name.upper()}_SQL"))
