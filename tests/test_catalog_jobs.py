"""Each catalog job against its reference SQL on the sf0.01 tables."""

import pytest

from marquee.plans import catalog_jobs
from tests.compare import assert_same

JOBS = [
    name.lower()[: -len("_SQL")]
    for name in dir(catalog_jobs)
    if name.endswith("_SQL") and not name.startswith("_")
]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf_dir, duck, name):
    df = getattr(catalog_jobs, name)(spark, sf_dir)
    assert_same(df, duck, getattr(catalog_jobs, f"{name.upper()}_SQL"))


def test_preview_returns_the_first_show_ids(spark, sf_dir, duck):
    got = sorted(r.show_id or "￿" for r in catalog_jobs.preview(spark, sf_dir).collect())
    want = sorted(
        r[0] or "￿"
        for r in duck.execute(
            "SELECT show_id FROM listings WHERE platform = 'netflix' ORDER BY show_id NULLS LAST LIMIT 20"
        ).fetchall()
    )
    assert len(got) == 20 and got == want
