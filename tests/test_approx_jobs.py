"""Estimates within their stated error of the exact values; fuzzy matches contain exact ones."""

import math
import os

import pytest

from marquee.plans import approx_jobs, catalog_jobs
from tests.conftest import data_root, duck_for


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = os.path.join(data_root(), request.param)
    return folder, duck_for(folder)


def test_distinct_titles_within_five_percent(spark, tables):
    sf_dir, duck = tables
    exact = dict(duck.execute(approx_jobs.APPROX_DISTINCT_TITLES_EXACT_SQL).fetchall())
    got = {r.platform: r.n_titles_est for r in approx_jobs.approx_distinct_titles(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= 0.05 * n


def test_top_genres_within_bounds(spark, tables):
    sf_dir, duck = tables
    exact = {}
    for platform, genre, n, r in duck.execute(approx_jobs.APPROX_TOP_GENRES_EXACT_SQL).fetchall():
        exact.setdefault(platform, {})[genre] = (n, r)
    rows = approx_jobs.approx_top_genres(spark, sf_dir).collect()
    by_platform = {}
    for row in rows:
        by_platform.setdefault(row.platform, []).append(row)
    for platform, genres in exact.items():
        r = next(iter(genres.values()))[1]
        third = sorted((n for n, _ in genres.values()), reverse=True)[:3][-1]
        got = sorted(by_platform[platform], key=lambda x: x.rank)
        assert [g.rank for g in got] == list(range(1, min(3, len(genres)) + 1))
        for g in got:
            assert abs(g.n_est - genres[g.genre][0]) <= 0.01 * r
            assert genres[g.genre][0] >= third - 0.02 * r
        reported = {g.genre for g in got}
        for genre, (n, _) in genres.items():
            if n > third + 0.02 * r:
                assert genre in reported


def test_sampled_share_within_bound(spark, tables):
    sf_dir, duck = tables
    p, den = duck.execute(approx_jobs.SAMPLED_YEAR_SHARE_EXACT_SQL).fetchone()
    est = approx_jobs.sampled_year_share(spark, sf_dir).collect()[0].pct_est
    assert est is not None
    assert abs(est - float(p)) <= 400 * math.sqrt(0.25 / (0.1 * den))


def test_shared_titles_within_two_percent(spark, tables):
    sf_dir, duck = tables
    exact = {(a, b): (n, u) for a, b, n, u in duck.execute(approx_jobs.APPROX_SHARED_TITLES_EXACT_SQL).fetchall()}
    got = {(r.left_platform, r.right_platform): r.n_titles_est for r in approx_jobs.approx_shared_titles(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for key, (n, union) in exact.items():
        assert got[key] >= 0
        assert abs(got[key] - n) <= 0.02 * union


def test_fuzzy_matches_include_every_exact_shared_title(spark, tables):
    sf_dir, duck = tables
    rows = approx_jobs.fuzzy_common_titles(spark, sf_dir).collect()
    exact = {(r.left_platform, r.right_platform, r.left_title) for r in rows if r.match == "exact"}
    shared = catalog_jobs.common_title_count_by_pair(spark, sf_dir).collect()
    for r in shared:
        assert sum(1 for e in exact if e[:2] == (r.left_platform, r.right_platform)) == r.n_titles
    assert any(r.match == "normalized" for r in rows)
