"""Genre trend over the last release years against a plain-Python computation (all rows are made up)."""

from collections import Counter, defaultdict

import pytest

from marquee.operators import genres

# platform, release_year, listed_in; repeated rows, a NULL genre, a NULL year, a year missing
# inside the window for one platform, a genre seen only in the middle year and a slope tie.
ROWS = (
    [("a", 2019, "Drama")] * 2
    + [("a", 2019, "Comedy")] * 2
    + [("a", 2020, "Kids")]
    + [("a", 2020, None)]
    + [("a", 2021, "Drama")] * 3
    + [("a", 2021, "Comedy")]
    + [("a", None, "Horror")] * 5
    + [("a", 2010, "Horror")] * 4
    + [("b", 2018, "News"), ("b", 2020, "News"), ("b", 2020, "Sports")]
    + [("b", 2020, "Art"), ("b", 2018, "Art"), ("b", 2018, "Zoo")]
    + [("c", 1999, None)]
)


def brute_force(rows, k, span):
    by_platform = defaultdict(list)
    for platform, year, genre in rows:
        if year is not None:
            by_platform[platform].append((year, genre))
    out = []
    for platform, items in by_platform.items():
        latest = max(y for y, _ in items)
        years = list(range(latest - span + 1, latest + 1))
        totals = Counter(y for y, _ in items if y in years)
        counts = Counter((y, g) for y, g in items if y in years and g is not None)
        mean = sum(range(span)) / span
        sxx = sum((x - mean) ** 2 for x in range(span))
        trend = []
        for genre in {g for _, g in counts}:
            shares = [100.0 * counts[(y, genre)] / totals[y] if totals[y] else 0.0 for y in years]
            slope = sum((x - mean) * p for x, p in enumerate(shares)) / sxx
            trend.append((-slope, genre, shares[-1]))
        for rank, (neg, genre, last) in enumerate(sorted(trend)[:k], start=1):
            out.append((platform, rank, genre, -neg, last))
    return sorted(out)


@pytest.mark.parametrize("k,span", [(3, 3), (2, 2), (5, 4)])
def test_trend_matches_brute_force(spark, k, span):
    df = spark.createDataFrame(ROWS, "platform string, release_year int, listed_in string")
    got = sorted(tuple(r) for r in genres.genre_trend_by_year(df, k, span).collect())
    want = brute_force(ROWS, k, span)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    for g, w in zip(got, want):
        assert g[3] == pytest.approx(w[3]) and g[4] == pytest.approx(w[4])


def test_trend_known_values(spark):
    df = spark.createDataFrame(ROWS, "platform string, release_year int, listed_in string")
    rows = {(r.platform, r.genre): r for r in genres.genre_trend_by_year(df, 3, 3).collect()}
    # Drama: 50% of 2019, 75% of 2021 -> slope 12.5 points a year; the NULL genre still counts
    # in 2020's total, and rows without a year or before the window are left out.
    assert rows[("a", "Drama")].rank == 1 and rows[("a", "Drama")].slope == pytest.approx(12.5)
    assert rows[("a", "Drama")].latest_pct == pytest.approx(75.0)
    # 2019 is missing for b, so it counts as 0 for every genre; Art and News tie at slope 0 and
    # Art goes first by name, behind Sports, which only appears in 2020.
    assert rows[("b", "News")].slope == rows[("b", "Art")].slope == 0.0
    assert (rows[("b", "Sports")].rank, rows[("b", "Art")].rank, rows[("b", "News")].rank) == (1, 2, 3)
    assert ("a", "Horror") not in rows and all(p != "c" for p, _ in rows)
