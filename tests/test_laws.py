"""Laws tying the all-platform tables to their single-platform questions, on the sf0.01 tables."""

from pyspark.sql import functions as F

from marquee.operators import additions, compare, counts, genres
from marquee.sources.readers import Tables
from tests.compare import spark_rows

PLATFORMS = ["netflix", "disney", "hulu", "vistaplay"]


def test_all_pairs_agree_with_two_platform_pairs(spark, sf_dir):
    t = Tables(spark, sf_dir)
    every = compare.common_titles_all_pairs(t.listings, t.platforms)
    for left, right in [("netflix", "disney"), ("netflix", "hulu"), ("disney", "hulu")]:
        one = every.where((F.col("left_platform") == left) & (F.col("right_platform") == right)).select(
            F.col("title").alias("left_title"), F.col("title").alias("right_title"), "left_date", "right_date"
        )
        assert spark_rows(one) == spark_rows(compare.common_titles(t.listings, left, right))


def test_pair_counts_agree_with_the_count_of_pairs(spark, sf_dir):
    t = Tables(spark, sf_dir)
    pairs = compare.common_title_count_by_pair(t.listings, t.platforms).collect()
    by_pair = {(r.left_platform, r.right_platform): r.n_pairs for r in pairs}
    for (left, right), n in by_pair.items():
        assert compare.common_title_count(t.listings, left, right).collect()[0].n == n


def test_fall_additions_equal_the_month_count(spark, sf_dir):
    listings = Tables(spark, sf_dir).listings
    fall = {r.platform: r.n for r in additions.season_additions(listings).where("season = 'fall'").collect()}
    for platform, n in fall.items():
        assert counts.count_by_months(listings, platform, (9, 10, 11)).collect()[0].n == n


def test_yearly_shares_equal_the_single_year_share(spark, sf_dir):
    listings = Tables(spark, sf_dir).listings
    rows = counts.year_share_by_year(listings).where("release_year IN (1999, 2019, 2020)").collect()
    assert rows
    for r in rows:
        assert counts.year_share(listings, r.platform, r.type, r.release_year).collect()[0].pct == r.pct


def test_per_platform_tables_equal_single_platform_questions(spark, sf_dir):
    t = Tables(spark, sf_dir)
    after = counts.released_after_by_platform(t.listings, t.platforms, 2019).collect()
    for r in after:
        assert counts.count_released_after(t.listings, r.platform, r.type, 2019).collect()[0].n == r.n
    every_genre = genres.genre_counts_by_platform(t.listings)
    every_top = genres.top_genres_by_platform(t.listings, 3)
    for platform in PLATFORMS:
        one = every_genre.where(F.col("platform") == platform).drop("platform")
        assert spark_rows(one) == spark_rows(genres.genre_counts(t.listings, platform))
        top = every_top.where(F.col("platform") == platform).select("rank", "genre", "n")
        assert spark_rows(top) == spark_rows(genres.top_genres(t.listings, platform, 3))


def test_type_counts_fit_inside_the_total(spark, sf_dir):
    t = Tables(spark, sf_dir)
    for r in counts.platform_type_counts(t.listings, t.platforms).collect():
        assert r.n_tv + r.n_movie <= r.n_total
    listings, platforms = t.listings, t.platforms
    total = sum(r.n for r in counts.compare_total(listings, platforms).collect())
    assert total == listings.join(platforms, listings.platform == platforms.code, "left_semi").count()
    assert sum(r.n for r in counts.yearly_release_counts(t.listings).collect()) == t.listings.count()


def test_trend_latest_share_equals_the_yearly_genre_share(spark, sf_dir):
    listings = Tables(spark, sf_dir).listings
    latest = {r.platform: r.y for r in listings.groupBy("platform").agg(F.max("release_year").alias("y")).collect()}
    shares = {
        (r.platform, r.genre): r.pct
        for r in genres.genre_share_by_year(listings).collect()
        if r.release_year == latest[r.platform]
    }
    trend = genres.genre_trend_by_year(listings, 1000, 3).collect()
    assert trend
    for r in trend:
        rounded = float(shares.get((r.platform, r.genre), 0))
        assert abs(r.latest_pct - rounded) <= 0.005 + 1e-9
