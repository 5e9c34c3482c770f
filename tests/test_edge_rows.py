"""Operators on a small hand-made catalog with known answers (all rows are made up)."""

import datetime

import pytest
from pyspark.sql import functions as F

from marquee.operators import additions, compare, counts, forecast, genres, search
from marquee.plans.ingest import parse_lines
from marquee.schema import CATALOG_LINES_SCHEMA, LISTING_COLUMNS
from marquee.sources.storage import publish_view

LINES = [
    "e1,Movie,Paper Kites,Ana Roy|Bo Lin,P|Q,Peru,2020-10-10,2019,PG,90 min,Drama,one| two",
    "e2,Movie,Miner's Lamp,Bo Lin,P,Peru|Chile,2020-10-11,2019,PG,95 min,Drama|Family,x",
    "e3,TV Show,Paper Kites,,,,,2020,G,2 Seasons,Kids,x",
    "e4,Movie,\\N,\\N,P,Peru,2021-01-01,2019,R,80 min,\\N,x",
    'e5,Movie,"Wait, Please",Ana Roy,P,Peru,2021-03-04,2021,R,99 min,Comedy,x',
    "e6,TV Show",
    "show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,description",
]


@pytest.fixture(scope="module")
def catalog(spark):
    ts = datetime.datetime(2021, 1, 4)
    rows = [("exports/netflix/2021-01-04/t.csv", i + 1, line, "netflix", ts) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, CATALOG_LINES_SCHEMA)
    return parse_lines(lines).select(*LISTING_COLUMNS).cache()


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0]


def test_type_counts(catalog):
    assert one(counts.count_type(catalog, "netflix", "TV Show")) == 2
    assert one(counts.count_type(catalog, "netflix", "Movie")) == 4


def test_year_and_date_counts_skip_null_titles(catalog):
    assert one(counts.count_by_type_year(catalog, "netflix", "Movie", 2019)) == 2
    assert one(counts.count_added_after(catalog, "netflix", "Movie", "2020-10-10")) == 1
    assert one(counts.count_added_after(catalog, "netflix", "Movie", "2020-10-09")) == 2


def test_year_share_and_unknown_type(catalog):
    assert one(counts.year_share(catalog, "netflix", "Movie", 2019)) == 50.0
    assert one(counts.year_share(catalog, "netflix", "Tv", 2019)) is None


def test_genre_counts_keep_a_null_group_with_zero(catalog):
    got = {r.genre: r.n for r in genres.genre_counts(catalog, "netflix").collect()}
    assert got == {"Drama": 1, "Drama|Family": 1, "Kids": 1, "99 min": 1, "listed_in": 1, None: 0}


def test_top_genres_break_ties_by_code_point(catalog):
    got = [(r.rank, r.genre) for r in genres.top_genres(catalog, "netflix", 3).orderBy("rank").collect()]
    assert got == [(1, "99 min"), (2, "Drama"), (3, "Drama|Family")]


def test_director_lookup_is_exact_array_membership(catalog):
    assert sorted(r.show_id for r in search.search_director(catalog, "netflix", "Bo Lin").collect()) == ["e1", "e2"]
    assert search.search_director(catalog, "netflix", "Lin").count() == 0


def test_title_lookup_is_exact_and_literal(catalog):
    assert search.search_title(catalog, "netflix", "Miner's Lamp").count() == 1
    assert search.search_title(catalog, "netflix", "miner's lamp").count() == 0
    assert search.search_title(catalog, "netflix", "x' OR '1'='1").count() == 0


def test_self_join_multiplies_repeated_titles(catalog):
    pairs = compare.common_titles(catalog, "netflix", "netflix").collect()
    assert len(pairs) == 7
    assert sum(1 for p in pairs if p.left_title == "Paper Kites") == 4
    assert one(compare.common_title_count(catalog, "netflix", "netflix")) == 7


def test_empty_catalog_counts_zero(spark, catalog):
    platforms = spark.createDataFrame([(1, "netflix", "N"), (4, "vistaplay", "V")], "platform_id int, code string, label string")
    got = {r.platform: r.n for r in counts.compare_total(catalog, platforms).collect()}
    assert got == {"netflix": 7, "vistaplay": 0}
    got = [(r.platform, r.n) for r in counts.compare_counts(catalog, platforms, "TV Show", ["vistaplay", "netflix", "netflix"]).collect()]
    assert got == [("vistaplay", 0), ("netflix", 2), ("netflix", 2)]


def test_unknown_platform_is_rejected(spark, catalog):
    platforms = spark.createDataFrame([(1, "netflix", "N")], "platform_id int, code string, label string")
    for code in ("Netflix", "1", "hulu"):
        with pytest.raises(search.UnknownPlatformError):
            search.catalog_scan(catalog, platforms, code)


def test_named_view_replaces_the_earlier_definition(spark, catalog):
    publish_view(counts.count_by_type_year(catalog, "netflix", "Movie", 2018), "edge_view")
    publish_view(counts.count_by_type_year(catalog, "netflix", "Movie", 2019), "edge_view")
    assert one(spark.table("edge_view")) == 2


def test_avg_releases_divide_by_all_years(catalog):
    row = counts.avg_releases_per_year(catalog, "netflix", "Movie").collect()[0]
    # e5 was shifted by its quoted comma, so its year is NULL: three movies in the spans.
    assert row.avg_2018_2021 == 3 / 4 and row.avg_2019_2021 == 3 / 3 and row.avg_2019_2020 == 3 / 2


def test_fixed_projection_is_kept_as_given(spark, catalog):
    got = {(r.platform, r.release_year): r.pct for r in forecast.projection_fixed(catalog, forecast.fixed_lines(spark)).collect()}
    assert got == {("netflix", y): (y - 2004) / 1.01 for y in (2019, 2020)}


def test_fitted_projection_on_three_points(spark):
    rows = [("p", "TV Show", "t", y) for y, k in ((2019, 1), (2020, 2), (2021, 3)) for _ in range(k)] + [("p", "TV Show", None, 2000)] * 4
    df = spark.createDataFrame(rows, "platform string, type string, title string, release_year int")
    pct = forecast.projection_fitted(df, "TV Show", (2019, 2020, 2021), 2022).collect()[0].pct
    # Shares 10, 20, 30 percent of 10 rows: the line reaches 40 in 2022.
    assert pct == pytest.approx(40.0)


def test_half_up_rounding_on_the_exact_fraction(spark):
    df = spark.createDataFrame([("p", "T", "x", 1 if i < 23 else 2) for i in range(4000)], "platform string, type string, title string, release_year int")
    assert one(counts.year_share(df, "p", "T", 1)) == 0.58
    df = spark.createDataFrame([("p", "T", "x", 1)] + [("p", "T", "x", 2)] * 7, "platform string, type string, title string, release_year int")
    assert one(counts.year_share(df, "p", "T", 1)) == 12.5


def test_season_additions_cover_every_season(catalog):
    got = {r.season: r.n for r in additions.season_additions(catalog).collect()}
    assert got == {"spring": 0, "summer": 0, "fall": 2, "winter": 0}


def test_fuzzy_titles_on_made_up_catalogs(spark):
    import unicodedata

    platforms = spark.createDataFrame([(1, "a", "A"), (2, "b", "B")], "platform_id int, code string, label string")
    nfd = unicodedata.normalize("NFD", "Crème Brûlée")
    rows = [
        ("a", "Crème Brûlée", None), ("b", nfd, None),
        ("a", "RADIANT CASTLE", None), ("b", "Radiant Castle ", None),
        ("a", '"Wait', [" Please\""]), ("b", "Wait, Please", None),
        ("a", '"Lonely', [" Again\""]), ("b", "Lonely", None),
        ("a", "Same", None), ("b", "Same", None), ("b", "Same", None),
        ("a", "Only Here", None),
    ]
    df = spark.createDataFrame(rows, "platform string, title string, director array<string>").withColumn(
        "cast", F.lit(None).cast("array<string>")
    ).withColumn("country", F.lit(None).cast("array<string>"))
    got = {(r.left_title, r.right_title): (r.match, r.left_rows, r.right_rows)
           for r in compare.fuzzy_common_titles(df, platforms).collect()}
    assert got == {
        ("Crème Brûlée", nfd): ("normalized", 1, 1),
        ("RADIANT CASTLE", "Radiant Castle "): ("normalized", 1, 1),
        ('"Wait', "Wait, Please"): ("cut_off", 1, 1),
        ('"Lonely', "Lonely"): ("cut_off_prefix", 1, 1),
        ("Same", "Same"): ("exact", 1, 2),
    }
