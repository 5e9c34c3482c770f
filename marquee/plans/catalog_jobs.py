"""Jobs over the stored catalogs (``listings``) and the platforms dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import additions, compare, counts, forecast, genres, search
from marquee.schema import MOVIE, TV_SHOW
from marquee.sources.readers import Tables

DEFAULT_PLATFORM = "netflix"
DEFAULT_OTHER_PLATFORM = "disney"
DEFAULT_YEAR = 2019
DEFAULT_DATE = "2020-10-10"
HOT_TITLE = "Harbor of Quiet Engines"

_CATALOG_COLUMNS_SQL = (
    'platform, show_id, type, title, director, "cast", country, date_added, release_year, rating, '
    "duration, listed_in, description"
)


GENRE_COUNTS_SQL = """
SELECT listed_in AS genre, count(listed_in) AS n
FROM listings WHERE platform = 'netflix' GROUP BY listed_in
"""


def genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each whole genre string occurs in netflix's catalog."""
    return genres.genre_counts(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM)


COUNT_BY_TYPE_YEAR_SQL = """
SELECT count(title) AS n FROM listings
WHERE platform = 'netflix' AND type = 'Movie' AND release_year = 2019
"""


def count_by_type_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Netflix movies released in 2019 with a title."""
    return counts.count_by_type_year(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, MOVIE, DEFAULT_YEAR)


COUNT_ADDED_AFTER_SQL = """
SELECT count(title) AS n FROM listings
WHERE platform = 'netflix' AND type = 'Movie' AND date_added > DATE '2020-10-10'
"""


def count_added_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Netflix movies with a title added after 2020-10-10."""
    return counts.count_added_after(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, MOVIE, DEFAULT_DATE)


YEAR_SHARE_SQL = """
SELECT CASE WHEN count(*) > 0 THEN
  ((20000 * count(title) FILTER (WHERE release_year = 2019) + count(*)) // (2 * count(*))) / 100.0
END AS pct
FROM listings WHERE platform = 'netflix' AND type = 'TV Show'
"""


def year_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of netflix's TV shows released in 2019."""
    return counts.year_share(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, TV_SHOW, DEFAULT_YEAR)


COMPARE_TOTAL_SQL = """
SELECT p.code AS platform, count(l.platform) AS n
FROM platforms p LEFT JOIN listings l ON l.platform = p.code GROUP BY p.code
"""


def compare_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every platform, empty platforms included."""
    t = Tables(spark, tables_dir)
    return counts.compare_total(t.listings, t.platforms)


COUNT_RELEASED_AFTER_SQL = """
SELECT count(title) AS n FROM listings
WHERE platform = 'netflix' AND type = 'Movie' AND release_year > 2019
"""


def count_released_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Netflix movies with a title released after 2019."""
    return counts.count_released_after(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, MOVIE, DEFAULT_YEAR)


AVG_RELEASES_PER_YEAR_SQL = """
SELECT count(*) FILTER (WHERE release_year BETWEEN 2018 AND 2021) / 4.0 AS avg_2018_2021,
       count(*) FILTER (WHERE release_year BETWEEN 2019 AND 2021) / 3.0 AS avg_2019_2021,
       count(*) FILTER (WHERE release_year BETWEEN 2019 AND 2020) / 2.0 AS avg_2019_2020
FROM listings WHERE platform = 'netflix' AND type = 'Movie'
"""


def avg_releases_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average yearly number of netflix movies over 2018-2021, 2019-2021 and 2019-2020."""
    return counts.avg_releases_per_year(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, MOVIE)


COUNT_BY_MONTHS_SQL = """
SELECT count(title) AS n FROM listings
WHERE platform = 'netflix' AND month(date_added) IN (9, 10, 11)
"""


def count_by_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Netflix titles added in the fall (September to November) of any year."""
    return counts.count_by_months(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, (9, 10, 11))


PROJECTION_FIXED_SQL = """
SELECT DISTINCT l.platform, l.release_year,
       (l.release_year + m.shift) / CAST(m.divisor AS DOUBLE) AS pct
FROM listings l
JOIN (VALUES ('netflix', -2004, 1.01), ('hulu', 2016, 0.306), ('disney', -2003, 1.75)) m(platform, shift, divisor)
  ON l.platform = m.platform
WHERE l.release_year IS NOT NULL
"""


def projection_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every platform and release year scored with the platform's fixed TV-show line."""
    return forecast.projection_fixed(Tables(spark, tables_dir).listings, forecast.fixed_lines(spark))


PROJECTION_FITTED_SQL = """
SELECT platform, regr_intercept(p, y) + regr_slope(p, y) * 2022 AS pct
FROM (
  SELECT platform, y, 100.0 * count(title) FILTER (WHERE release_year = y) / count(*) AS p
  FROM listings, (VALUES (2019), (2020), (2021)) r(y)
  WHERE type = 'TV Show' GROUP BY platform, y
) GROUP BY platform
"""


def projection_fitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each platform's TV-show share in 2022, from a line fitted through 2019-2021."""
    return forecast.projection_fitted(Tables(spark, tables_dir).listings, TV_SHOW, forecast.FIT_YEARS, 2022)


COMMON_TITLE_COUNT_SQL = """
SELECT count(*) AS n FROM listings a JOIN listings b ON a.title = b.title
WHERE a.platform = 'netflix' AND b.platform = 'disney'
"""


def common_title_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title-matched row pairs between netflix and disney, counted without listing them."""
    return compare.common_title_count(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, DEFAULT_OTHER_PLATFORM)


COMMON_TITLES_ALL_PAIRS_SQL = """
SELECT a.platform AS left_platform, b.platform AS right_platform, a.title,
       a.show_id AS left_show_id, b.show_id AS right_show_id,
       a.date_added AS left_date, b.date_added AS right_date
FROM listings a JOIN platforms pa ON a.platform = pa.code
JOIN listings b ON a.title = b.title
JOIN platforms pb ON b.platform = pb.code
WHERE pa.platform_id < pb.platform_id
"""


def common_titles_all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title-matched row pairs for every pair of different platforms, in one job."""
    t = Tables(spark, tables_dir)
    return compare.common_titles_all_pairs(t.listings, t.platforms)


COMMON_TITLE_COUNT_BY_PAIR_SQL = """
WITH pairs AS (
  SELECT a.code AS left_platform, b.code AS right_platform
  FROM platforms a JOIN platforms b ON a.platform_id < b.platform_id
), c AS (
  SELECT platform, title, count(*) AS n FROM listings WHERE title IS NOT NULL GROUP BY platform, title
), s AS (
  SELECT l.platform AS left_platform, r.platform AS right_platform,
         sum(l.n * r.n) AS n_pairs, count(*) AS n_titles
  FROM c l JOIN c r ON l.title = r.title GROUP BY 1, 2
)
SELECT p.left_platform, p.right_platform,
       CAST(coalesce(s.n_pairs, 0) AS BIGINT) AS n_pairs, coalesce(s.n_titles, 0) AS n_titles
FROM pairs p LEFT JOIN s USING (left_platform, right_platform)
"""


def common_title_count_by_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row pairs and distinct titles shared by every pair of different platforms."""
    t = Tables(spark, tables_dir)
    return compare.common_title_count_by_pair(t.listings, t.platforms)


COMMON_TV_SHOWS_SQL = """
SELECT a.title AS left_title, b.title AS right_title, a.date_added AS left_date, b.date_added AS right_date
FROM listings a JOIN listings b ON a.title = b.title
WHERE a.platform = 'netflix' AND b.platform = 'disney' AND a.type = 'TV Show' AND b.type = 'TV Show'
"""


def common_tv_shows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TV shows netflix and disney share, with the date each added it."""
    return compare.common_tv_shows(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, DEFAULT_OTHER_PLATFORM)


TITLE_PLATFORM_PRESENCE_SQL = """
SELECT title, list_sort(list(DISTINCT platform)) AS platforms, count(*) AS n_rows
FROM listings WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT platform) >= 2
"""


def title_platform_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles on two or more platforms, which platforms carry them and how often."""
    return compare.title_platform_presence(Tables(spark, tables_dir).listings)


PLATFORM_TYPE_COUNTS_SQL = """
SELECT p.code AS platform,
       count(*) FILTER (WHERE l.type = 'TV Show') AS n_tv,
       count(*) FILTER (WHERE l.type = 'Movie') AS n_movie,
       count(l.platform) AS n_total
FROM platforms p LEFT JOIN listings l ON l.platform = p.code GROUP BY p.code
"""


def platform_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TV-show, movie and total counts of every platform in one table."""
    t = Tables(spark, tables_dir)
    return counts.platform_type_counts(t.listings, t.platforms)


GENRE_COUNTS_BY_PLATFORM_SQL = """
SELECT platform, listed_in AS genre, count(listed_in) AS n FROM listings GROUP BY platform, listed_in
"""


def genre_counts_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every whole genre string on every platform."""
    return genres.genre_counts_by_platform(Tables(spark, tables_dir).listings)


TOP_GENRES_BY_PLATFORM_SQL = """
SELECT platform, rank, genre, n FROM (
  SELECT platform, genre, n,
         CAST(row_number() OVER (PARTITION BY platform ORDER BY n DESC, genre ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT platform, listed_in AS genre, count(listed_in) AS n FROM listings GROUP BY platform, listed_in)
) WHERE rank <= 3
"""


def top_genres_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent genre strings of every platform."""
    return genres.top_genres_by_platform(Tables(spark, tables_dir).listings, 3)


YEARLY_RELEASE_COUNTS_SQL = """
SELECT platform, type, release_year, count(*) AS n, count(title) AS n_titles
FROM listings GROUP BY platform, type, release_year
"""


def yearly_release_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and titled rows per platform, type and release year."""
    return counts.yearly_release_counts(Tables(spark, tables_dir).listings)


YEAR_SHARE_BY_YEAR_SQL = """
WITH y AS (
  SELECT platform, type, release_year, count(title) AS num,
         sum(count(*)) OVER (PARTITION BY platform, type) AS den
  FROM listings WHERE type IN ('TV Show', 'Movie') GROUP BY platform, type, release_year
)
SELECT platform, type, release_year, ((20000 * num + den) // (2 * den)) / 100.0 AS pct
FROM y WHERE release_year IS NOT NULL
"""


def year_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly release share of each content type on each platform."""
    return counts.year_share_by_year(Tables(spark, tables_dir).listings)


ADDITIONS_BY_MONTH_SQL = """
SELECT platform, CAST(date_trunc('month', date_added) AS DATE) AS month, count(title) AS n
FROM listings WHERE date_added IS NOT NULL GROUP BY 1, 2
"""


def additions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles each platform added per calendar month."""
    return additions.additions_by_month(Tables(spark, tables_dir).listings)


SEASON_ADDITIONS_SQL = """
WITH s(season, m) AS (VALUES ('spring', 3), ('spring', 4), ('spring', 5), ('summer', 6), ('summer', 7),
  ('summer', 8), ('fall', 9), ('fall', 10), ('fall', 11), ('winter', 12), ('winter', 1), ('winter', 2)),
p AS (SELECT DISTINCT platform FROM listings),
c AS (SELECT platform, month(date_added) AS m, count(title) AS n FROM listings
      WHERE date_added IS NOT NULL GROUP BY 1, 2)
SELECT p.platform, s.season, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n
FROM p CROSS JOIN s LEFT JOIN c ON c.platform = p.platform AND c.m = s.m
GROUP BY p.platform, s.season
"""


def season_additions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles each platform added in each season, over all years."""
    return additions.season_additions(Tables(spark, tables_dir).listings)


TRENDING_GENRES_BY_MONTH_SQL = """
SELECT platform, month, rank, genre, n FROM (
  SELECT platform, month, genre, n,
         CAST(row_number() OVER (PARTITION BY platform, month ORDER BY n DESC, genre) AS INTEGER) AS rank
  FROM (SELECT platform, CAST(date_trunc('month', date_added) AS DATE) AS month, listed_in AS genre,
               count(*) AS n
        FROM listings WHERE date_added IS NOT NULL AND listed_in IS NOT NULL GROUP BY 1, 2, 3)
) WHERE rank <= 3
"""


def trending_genres_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top three genres among titles each platform added in each month."""
    return genres.trending_genres_by_month(Tables(spark, tables_dir).listings, 3)


PLATFORM_SUMMARY_SQL = """
WITH s AS (
  SELECT platform, count(*) AS n_total,
         count(*) FILTER (WHERE type = 'TV Show') AS n_tv, count(*) FILTER (WHERE type = 'Movie') AS n_movie,
         count(DISTINCT title) AS n_distinct_titles, min(date_added) AS first_added, max(date_added) AS last_added
  FROM listings GROUP BY platform
), g AS (
  SELECT platform, listed_in, row_number() OVER (PARTITION BY platform ORDER BY count(*) DESC, listed_in) AS r
  FROM listings WHERE listed_in IS NOT NULL GROUP BY platform, listed_in
)
SELECT p.code AS platform, coalesce(s.n_total, 0) AS n_total, coalesce(s.n_tv, 0) AS n_tv,
       coalesce(s.n_movie, 0) AS n_movie, coalesce(s.n_distinct_titles, 0) AS n_distinct_titles,
       g.listed_in AS top_genre, s.first_added, s.last_added
FROM platforms p LEFT JOIN s ON s.platform = p.code LEFT JOIN g ON g.platform = p.code AND g.r = 1
"""


def platform_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per platform."""
    t = Tables(spark, tables_dir)
    return counts.platform_summary(t.listings, t.platforms)


RELEASED_AFTER_BY_PLATFORM_SQL = """
SELECT p.code AS platform, t.type,
       count(l.title) FILTER (WHERE l.type = t.type AND l.release_year > 2019) AS n
FROM platforms p CROSS JOIN (VALUES ('TV Show'), ('Movie')) t(type)
LEFT JOIN listings l ON l.platform = p.code
GROUP BY p.code, t.type
"""


def released_after_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles released after 2019 for every platform and content type."""
    t = Tables(spark, tables_dir)
    return counts.released_after_by_platform(t.listings, t.platforms, DEFAULT_YEAR)


SEARCH_TITLE_SQL = f"""
SELECT {_CATALOG_COLUMNS_SQL} FROM listings
WHERE platform = 'netflix' AND title = 'Harbor of Quiet Engines'
"""


def search_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Netflix rows titled exactly 'Harbor of Quiet Engines'."""
    return search.search_title(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, HOT_TITLE)


SEARCH_YEAR_SQL = f"""
SELECT {_CATALOG_COLUMNS_SQL} FROM listings WHERE platform = 'netflix' AND release_year = 2019
"""


def search_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Netflix rows released in 2019."""
    return search.search_year(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, DEFAULT_YEAR)


SEARCH_DIRECTOR_SQL = f"""
WITH d AS (SELECT unnest(director) AS name FROM listings WHERE platform = 'netflix'),
top AS (SELECT name FROM d WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, name LIMIT 1)
SELECT {_CATALOG_COLUMNS_SQL} FROM listings
WHERE platform = 'netflix' AND list_contains(director, (SELECT name FROM top))
"""


def search_director(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Netflix rows crediting netflix's most frequent director."""
    return search.search_top_director(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM)


TITLES_RELEASED_AFTER_SQL = """
SELECT title FROM listings WHERE platform = 'netflix' AND release_year > 2019
"""


def titles_released_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles of netflix rows released after 2019, duplicates kept."""
    return search.titles_released_after(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, DEFAULT_YEAR)


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 netflix rows by show_id."""
    return search.preview(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, 20)


CATALOG_SCAN_SQL = f"SELECT {_CATALOG_COLUMNS_SQL} FROM listings WHERE platform = 'netflix'"


def catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every netflix row, after checking the code against the platforms table."""
    t = Tables(spark, tables_dir)
    return search.catalog_scan(t.listings, t.platforms, DEFAULT_PLATFORM)


SHARE_FORECAST_GRID_SQL = """
WITH g AS (
  SELECT p.code AS platform, t.type, y.y
  FROM platforms p CROSS JOIN (VALUES ('TV Show'), ('Movie')) t(type) CROSS JOIN (VALUES (2019), (2020), (2021)) y(y)
), s AS (
  SELECT g.platform, g.type, g.y,
         100.0 * count(l.title) FILTER (WHERE l.release_year = g.y) / nullif(count(l.platform), 0) AS p
  FROM g LEFT JOIN listings l ON l.platform = g.platform AND l.type = g.type
  GROUP BY 1, 2, 3
), f AS (
  SELECT platform, type, regr_slope(p, y) AS b, regr_intercept(p, y) AS a FROM s GROUP BY 1, 2
)
SELECT platform, type, t AS target_year, a + b * t AS pct
FROM f CROSS JOIN (VALUES (2022), (2023), (2024), (2025)) tt(t)
"""


def share_forecast_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted shares for every platform, both types and target years 2022-2025."""
    t = Tables(spark, tables_dir)
    return forecast.share_forecast_grid(t.listings, t.platforms)


COUNT_TV_SHOWS_SQL = "SELECT count(*) AS n FROM listings WHERE platform = 'netflix' AND type = 'TV Show'"


def count_tv_shows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Netflix rows of type 'TV Show', NULL titles included."""
    return counts.count_type(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, TV_SHOW)


COUNT_MOVIES_SQL = "SELECT count(*) AS n FROM listings WHERE platform = 'netflix' AND type = 'Movie'"


def count_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Netflix rows of type 'Movie', NULL titles included."""
    return counts.count_type(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, MOVIE)


COMPARE_TV_SHOWS_SQL = """
SELECT p.code AS platform, count(l.platform) AS n
FROM platforms p LEFT JOIN listings l ON l.platform = p.code AND l.type = 'TV Show'
WHERE p.code IN ('netflix', 'disney') GROUP BY p.code
"""


def compare_tv_shows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TV-show counts of netflix and disney side by side, no winner named."""
    t = Tables(spark, tables_dir)
    return counts.compare_counts(t.listings, t.platforms, TV_SHOW, [DEFAULT_PLATFORM, DEFAULT_OTHER_PLATFORM])


COMPARE_MOVIES_SQL = COMPARE_TV_SHOWS_SQL.replace("'TV Show'", "'Movie'")


def compare_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie counts of netflix and disney side by side, no winner named."""
    t = Tables(spark, tables_dir)
    return counts.compare_counts(t.listings, t.platforms, MOVIE, [DEFAULT_PLATFORM, DEFAULT_OTHER_PLATFORM])


TOP_GENRES_SQL = """
SELECT rank, genre, n FROM (
  SELECT genre, n, CAST(row_number() OVER (ORDER BY n DESC, genre ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT listed_in AS genre, count(listed_in) AS n FROM listings WHERE platform = 'netflix' GROUP BY 1)
) WHERE rank <= 3
"""


def top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Netflix's three most frequent genre strings."""
    return genres.top_genres(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, 3)


COMMON_TITLES_SQL = """
SELECT a.title AS left_title, b.title AS right_title, a.date_added AS left_date, b.date_added AS right_date
FROM listings a JOIN listings b ON a.title = b.title WHERE a.platform = 'netflix' AND b.platform = 'disney'
"""


def common_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title-matched row pairs of netflix and disney with the date each added the title."""
    return compare.common_titles(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, DEFAULT_OTHER_PLATFORM)


DIRECTOR_COUNTS_SQL = """
SELECT platform, d AS director, count(*) AS n
FROM (SELECT platform, unnest(list_distinct(director)) AS d FROM listings) WHERE d IS NOT NULL GROUP BY 1, 2
"""


def director_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows crediting each director on each platform."""
    return search.director_counts(Tables(spark, tables_dir).listings)


GENRE_SHARE_BY_YEAR_SQL = """
WITH t AS (SELECT platform, release_year, count(*) AS den FROM listings WHERE release_year IS NOT NULL GROUP BY 1, 2),
g AS (SELECT platform, release_year, listed_in AS genre, count(*) AS n FROM listings
      WHERE release_year IS NOT NULL AND listed_in IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.platform, g.release_year, g.genre, g.n, ((20000 * g.n + t.den) // (2 * t.den)) / 100.0 AS pct
FROM g JOIN t USING (platform, release_year)
"""


def genre_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre string's share of every platform's releases per year."""
    return genres.genre_share_by_year(Tables(spark, tables_dir).listings)


GENRE_TREND_BY_YEAR_SQL = """
WITH d AS (SELECT * FROM listings WHERE release_year IS NOT NULL),
l AS (SELECT platform, max(release_year) AS latest FROM d GROUP BY 1),
r AS (SELECT d.*, l.latest FROM d JOIN l USING (platform) WHERE d.release_year > l.latest - 3),
t AS (SELECT platform, release_year, count(*) AS den FROM r GROUP BY 1, 2),
g AS (SELECT platform, release_year, latest, listed_in AS genre, count(*) AS n FROM r
      WHERE listed_in IS NOT NULL GROUP BY 1, 2, 3, 4),
s AS (SELECT g.platform, g.genre, g.release_year - g.latest + 2 AS x, CAST(g.n AS DOUBLE) * 100.0 / t.den AS p
      FROM g JOIN t USING (platform, release_year)),
tr AS (SELECT platform, genre, sum((x - 1) * p) / 2.0 AS slope,
              sum(CASE WHEN x = 2 THEN p ELSE 0.0 END) AS latest_pct FROM s GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY platform ORDER BY slope DESC, genre ASC NULLS LAST) AS rank FROM tr)
SELECT platform, rank, genre, slope, latest_pct FROM k WHERE rank <= 3
"""


def genre_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform, the three genres whose yearly share rose most over its last three release
    years."""
    return genres.genre_trend_by_year(Tables(spark, tables_dir).listings, 3, 3)


PROJECTION_BACKTEST_SQL = """
WITH c AS (
  SELECT platform, release_year AS y, count(title) AS c, sum(count(*)) OVER (PARTITION BY platform) AS n
  FROM listings WHERE type = 'TV Show' GROUP BY platform, release_year
), p AS (SELECT platform, y, 100.0 * c / n AS p FROM c WHERE y IS NOT NULL),
r AS (
  SELECT t.platform, t.y, any_value(t.p) AS actual, b.k, coalesce(any_value(q.p), 0) AS q
  FROM p t CROSS JOIN (VALUES (1), (2), (3)) b(k) LEFT JOIN p q ON q.platform = t.platform AND q.y = t.y - b.k
  GROUP BY t.platform, t.y, b.k
)
SELECT platform, y AS release_year, any_value(actual) AS actual_pct,
  regr_intercept(q, -k) AS fitted_pct,
  CASE platform WHEN 'netflix' THEN (y - 2004) / 1.01 WHEN 'hulu' THEN (y + 2016) / 0.306 WHEN 'disney' THEN (y - 2003) / 1.75 END AS fixed_pct
FROM r GROUP BY platform, y
"""


def projection_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's TV-show share next to what the fixed and the three-year line would have said."""
    return forecast.projection_backtest(Tables(spark, tables_dir).listings, forecast.fixed_lines(spark))
