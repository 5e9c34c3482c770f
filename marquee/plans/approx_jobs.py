"""Jobs that estimate instead of counting exactly, and those that match names and descriptions despite differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import approx, compare, plots, suggestions
from marquee.plans.catalog_jobs import DEFAULT_PLATFORM, DEFAULT_YEAR
from marquee.schema import TV_SHOW
from marquee.sources.readers import Tables

# Exact values the estimates are checked against.
APPROX_DISTINCT_TITLES_EXACT_SQL = """
SELECT platform, count(DISTINCT title) AS n_titles FROM listings GROUP BY platform
"""

APPROX_TOP_GENRES_EXACT_SQL = """
SELECT platform, listed_in AS genre, count(*) AS n, sum(count(*)) OVER (PARTITION BY platform) AS r
FROM listings WHERE listed_in IS NOT NULL GROUP BY platform, listed_in
"""

SAMPLED_YEAR_SHARE_EXACT_SQL = """
SELECT 100.0 * count(title) FILTER (WHERE release_year = 2019) / count(*) AS p, count(*) AS den
FROM listings WHERE platform = 'netflix' AND type = 'TV Show'
"""

APPROX_SHARED_TITLES_EXACT_SQL = """
WITH t AS (SELECT DISTINCT platform, title FROM listings WHERE title IS NOT NULL)
SELECT a.code AS left_platform, b.code AS right_platform,
  (SELECT count(*) FROM t x JOIN t y ON x.title = y.title WHERE x.platform = a.code AND y.platform = b.code) AS n_titles,
  (SELECT count(DISTINCT title) FROM t WHERE platform IN (a.code, b.code)) AS n_union
FROM platforms a JOIN platforms b ON a.platform_id < b.platform_id
"""


def approx_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct titles of every platform."""
    return approx.approx_distinct_titles(Tables(spark, tables_dir).listings)


def approx_top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated three most frequent genres of every platform."""
    return approx.approx_top_genres(Tables(spark, tables_dir).listings, 3)


def sampled_year_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Netflix's 2019 TV-show share estimated from a 10% sample."""
    return approx.sampled_year_share(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, TV_SHOW, DEFAULT_YEAR, 0.1)


def approx_shared_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct titles shared by every pair of platforms, from theta sketches."""
    t = Tables(spark, tables_dir)
    return approx.approx_shared_titles(t.listings, t.platforms)


def fuzzy_common_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles of the same work on two platforms despite case, spacing, Unicode or cut quotes."""
    t = Tables(spark, tables_dir)
    return compare.fuzzy_common_titles(t.listings, t.platforms)


def missed_lookup_help(spark: SparkSession, tables_dir: str, max_distance: int = 1) -> DataFrame:
    """For every title or director not found: who else has it, and what was probably meant."""
    t = Tables(spark, tables_dir)
    return suggestions.missed_lookup_help(t.search_requests, t.platforms, t.listings, max_distance)


PLOT_SEARCH_SQL = """
WITH p AS (SELECT DISTINCT platform, show_id, title, description FROM listings WHERE description IS NOT NULL),
t AS (SELECT *, regexp_extract_all(lower(nfc_normalize(array_to_string(description, chr(10)))), '[\\p{L}\\p{M}\\p{Nd}]+') AS words FROM p),
f AS (SELECT t.*, q.word, len(list_filter(words, lambda x: x = q.word)) AS held FROM t, (SELECT unnest(['haunted', 'lighthouse', 'storm']) AS word) q),
c AS (SELECT count(*) AS n, avg(len(words)) AS usual FROM t),
d AS (SELECT word, count(*) FILTER (WHERE held > 0) AS plots FROM f GROUP BY word),
s AS (
  SELECT platform, show_id, title, description,
         round(sum(ln(1 + (n - plots + 0.5) / (plots + 0.5)) * 2.2 * held / (held + 0.3 + 0.9 * len(words) / usual)), 6) AS score
  FROM f JOIN d USING (word), c GROUP BY ALL
)
SELECT platform, row_number() OVER (PARTITION BY platform ORDER BY score DESC, show_id NULLS LAST, title NULLS LAST) AS rank, show_id, title, score
FROM s WHERE score > 0 QUALIFY rank <= 20
"""


def plot_search(spark: SparkSession, tables_dir: str, text: str = "haunted lighthouse storm", k: int = 20) -> DataFrame:
    """Each platform's titles whose descriptions fit the words of ``text`` best, a page of the console."""
    return plots.plot_search(Tables(spark, tables_dir).listings, text, k)
