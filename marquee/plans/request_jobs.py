"""Jobs that answer the questions logged at the console, all requests in one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import forecast, requests, sessions
from marquee.sources.readers import Tables
from marquee.sources.storage import new_run_dir

_LOOKUP_ANSWERS_CTE = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
rp AS (SELECT r.*, p.code AS platform FROM r LEFT JOIN platforms p USING (platform_id)),
m AS (
  SELECT rp.request_id, l.show_id, l.platform IS NOT NULL AS hit
  FROM rp LEFT JOIN listings l ON l.platform = rp.platform AND (
       (rp.kind = 'title' AND l.title = rp.term)
    OR (rp.kind = 'year' AND regexp_full_match(rp.term, '[+-]?[0-9]+') AND l.release_year = TRY_CAST(rp.term AS INTEGER))
    OR (rp.kind = 'director' AND list_contains(l.director, rp.term)))
), a AS (
  SELECT rp.request_id, rp.platform_id, rp.kind, rp.term, rp.platform,
         count(*) FILTER (WHERE m.hit) AS n_matches,
         coalesce(list_sort(list(DISTINCT m.show_id) FILTER (WHERE m.show_id IS NOT NULL))[1:20], []) AS show_ids
  FROM rp JOIN m USING (request_id) GROUP BY ALL
)
"""

LOOKUP_REQUEST_ANSWERS_SQL = _LOOKUP_ANSWERS_CTE + "SELECT request_id, kind, term, platform, n_matches, show_ids FROM a"


def lookup_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to every logged lookup, written as a table and read back."""
    t = Tables(spark, tables_dir)
    answers = requests.lookup_answers(t.search_requests, t.platforms, t.listings).drop("platform_id")
    path = f"{new_run_dir(spark, 'lookup_request_answers')}/answers"
    answers.write.mode("overwrite").parquet(path)
    return spark.read.schema(answers.schema).parquet(path).select(*answers.columns)


LOOKUP_MISS_REPORT_SQL = _LOOKUP_ANSWERS_CTE + """
SELECT platform_id, kind, count(*) AS n_requests, count(*) FILTER (WHERE n_matches = 0) AS n_missed
FROM a GROUP BY platform_id, kind
"""


def lookup_miss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups that found nothing, per typed platform number and kind."""
    t = Tables(spark, tables_dir)
    counts = requests.match_counts(t.listings)
    return requests.lookup_miss_report(requests.lookup_answers(t.search_requests, t.platforms, index=counts))


LOOKUP_SESSIONS_SQL = _LOOKUP_ANSWERS_CTE + """
, o AS (
  SELECT r.username, r.asked_at, r.request_id, a.n_matches = 0 AS missed,
         r.asked_at - lag(r.asked_at) OVER u > INTERVAL 30 MINUTE AS late
  FROM a JOIN r USING (request_id) WINDOW u AS (PARTITION BY r.username ORDER BY r.asked_at, r.request_id)
), s AS (
  SELECT *, count(*) FILTER (WHERE late) OVER (PARTITION BY username ORDER BY asked_at, request_id) AS session FROM o
), e AS (
  SELECT *, bool_or(missed) OVER (PARTITION BY username, session ORDER BY asked_at, request_id) AS after_miss FROM s
)
SELECT username, min(asked_at) AS started_at, max(asked_at) AS ended_at, count(*) AS n_lookups,
       count(*) FILTER (WHERE missed) AS n_missed,
       CASE WHEN bool_or(missed) THEN bool_or(after_miss AND NOT missed) END AS recovered
FROM e GROUP BY username, session
"""


def lookup_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's lookups in sessions, and whether a user who found nothing then found something."""
    t = Tables(spark, tables_dir)
    answers = requests.lookup_answers(t.search_requests, t.platforms, index=requests.match_counts(t.listings), keep=("username", "asked_at"))
    return sessions.lookup_sessions(answers)


SHARE_REQUEST_ANSWERS_SQL = """
SELECT s.request_id,
  CASE WHEN s.year IS NOT NULL AND count(l.platform) > 0 THEN
    ((20000 * count(l.title) FILTER (WHERE l.release_year = s.year) + count(l.platform)) // (2 * count(l.platform))) / 100.0
  END AS pct
FROM share_requests s LEFT JOIN platforms p USING (platform_id)
LEFT JOIN listings l ON l.platform = p.code AND l.type = s.content_type
GROUP BY s.request_id, s.year
"""


def share_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to every logged 'share of a type released in a year' question."""
    t = Tables(spark, tables_dir)
    return requests.share_answers(t.share_requests, t.platforms, t.listings)


PROJECTION_REQUEST_ANSWERS_SQL = """
SELECT s.request_id, p.code AS platform, s.year, (s.year + m.shift) / CAST(m.divisor AS DOUBLE) AS pct
FROM share_requests s LEFT JOIN platforms p USING (platform_id)
LEFT JOIN (VALUES ('netflix', -2004, 1.01), ('hulu', 2016, 0.306), ('disney', -2003, 1.75)) m(platform, shift, divisor)
  ON m.platform = p.code
"""


def projection_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to every logged projection question from the fixed lines."""
    t = Tables(spark, tables_dir)
    return requests.projection_answers(t.share_requests, t.platforms, forecast.fixed_lines(spark))


FORECAST_REQUEST_ANSWERS_SQL = """
WITH s AS (
  SELECT l.platform, y.y, 100.0 * count(l.title) FILTER (WHERE l.release_year = y.y) / count(*) AS p
  FROM listings l, (VALUES (2019), (2020), (2021)) y(y) WHERE l.type = 'TV Show' GROUP BY 1, 2
), f AS (SELECT platform, regr_slope(p, y) AS b, regr_intercept(p, y) AS a FROM s GROUP BY 1)
SELECT r.request_id, f.a + f.b * r.year AS pct
FROM share_requests r LEFT JOIN platforms p USING (platform_id) LEFT JOIN f ON f.platform = p.code
"""


def forecast_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to every logged projection question from a line fitted to the data."""
    t = Tables(spark, tables_dir)
    return requests.forecast_answers(t.share_requests, t.platforms, t.listings)


TRENDING_SEARCH_TERMS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM search_requests WHERE kind = 'title'),
c AS (
  SELECT p.code AS platform, CAST(date_trunc('month', r.asked_at AT TIME ZONE 'UTC') AS DATE) AS month, r.term, count(*) AS n
  FROM r JOIN platforms p USING (platform_id) GROUP BY 1, 2, 3
)
SELECT platform, month, rank, term, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY platform, month ORDER BY n DESC, term) AS INTEGER) AS rank FROM c
) WHERE rank <= 10
"""


def trending_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most searched title terms per platform and month."""
    t = Tables(spark, tables_dir)
    return requests.trending_search_terms(t.search_requests, t.platforms, 10)


DAILY_SEARCH_COUNTS_SQL = """
SELECT CAST(asked_at AT TIME ZONE 'UTC' AS DATE) AS day, platform_id, kind, count(DISTINCT request_id) AS n
FROM search_requests GROUP BY 1, 2, 3
"""


def daily_search_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lookups per UTC day, typed platform number and kind."""
    return requests.daily_search_counts(Tables(spark, tables_dir).search_requests)
