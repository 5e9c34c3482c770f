"""Streaming jobs equal their batch counterparts on the sf0.01 tables and the odd tables."""

import os

import pytest

from marquee.plans import ingest_jobs, request_jobs, stream_jobs
from tests.compare import assert_same
from tests.conftest import data_root, duck_for


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = os.path.join(data_root(), request.param)
    return folder, duck_for(folder)

STREAM_TYPE_COUNTS_SQL = """
SELECT platform, CASE WHEN f[2] = '\\N' THEN NULL ELSE f[2] END AS type, count(*) AS n
FROM (SELECT platform, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM catalog_lines) GROUP BY 1, 2
"""

STREAM_GENRE_COUNTS_SQL = """
SELECT platform, g AS genre, count(g) AS n FROM (
  SELECT platform, CASE WHEN f[11] = '\\N' THEN NULL ELSE f[11] END AS g
  FROM (SELECT platform, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM catalog_lines)
) GROUP BY 1, 2
"""


def test_stream_ingest_equals_batch_ingest(spark, tables):
    folder, duck = tables
    assert_same(stream_jobs.catalog_stream_ingest(spark, folder), duck, ingest_jobs.CATALOG_INGEST_SQL)


def test_stream_type_counts(spark, tables):
    folder, duck = tables
    assert_same(stream_jobs.stream_type_counts(spark, folder), duck, STREAM_TYPE_COUNTS_SQL)


def test_stream_genre_counts(spark, tables):
    folder, duck = tables
    assert_same(stream_jobs.stream_genre_counts(spark, folder), duck, STREAM_GENRE_COUNTS_SQL)


def test_stream_daily_search_counts(spark, tables):
    folder, duck = tables
    assert_same(stream_jobs.stream_daily_search_counts(spark, folder), duck, request_jobs.DAILY_SEARCH_COUNTS_SQL)


def test_stream_lookup_answers(spark, tables):
    folder, duck = tables
    assert_same(stream_jobs.stream_lookup_answers(spark, folder), duck, request_jobs.LOOKUP_REQUEST_ANSWERS_SQL)
