"""Streaming jobs over a table folder: the table's Parquet files are the landed input.

Each job takes an optional ``target`` folder for its sink and checkpoint. Run again with the same one, it
goes on from where it stopped; without one, every run starts a new folder below the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.requests import match_index
from marquee.sources.readers import Tables, table_path
from marquee.sources.storage import new_run_dir
from marquee.streaming import jobs


def _landing(tables_dir: str, name: str) -> str:
    """A table as a path pattern: streams then read a single file as well as a folder of files."""
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def _run(spark: SparkSession, job: str, target: str | None) -> tuple[str, str]:
    run = target.rstrip("/") if target else new_run_dir(spark, job)
    return f"{run}/sink", f"{run}/checkpoint"


def catalog_stream_ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Stream every delivered line into the platform-partitioned catalog table."""
    sink, checkpoint = _run(spark, "catalog_stream_ingest", target)
    return jobs.stream_ingest(spark, _landing(tables_dir, "catalog_lines"), sink, checkpoint)


def stream_type_counts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Running delivered-row counts per platform and content type."""
    sink, checkpoint = _run(spark, "stream_type_counts", target)
    return jobs.stream_type_counts(spark, _landing(tables_dir, "catalog_lines"), sink, checkpoint)


def stream_genre_counts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Running counts of each whole genre string per platform."""
    sink, checkpoint = _run(spark, "stream_genre_counts", target)
    return jobs.stream_genre_counts(spark, _landing(tables_dir, "catalog_lines"), sink, checkpoint)


def stream_daily_search_counts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Distinct lookups per day, platform number and kind from the request stream."""
    sink, checkpoint = _run(spark, "stream_daily_search_counts", target)
    return jobs.stream_daily_search_counts(spark, _landing(tables_dir, "search_requests"), sink, checkpoint)


def stream_lookup_answers(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Answers to lookups as they are logged, against the stored catalog."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "stream_lookup_answers")
    built = match_index(t.listings)
    built.write.mode("overwrite").parquet(f"{run}/index")
    index = spark.read.schema(built.schema).parquet(f"{run}/index")
    sink, checkpoint = (f"{run}/sink", f"{run}/checkpoint") if target is None else _run(spark, "", target)
    return jobs.stream_lookup_answers(spark, _landing(tables_dir, "search_requests"), t.platforms, index, sink, checkpoint)


STREAM_RISING_SEARCHES_SQL = """
WITH q AS (
  SELECT platform_id, term, CAST(asked_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT request_id) AS c
  FROM search_requests SEMI JOIN platforms USING (platform_id) WHERE kind = 'title' GROUP BY ALL
), days AS (
  SELECT platform_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day, last
  FROM (SELECT platform_id, min(day) AS first FROM q GROUP BY platform_id), (SELECT CAST(max(asked_at) AT TIME ZONE 'UTC' AS DATE) AS last FROM search_requests)
), w AS (
  SELECT d.platform_id, d.day, d.last, q.term, coalesce(sum(c) FILTER (WHERE q.day > d.day - 7), 0) AS n, coalesce(sum(c) FILTER (WHERE q.day <= d.day - 7), 0) AS n_before
  FROM days d JOIN q ON q.platform_id = d.platform_id AND q.day BETWEEN d.day - 13 AND d.day GROUP BY ALL
)
SELECT platform_id, day, CAST(row_number() OVER (PARTITION BY platform_id, day ORDER BY n - n_before DESC, term) AS INTEGER) AS rank,
  term, n, n_before, day < last - 30 AS settled
FROM w WHERE n > n_before QUALIFY rank <= 3
"""


def stream_rising_searches(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Titles searched more in the past week than in the week before, day by day, while lookups stream in."""
    sink, checkpoint = _run(spark, "stream_rising_searches", target)
    return jobs.stream_rising_searches(spark, _landing(tables_dir, "search_requests"), Tables(spark, tables_dir).platforms, sink, checkpoint)
