"""Jobs that store or export results: type partitions, JSON Lines exports and named views.

The exports take an optional ``target`` folder, which they replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import compare, counts, genres, search, summary
from marquee.plans.catalog_jobs import DEFAULT_OTHER_PLATFORM, DEFAULT_PLATFORM, DEFAULT_YEAR, HOT_TITLE
from marquee.schema import MOVIE, TV_SHOW
from marquee.sources import partitioned
from marquee.sources.readers import Tables
from marquee.sources.storage import export_json, new_run_dir, publish_view, read_json, save_catalog, unique_name
from marquee.sources.titles import TitleStore
from marquee.sources.versions import TableVersions


def _store(spark: SparkSession, rows: DataFrame, job: str) -> str:
    name = unique_name("catalog_by_type")
    partitioned.store_by_type(rows, name, f"{new_run_dir(spark, job)}/{name}")
    return name


CATALOG_PARTITIONED_STORE_SQL = """
SELECT 'type=' || coalesce(type, '__HIVE_DEFAULT_PARTITION__') AS partition, count(*) AS n
FROM listings GROUP BY 1
"""


def catalog_partitioned_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all catalog rows partitioned by their own type; count the rows of each partition."""
    name = _store(spark, Tables(spark, tables_dir).listings, "catalog_partitioned_store")
    return partitioned.partition_counts(spark, name)


PARTITION_SCAN_SQL = "SELECT count(*) AS n FROM listings WHERE platform = 'netflix' AND type = 'TV Show'"


def partition_scan(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Netflix rows of the 'TV Show' partition of the type-partitioned catalog ``table``; without one, the
    catalog is stored first."""
    name = table or _store(spark, Tables(spark, tables_dir).listings, "partition_scan")
    return partitioned.count_partition(spark, name, DEFAULT_PLATFORM, TV_SHOW)


LIST_PARTITIONS_SQL = """
SELECT DISTINCT 'type=' || coalesce(type, '__HIVE_DEFAULT_PARTITION__') AS partition
FROM listings WHERE platform = 'netflix'
"""


def list_partitions(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Partitions of netflix's type-partitioned catalog ``table``; without one, it is stored first."""
    rows = search.platform_rows(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM)
    return partitioned.list_partitions(spark, table or _store(spark, rows, "list_partitions"))


TYPE_COUNT_EXPORT_SQL = "SELECT count(*) AS n FROM listings WHERE platform = 'netflix' AND type = 'TV Show'"


def type_count_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Netflix's TV-show count, exported as JSON Lines and read back."""
    t = Tables(spark, tables_dir)
    search.require_platform(t.platforms, DEFAULT_PLATFORM)
    path = target or f"{new_run_dir(spark, 'type_count_export')}/export"
    export_json(counts.count_type(t.listings, DEFAULT_PLATFORM, TV_SHOW), path)
    return read_json(spark, path, "n bigint")


TOP_GENRES_EXPORT_SQL = """
SELECT rank, genre, n FROM (
  SELECT genre, n, CAST(row_number() OVER (ORDER BY n DESC, genre ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT listed_in AS genre, count(listed_in) AS n FROM listings WHERE platform = 'netflix' GROUP BY 1)
) WHERE rank <= 3
"""


def top_genres_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Netflix's three most frequent genres, exported as JSON Lines and read back."""
    path = target or f"{new_run_dir(spark, 'top_genres_export')}/export"
    export_json(genres.top_genres(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, 3), path)
    return read_json(spark, path, "rank int, genre string, n bigint")


COMPARE_COUNTS_EXPORT_SQL = """
SELECT p.code AS platform, count(l.platform) AS n
FROM platforms p LEFT JOIN listings l ON l.platform = p.code AND l.type = 'TV Show'
WHERE p.code IN ('netflix', 'disney') GROUP BY p.code
"""


def compare_counts_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Netflix's and disney's TV-show counts in one JSON folder, the second appended."""
    t = Tables(spark, tables_dir)
    first, second = DEFAULT_PLATFORM, DEFAULT_OTHER_PLATFORM
    for code in (first, second):
        search.require_platform(t.platforms, code)
    path = target or f"{new_run_dir(spark, 'compare_counts_export')}/export"
    export_json(counts.compare_counts(t.listings, t.platforms, TV_SHOW, [first]), path, mode="overwrite")
    export_json(counts.compare_counts(t.listings, t.platforms, TV_SHOW, [second]), path, mode="append")
    return read_json(spark, path, "platform string, n bigint")


COMMON_TITLES_EXPORT_SQL = """
SELECT a.title AS left_title, b.title AS right_title, a.date_added AS left_date, b.date_added AS right_date
FROM listings a JOIN listings b ON a.title = b.title WHERE a.platform = 'netflix' AND b.platform = 'disney'
"""


def common_titles_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Titles netflix and disney share, with each side's date added, exported as JSON Lines."""
    path = target or f"{new_run_dir(spark, 'common_titles_export')}/export"
    pairs = compare.common_titles(Tables(spark, tables_dir).listings, DEFAULT_PLATFORM, DEFAULT_OTHER_PLATFORM)
    export_json(pairs, path)
    return read_json(spark, path, "left_title string, right_title string, left_date date, right_date date")


NAMED_VIEW_SQL = """
SELECT count(title) AS n FROM listings WHERE platform = 'netflix' AND type = 'Movie' AND release_year = 2019
"""


def named_view(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish netflix's 2018 and then 2019 movie count under one name (``target``) and read the name back."""
    listings = Tables(spark, tables_dir).listings
    name = target or unique_name(f"{DEFAULT_PLATFORM}_view")
    publish_view(counts.count_by_type_year(listings, DEFAULT_PLATFORM, MOVIE, 2018), name)
    publish_view(counts.count_by_type_year(listings, DEFAULT_PLATFORM, MOVIE, DEFAULT_YEAR), name)
    return spark.table(name).select(F.col("n"))


LASTING_GENRE_VIEW_SQL = """
SELECT listed_in AS genre, count(listed_in) AS n FROM listings WHERE platform = 'netflix' GROUP BY listed_in
"""


def lasting_genre_view(spark: SparkSession, tables_dir: str, view: str = "common_genre", platform: str = DEFAULT_PLATFORM) -> DataFrame:
    """Publish a platform's genre counts as a view over its stored catalog, read from another session.

    The catalog is the table ``<view>_catalog``. The view counts its rows whenever it is read, so that
    replacing the table is enough to keep the counts current.
    """
    t = Tables(spark, tables_dir)
    search.require_platform(t.platforms, platform)
    table = f"{view}_catalog"
    save_catalog(search.platform_rows(t.listings, platform), table, f"{new_run_dir(spark, 'lasting_genre_view')}/catalog")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT listed_in AS genre, count(listed_in) AS n FROM {table} GROUP BY listed_in")
    return spark.newSession().table(view)


TITLE_LOOKUP_STORE_SQL = "SELECT * FROM listings WHERE title = 'Harbor of Quiet Engines'"


def title_lookup_store(spark: SparkSession, tables_dir: str, target: str | None = None, title: str = HOT_TITLE) -> DataFrame:
    """Store all catalogs for lookups by title, and look one up on every platform."""
    store = TitleStore(spark, target or new_run_dir(spark, "title_lookup_store"))
    store.replace(Tables(spark, tables_dir).listings)
    return store.lookup(title)


STORED_COUNT_SUMMARY_SQL = """
SELECT CASE grouping(type) * 8 + grouping(release_year) * 4 + grouping(date_added) * 2 + grouping(listed_in)
         WHEN 15 THEN 'platform' WHEN 7 THEN 'type' WHEN 3 THEN 'type_year' WHEN 5 THEN 'type_added' ELSE 'genre' END AS level,
  platform, type, release_year, date_added, listed_in AS genre, count(*) AS n_rows, count(title) AS n_titles
FROM listings
GROUP BY GROUPING SETS ((platform), (platform, type), (platform, type, release_year), (platform, type, date_added), (platform, listed_in))
"""


def stored_count_summary(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store the counts from which the console's count, share and genre questions are answered
    (``operators.summary.StoredCounts``), replacing earlier ones."""
    counted = summary.count_summary(Tables(spark, tables_dir).listings)
    stored = TableVersions(spark, target or new_run_dir(spark, "stored_count_summary"))
    stored.commit({("counts", None): stored.write(counted, in_parts=False)})
    return stored.read("counts", counted.schema)
