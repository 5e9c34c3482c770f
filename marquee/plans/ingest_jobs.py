"""Jobs that load delivered export lines and check them.

Each storing job takes an optional ``target`` folder and returns what is stored there: run again with the
same one, it replaces the catalogs it loads, or appends what is new. Without one, every run writes to a new
folder below the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import curation, quality, repair
from marquee.plans import ingest, updates
from marquee.schema import LISTING_COLUMNS, LISTINGS_SCHEMA
from marquee.sources.readers import Tables
from marquee.sources.storage import export_json, new_run_dir, read_json, replace_partitions
from marquee.sources.versions import TableVersions

_NAIVE_FIELDS_SQL = """
WITH l AS (
  SELECT platform, source_file, line_no, received_at,
         string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM catalog_lines
), v AS (
  SELECT platform, source_file, line_no, received_at,
         [CASE WHEN f[i] = '\\N' THEN NULL ELSE f[i] END FOR i IN range(1, 13)] AS g
  FROM l
)
"""

_TYPED_SQL = """
SELECT platform, source_file, line_no, received_at,
  g[1] AS show_id, g[2] AS type, g[3] AS title,
  CASE WHEN g[4] = '' THEN [] ELSE [CASE WHEN x = '\\N' THEN NULL ELSE x END FOR x IN string_split(g[4], '|')] END AS director,
  CASE WHEN g[5] = '' THEN [] ELSE [CASE WHEN x = '\\N' THEN NULL ELSE x END FOR x IN string_split(g[5], '|')] END AS "cast",
  CASE WHEN g[6] = '' THEN [] ELSE [CASE WHEN x = '\\N' THEN NULL ELSE x END FOR x IN string_split(g[6], '|')] END AS country,
  CASE WHEN regexp_full_match(g[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(g[7], '%Y-%m-%d')::DATE END AS date_added,
  CASE WHEN regexp_full_match(g[8], '[+-]?[0-9]+') THEN TRY_CAST(g[8] AS INTEGER) END AS release_year,
  g[9] AS rating, g[10] AS duration, g[11] AS listed_in,
  CASE WHEN g[12] = '' THEN [] ELSE [CASE WHEN x = '\\N' THEN NULL ELSE x END FOR x IN string_split(g[12], '|')] END AS description
FROM v
"""

CATALOG_INGEST_SQL = _NAIVE_FIELDS_SQL + _TYPED_SQL


def catalog_ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load every delivered line with the naive comma and pipe rules into per-platform tables."""
    lines = Tables(spark, tables_dir).catalog_lines
    return ingest.ingest_lines(lines, target or f"{new_run_dir(spark, 'catalog_ingest')}/catalog")


def catalog_ingest_quoted(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load every delivered line honouring double-quoted fields into per-platform tables."""
    lines = Tables(spark, tables_dir).catalog_lines
    return ingest.ingest_lines(lines, target or f"{new_run_dir(spark, 'catalog_ingest_quoted')}/catalog", quoted=True)


CATALOG_SNAPSHOT_REFRESH_SQL = """
WITH d AS (
  SELECT *, TRY_CAST(split_part(source_file, '/', 3) AS DATE) AS export_date FROM catalog_lines
), latest AS (
  SELECT platform, max(export_date) AS export_date FROM d GROUP BY platform
), one AS (
  SELECT DISTINCT ON (source_file, line_no) d.* FROM d JOIN latest USING (platform, export_date)
), catalog_lines AS (SELECT * FROM one)
""" + _NAIVE_FIELDS_SQL.replace("WITH l AS", ", l AS") + _TYPED_SQL.replace(
    "SELECT platform, source_file, line_no, received_at,\n  g[1]", "SELECT platform, source_file, line_no,\n  g[1]"
)


def catalog_snapshot_refresh(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Replace each platform's catalog with its latest full export."""
    lines = Tables(spark, tables_dir).catalog_lines
    return ingest.refresh_snapshot(lines, target or f"{new_run_dir(spark, 'catalog_snapshot_refresh')}/catalog")


CATALOG_INCREMENTAL_APPEND_SQL = CATALOG_INGEST_SQL


def catalog_incremental_append(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append every delivery not yet loaded, then return the committed catalog.

    Scheduled runs name the same ``target``; each then appends only the deliveries that no earlier
    run committed.
    """
    lines = Tables(spark, tables_dir).catalog_lines
    loader = ingest.DeliveryLoader(spark, target or new_run_dir(spark, "catalog_incremental_append"))
    loader.load(lines)
    return loader.catalog()


INGEST_QUALITY_REPORT_SQL = """
WITH l AS (
  SELECT source_file, received_at, platform, regexp_replace(line, '\\r$', '') AS clean,
         string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM catalog_lines
)
SELECT source_file, received_at, min(platform) AS platform, count(*) AS n_lines,
  count(*) FILTER (WHERE regexp_replace(f[1], '^\\x{FEFF}', '') = 'show_id') AS n_header,
  count(*) FILTER (WHERE clean = '') AS n_empty,
  count(*) FILTER (WHERE clean <> '' AND len(f) < 12) AS n_short,
  count(*) FILTER (WHERE len(f) > 12) AS n_long,
  count(*) FILTER (WHERE len(f) >= 7 AND f[7] NOT IN ('', '\\N') AND NOT (regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(f[7], '%Y-%m-%d') IS NOT NULL)) AS n_bad_date,
  count(*) FILTER (WHERE len(f) >= 8 AND f[8] NOT IN ('', '\\N') AND NOT (regexp_full_match(f[8], '[+-]?[0-9]+')
                   AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL)) AS n_bad_year
FROM l GROUP BY source_file, received_at
"""


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspect-line counts per delivered file, written as a table and read back."""
    report = quality.ingest_quality_report(Tables(spark, tables_dir).catalog_lines)
    path = f"{new_run_dir(spark, 'ingest_quality_report')}/report"
    report.write.mode("overwrite").parquet(path)
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)


SNAPSHOT_CHANGES_SQL = """
WITH d AS (
  SELECT platform, TRY_CAST(split_part(source_file, '/', 3) AS DATE) AS export_date,
         regexp_replace(split_part(regexp_replace(line, '\\r$', ''), ',', 1), '^\\x{FEFF}', '') AS sid
  FROM catalog_lines
), ids AS (
  SELECT DISTINCT platform, export_date, sid FROM d
  WHERE regexp_full_match(sid, 's[0-9]+') AND export_date IS NOT NULL
), dates AS (
  SELECT platform, export_date, lag(export_date) OVER (PARTITION BY platform ORDER BY export_date) AS previous_date
  FROM (SELECT DISTINCT platform, export_date FROM d WHERE export_date IS NOT NULL)
)
SELECT s.platform, s.export_date, s.previous_date,
  (SELECT count(*) FROM ids c WHERE c.platform = s.platform AND c.export_date = s.export_date
     AND c.sid NOT IN (SELECT sid FROM ids p WHERE p.platform = s.platform AND p.export_date = s.previous_date)) AS n_added,
  (SELECT count(*) FROM ids p WHERE p.platform = s.platform AND p.export_date = s.previous_date
     AND p.sid NOT IN (SELECT sid FROM ids c WHERE c.platform = s.platform AND c.export_date = s.export_date)) AS n_removed,
  (SELECT count(*) FROM ids c WHERE c.platform = s.platform AND c.export_date = s.export_date
     AND c.sid IN (SELECT sid FROM ids p WHERE p.platform = s.platform AND p.export_date = s.previous_date)) AS n_kept
FROM dates s WHERE s.previous_date IS NOT NULL
"""


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shows added, removed and kept between consecutive exports of each platform."""
    return quality.snapshot_changes(Tables(spark, tables_dir).catalog_lines)


LISTING_DUPLICATES_SQL = """
WITH r AS (SELECT platform, count(*) AS n_rows FROM listings GROUP BY platform),
d AS (SELECT platform, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM listings) GROUP BY platform),
s AS (SELECT platform, count(*) AS n_repeated_show_ids FROM
      (SELECT platform, show_id FROM listings WHERE show_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY platform)
SELECT r.platform, r.n_rows, d.n_distinct_rows, coalesce(s.n_repeated_show_ids, 0) AS n_repeated_show_ids
FROM r JOIN d USING (platform) LEFT JOIN s USING (platform)
"""


def listing_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows left in each platform's catalog by appending an export twice."""
    return quality.listing_duplicates(Tables(spark, tables_dir).listings)


_CURRENT_FILES_SQL = """
WITH d AS (
  SELECT platform, source_file, max(received_at) AS received_at, any_value(TRY_CAST(split_part(source_file, '/', 3) AS DATE)) AS export_date
  FROM catalog_lines GROUP BY platform, source_file
), current_files AS (
  SELECT * FROM d WHERE export_date = (SELECT max(e.export_date) FROM d e WHERE e.platform = d.platform)
), current_lines AS (
  SELECT DISTINCT ON (l.source_file, l.line_no) l.*, f.export_date,
         [CASE WHEN x = '\\N' THEN NULL ELSE x END FOR x IN string_split(regexp_replace(line, '\\r$', ''), ',')] AS f
  FROM catalog_lines l JOIN current_files f USING (platform, source_file, received_at)
)
"""

SCHEDULED_CATALOG_UPDATE_SQL = _CURRENT_FILES_SQL + """
SELECT p.code AS platform, max(export_date) AS export_date, count(l.line_no) AS n_total,
  count(*) FILTER (WHERE f[2] = 'TV Show') AS n_tv, count(*) FILTER (WHERE f[2] = 'Movie') AS n_movie
FROM platforms p LEFT JOIN current_lines l ON l.platform = p.code GROUP BY p.code
"""


def scheduled_catalog_update(spark: SparkSession, tables_dir: str, target: str | None = None, up_to: str | None = None) -> DataFrame:
    """Take in new deliveries, bring each stored catalog to its latest export and export the comparison.

    Scheduled runs name the same ``target``. It holds the catalogs, the deliveries taken in and, in
    ``export``, the returned rows as JSON Lines. ``up_to`` leaves later deliveries to later runs.
    """
    t = Tables(spark, tables_dir)
    target = target or new_run_dir(spark, "scheduled_catalog_update")
    update = updates.catalog_updates(spark, target)
    update.take_in(t.catalog_lines, up_to)
    overview = updates.catalog_overview(update, t.platforms)
    export_json(overview.coalesce(1), f"{target}/export")  # a row for each platform
    return read_json(spark, f"{target}/export", overview.schema)


CURRENT_GENRE_COUNTS_SQL = _CURRENT_FILES_SQL + "SELECT platform, f[11] AS genre, count(f[11]) AS n FROM current_lines GROUP BY platform, f[11]"


def current_genre_counts(spark: SparkSession, tables_dir: str, target: str | None = None, up_to: str | None = None) -> DataFrame:
    """Genre counts of each platform's latest export, kept current from new deliveries alone."""
    update = updates.genre_updates(spark, target or new_run_dir(spark, "current_genre_counts"))
    update.take_in(Tables(spark, tables_dir).catalog_lines, up_to)
    return updates.genre_counts(update)


def catalog_curated(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """A clean catalog from each platform's latest export; lines that can't be read go to a table of their own."""
    lines = Tables(spark, tables_dir).catalog_lines
    curated, _ = updates.store_curated(lines, target or new_run_dir(spark, "catalog_curated"))
    return curated.select(LISTING_COLUMNS)


def catalog_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """From which export to which each show was carried, and with which details, stored for each platform."""
    lines, root = Tables(spark, tables_dir).catalog_lines, target or new_run_dir(spark, "catalog_history")
    # Stored first, so that Spark knows its size: lines are shuffled to join it only if it is too large to broadcast.
    newest = curation.newest_deliveries(lines)
    newest = spark.read.schema(newest.schema).parquet(f"{root}/{TableVersions(spark, root).write(newest, in_parts=False)}")
    history = curation.catalog_history(lines, newest)
    path = f"{root}/history"
    replace_partitions(history, path, "platform")
    return spark.read.schema(history.schema).parquet(path).select(history.columns)


CATALOG_REPAIR_SQL = """
WITH r AS (
  SELECT *, coalesce(title[1] = '"' AND (length(title) - length(replace(title, '"', ''))) % 2 = 1
                     AND len(director) = 1 AND director[1][-1] = '"', false) AS shifted
  FROM listings WHERE show_id IS DISTINCT FROM 'show_id'
)
SELECT DISTINCT platform, show_id, type, title, director, "cast", country, date_added, release_year, rating, duration, listed_in, description
FROM r WHERE NOT shifted
UNION
SELECT platform, show_id, type, title[2:] || ',' || director[1][:-2], "cast", country, NULL, NULL,
       CASE WHEN regexp_full_match(rating, '[0-9]+') THEN TRY_CAST(rating AS INTEGER) END, duration, listed_in, description[1], NULL
FROM r WHERE shifted
"""


def catalog_repair(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Stored catalogs with shifted fields moved back, without header lines and repeated rows, each platform's
    stored as a table of its own that replaces the one before."""
    listings = Tables(spark, tables_dir).listings
    versions = TableVersions(spark, target or new_run_dir(spark, "catalog_repair"))
    folder = versions.write(repair.repaired_catalog(listings))
    # A platform of which nothing is left is replaced too, by an empty catalog.
    versions.commit({("repaired", r.platform): folder for r in listings.select("platform").distinct().collect()})
    return versions.read("repaired", LISTINGS_SCHEMA)
