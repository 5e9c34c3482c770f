"""Streams over tables of several files, jobs run twice on one target, and odd single values."""

import pytest
from pyspark.sql import functions as F

from marquee.functions.parsing import show_id_of_line
from marquee.operators import approx, compare, quality
from marquee.plans import ingest_jobs, store_jobs, stream_jobs
from marquee.schema import LISTINGS_SCHEMA
from marquee.sources import partitioned
from marquee.sources.readers import table_path
from marquee.sources.storage import new_run_dir, unique_name
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def split_dir(spark, small_dir):
    folder = new_run_dir(spark, "split-tables")
    for name in ("catalog_lines", "search_requests", "listings", "platforms"):
        spark.read.parquet(table_path(small_dir, name)).repartition(3).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("job", ["catalog_stream_ingest", "stream_type_counts", "stream_genre_counts", "stream_daily_search_counts", "stream_lookup_answers"])
def test_streams_read_tables_of_several_files(spark, small_dir, split_dir, job):
    run = getattr(stream_jobs, job)
    target = new_run_dir(spark, job)
    one = spark_rows(run(spark, small_dir))
    assert one and spark_rows(run(spark, split_dir, target)) == one
    assert spark_rows(run(spark, split_dir, target)) == one  # nothing is new


@pytest.mark.parametrize("job", [ingest_jobs.catalog_ingest, ingest_jobs.catalog_incremental_append, ingest_jobs.catalog_snapshot_refresh, store_jobs.compare_counts_export, store_jobs.top_genres_export])
def test_second_run_on_one_target_changes_nothing(spark, small_dir, job):
    target = new_run_dir(spark, "twice")
    first = spark_rows(job(spark, small_dir, target))
    assert first and spark_rows(job(spark, small_dir, target)) == first


def listings(spark, rows):
    """Made-up catalog rows of (platform, type, title)."""
    table = spark.createDataFrame(rows, "platform string, type string, title string")
    return table.select(*(F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in LISTINGS_SCHEMA.fields))


def test_partitions_keep_the_value_as_written(spark):
    name = unique_name("odd_types")
    partitioned.store_by_type(listings(spark, [("netflix", "TV/Show", "a"), ("netflix", "50%", "b")]), name, new_run_dir(spark, "odd-types"))
    assert {r[0] for r in partitioned.list_partitions(spark, name).collect()} == {"type=TV/Show", "type=50%"}


def test_an_empty_title_counts_in_sketches(spark):
    rows = listings(spark, [("netflix", "Movie", ""), ("disney", "Movie", "")])
    platforms = spark.createDataFrame([(1, "netflix", "N"), (2, "disney", "D")], "platform_id int, code string, label string")
    assert {r.n_titles_est for r in approx.approx_distinct_titles(rows).collect()} == {1}
    assert [r.n_titles_est for r in approx.approx_shared_titles(rows, platforms).collect()] == [1]


def test_exports_without_valid_ids_still_have_a_step(spark):
    files = [(f"exports/netflix/{day}/titles-1.csv", "netflix", "junk") for day in ("2021-01-04", "2021-04-05")]
    found = quality.snapshot_changes(spark.createDataFrame(files, "source_file string, platform string, line string")).collect()
    assert [(r.n_added, r.n_removed, r.n_kept) for r in found] == [(0, 0, 0)]
    assert spark.createDataFrame([("s12\n,Movie",)], "line string").select(show_id_of_line(F.col("line"))).first()[0] is None


def test_fuzzy_matches_of_odd_titles(spark):
    titles = ["???", '"Hello', "किताब"]
    rows = listings(spark, [("netflix", "Movie", t) for t in titles] + [("disney", "Movie", t) for t in [*titles[:2], "कातिब"]])
    platforms = spark.createDataFrame([(1, "netflix", "N"), (2, "disney", "D")], "platform_id int, code string, label string")
    found = compare.fuzzy_common_titles(rows, platforms).collect()
    assert {(r.left_title, r.right_title, r.match) for r in found} == {(t, t, "exact") for t in titles[:2]}
