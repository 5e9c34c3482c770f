"""The physical plans have the features the jobs rely on at scale."""

import pytest

from marquee.operators import genres
from marquee.plans import catalog_jobs, ingest_jobs, request_jobs, store_jobs
from marquee.sources.readers import Tables
from tests.compare import spark_rows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan_and_columns_are_pruned(spark, sf_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        p = plan(catalog_jobs.count_by_type_year(spark, sf_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(platform,netflix)" in p and "EqualTo(type,Movie)" in p and "EqualTo(release_year,2019)" in p
    assert "ReadSchema: struct<platform:string,type:string,title:string,release_year:int>" in p


def test_top_k_is_limited_before_the_shuffle(spark, sf_dir):
    p = plan(catalog_jobs.top_genres_by_platform(spark, sf_dir))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_preview_is_a_top_k(spark, sf_dir):
    assert "TakeOrderedAndProject" in plan(catalog_jobs.preview(spark, sf_dir))


def test_partition_scan_reads_one_partition(spark, sf_dir):
    p = plan(store_jobs.partition_scan(spark, sf_dir))
    assert "PartitionFilters: [isnotnull(type" in p and "(type#" in p and "= TV Show)" in p


def test_pairs_of_all_platforms_scan_the_listings_once_a_side(spark, sf_dir):
    p = plan(catalog_jobs.common_titles_all_pairs(spark, sf_dir))
    assert p.count("FileScan parquet") <= 6  # listings and the platform pairs, for each side


@pytest.mark.parametrize(
    "job",
    [catalog_jobs.platform_summary, catalog_jobs.common_titles_all_pairs, request_jobs.lookup_miss_report,
     ingest_jobs.snapshot_changes, ingest_jobs.listing_duplicates],
)
def test_no_python_in_the_plan(spark, sf_dir, job):
    p = plan(job(spark, sf_dir))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_results_do_not_depend_on_input_partitioning(spark, sf_dir):
    listings = Tables(spark, sf_dir).listings
    a = genres.top_genres_by_platform(listings, 3)
    b = genres.top_genres_by_platform(listings.repartition(13, "title"), 3)
    assert spark_rows(a) == spark_rows(b)


def test_genre_counts_sum_to_rows_with_a_genre(spark, sf_dir):
    listings = Tables(spark, sf_dir).listings
    total = sum(r.n for r in genres.genre_counts(listings, "netflix").collect())
    assert total == listings.where("platform = 'netflix' AND listed_in IS NOT NULL").count()


def _pure_jobs():
    from marquee.jobs import all_jobs

    names = [n for n, fn in all_jobs().items() if fn.__module__.endswith(("catalog_jobs", "request_jobs"))]
    return sorted(n for n in names if n != "lookup_request_answers")


@pytest.mark.parametrize("name", _pure_jobs())
def test_catalog_and_request_jobs_stay_in_the_jvm(spark, sf_dir, name):
    from marquee.jobs import all_jobs

    p = plan(all_jobs()[name](spark, sf_dir))
    assert "EvalPython" not in p and "PythonUDF" not in p
