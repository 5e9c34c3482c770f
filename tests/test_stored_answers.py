"""Answers from stored tables equal those from the catalogs, and read less."""

import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.operators import counts, genres, search
from marquee.operators.summary import StoredCounts
from marquee.plans import store_jobs
from marquee.sources import partitioned
from marquee.sources.readers import Tables
from marquee.sources.titles import TitleStore
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    return Tables(spark, sf_dir)


def rows_scanned(df):
    """Rows that the scans of a plan returned when it ran."""
    df.collect()
    plan, total = df._jdf.queryExecution().executedPlan(), 0
    leaves = (plan.finalPhysicalPlan() if "Adaptive" in plan.nodeName() else plan).collectLeaves()
    for i in range(leaves.size()):
        metric = leaves.apply(i).metrics().get("numOutputRows")
        total += metric.get().value() if "Scan parquet" in leaves.apply(i).nodeName() else 0
    return total


QUESTIONS = {
    "genre_counts": [("netflix",), ("vistaplay",)],
    "count_by_type_year": [("netflix", "Movie", 2019), ("hulu", "TV Show", 1800)],
    "count_released_after": [("disney", "TV Show", 2018), ("hulu", "none", 0)],
    "count_added_after": [("netflix", "Movie", "2020-10-10"), ("hulu", "TV Show", "2030-01-01")],
    "count_by_months": [("netflix", (9, 10, 11)), ("hulu", (1,))],
    "year_share": [("netflix", "TV Show", 2019), ("hulu", "Movie", 2020), ("vistaplay", "Movie", 2020)],
    "avg_releases_per_year": [("netflix", "Movie"), ("disney", "TV Show", ((2000, 2010),))],
}


def test_questions_answered_from_the_summary(spark, sf_dir, tables):
    stored = store_jobs.stored_count_summary(spark, sf_dir)
    answers = StoredCounts(stored)
    for name, cases in QUESTIONS.items():
        for case in cases:
            from_catalog = getattr(genres if name == "genre_counts" else counts, name)(tables.listings, *case)
            answer = getattr(answers, name)(*case)
            assert spark_rows(answer) == spark_rows(from_catalog) and answer.columns == from_catalog.columns, (name, case)
    assert spark_rows(answers.compare_total(tables.platforms)) == spark_rows(counts.compare_total(tables.listings, tables.platforms))
    sums = stored.groupBy("level").agg(F.sum("n_rows").alias("n")).collect()
    assert len(sums) == 5 and {r.n for r in sums} == {tables.listings.count()}


def test_title_lookups_skip_most_of_the_store(spark, tables):
    store = TitleStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), row_group_bytes=1 << 14)
    store.replace(tables.listings)
    total = tables.listings.count()
    titles = [r.title for r in tables.listings.where("title is not null").select("title").distinct().orderBy(F.xxhash64("title")).limit(5).collect()]
    for title in [*titles, "O'Brien \"says\"", ""]:
        found = store.lookup(title)
        assert spark_rows(found) == spark_rows(tables.listings.where(F.col("title") == F.lit(title)))
        assert rows_scanned(found) < total / 3, title


def test_one_platform_of_the_title_store_is_replaced_alone(spark, tables):
    store = TitleStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.replace(tables.listings)
    title = "Harbor of Quiet Engines"
    rows = tables.listings.where("platform = 'hulu' and show_id is not null")
    hulu = rows.orderBy("show_id", "title").limit(3).withColumn("title", F.lit(title))
    store.replace(hulu)
    others = tables.listings.where((F.col("platform") != "hulu") & (F.col("title") == title))
    found = store.lookup(title)
    assert found.where("platform = 'hulu'").count() == 3
    assert spark_rows(found.where("platform <> 'hulu'")) == spark_rows(others)


def test_partition_questions_take_a_stored_table(spark, sf_dir, tables, monkeypatch):
    name = "catalog_by_type_stored_before"
    partitioned.store_by_type(search.platform_rows(tables.listings, "netflix"), name, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t")
    expected = spark_rows(store_jobs.partition_scan(spark, sf_dir)), spark_rows(store_jobs.list_partitions(spark, sf_dir))
    monkeypatch.setattr(partitioned, "store_by_type", lambda *_: pytest.fail("nothing should be stored"))
    assert (spark_rows(store_jobs.partition_scan(spark, sf_dir, name)), spark_rows(store_jobs.list_partitions(spark, sf_dir, name))) == expected
