"""Stored results read back exactly; reruns leave the same tables."""

import datetime
import glob
import json
import tempfile

from pyspark.sql import functions as F

from marquee.operators import compare
from marquee.plans import ingest
from marquee.schema import CATALOG_LINES_SCHEMA, LISTING_COLUMNS
from marquee.sources import partitioned
from marquee.sources.readers import Tables
from marquee.sources.storage import export_json, read_json, unique_name
from tests.compare import spark_rows


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_type_partitioned_store_reads_back_the_input(spark, sf_dir):
    listings = Tables(spark, sf_dir).listings
    name = unique_name("by_type")
    stored = partitioned.store_by_type(listings, name, f"{scratch()}/{name}")
    assert stored.columns == LISTING_COLUMNS
    assert spark_rows(stored) == spark_rows(listings)
    parts = {r.partition for r in partitioned.list_partitions(spark, name).collect()}
    types = {r.type for r in listings.select("type").distinct().collect()}
    assert parts == {f"type={t if t is not None else '__HIVE_DEFAULT_PARTITION__'}" for t in types}


def test_json_export_leaves_out_nulls_and_reads_back(spark, sf_dir):
    pairs = compare.common_titles(Tables(spark, sf_dir).listings, "netflix", "disney")
    path = f"{scratch()}/export"
    export_json(pairs, path)
    back = read_json(spark, path, "left_title string, right_title string, left_date date, right_date date")
    assert spark_rows(back) == spark_rows(pairs)
    objects = [json.loads(line) for f in glob.glob(f"{path}/part-*") for line in open(f)]
    assert objects and all(v is not None for o in objects for v in o.values())
    for column in ("left_date", "right_date"):
        nulls = pairs.where(F.col(column).isNull()).count()
        assert sum(1 for o in objects if column not in o) == nulls


def test_json_append_adds_a_second_result(spark):
    path = f"{scratch()}/export"
    export_json(spark.createDataFrame([("netflix", 3)], "platform string, n bigint"), path)
    export_json(spark.createDataFrame([("disney", 1)], "platform string, n bigint"), path, mode="append")
    back = read_json(spark, path, "platform string, n bigint")
    assert sorted(tuple(r) for r in back.collect()) == [("disney", 1), ("netflix", 3)]


def test_ingest_twice_leaves_the_same_table(spark, small_dir):
    lines = Tables(spark, small_dir).catalog_lines
    path = f"{scratch()}/catalog"
    first = spark_rows(ingest.ingest_lines(lines, path))
    assert first == spark_rows(ingest.ingest_lines(lines, path))
    assert sum(first.values()) == lines.count()


def _lines(spark, platform, export, n):
    # Made-up export lines for one file of one export.
    ts = datetime.datetime.fromisoformat(export + "T06:00:00")
    rows = [(f"exports/{platform}/{export}/titles-1.csv", i + 1, f"s{i},Movie,T{i}", platform, ts) for i in range(n)]
    return spark.createDataFrame(rows, CATALOG_LINES_SCHEMA)


def test_snapshot_refresh_is_idempotent_and_replaces_a_platform_whole(spark):
    path = f"{scratch()}/catalog"
    old = _lines(spark, "hulu", "2021-01-04", 3).unionByName(_lines(spark, "disney", "2021-01-04", 2))
    first = spark_rows(ingest.refresh_snapshot(old, path))
    assert first == spark_rows(ingest.refresh_snapshot(old, path))
    newer = old.unionByName(_lines(spark, "hulu", "2021-04-05", 1))
    # A re-delivered file: the same lines again with a later arrival; counted once.
    newer = newer.unionByName(_lines(spark, "hulu", "2021-04-05", 1).withColumn("received_at", F.current_timestamp()))
    got = ingest.refresh_snapshot(newer, path)
    by_platform = {r.platform: r["count"] for r in got.groupBy("platform").count().collect()}
    assert by_platform == {"hulu": 1, "disney": 2}


def test_a_load_replaces_only_the_platforms_it_carries(spark):
    path = f"{scratch()}/catalog"
    ingest.refresh_snapshot(_lines(spark, "hulu", "2021-01-04", 3).unionByName(_lines(spark, "disney", "2021-01-04", 2)), path)
    got = ingest.refresh_snapshot(_lines(spark, "hulu", "2021-04-05", 1), path)
    by_platform = {r.platform: r["count"] for r in got.groupBy("platform").count().collect()}
    assert by_platform == {"hulu": 1, "disney": 2}


def test_one_platform_table_reads_only_its_partition(spark, small_dir):
    lines = Tables(spark, small_dir).catalog_lines
    path = f"{scratch()}/catalog"
    ingest.ingest_lines(lines, path)
    hulu = ingest.read_platform_catalog(spark, path, "hulu")
    assert hulu.count() == lines.where("platform = 'hulu'").count()
    assert "PartitionFilters: [isnotnull(platform" in hulu._jdf.queryExecution().executedPlan().toString()


def test_named_table_replace_is_idempotent_and_append_adds(spark, small_dir):
    from marquee.sources.storage import save_catalog

    listings = Tables(spark, small_dir).listings
    netflix = listings.where("platform = 'netflix'")
    disney = listings.where("platform = 'disney'")
    name, path = unique_name("catalog"), f"{scratch()}/table"
    once = spark_rows(save_catalog(netflix, name, path))
    assert spark_rows(save_catalog(netflix, name, path)) == once
    both = save_catalog(disney, name, path, mode="append")
    assert spark_rows(both) == spark_rows(netflix.unionByName(disney))
    replaced = save_catalog(disney, name, path)
    assert spark_rows(replaced) == spark_rows(disney)
