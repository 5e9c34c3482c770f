"""Loads and streams survive cut points, repeats, stops and restarts without loss or doubling."""

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.requests import match_index
from marquee.plans import ingest
from marquee.sources.readers import Tables
from marquee.streaming import jobs
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return Tables(spark, small_dir).catalog_lines


def _cuts(lines, k):
    times = sorted(r.received_at for r in lines.select("received_at").distinct().collect())
    return [times[int(len(times) * (i + 1) / k) - 1] for i in range(k)]


def test_incremental_append_with_cuts_repeats_and_a_failed_run(spark, lines):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loader = ingest.DeliveryLoader(spark, root)
    cuts = _cuts(lines, 4)
    loader.load(lines, up_to=cuts[0])
    loader.load(lines, up_to=cuts[0])
    with pytest.raises(InterruptedError):
        loader.load(lines, up_to=cuts[1], fail_before_commit=True)
    loader.load(lines, up_to=cuts[1])
    loader.load(lines, up_to=cuts[2])
    loader.load(lines)
    assert loader.load(lines) is None
    expected = ingest.parse_lines(lines).select(*loader.catalog().columns)
    assert spark_rows(loader.catalog()) == spark_rows(expected)


def test_incremental_append_counts_a_redelivery_again(spark, lines):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loader = ingest.DeliveryLoader(spark, root)
    loader.load(lines)
    n = lines.count()
    assert loader.catalog().count() == n
    again = lines.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 30 DAYS"))
    loader.load(again)
    assert loader.catalog().count() == 2 * n


def _land(df, folder, parts, order):
    """Write a table as several landed files, oldest first, and return the file folders."""
    ranked = df.withColumn("part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("part") == p).drop("part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{p}")


def _staged(df, parts, order):
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(df, staging, parts, order)
    return staging


def _move_parts(spark, staging, landing, parts):
    """Copy staged part folders into the landing folder (a new delivery arriving)."""
    for p in parts:
        spark.read.parquet(f"{staging}/part-{p}").coalesce(1).write.mode("overwrite").parquet(f"{landing}/part-{p}")


def test_stream_ingest_restart_neither_loses_nor_repeats(spark, lines):
    staging = _staged(lines, 4, ["received_at", "source_file", "line_no"])
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _move_parts(spark, staging, landing, [1, 2])
    jobs.stream_ingest(spark, f"{landing}/*", f"{out}/sink", f"{out}/ck", max_files_per_trigger=1)
    jobs.stream_ingest(spark, f"{landing}/*", f"{out}/sink", f"{out}/ck", max_files_per_trigger=1)
    _move_parts(spark, staging, landing, [3, 4])
    got = jobs.stream_ingest(spark, f"{landing}/*", f"{out}/sink", f"{out}/ck", max_files_per_trigger=1)
    expected = ingest.parse_lines(lines).select(*got.columns)
    assert spark_rows(got) == spark_rows(expected)


def test_stream_type_counts_restart(spark, lines):
    staging = _staged(lines, 3, ["received_at", "source_file", "line_no"])
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _move_parts(spark, staging, landing, [1])
    jobs.stream_type_counts(spark, f"{landing}/*", f"{out}/sink", f"{out}/ck", max_files_per_trigger=1)
    _move_parts(spark, staging, landing, [2, 3])
    got = jobs.stream_type_counts(spark, f"{landing}/*", f"{out}/sink", f"{out}/ck", max_files_per_trigger=1)
    from marquee.functions.parsing import field, naive_fields

    expected = lines.groupBy("platform", field(naive_fields(F.col("line")), 1).alias("type")).agg(F.count("*").alias("n"))
    assert spark_rows(got) == spark_rows(expected)


def test_stream_daily_counts_count_a_request_once_across_batches(spark, small_dir):
    requests = Tables(spark, small_dir).search_requests
    staging = _staged(requests, 3, ["request_id"])
    # The same requests logged again in a later file: duplicates across batches.
    requests.limit(40).coalesce(1).write.parquet(f"{staging}/part-4")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _move_parts(spark, staging, landing, [1, 2])
    jobs.stream_daily_search_counts(spark, f"{landing}/*", f"{out}/sink", f"{out}/ck", max_files_per_trigger=1)
    _move_parts(spark, staging, landing, [3, 4])
    got = jobs.stream_daily_search_counts(spark, f"{landing}/*", f"{out}/sink", f"{out}/ck", max_files_per_trigger=1)
    from marquee.operators.requests import daily_search_counts

    assert spark_rows(got) == spark_rows(daily_search_counts(requests))


def test_stream_lookup_answers_answer_each_request_once(spark, small_dir):
    t = Tables(spark, small_dir)
    staging = _staged(t.search_requests, 2, ["request_id"])
    t.search_requests.limit(30).coalesce(1).write.parquet(f"{staging}/part-3")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    match_index(t.listings).write.parquet(f"{out}/index")
    index = spark.read.parquet(f"{out}/index")
    _move_parts(spark, staging, landing, [1])
    jobs.stream_lookup_answers(spark, f"{landing}/*", t.platforms, index, f"{out}/sink", f"{out}/ck", max_files_per_trigger=1)
    _move_parts(spark, staging, landing, [2, 3])
    got = jobs.stream_lookup_answers(
        spark, f"{landing}/*", t.platforms, index, f"{out}/sink", f"{out}/ck", max_files_per_trigger=1
    )
    from marquee.operators.requests import lookup_answers

    expected = lookup_answers(t.search_requests, t.platforms, t.listings).drop("platform_id")
    assert got.count() == got.select("request_id").distinct().count()
    assert spark_rows(got) == spark_rows(expected)


def test_a_batch_that_fails_after_writing_is_replayed_once(spark, small_dir):
    from marquee.schema import SEARCH_REQUESTS_SCHEMA
    from marquee.streaming.sources import batch_writer, read_batches, run_until_caught_up, stream_folder

    requests = Tables(spark, small_dir).search_requests
    staging = _staged(requests, 3, ["request_id"])
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _move_parts(spark, staging, landing, [1, 2, 3])
    write = batch_writer(f"{out}/sink")
    failed = []

    def write_then_fail_once(batch, batch_id):
        write(batch.select("request_id", "kind"), batch_id)
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("stopped after writing, before the batch committed")

    def run():
        stream = stream_folder(spark, f"{landing}/*", SEARCH_REQUESTS_SCHEMA, max_files_per_trigger=1)
        run_until_caught_up(stream.writeStream.foreachBatch(write_then_fail_once), f"{out}/ck")

    with pytest.raises(Exception):
        run()
    run()
    got = read_batches(spark, f"{out}/sink", requests.select("request_id", "kind").schema).drop("batch")
    assert spark_rows(got) == spark_rows(requests.select("request_id", "kind"))
