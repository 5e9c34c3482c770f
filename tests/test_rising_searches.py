"""Rising searches: the stream ends like one pass over the table, whatever order requests arrive in."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.plans import stream_jobs
from marquee.sources.readers import Tables
from marquee.streaming import jobs
from tests.compare import assert_same
from tests.conftest import data_root, duck_for


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_table(spark, name):
    folder = os.path.join(data_root(), name)
    assert_same(stream_jobs.stream_rising_searches(spark, folder), duck_for(folder), stream_jobs.STREAM_RISING_SEARCHES_SQL)


def test_any_order_repeats_and_a_restart(spark, small_dir):
    t, run = Tables(spark, small_dir), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    part = F.pmod(F.xxhash64("request_id"), F.lit(3))
    for i in range(3):  # requests of all days are in every file, some of them in two
        t.search_requests.where((part == i) | (F.pmod("request_id", F.lit(50)) == i)).coalesce(1).write.parquet(f"{run}/landing/{i}")
    arguments = t.platforms, f"{run}/sink", f"{run}/checkpoint"
    jobs.stream_rising_searches(spark, f"{run}/landing/[01]", *arguments, max_files_per_trigger=1)
    found = jobs.stream_rising_searches(spark, f"{run}/landing/*", *arguments, max_files_per_trigger=1)
    assert_same(found, duck_for(small_dir), stream_jobs.STREAM_RISING_SEARCHES_SQL)
