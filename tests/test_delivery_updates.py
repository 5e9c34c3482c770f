"""Results kept current from deliveries: any cut-offs, repeats and interrupted runs end like a single run."""

import os
import random
import tempfile

import duckdb
import pytest

from marquee.plans import ingest_jobs, updates
from marquee.sources.readers import Tables
from marquee.sources.versions import TableVersions
from tests.compare import assert_same, spark_rows
from tests.conftest import data_root

JOBS = {"scheduled_catalog_update": updates.catalog_updates, "current_genre_counts": updates.genre_updates}


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


def new_target():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def recount(odd_dir, job, up_to):
    """The job's SQL over the deliveries received so far."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW platforms AS SELECT * FROM '{odd_dir}/platforms.parquet'")
    con.execute(f"CREATE VIEW catalog_lines AS SELECT * FROM '{odd_dir}/catalog_lines.parquet' WHERE received_at <= '{up_to}'")
    return con, getattr(ingest_jobs, f"{job.upper()}_SQL")


@pytest.mark.parametrize("job", JOBS)
def test_every_run_equals_a_full_recount(spark, odd_dir, monkeypatch, job):
    times = sorted({r.received_at for r in Tables(spark, odd_dir).catalog_lines.select("received_at").distinct().collect()})
    target, run = new_target(), getattr(ingest_jobs, job)
    for up_to in (times[len(times) // 3], times[len(times) // 2]):
        assert_same(run(spark, odd_dir, target, up_to), *recount(odd_dir, job, up_to))
    with monkeypatch.context() as stopped:
        stopped.setattr(TableVersions, "commit", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            run(spark, odd_dir, target)
    before = spark_rows(JOBS[job](spark, target).result())
    assert_same(run(spark, odd_dir, target, times[0]), *recount(odd_dir, job, times[len(times) // 2]))  # nothing new
    assert spark_rows(JOBS[job](spark, target).result()) == before
    assert_same(run(spark, odd_dir, target), *recount(odd_dir, job, times[-1]))
    once = new_target()
    run(spark, odd_dir, once)
    assert spark_rows(JOBS[job](spark, target).result()) == spark_rows(JOBS[job](spark, once).result())


def test_deliveries_in_any_order(spark, odd_dir):
    """Deliveries that become visible late, also older ones, leave the same catalogs."""
    lines, target = Tables(spark, odd_dir).catalog_lines, new_target()
    deliveries = sorted((r.source_file, r.received_at) for r in lines.select("source_file", "received_at").distinct().collect())
    random.Random(1).shuffle(deliveries)
    update = updates.catalog_updates(spark, target)
    third = len(deliveries) // 3
    for part in (deliveries[:third], deliveries[third : 2 * third], deliveries[2 * third :]):
        some = spark.createDataFrame(part, "source_file string, received_at timestamp")
        assert update.take_in(lines.join(some, ["source_file", "received_at"]).select(lines.columns))
    once = updates.catalog_updates(spark, new_target())
    once.take_in(lines)
    assert spark_rows(update.result()) == spark_rows(once.result())
    assert not update.take_in(lines)


def test_tables_change_together_and_parts_alone(spark):
    versions = TableVersions(spark, new_target())
    rows = lambda *x: spark.createDataFrame(x, "platform string, n int")
    assert versions.read("a", "n int, platform string").count() == 0 and versions.parts("a") == []
    first, other = versions.write(rows(("x/=é", 1), ("y", 2))), versions.write(rows(("z", 5)), in_parts=False)
    assert versions.parts("a") == []
    versions.commit({("a", "x/=é"): first, ("a", "y"): first, ("b", None): other})
    versions.commit({("a", "y"): versions.write(rows(("y", 3), ("x/=é", 9)))})
    assert spark_rows(versions.read("a", "platform string, n int")) == {("x/=é", 1): 1, ("y", 3): 1}
    assert spark_rows(versions.read("a", "platform string, n int", ["y"])) == {("y", 3): 1}
    assert spark_rows(versions.read("b", "platform string, n int")) == {("z", 5): 1}
