"""The job catalog and the command line."""

from marquee import jobs
from marquee.__main__ import main


def test_every_job_with_sql_is_a_job():
    assert set(jobs.reference_sql()) <= set(jobs.all_jobs())
    assert len(jobs.all_jobs()) >= 60


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "top_genres_by_platform" in out and "catalog_stream_ingest" in out


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2


def test_session_settings_are_added_and_overrides_win():
    from pyspark import SparkConf
    from pyspark.sql import SparkSession

    from marquee.session import SETTINGS, configure

    builder = configure(SparkSession.Builder(), shuffle_partitions=7, **{"spark.sql.session.timeZone": "Europe/Paris"})
    options = builder._options
    assert options["spark.sql.shuffle.partitions"] == "7"
    assert options["spark.sql.session.timeZone"] == "Europe/Paris"
    given = dict(SparkConf().getAll())  # what this process was started with stays
    assert all(k in given if k not in options else options[k] == v for k, v in SETTINGS.items() if k != "spark.sql.session.timeZone")
    kept = configure(SparkSession.Builder().config("spark.sql.files.maxPartitionBytes", "64m"))
    assert kept._options["spark.sql.files.maxPartitionBytes"] == "64m"
