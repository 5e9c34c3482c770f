"""Repaired catalogs, lookup sessions and plot search on made-up rows with known answers."""

import datetime
import math
import os
import random
import tempfile
import unicodedata

import pytest

from marquee.operators.plots import plot_search, search_words
from marquee.operators.repair import repaired_catalog
from marquee.operators.sessions import lookup_sessions
from marquee.plans import approx_jobs, ingest_jobs
from marquee.schema import LISTING_COLUMNS, LISTINGS_SCHEMA
from tests.compare import assert_same, spark_rows
from tests.conftest import data_root, duck_for


def test_shifted_rows_are_moved_back(spark):
    added = datetime.date(2020, 1, 2)
    cut = ("hulu", "s1", "Movie", '"Storm', [' the "big" one"'], ["Ana Roy"], ["Bo Lin", None], None, None, "2019", "PG", "90 min", ["Dramas", "rest"])
    whole = ("hulu", "s2", "Movie", '"Storm" and "calm', ["Ana Roy"], [], None, added, 2018, "PG", "80 min", "Dramas", ["Text"])
    header = ("hulu", "show_id", "type", "title", ["director"], ["cast"], ["country"], None, None, "rating", "duration", "listed_in", ["description"])
    two = (*cut[:1], "s3", "Movie", '"Storm', ["a", 'b"'], *cut[5:])
    nameless = (*cut[:1], None, *cut[2:9], "+2019", *cut[10:12], [])
    rows = spark.createDataFrame([cut, cut, whole, whole, header, two, nameless], LISTINGS_SCHEMA)
    moved = ("hulu", "s1", "Movie", 'Storm, the "big" one', ["Ana Roy"], ["Bo Lin", None], None, None, 2019, "PG", "90 min", "Dramas", None)
    want = [moved, whole, two, (*moved[:1], None, *moved[2:8], None, *moved[9:11], None, None)]
    assert spark_rows(repaired_catalog(rows)) == spark_rows(spark.createDataFrame(want, LISTINGS_SCHEMA))


def test_repair_replaces_each_catalog(spark, small_dir):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = ingest_jobs.catalog_repair(spark, small_dir, f"{base}/target")
    assert first.columns == LISTING_COLUMNS and first.count() > 0
    headers = spark.read.schema(LISTINGS_SCHEMA).parquet(f"{small_dir}/listings.parquet").where("show_id = 'show_id' and platform = 'hulu'")
    header = headers.limit(1).collect() or [("hulu", "show_id", *[None] * 11)]
    spark.createDataFrame(header, LISTINGS_SCHEMA).write.parquet(f"{base}/tables/listings.parquet")
    after = ingest_jobs.catalog_repair(spark, f"{base}/tables", f"{base}/target")
    assert after.where("platform = 'hulu'").count() == 0 and after.where("platform = 'netflix'").count() > 0


def expected_sessions(asked, minutes):
    by_user = {}
    for request, user, at, matches in asked:
        by_user.setdefault(user, []).append((at, request, matches))
    for user, own in by_user.items():
        sessions = []
        for at, _, matches in sorted(own):
            if not sessions or at - sessions[-1][-1][0] > datetime.timedelta(minutes=minutes):
                sessions.append([])
            sessions[-1].append((at, matches))
        for s in sessions:
            misses = [i for i, (_, n) in enumerate(s) if not n]
            yield user, s[0][0], s[-1][0], len(s), len(misses), any(n for _, n in s[misses[0] :]) if misses else None


@pytest.mark.parametrize("minutes", [1, 30])
def test_sessions_end_after_a_long_break(spark, minutes):
    draw, start = random.Random(minutes), datetime.datetime(2021, 3, 27, 23)
    steps = [0, 0, 1, 59, 60, 61, 1799, 1800, 1801, 86400]
    asked, at = [], dict.fromkeys(("ana", "bo", ""), start)
    for request in range(900):
        user = draw.choice(["ana", "ana", "ana", "bo", ""])
        at[user] += datetime.timedelta(seconds=draw.choice(steps), microseconds=draw.choice([0, 0, 1]))
        asked.append((draw.randrange(1 << 40), user, at[user], draw.choice([0, 0, 3])))
    draw.shuffle(asked)
    found = lookup_sessions(spark.createDataFrame(asked, "request_id long, username string, asked_at timestamp, n_matches long"), minutes).collect()
    assert sorted(map(tuple, found)) == sorted(expected_sessions(asked, minutes))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_plot_search_matches_sql(spark, folder):
    folder = os.path.join(data_root(), folder)
    assert_same(approx_jobs.plot_search(spark, folder), duck_for(folder), approx_jobs.PLOT_SEARCH_SQL)


def test_plots_are_found_in_any_writing(spark):
    decomposed = unicodedata.normalize("NFD", "Ein CAFÉ am Meer")
    rows = [
        ("one", "s2", "B", ["A café, a CAFÉ", None, "and a storm"]), ("one", "s2", "B", ["A café, a CAFÉ", None, "and a storm"]), ("one", "s1", None, [decomposed]),
        ("one", "s1", "A", [decomposed]), ("one", None, "C", [decomposed]), ("two", "s1", "A", ["cafés"]), ("two", "s3", "A", []), ("two", "s4", "A", None), ("two", "s5", "D", ["Storm-café"]),
    ]
    listings = spark.createDataFrame(rows, "platform string, show_id string, title string, description array<string>")
    found = [tuple(r) for r in plot_search(listings, "storm, Café STORM").orderBy("platform", "rank").collect()]
    assert [r[:4] for r in found] == [("one", 1, "s2", "B"), ("one", 2, "s1", "A"), ("one", 3, "s1", None), ("one", 4, None, "C"), ("two", 1, "s5", "D")]
    usual = (7 + 4 * 3 + 1 + 0 + 2) / 7
    weight = lambda held, plots, n: math.log(1 + (7 - plots + 0.5) / (plots + 0.5)) * 2.2 * held / (held + 0.3 + 0.9 * n / usual)
    assert found[0][4] == pytest.approx(weight(2, 5, 7) + weight(1, 2, 7), abs=1e-6)
    assert found == [tuple(r) for r in plot_search(listings, unicodedata.normalize("NFD", "CAFÉ storm")).orderBy("platform", "rank").collect()]
    assert [r.rank for r in plot_search(listings, "café", 1).collect()] == [1, 1] and plot_search(listings, " - ").count() == 0
    assert search_words("Été 2021: l'été, ½!") == ["2021", "l", "été"]
