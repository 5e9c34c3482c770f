"""Curated catalogs and their history against a plain line-by-line reading, on the odd tables and on made-up
exports with rejected, repeated, missing and returning shows."""

import datetime
import os
import re
import tempfile

import pytest

from marquee.operators.curation import catalog_history, judged_lines, last_deliveries, newest_deliveries
from marquee.plans.ingest_jobs import catalog_history as history_job
from marquee.plans.updates import store_curated
from marquee.schema import CATALOG_COLUMNS, CATALOG_LINES_SCHEMA
from marquee.sources.readers import Tables
from tests.compare import spark_rows
from tests.conftest import data_root

ARRAYS = {3, 4, 5, 11}


def split(line):
    """The fields of a quoted line, read character by character."""
    fields, rest = [], line
    while True:
        if rest.startswith('"'):
            at = 1
            while at < len(rest) and not (rest[at] == '"' and rest[at + 1 : at + 2] in ("", ",")):
                at += 2 if rest[at : at + 2] == '""' else 1
            fields.append(rest[1:at].replace('""', '"'))
            rest = rest[at + 1 :]
        else:
            value, comma, more = rest.partition(",")
            fields.append(value)
            rest = comma + more
        if not rest:
            return fields
        rest = rest[1:]


def typed(fields):
    """The twelve values of a line, or None if it is rejected."""
    values = [None if f in ("", "\\N") else f for f in fields]
    if len(fields) != 12 or not re.fullmatch("s[0-9]+", values[0] or ""):
        return None
    for i in ARRAYS:
        values[i] = values[i] and tuple(None if x == "\\N" else x for x in values[i].split("|"))
    if values[6]:
        forms = {r"\d{4}-\d\d-\d\d": "%Y-%m-%d", r"\d\d/\d\d/\d{4}": "%d/%m/%Y", r"[A-Z][a-z]+ \d{1,2}, \d{4}": "%B %d, %Y"}
        try:
            (form,) = [f for shape, f in forms.items() if re.fullmatch(shape, values[6], re.ASCII)]
            values[6] = datetime.datetime.strptime(values[6], form).date()
        except ValueError:
            return None
    if values[7]:
        if not re.fullmatch(r"[+-]?\d+(\.0)?", values[7], re.ASCII):
            return None
        values[7] = int(values[7].removesuffix(".0"))
    return tuple(values)


def exports(lines):
    """{platform: {export date: {show_id: row, or None if only rejected lines have it}}}."""
    last, found = {}, {}
    for r in lines:
        last[r.source_file] = max(last.get(r.source_file, r.received_at), r.received_at)
    for r in sorted({(r.source_file, r.line_no, r.platform, r.line, r.received_at) for r in lines}):
        file, _, platform, line, received = r
        if received != last[file]:
            continue
        shows = found.setdefault(platform, {}).setdefault(datetime.date.fromisoformat(file.split("/")[2]), {})
        line = line.removesuffix("\r").removeprefix("﻿")
        fields = split(line)
        if line and fields[0] != "show_id":
            row = typed(fields)
            shows[fields[0]] = row or shows.get(fields[0])
    return found


def line(show, title="T", date="2020-01-01", year="2019"):
    return f"{show},Movie,{title},Ana|Bo,,\\N,{date},{year},PG,90 min,Drama,one"


@pytest.fixture(scope="module")
def made_up(spark):
    """Three exports of one platform, made up for the test."""
    days = {"2021-01-04": [line("s1"), line("s2"), line("s3", year="x"), line("s5", "A"), line("s5", "B")],
            "2021-02-01": [line("s1", date='"January 1, 2020"'), line("s2", date="40/01/2020"), line("s4", date="31/12/2020"), "﻿" + line("s6"), "junk", "", "\r"],
            "2021-03-01": [line("s1", '"T, 2"', year="2019.0"), line("s2", date='"Smarch 1, 2020"'), line("s3"), line("s5", "B"), line("x7"), "show_id,type"],
            "2021-04-05": ["junk only"]}
    rows = [(f"exports/hulu/{day}/titles-{i % 2}.csv", i, text, "hulu", datetime.datetime(2021, 5, 1)) for day, texts in days.items() for i, text in enumerate(texts)]
    again = [(f, i, line("s9"), p, t + datetime.timedelta(days=1)) for f, i, _, p, t in rows[-1:]]
    return spark.createDataFrame(rows + rows[:3] + again, CATALOG_LINES_SCHEMA)


@pytest.fixture(scope="module", params=["made up", "odd"])
def lines(request, spark, made_up):
    return made_up if request.param == "made up" else Tables(spark, os.path.join(data_root(), "odd")).catalog_lines


def as_tuple(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in (row[c] for c in CATALOG_COLUMNS))


def test_curated_catalog_and_rejected_lines(spark, lines):
    curated, rejected = store_curated(lines, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    expected = {}
    for platform, days in exports(lines.collect()).items():
        expected |= {(platform, row[0]): row for row in days[max(days)].values() if row}
    assert {(r.platform, r.show_id): as_tuple(r) for r in curated.collect()} == expected
    assert curated.count() == len(expected)

    latest = last_deliveries(lines)
    days = {r.platform: r.d for r in latest.groupBy("platform").agg({"export_date": "max"}).toDF("platform", "d").collect()}
    judged = [r for r in judged_lines(latest).collect() if r.export_date == days[r.platform]]
    assert sorted((r.source_file, r.line_no) for r in rejected.collect()) == sorted((r.source_file, r.line_no) for r in judged if r.reason)
    assert all(r.reason and r.line for r in rejected.collect())


def test_storing_again_replaces_both_tables(spark, made_up):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, _ = store_curated(made_up.where("source_file < 'exports/hulu/2021-03'"), target)
    assert {r.show_id for r in first.collect()} == {"s1", "s4", "s6"}
    curated, rejected = store_curated(made_up, target)
    assert {r.show_id for r in curated.collect()} == {"s9"} and rejected.count() == 0


def test_history_tells_what_every_export_carried(lines):
    rows = catalog_history(lines).collect()
    assert len({(r.platform, r.show_id, r.valid_from) for r in rows}) == len(rows)
    n_runs = 0
    for platform, days in exports(lines.collect()).items():
        before = {}
        for day in sorted(days):
            state = {show: row or before.get(show) for show, row in days[day].items()}
            state = {show: row for show, row in state.items() if row}
            valid = [r for r in rows if r.platform == platform and r.valid_from <= day and (r.valid_to is None or r.valid_to > day)]
            assert {r.show_id: as_tuple(r) for r in valid} == state and len(valid) == len(state)
            n_runs += sum(before.get(show) != row for show, row in state.items())
            before = state
    assert len(rows) == n_runs


def test_history_leaves_out_lines_without_platform_file_or_arrival(spark, made_up):
    file, at = "exports/hulu/2021-06-07/titles-0.csv", datetime.datetime(2021, 6, 8)
    unnamed = [(None, 0, line("s1"), "hulu", at), (file, 0, line("s1"), None, at), (file, 0, line("s1"), "hulu", None)]
    expected = spark_rows(catalog_history(made_up))
    assert expected and spark_rows(catalog_history(made_up.union(spark.createDataFrame(unnamed, made_up.schema)))) == expected


def test_history_shuffles_the_lines_once(spark, made_up):
    folder = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/newest"
    newest_deliveries(made_up).write.parquet(folder)
    history = catalog_history(made_up, spark.read.parquet(folder))
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the lines by show and the export dates by platform
    assert spark_rows(history) == spark_rows(catalog_history(made_up))


def test_a_repeated_history_run_changes_nothing(spark, sf_dir):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = spark_rows(history_job(spark, sf_dir, target))
    assert spark_rows(history_job(spark, sf_dir, target)) == first
