"""Line parsing on hand-made export lines, odd ones included (all rows are made up)."""

import datetime

import pytest
from pyspark.sql import functions as F

from marquee.functions.parsing import naive_fields, quoted_fields, show_id_of_line
from marquee.plans.ingest import parse_lines
from marquee.schema import CATALOG_LINES_SCHEMA

BOM = "﻿"


def _fields(spark, rule, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return [r.f for r in df.select(rule(F.col("line")).alias("f")).collect()]


@pytest.mark.parametrize(
    "line, expected",
    [
        ("", [""]),
        (",a", ["", "a"]),
        ("a,", ["a", ""]),
        ('x,"a,b",c', ["x", "a,b", "c"]),
        ('"a""b",""', ['a"b', ""]),
        ('e5,Movie,"Wait, Please",Ana', ["e5", "Movie", "Wait, Please", "Ana"]),
        ('"unclosed, more', ["unclosed, more"]),
        ('"ab"",c', ['ab",c']),
        ('a"b,c', ['a"b', "c"]),
        ('"ab"c",d', ['ab"c', "d"]),
        ('x,"tail"', ["x", "tail"]),
        ('x,"tail""', ["x", 'tail"']),
        ("a,b\r", ["a", "b"]),
        ("a,b\r\r", ["a", "b\r"]),
        ('"a|b",c', ["a|b", "c"]),
    ],
)
def test_quoted_fields(spark, line, expected):
    assert _fields(spark, quoted_fields, [line]) == [expected]


def test_naive_fields_keep_quotes_and_trailing_empties(spark):
    got = _fields(spark, naive_fields, ['e5,Movie,"Wait, Please",Ana', "a,,", "x\r"])
    assert got == [["e5", "Movie", '"Wait', ' Please"', "Ana"], ["a", "", ""], ["x"]]


def _parse(spark, lines, quoted=False):
    ts = datetime.datetime(2021, 1, 4, 5, 0)
    rows = [("exports/netflix/2021-01-04/titles-1.csv", i + 1, line, "netflix", ts) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, CATALOG_LINES_SCHEMA)
    return parse_lines(df, quoted).orderBy("line_no").collect()


def test_typed_fields_follow_the_naive_rules(spark):
    lines = [
        "e1,Movie,Paper Kites,Ana Roy|Bo Lin,P|Q,Peru,2020-10-10,2019,PG,90 min,Drama,one| two",
        "e3,TV Show,Paper Kites,,,,,2020,G,2 Seasons,Kids,x",
        "e4,Movie,\\N,\\N,P,Peru,2021-01-01,+2019,R,80 min,\\N,x|\\N",
        'e5,Movie,"Wait, Please",Ana Roy,P,Peru,2021-03-04,2021,R,99 min,Comedy,x',
        "e6,TV Show",
        "show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,description",
        BOM + "e7,Movie,T,D,C,K,2020-02-30,2019.0,R,1 min,G,d,extra",
        "e8,Movie,T,D,C,K,10/04/2020, 2019,R,1 min,G,d",
    ]
    r = _parse(spark, lines)
    assert r[0].director == ["Ana Roy", "Bo Lin"] and r[0].description == ["one", " two"]
    assert r[0].date_added == datetime.date(2020, 10, 10) and r[0].release_year == 2019
    assert r[1].director == [] and r[1].cast == [] and r[1].country == [] and r[1].date_added is None
    assert r[2].title is None and r[2].director is None and r[2].listed_in is None
    assert r[2].release_year == 2019 and r[2].description == ["x", None]
    assert r[3].title == '"Wait' and r[3].date_added is None and r[3].release_year is None
    assert r[3].listed_in == "99 min"
    assert r[4].type == "TV Show" and r[4].title is None and r[4].description is None
    assert r[5].show_id == "show_id" and r[5].date_added is None and r[5].release_year is None
    assert r[6].show_id == BOM + "e7" and r[6].date_added is None and r[6].release_year is None
    assert r[6].description == ["d"]
    assert r[7].date_added is None and r[7].release_year is None


def test_quoted_rule_keeps_comma_titles_whole(spark):
    r = _parse(spark, ['e5,Movie,"Wait, Please",Ana Roy,P,Peru,2021-03-04,2021,R,99 min,"Comedy, Drama","x, y|z"'], True)
    assert r[0].title == "Wait, Please" and r[0].listed_in == "Comedy, Drama"
    assert r[0].date_added == datetime.date(2021, 3, 4) and r[0].release_year == 2021
    assert r[0].description == ["x, y", "z"]


def test_quoted_rule_dates_in_other_formats_are_null(spark):
    r = _parse(spark, ['s1,Movie,T,D,C,K,"October 25, 2010",2010,PG,93 min,Comedy,d'], True)
    assert r[0].date_added is None and r[0].release_year == 2010


def test_show_id_of_line(spark):
    df = spark.createDataFrame([(BOM + "s12,x",), ("s7\r",), ("show_id,type",), ("",), ("S1,x",)], "line string")
    assert [r.s for r in df.select(show_id_of_line(F.col("line")).alias("s")).collect()] == ["s12", "s7", None, None, None]


def scan_quoted(line: str) -> list[str]:
    """A plain character scanner for the quoted rule, written independently of the regex."""
    if line.endswith("\r"):
        line = line[:-1]
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                c = line[j]
                if c == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    if j + 1 == n or line[j + 1] == ",":
                        closed = True
                        j += 1
                        break
                buf.append(c)
                j += 1
            fields.append("".join(buf))
            if not closed or j >= n:
                return fields
            i = j + 1
        else:
            k = line.find(",", i)
            if k < 0:
                fields.append(line[i:])
                return fields
            fields.append(line[i:k])
            i = k + 1


def test_quoted_fields_equal_a_character_scanner(spark, sf_dir):
    from marquee.sources.readers import Tables

    lines = Tables(spark, sf_dir).catalog_lines.select("line", quoted_fields(F.col("line")).alias("f")).collect()
    assert lines
    bad = [(r.line, r.f) for r in lines if scan_quoted(r.line) != r.f]
    assert not bad, bad[:3]


def test_quoted_scanner_handles_the_tricky_cases():
    assert scan_quoted('"ab"",c') == ['ab",c']
    assert scan_quoted('x,"tail""') == ["x", 'tail"']
    assert scan_quoted('"ab"c",d') == ['ab"c', "d"]


def test_quoted_ingest_types_the_unquoted_fields(spark, sf_dir):
    from marquee.sources.readers import Tables

    lines = Tables(spark, sf_dir).catalog_lines
    parsed = parse_lines(lines, True).select("source_file", "line_no", "received_at", "show_id", "type", "title", "rating", "listed_in")
    fields = lines.select(
        "source_file", "line_no", "received_at", quoted_fields(F.col("line")).alias("f")
    ).select(
        "source_file", "line_no", "received_at",
        *[F.when(F.get("f", i) != "\\N", F.get("f", i)).alias(n) for i, n in ((0, "show_id"), (1, "type"), (2, "title"), (8, "rating"), (10, "listed_in"))],
    )
    key = ["source_file", "line_no", "received_at"]
    a = sorted(map(tuple, parsed.distinct().collect()), key=str)
    b = sorted(map(tuple, fields.distinct().collect()), key=str)
    assert a == b
