"""Delimited export files: reading them equals ingesting their lines; writing round-trips."""

import os
import tempfile

from pyspark.sql import functions as F

from marquee.plans.ingest import parse_lines
from marquee.schema import CATALOG_COLUMNS, LISTING_COLUMNS
from marquee.sources.delimited import read_catalog_text, read_written_catalog, write_catalog_text
from marquee.sources.readers import Tables
from tests.compare import spark_rows

# Made-up export lines, odd ones included: a quoted comma, a short line, a header, NULL markers.
LINES = [
    "show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,description",
    "e1,Movie,Paper Kites,Ana Roy|Bo Lin,P|Q,Peru,2020-10-10,2019,PG,90 min,Drama,one| two",
    'e5,Movie,"Wait, Please",Ana Roy,P,Peru,2021-03-04,2021,R,99 min,"Comedy, Drama",x',
    "e4,Movie,\\N,\\N,P,Peru,2021-01-01,2019,R,80 min,\\N,x",
    "e6,TV Show",
    "",
]


def _file():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "titles.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("\r\n".join(LINES) + "\r\n")
    return path


def _expected(spark, quoted):
    import datetime

    from marquee.schema import CATALOG_LINES_SCHEMA

    rows = [("f", i, line, "netflix", datetime.datetime(2021, 1, 4)) for i, line in enumerate(LINES)]
    return parse_lines(spark.createDataFrame(rows, CATALOG_LINES_SCHEMA), quoted).select("platform", *CATALOG_COLUMNS)


def test_reading_files_equals_ingesting_their_lines(spark):
    path = _file()
    for quoted in (False, True):
        got = read_catalog_text(spark, path, "netflix", quoted).drop("source_file")
        assert spark_rows(got) == spark_rows(_expected(spark, quoted))


def test_written_catalog_reads_back_exactly(spark, sf_dir):
    listings = Tables(spark, sf_dir).listings.where("platform = 'netflix'")
    # Only rows the format can carry: no separator, quote or line break inside any value.
    bad = "[,|\\n\\r\\\\]"
    clean = listings
    for c in ("show_id", "type", "title", "rating", "duration", "listed_in"):
        clean = clean.where(F.col(c).isNull() | ~F.col(c).rlike(bad))
    for c in ("director", "cast", "country", "description"):
        clean = clean.where(
            F.col(c).isNull() | ((F.size(c) > 0) & F.forall(c, lambda x: x.isNotNull() & ~x.rlike(bad) & (x != "")))
        )
    assert clean.count() > 0
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/export"
    write_catalog_text(clean, path)
    back = read_written_catalog(spark, path, "netflix")
    assert back.columns == LISTING_COLUMNS
    assert spark_rows(back) == spark_rows(clean.select(*LISTING_COLUMNS))
