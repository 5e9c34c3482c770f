"""Quoted files with line breaks inside fields: the same records wherever a file is split."""

import csv
import datetime
import io
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.schema import LISTINGS_SCHEMA
from marquee.sources.quoted import load_quoted_exports, read_quoted_catalog, read_records, write_quoted_catalog
from marquee.sources.readers import Tables
from tests.compare import spark_rows

# Made-up values that a careless reader would take apart.
ODD = ['a,"b"', "", " x ", "\\N", "\\", "\\\\N", "one\ntwo", "\n", '"', '""', '",\n"', "a|b", "\\s", "\\|\\", "\r", "x\r\n", "é", "\ufeffz", "\\E", "\\0", None]


def _new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _odd_catalog(spark):
    day = datetime.date(2021, 2, 3)
    rows = []
    for i, x in enumerate(ODD):
        y = ODD[(i + 7) % len(ODD)]
        rows.append(("netflix", x, y, x, [x], [x, y], [], day, i - 3, y, x, y, [y, x, y]))
        rows.append(("disney", y, x, None, None, [None], [""], None, None, x, y, x, [x]))
    return spark.createDataFrame(rows + rows[:3], LISTINGS_SCHEMA)


@pytest.mark.parametrize("split_bytes", [7, 64, 1000, 1 << 20])
def test_every_row_comes_back_wherever_files_are_split(spark, split_bytes):
    catalog, folder = _odd_catalog(spark), _new_folder()
    write_quoted_catalog(catalog, f"{folder}/exports")
    exports = {p: f"{folder}/exports/platform={p}" for p in ("netflix", "disney")}
    assert spark_rows(load_quoted_exports(spark, exports, f"{folder}/store", split_bytes)) == spark_rows(catalog)


def test_a_large_platform_is_written_by_several_tasks(spark):
    rows = [("netflix", f"s{i}", "Movie", 'a,\n"b"', None, None, None, None, i, None, None, None, ["x", "y"]) for i in range(400)]
    catalog, folder = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), LISTINGS_SCHEMA), _new_folder()
    write_quoted_catalog(catalog, f"{folder}/exports")
    exports = f"{folder}/exports/platform=netflix"
    held = read_records(spark, exports).groupBy("source_file").count().collect()
    assert sorted(r["count"] for r in held) == [100] * 4
    assert spark_rows(load_quoted_exports(spark, {"netflix": exports}, f"{folder}/store", 5000)) == spark_rows(catalog)


def test_a_file_that_begins_with_a_byte_order_mark_in_a_value_keeps_it(spark):
    catalog, folder = spark.createDataFrame([("hulu", "\ufeffs1", *[None] * 11)], LISTINGS_SCHEMA), _new_folder()
    write_quoted_catalog(catalog, f"{folder}/exports")
    assert read_quoted_catalog(spark, f"{folder}/exports/platform=hulu", "hulu").first().show_id == "\ufeffs1"


@pytest.mark.parametrize("split_bytes", [50, 5000])
def test_records_equal_those_of_a_sequential_parser(spark, split_bytes):
    folder = _new_folder()
    wide = "\n".join(f'line {i}, "quoted"' for i in range(60))  # spans many small splits
    rows = [[str(i), wide if i % 9 == 4 else "plain", "a\nb" * (i % 4)] for i in range(80)]
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows(rows)
    with open(f"{folder}/wide.csv", "w", encoding="utf-8", newline="") as out:
        out.write(text.getvalue())
    reader = spark.newSession()
    reader.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    records = read_records(reader, f"{folder}/wide.csv")
    found = [next(csv.reader(io.StringIO(r.record, newline=""))) for r in records.collect()]
    assert sorted(found) == sorted(rows)


def test_only_lines_of_whole_records_go_to_python(spark):
    folder = _new_folder()
    with open(f"{folder}/plain.csv", "w", encoding="utf-8", newline="") as out:
        out.writelines(f'{i},"x, y"\n' for i in range(100))
    reader = spark.newSession()
    reader.conf.set("spark.sql.files.maxPartitionBytes", "100")
    records = read_records(reader, folder)
    assert records._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas") == 1
    assert sorted(r.record for r in records.collect()) == sorted(f'{i},"x, y"' for i in range(100))
    # No record crosses from one split into the next, so no pass looks for such records.
    assert records._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("FileScan text") == 2


def test_a_quote_that_never_closes_takes_the_rest_of_its_file_only(spark):
    folder = _new_folder()
    for name, text in (("a.csv", '1,x\n2,"open\n3,y\n'), ("b.csv", "4,z\r\n\n5,w")):
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    assert sorted(r.record for r in read_records(spark, folder).collect()) == ["", "1,x", '2,"open\n3,y', "4,z\r", "5,w"]
    short = read_quoted_catalog(spark, f"{folder}/b.csv", "hulu").where("show_id = '4'").first()
    assert (short.platform, short.type, short.title, short.description) == ("hulu", "z", None, None)


def test_a_load_replaces_the_catalogs_it_names_even_by_an_empty_one(spark, small_dir):
    folder = _new_folder()
    listings = Tables(spark, small_dir).listings
    write_quoted_catalog(listings, f"{folder}/exports")
    exports = {p: f"{folder}/exports/platform={p}" for p in ("netflix", "disney", "hulu")}
    assert spark_rows(load_quoted_exports(spark, exports, f"{folder}/store", 20_000)) == spark_rows(listings)
    open(f"{folder}/empty.csv", "w").close()
    left = load_quoted_exports(spark, {"hulu": f"{folder}/empty.csv"}, f"{folder}/store")
    assert spark_rows(left) == spark_rows(listings.where(F.col("platform") != "hulu"))
