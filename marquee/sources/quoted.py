"""Export files whose quoted fields hold line breaks, read by many tasks at once.

A line break ends a record only outside quotes, that is, after an even number of double quotes since the
beginning of the file. Spark cuts a large file into splits, and a split alone does not show whether it begins
inside a field. So the quotes of every split are counted first; their running sum tells how each split begins.
Every task then puts the records of its own split together as it reads them. Only the lines of records that
cross from one split into the next are shuffled. A pass of their own picks them; it is left out where no record
crosses.

The files follow the common rules: fields with a comma, a double quote or a line break stand in double quotes,
and quotes inside them are doubled. ``write_quoted_catalog`` marks values so that every catalog row comes back
exactly: ``\\N`` is NULL, ``\\E`` an empty array, ``\\0`` a NULL element, ``\\s`` the separator inside an element and
``\\\\`` a backslash. Elements are separated by ``|``, those of a description by line breaks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.parsing import NULL_MARKER, quoted_raw_fields, to_date_strict, to_int_strict, unquote
from marquee.schema import ARRAY_COLUMNS, CATALOG_COLUMNS, LISTING_COLUMNS, LISTINGS_SCHEMA
from marquee.sources.versions import TableVersions

EMPTY_ARRAY, NULL_ELEMENT, SEPARATOR = "\\E", "\\0", "\\s"


def _separator(column: str) -> str:
    return "\n" if column == "description" else "|"


def _whole_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins the lines of whole records, which follow each other."""
    lines, inside = [], False
    for batch in batches:
        found = []
        for source, odd, line in zip(batch.source_file, batch.odd, batch.line):
            lines.append(line)
            inside ^= odd
            if not inside:
                found.append((source, "\n".join(lines)))
                lines = []
        yield pd.DataFrame(found, columns=["source_file", "record"])


def _joined(order: str, text: str) -> Column:
    """The texts of a group in their order, one on each line."""
    return F.array_join(F.array_sort(F.collect_list(F.struct(order, text)))[text], "\n").alias("record")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the quoted files at ``path`` (a file, folder or glob): ``source_file`` and ``record``,
    the text with its quotes and inner line breaks, but without the line break that ends it.

    An empty line outside quotes is an empty record. A quote that never closes takes the rest of its file. The
    table of splits that is broadcast has one short row for each ``spark.sql.files.maxPartitionBytes`` of text.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"),
        (F.length(F.regexp_replace("value", '[^"]+', "")) % 2 == 1).alias("odd"),
        F.col("value").alias("line"),
    )
    # A line with an odd number of quotes turns from outside a field to inside, or back.
    turn = F.when(F.col("odd"), F.col("at"))
    splits = lines.groupBy("source_file", "start").agg(F.count(turn).alias("turns"), F.min(turn).alias("first"), F.max(turn).alias("last"))
    so_far = Window.partitionBy("source_file").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    splits = splits.withColumn("total", F.sum("turns").over(so_far))
    splits = splits.withColumn("opened", (F.col("total") - F.col("turns")) % 2 == 1).withColumn("left_open", (F.col("total") % 2 == 1) & (F.col("turns") > 0))
    splits = splits.withColumn("number", F.count_if("left_open").over(so_far))  # of the last record that crosses a border

    # Of records that cross borders, a split has the lines up to its first turn, from its last one on, or all.
    ends, begins = F.col("opened") & (F.col("at") <= F.coalesce("first", "at")), F.col("left_open") & (F.col("at") >= F.col("last"))
    known = F.coalesce(ends | begins, F.raise_error(F.lit("the files were split differently while they were read")).cast("boolean"))
    within = lines.join(F.broadcast(splits.drop("number")), ["source_file", "start"], "left").where(~known)
    whole = within.select("source_file", "odd", "line").mapInPandas(_whole_records, "source_file string, record string")

    crossing = lines.join(F.broadcast(splits.where("opened OR left_open")), ["source_file", "start"]).where(ends | begins)
    number = F.col("number") - (F.col("left_open") & ~begins).cast("int")
    pieces = crossing.groupBy("source_file", number.alias("number"), "start").agg(_joined("at", "line"))
    return whole.union(pieces.groupBy("source_file", "number").agg(_joined("start", "record")).select("source_file", "record"))


def _marked(text: Column) -> Column:
    return F.replace(text, F.lit("\\"), F.lit("\\\\"))


def _field(column: str) -> Column:
    """A catalog value as a field, in quotes where it needs them."""
    value = F.col(column)
    if column in ARRAY_COLUMNS:
        separator = _separator(column)
        items = F.transform(value, lambda x: F.coalesce(F.replace(_marked(x), F.lit(separator), F.lit(SEPARATOR)), F.lit(NULL_ELEMENT)))
        value = F.when(F.size(value) == 0, EMPTY_ARRAY).otherwise(F.array_join(items, separator))
    elif column == "date_added":
        value = F.date_format(value, "yyyy-MM-dd")
    else:
        value = _marked(value.cast("string"))
    value = F.coalesce(value, F.lit(NULL_MARKER))
    # A byte order mark is quoted too: readers drop one that a file begins with.
    return F.when(value.rlike('[,"\r\n]|^\ufeff'), F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(value)


def write_quoted_catalog(catalog: DataFrame, path: str) -> None:
    """Write catalog rows as quoted files in a new folder, each file for one platform: ``platform=<name>/``.

    Every task writes the rows it holds to files of its own, so no task takes a whole platform."""
    records = catalog.select("platform", F.concat_ws(",", *map(_field, CATALOG_COLUMNS)).alias("value"))
    records.write.partitionBy("platform").text(path, lineSep="\n")


def _unmarked(text: Column, separator: str = "") -> Column:
    # Marks are pairs, so cutting at double backslashes from the left leaves only separators to put back.
    parts = F.split(text, r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit(SEPARATOR), F.lit(separator))) if separator else parts, "\\")


def _value(column: str, fields: Column) -> Column:
    index = CATALOG_COLUMNS.index(column)
    text = unquote(F.get(fields, F.lit(index)), F.lit(index), F.size(fields))
    if column in ARRAY_COLUMNS:
        separator = _separator(column)
        items = F.transform(F.split(text, f"[{separator}]", -1), lambda x: F.when(x != NULL_ELEMENT, _unmarked(x, separator)))
        value = F.when(text == EMPTY_ARRAY, F.array().cast("array<string>")).otherwise(items)
    elif column == "date_added":
        value = to_date_strict(text)
    elif column == "release_year":
        value = to_int_strict(text)
    else:
        value = _unmarked(text)
    return F.when(text != NULL_MARKER, value).alias(column)


def read_quoted_catalog(spark: SparkSession, path: str, platform: str) -> DataFrame:
    """The catalog rows in the quoted files at ``path``, as rows of ``platform``. Missing fields are NULL."""
    fields = read_records(spark, path).select(quoted_raw_fields(F.col("record")).alias("fields"))
    return fields.select(F.lit(platform).alias("platform"), *(_value(c, F.col("fields")) for c in CATALOG_COLUMNS))


def load_quoted_exports(spark: SparkSession, exports: dict[str, str], root: str, split_bytes: int = 128 << 20) -> DataFrame:
    """Replace the stored catalog of each platform in ``exports`` (platform to path) with the rows of its files,
    all in one commit below ``root``, and return the catalogs stored there.

    Files are read in splits of ``split_bytes``. The setting belongs to a session of the load's own.
    """
    reader = spark.newSession()
    reader.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    reader.conf.set("spark.sql.files.minPartitionNum", "1")  # splits don't depend on the executors at hand
    store = TableVersions(spark, root)
    folders = {platform: store.write(read_quoted_catalog(reader, path, platform)) for platform, path in exports.items()}
    store.commit({("catalog", platform): folder for platform, folder in folders.items()})
    return store.read("catalog", LISTINGS_SCHEMA).select(LISTING_COLUMNS)
