"""Delivered export lines read leniently but judged strictly: every line is a header or empty, a readable
catalog row, or rejected for a stated reason.

On top of the quoted rule, an empty field is NULL, dates may also be written ``June 7, 2021`` or
``07/06/2021`` (day first) and years may end in ``.0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.parsing import N_FIELDS, export_date, field, quoted_raw_fields, strip_carriage_return, to_date_strict, to_string_array
from marquee.schema import ARRAY_COLUMNS, CATALOG_COLUMNS, DELIVERY_COLUMNS

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"


def any_date(value: Column) -> Column:
    """A valid date in one of the three delivered forms, else NULL."""
    named = F.when(value.rlike(rf"^({_MONTHS}) [0-9]{{1,2}}, [0-9]{{4}}\z"), F.try_to_date(value, "MMMM d, yyyy"))
    slashed = F.when(value.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(value, "dd/MM/yyyy"))
    return F.coalesce(to_date_strict(value), named, slashed)


def any_year(value: Column) -> Column:
    """An integer with or without ``.0``, else NULL."""
    return F.when(value.rlike(r"^[+-]?[0-9]+(\.0)?\z"), F.regexp_replace(value, r"\.0\z", "").try_cast("int"))


def newest_deliveries(lines: DataFrame) -> DataFrame:
    """``platform, source_file, received_at`` of the last delivery of each file."""
    return lines.groupBy("platform", "source_file").agg(F.max("received_at").alias("received_at"))


def last_deliveries(lines: DataFrame, newest: DataFrame | None = None, once: bool = True) -> DataFrame:
    """``lines`` with their ``export_date``; of a file delivered again only the last delivery, and each of
    its lines once. Files without an export date in their path are left out.

    ``newest`` is the table of ``newest_deliveries``, if it is stored. Without ``once``, repeated lines stay,
    for callers that group them anyway."""
    newest = newest_deliveries(lines) if newest is None else newest
    dated = lines.join(newest, ["platform", "source_file", "received_at"], "left_semi").withColumn("export_date", export_date(F.col("source_file")))
    dated = dated.where(F.col("export_date").isNotNull())
    return dated.dropDuplicates(["platform", "source_file", "line_no"]) if once else dated


def judged_lines(lines: DataFrame) -> DataFrame:
    """Each line that is neither empty nor a header, with ``row``, its twelve typed fields, and ``reason``,
    why it is rejected; NULL for accepted lines. ``show_id`` is the first field as written."""
    text = F.regexp_replace(strip_carriage_return(F.col("line")), "^﻿", "")
    fields = lines.withColumn("text", text).where("text <> ''").withColumn("fields", quoted_raw_fields(F.col("text"))).drop("text")
    values = {name: F.nullif(field(F.col("fields"), i, quoted=True), F.lit("")).alias(f"v_{name}") for i, name in enumerate(CATALOG_COLUMNS)}
    # Generated columns are computed once, however often later filters and types refer to them.
    split = fields.select(*lines.columns, F.size("fields").alias("n_fields"), F.inline(F.array(F.struct(*values.values()))))
    typed = {name: to_string_array(F.col(f"v_{name}")) for name in ARRAY_COLUMNS}
    typed |= {"date_added": any_date(F.col("v_date_added")), "release_year": any_year(F.col("v_release_year"))}
    row = F.struct(*(typed.get(name, F.col(f"v_{name}")).alias(name) for name in CATALOG_COLUMNS))
    judged = split.where(~F.col("v_show_id").eqNullSafe("show_id"))
    invalid = lambda name: F.col(f"v_{name}").isNotNull() & typed[name].isNull()
    reason = (
        F.when(F.col("n_fields") != N_FIELDS, F.concat(F.col("n_fields").cast("string"), F.lit(f" fields instead of {N_FIELDS}")))
        .when(~F.coalesce(F.col("v_show_id").rlike(r"^s[0-9]+\z"), F.lit(False)), F.lit("invalid show_id"))
        .when(invalid("date_added"), F.lit("invalid date_added"))
        .when(invalid("release_year"), F.lit("invalid release_year"))
    )
    return judged.select(*lines.columns, F.col("v_show_id").alias("show_id"), row.alias("row"), reason.alias("reason"))


def curated_and_rejected(lines: DataFrame) -> DataFrame:
    """What becomes of each platform's latest export, in one table: ``accepted`` rows, one for each show (its
    last readable line), and every rejected line with its ``reason``."""
    current = last_deliveries(lines)
    latest = current.groupBy("platform").agg(F.max("export_date").alias("export_date"))
    judged = judged_lines(current.join(F.broadcast(latest), ["platform", "export_date"], "left_semi"))  # a row for each platform
    # Rejected lines are groups of their own, so both kinds go through the same shuffle.
    rejected = F.when(F.col("reason").isNotNull(), F.struct("source_file", "line_no"))
    kept = F.struct("source_file", "line_no", "received_at", "line", "reason", "row")
    groups = judged.groupBy("platform", F.when(F.col("reason").isNull(), F.col("show_id")).alias("show"), rejected.alias("own")).agg(
        F.max_by(kept, F.struct("source_file", "line_no")).alias("last")
    )
    accepted = F.col("last.reason").isNull()
    return groups.select(
        accepted.alias("accepted"),
        *("platform" if c == "platform" else f"last.{c}" for c in DELIVERY_COLUMNS),
        F.when(~accepted, F.col("last.line")).alias("line"),
        "last.reason",
        *(F.when(accepted, F.col(f"last.row.{c}")).alias(c) for c in CATALOG_COLUMNS),
    )


def catalog_history(lines: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """``platform, valid_from, valid_to`` and the twelve fields: from which export to which each show was
    carried with the same details. ``valid_to`` is the first export without them, NULL if there is none.

    A show whose lines in an export were all rejected keeps what it had in the export before. ``newest`` is the
    table of ``newest_deliveries``, if it is stored.
    """
    newest = newest_deliveries(lines) if newest is None else newest
    files = newest.where(F.col("received_at").isNotNull()).select("platform", export_date(F.col("source_file")).alias("export_date"))
    dates = files.groupBy("platform").agg(F.array_sort(F.collect_set("export_date")).alias("dates"))
    # Only one line of a show counts in an export, so repeated ones need no shuffle of their own.
    current = last_deliveries(lines, newest, once=False)
    seen = judged_lines(current).where(F.col("show_id").isNotNull()).repartition("platform", "show_id")
    # All of a show's lines are together from here on: the groups and the windows need no other shuffle.
    line = F.when(F.col("reason").isNull(), F.struct("source_file", "line_no"))
    states = seen.groupBy("platform", "show_id", "export_date").agg(F.max_by("row", line).alias("row"))
    states = states.join(F.broadcast(dates), "platform")  # a row for each platform
    states = states.withColumn("number", F.array_position("dates", F.col("export_date")).cast("int"))

    by_show = Window.partitionBy("platform", "show_id").orderBy("number")
    unbroken = Window.partitionBy("platform", "show_id", "stretch").orderBy("number")
    states = states.withColumn("stretch", F.col("number") - F.row_number().over(by_show))
    states = states.withColumn("row", F.last("row", ignorenulls=True).over(unbroken)).where(F.col("row").isNotNull())
    changed = ~F.col("row").eqNullSafe(F.lag("row").over(unbroken))
    states = states.withColumn("version", F.sum(changed.cast("int")).over(unbroken))
    runs = states.groupBy("platform", "show_id", "stretch", "version").agg(
        F.min("export_date").alias("valid_from"), F.max("number").alias("last"), F.first("row").alias("row"), F.first("dates").alias("dates")
    )
    return runs.select("platform", "valid_from", F.get("dates", F.col("last")).alias("valid_to"), "row.*")
