"""Data-quality measures: suspect lines per delivery, repeated catalog rows and snapshot churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.parsing import (
    NULL_MARKER,
    N_FIELDS,
    export_date,
    naive_fields,
    show_id_of_line,
    strip_carriage_return,
    to_date_strict,
    to_int_strict,
)
from marquee.operators.counts import count_if
from marquee.schema import LISTING_COLUMNS

_BOM = "﻿"


def ingest_quality_report(lines: DataFrame) -> DataFrame:
    """Per delivery (source_file, received_at): lines the naive load would turn into suspect rows.

    n_header: first field (byte-order mark removed) is exactly ``show_id``; n_empty: empty
    lines; n_short / n_long: non-empty lines with fewer / more than twelve fields; n_bad_date and
    n_bad_year: a seventh or eighth field that is not '', ``\\N`` or a valid value.
    """
    fields = naive_fields(F.col("line"))
    with_fields = lines.select(
        "source_file", "received_at", "platform",
        strip_carriage_return(F.col("line")).alias("clean"),
        fields.alias("f"),
    )
    n = F.size("f")
    first = F.regexp_replace(F.get("f", 0), "^" + _BOM, "")
    date_field, year_field = F.get("f", 6), F.get("f", 7)

    def unreadable(value, typed):
        return value.isNotNull() & ~value.isin("", NULL_MARKER) & typed.isNull()

    return with_fields.groupBy("source_file", "received_at").agg(
        F.min("platform").alias("platform"),
        F.count("*").alias("n_lines"),
        count_if(first == "show_id").alias("n_header"),
        count_if(F.col("clean") == "").alias("n_empty"),
        count_if((F.col("clean") != "") & (n < N_FIELDS)).alias("n_short"),
        count_if(n > N_FIELDS).alias("n_long"),
        count_if(unreadable(date_field, to_date_strict(date_field))).alias("n_bad_date"),
        count_if(unreadable(year_field, to_int_strict(year_field))).alias("n_bad_year"),
    )


def listing_duplicates(listings: DataFrame) -> DataFrame:
    """Per platform: rows, distinct rows over all thirteen columns and show ids on several rows.

    Distinct rows come from one aggregation keyed by the whole row (NULLs equal, arrays equal
    element-wise); its per-row counts sum back to the row count.
    """
    by_row = listings.groupBy(*LISTING_COLUMNS).agg(F.count("*").alias("c"))
    sizes = by_row.groupBy("platform").agg(
        F.sum("c").alias("n_rows"), F.count("*").alias("n_distinct_rows")
    )
    repeated = (
        listings.where(F.col("show_id").isNotNull())
        .groupBy("platform", "show_id")
        .agg(F.count("*").alias("c"))
        .where(F.col("c") > 1)
        .groupBy("platform")
        .agg(F.count("*").alias("n_repeated_show_ids"))
    )
    out = sizes.join(repeated, "platform", "left")
    return out.select(
        "platform", "n_rows", "n_distinct_rows",
        F.coalesce("n_repeated_show_ids", F.lit(0).cast("long")).alias("n_repeated_show_ids"),
    )


def snapshot_changes(lines: DataFrame) -> DataFrame:
    """Shows added, removed and kept between consecutive full exports of each platform.

    A snapshot is the set of distinct show ids of one platform and export date. One distinct
    pass gives the snapshots and the export dates; a small mapping then sends each snapshot id to
    the step it is the current side of and to the step it is the previous side of, so a single
    join and one aggregation per id classify every id without gathering any set in one place.
    """
    seen = lines.select(
        "platform",
        export_date(F.col("source_file")).alias("export_date"),
        show_id_of_line(F.col("line")).alias("show_id"),
    ).where(F.col("export_date").isNotNull()).distinct()
    dates = seen.select("platform", "export_date").distinct()
    steps = dates.withColumn(
        "previous_date", F.lag("export_date").over(Window.partitionBy("platform").orderBy("export_date"))
    ).where(F.col("previous_date").isNotNull())
    roles = steps.select(
        "platform", F.col("export_date").alias("seen_date"), "export_date", "previous_date", F.lit(1).alias("now")
    ).unionByName(
        steps.select(
            "platform", F.col("previous_date").alias("seen_date"), "export_date", "previous_date", F.lit(0).alias("now")
        )
    )
    ids = seen.where(F.col("show_id").isNotNull()).withColumnRenamed("export_date", "seen_date")
    tagged = ids.join(F.broadcast(roles), ["platform", "seen_date"])  # two rows for each export
    per_id = tagged.groupBy("platform", "export_date", "previous_date", "show_id").agg(
        F.max("now").alias("now"), F.min("now").alias("not_before")
    )
    counted = per_id.groupBy("platform", "export_date", "previous_date").agg(
        count_if((F.col("now") == 1) & (F.col("not_before") == 1)).alias("n_added"),
        count_if(F.col("now") == 0).alias("n_removed"),
        count_if((F.col("now") == 1) & (F.col("not_before") == 0)).alias("n_kept"),
    )
    # Exports without a valid show id on either side still have a step, with zeros.
    return steps.join(counted, ["platform", "export_date", "previous_date"], "left").fillna(0, ["n_added", "n_removed", "n_kept"])
