"""Streaming ingest, running counts and lookup answers.

Each function takes the folder files land in, a sink folder and a checkpoint folder, runs the
stream until it has caught up with what has landed, and returns the sink's contents. Running it
again with the same checkpoint continues from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.parsing import field, naive_fields
from marquee.functions.time import utc_date
from marquee.operators import requests
from marquee.plans.ingest import parse_lines
from marquee.schema import CATALOG_LINES_SCHEMA, INGESTED_COLUMNS, INGESTED_SCHEMA, SEARCH_REQUESTS_SCHEMA
from marquee.streaming.sources import batch_writer, read_batches, read_latest_batch, run_until_caught_up, stream_folder


def stream_ingest(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, name_glob=None, max_files_per_trigger=None
) -> DataFrame:
    """Append every landed export line, typed by the naive rules, to a catalog table partitioned
    by platform. The file sink's commit log makes each row land exactly once; late deliveries
    are ordinary rows."""
    lines = stream_folder(spark, landing, CATALOG_LINES_SCHEMA, name_glob, max_files_per_trigger)
    writer = parse_lines(lines).writeStream.format("parquet").partitionBy("platform").outputMode("append").option(
        "path", sink
    )
    run_until_caught_up(writer, checkpoint)
    return spark.read.schema(INGESTED_SCHEMA).parquet(sink).select(*INGESTED_COLUMNS)


_TYPE_COUNTS = T.StructType(
    [T.StructField("platform", T.StringType()), T.StructField("type", T.StringType()), T.StructField("n", T.LongType())]
)
_GENRE_COUNTS = T.StructType(
    [T.StructField("platform", T.StringType()), T.StructField("genre", T.StringType()), T.StructField("n", T.LongType())]
)
_DAILY_COUNTS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("platform_id", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def _publish_counts(counts: DataFrame, sink: str, checkpoint: str) -> None:
    writer = counts.writeStream.outputMode("complete").foreachBatch(batch_writer(sink))
    run_until_caught_up(writer, checkpoint)


def stream_type_counts(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, name_glob=None, max_files_per_trigger=None
) -> DataFrame:
    """Running rows per platform and content type (the second field of a line) as lines land."""
    lines = stream_folder(spark, landing, CATALOG_LINES_SCHEMA, name_glob, max_files_per_trigger)
    typed = lines.select("platform", field(naive_fields(F.col("line")), 1).alias("type"))
    _publish_counts(typed.groupBy("platform", "type").agg(F.count("*").alias("n")), sink, checkpoint)
    return read_latest_batch(spark, sink, _TYPE_COUNTS)


def stream_genre_counts(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, name_glob=None, max_files_per_trigger=None
) -> DataFrame:
    """Running counts of each whole genre string (the eleventh field) per platform as lines land;
    the NULL genre keeps a row with n = 0."""
    lines = stream_folder(spark, landing, CATALOG_LINES_SCHEMA, name_glob, max_files_per_trigger)
    genres = lines.select("platform", field(naive_fields(F.col("line")), 10).alias("genre"))
    _publish_counts(genres.groupBy("platform", "genre").agg(F.count("genre").alias("n")), sink, checkpoint)
    return read_latest_batch(spark, sink, _GENRE_COUNTS)


def stream_daily_search_counts(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, name_glob=None, max_files_per_trigger=None
) -> DataFrame:
    """Distinct lookups per UTC day, platform number and kind from the request stream.

    Duplicate removal by request_id is kept in checkpointed state with no watermark, because a
    late-logged request must still count in its own day.
    """
    logged = stream_folder(spark, landing, SEARCH_REQUESTS_SCHEMA, name_glob, max_files_per_trigger)
    unique = logged.dropDuplicates(["request_id"])
    counts = unique.groupBy(utc_date(F.col("asked_at")).alias("day"), "platform_id", "kind").agg(
        F.count("*").alias("n")
    )
    _publish_counts(counts, sink, checkpoint)
    return read_latest_batch(spark, sink, _DAILY_COUNTS)


_ANSWERS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("n_matches", T.LongType()),
        T.StructField("show_ids", T.ArrayType(T.StringType())),
    ]
)


def stream_lookup_answers(
    spark: SparkSession,
    landing: str,
    platforms: DataFrame,
    index: DataFrame,
    sink: str,
    checkpoint: str,
    name_glob=None,
    max_files_per_trigger=None,
) -> DataFrame:
    """Answer lookups as they are logged, each request_id once across all batches.

    ``index`` is the catalog's match index (see ``requests.match_index``), stored once before
    the stream starts so that batches only join against it.
    """
    logged = stream_folder(spark, landing, SEARCH_REQUESTS_SCHEMA, name_glob, max_files_per_trigger)
    unique = logged.dropDuplicates(["request_id"])
    write = batch_writer(sink)

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            answers = requests.lookup_answers(batch, platforms, index=index).select(*_ANSWERS.fieldNames())
            write(answers, batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(unique.writeStream.outputMode("append").foreachBatch(answer), checkpoint)
    return read_batches(spark, sink, _ANSWERS).drop("batch")


_RISING = "platform_id int, day date, rank int, term string, n long, n_before long, settled boolean"


def stream_rising_searches(
    spark: SparkSession, landing: str, platforms: DataFrame, sink: str, checkpoint: str, name_glob=None, max_files_per_trigger=None
) -> DataFrame:
    """The titles that are searched more in the past week than in the week before, for every day.

    The state holds the request ids seen and the searches of each day, with no watermark: a request logged late
    counts in its own day, and the days it bears on are ranked anew with that batch.
    """
    logged = stream_folder(spark, landing, SEARCH_REQUESTS_SCHEMA, name_glob, max_files_per_trigger).dropDuplicates(["request_id"])
    daily = requests.title_search_days(logged, platforms).groupBy("platform_id", "term", "day").agg(F.count("*").alias("n"))
    write = batch_writer(sink)

    def rank(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(requests.rising_searches(batch), batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(daily.writeStream.outputMode("complete").foreachBatch(rank), checkpoint)
    return read_latest_batch(spark, sink, T.StructType.fromDDL(_RISING))
