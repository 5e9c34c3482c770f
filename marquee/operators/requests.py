"""Answers to the questions logged at the console, computed for all requests in one batch.

Lookups are answered against a match index built once from the catalog: one row per
(platform, kind, key) with the number of matching rows and the 20 smallest distinct show ids,
the most the console shows. Requests then join the index on their key, so a popular title costs
one index row instead of one pair per matching catalog row. The 20 show ids per key come from a
``dense_rank`` window, which Spark limits per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.shares import pct_half_up
from marquee.functions.time import utc_date, utc_month
from marquee.operators import forecast
from marquee.operators.counts import yearly_release_counts
from marquee.operators.genres import rank_within
from marquee.operators.skew import split_hot_join
from marquee.schema import TV_SHOW

SHOWN_IDS = 20
INDEX_KEY = ["platform", "kind", "key"]
_INT_SHAPE = r"^[+-]?[0-9]+\z"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; a request logged twice is logged identically."""
    return requests.dropDuplicates(["request_id"])


def with_platform(requests: DataFrame, platforms: DataFrame) -> DataFrame:
    """Requests with ``platform``: the code of their platform_id, NULL for an unknown number."""
    codes = platforms.select("platform_id", F.col("code").alias("platform"))
    return requests.join(codes, "platform_id", "left")


def lookup_key(kind: Column, term: Column) -> Column:
    """The index key a lookup searches for: the term itself for titles and directors, the
    canonical integer for a year term of optional sign and ASCII digits; NULL otherwise."""
    year = F.when(term.rlike(_INT_SHAPE), term.try_cast("int").cast("string"))
    return F.when(kind == "title", term).when(kind == "director", term).when(kind == "year", year)


def _catalog_keys(listings: DataFrame) -> DataFrame:
    """``platform, kind, key, show_id``: what each catalog row can be found by. A director credited
    twice in one row counts that row once."""
    keyed = listings.select(
        "platform",
        "show_id",
        F.explode(
            F.array(
                F.struct(F.lit("title").alias("kind"), F.array("title").alias("keys")),
                F.struct(F.lit("year").alias("kind"), F.array(F.col("release_year").cast("string")).alias("keys")),
                F.struct(F.lit("director").alias("kind"), F.array_distinct("director").alias("keys")),
            )
        ).alias("k"),
    ).select("platform", "show_id", F.col("k.kind").alias("kind"), F.explode("k.keys").alias("key"))
    return keyed.where(F.col("key").isNotNull())


def match_counts(listings: DataFrame) -> DataFrame:
    """``platform, kind, key, n_matches``: catalog rows, repeated rows included, for each title, release
    year and director."""
    return _catalog_keys(listings).groupBy(*INDEX_KEY).agg(F.count("*").alias("n_matches"))


def match_index(listings: DataFrame) -> DataFrame:
    """``match_counts`` with ``show_ids``, the 20 smallest different show ids of each key."""
    ids = _catalog_keys(listings).where(F.col("show_id").isNotNull())
    ids = ids.withColumn("rank", F.dense_rank().over(Window.partitionBy(*INDEX_KEY).orderBy("show_id")))
    shown = ids.where(F.col("rank") <= SHOWN_IDS).groupBy(*INDEX_KEY).agg(F.array_sort(F.collect_set("show_id")).alias("show_ids"))
    return match_counts(listings).join(shown, INDEX_KEY, "left")


def lookup_answers(
    requests: DataFrame, platforms: DataFrame, listings: DataFrame | None = None, index: DataFrame | None = None, keep: tuple[str, ...] = (), **split
) -> DataFrame:
    """``request_id, platform_id, kind, term, platform, n_matches, show_ids`` for every distinct
    request, against the catalog or a match index built from it earlier. With ``match_counts`` as the
    index there are no ``show_ids``. ``keep`` names further columns of the requests to return."""
    asked = with_platform(distinct_requests(requests), platforms).select(
        "request_id", "platform_id", "kind", "term", "platform", lookup_key(F.col("kind"), F.col("term")).alias("key"), *keep
    )
    if index is None:
        index = match_index(listings)
    joined = split_hot_join(asked, index, INDEX_KEY, how="left", right_unique=True, **split)
    shown = [F.coalesce("show_ids", F.array().cast("array<string>")).alias("show_ids")] if "show_ids" in index.columns else []
    return joined.select(
        "request_id",
        "platform_id",
        "kind",
        "term",
        "platform",
        F.coalesce("n_matches", F.lit(0).cast("long")).alias("n_matches"),
        *shown,
        *keep,
    )


def lookup_miss_report(answers: DataFrame) -> DataFrame:
    """``platform_id, kind, n_requests, n_missed`` from lookup answers that keep platform_id."""
    return answers.groupBy("platform_id", "kind").agg(
        F.count("*").alias("n_requests"), F.count(F.when(F.col("n_matches") == 0, 1)).alias("n_missed")
    )


def share_answers(requests: DataFrame, platforms: DataFrame, listings: DataFrame) -> DataFrame:
    """``request_id, pct``: the share of a platform's rows of the asked type released in the
    asked year with a title, rounded half up; NULL for an unknown platform, a NULL year or a type
    with no rows."""
    asked = with_platform(requests, platforms).select(
        "request_id", "platform", F.col("content_type").alias("type"), "year"
    )
    yearly = yearly_release_counts(listings).join(asked.select("type").distinct(), "type", "left_semi")
    titles = F.collect_list(F.when(F.col("release_year").isNotNull(), F.struct("release_year", "n_titles")))
    shares = yearly.groupBy("platform", "type").agg(F.sum("n").alias("den"), F.map_from_entries(titles).alias("titles"))
    joined = asked.join(shares, ["platform", "type"], "left")  # a row for each platform and asked type
    joined = joined.withColumn("num", F.try_element_at("titles", F.col("year")))
    pct = pct_half_up(F.coalesce("num", F.lit(0).cast("long")), F.col("den"))
    return joined.select("request_id", F.when(F.col("year").isNotNull(), pct).alias("pct"))


def projection_answers(requests: DataFrame, platforms: DataFrame, lines: DataFrame) -> DataFrame:
    """``request_id, platform, year, pct`` from the fixed projection lines; NULL pct for a
    platform without a line, an unknown platform or a NULL year."""
    asked = with_platform(requests, platforms).select("request_id", "platform", "year")
    joined = asked.join(F.broadcast(lines), "platform", "left")
    return joined.select(
        "request_id", "platform", "year", forecast.fixed_pct(F.col("year"), F.col("shift"), F.col("divisor")).alias("pct")
    )


def forecast_answers(
    requests: DataFrame, platforms: DataFrame, listings: DataFrame, years=forecast.FIT_YEARS
) -> DataFrame:
    """``request_id, pct``: the fitted TV-show share at the asked year."""
    shares = forecast.yearly_shares(listings, [TV_SHOW], years).drop("type")
    asked = with_platform(requests, platforms).select("request_id", "platform", "year")
    joined = asked.join(F.broadcast(shares), "platform", "left")  # one row per platform
    return joined.select("request_id", forecast.fitted_pct(years, F.col("year").cast("double")).alias("pct"))


def trending_search_terms(requests: DataFrame, platforms: DataFrame, k: int = 10) -> DataFrame:
    """``platform, month, rank, term, n``: the most searched title terms per platform and UTC
    month, each request counted once."""
    titles = with_platform(distinct_requests(requests.where(F.col("kind") == "title")), platforms)
    counts = (
        titles.where(F.col("platform").isNotNull())
        .groupBy("platform", utc_month(F.col("asked_at")).alias("month"), "term")
        .agg(F.count("*").alias("n"))
    )
    return rank_within(counts, ["platform", "month"], k, value="term").select("platform", "month", "rank", "term", "n")


def daily_search_counts(requests: DataFrame) -> DataFrame:
    """``day, platform_id, kind, n``: distinct requests per UTC day, typed platform number and kind."""
    return (
        distinct_requests(requests)
        .groupBy(utc_date(F.col("asked_at")).alias("day"), "platform_id", "kind")
        .agg(F.count("*").alias("n"))
    )


def title_search_days(requests: DataFrame, platforms: DataFrame) -> DataFrame:
    """``platform_id, term, day`` of each title search on a known platform; other requests keep only their day."""
    known = platforms.select("platform_id", F.lit(True).alias("known")).distinct()
    counts = F.col("known") & (F.col("kind") == "title")
    return requests.join(F.broadcast(known), "platform_id", "left").select(
        F.when(counts, F.col("platform_id")).alias("platform_id"), F.when(counts, F.col("term")).alias("term"), utc_date(F.col("asked_at")).alias("day")
    )


def rising_searches(daily: DataFrame, k: int = 3, week: int = 7, settled_after: int = 30) -> DataFrame:
    """``platform_id, day, rank, term, n, n_before, settled``: on each day the ``k`` terms searched most more often
    in the week up to that day (``n``) than in the week before (``n_before``).

    ``daily`` has the searches ``n`` of each platform, term and day; rows without a platform only tell that time
    went on. Days end with the last one there. A day is settled once ``settled_after`` days have followed.
    """
    last = daily.agg(F.max("day").alias("last"))
    # Each day's searches count in the weeks of the days after it, so only days that can have a rise are looked at.
    shifted = daily.where(F.col("platform_id").isNotNull()).withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(2 * week - 1))))
    of_week = lambda inside: F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0).cast("long"))
    weeks = shifted.groupBy("platform_id", "term", F.date_add("day", F.col("shift")).alias("day")).agg(
        of_week(F.col("shift") < week).alias("n"), of_week(F.col("shift") >= week).alias("n_before")
    )
    rising = weeks.withColumn("more", F.col("n") - F.col("n_before")).where("more > 0").join(F.broadcast(last), F.col("day") <= F.col("last"))
    ranked = rank_within(rising, ["platform_id", "day"], k, value="term", score="more")
    return ranked.select("platform_id", "day", "rank", "term", "n", "n_before", (F.datediff("last", "day") > settled_after).alias("settled"))
