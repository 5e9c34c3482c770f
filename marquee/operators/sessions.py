"""Lookups grouped into sessions: what a user asked without a long break.

Requests of one user within one slot of time, as long as the longest break, always belong together. So each
slot is summed up before anything is sorted, and a user with a large part of all requests costs one
row for each slot, not one for each request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BREAK_MINUTES = 30


def lookup_sessions(answers: DataFrame, max_break_minutes: int = MAX_BREAK_MINUTES) -> DataFrame:
    """``username, started_at, ended_at, n_lookups, n_missed, recovered`` for each session.

    ``answers`` has a row for each request: ``request_id``, ``username``, ``asked_at`` and ``n_matches``. A break
    of more than ``max_break_minutes`` starts a new session. ``recovered`` tells whether a lookup after the
    first one that found nothing did find something; NULL if all did.
    """
    longest = max_break_minutes * 60_000_000
    place, missed = F.struct("asked_at", "request_id"), F.col("n_matches") == 0
    slots = answers.groupBy("username", F.floor(F.unix_micros("asked_at") / F.lit(longest)).alias("slot")).agg(
        F.min("asked_at").alias("started_at"),
        F.max("asked_at").alias("ended_at"),
        F.count("*").alias("n_lookups"),
        F.count_if(missed).alias("n_missed"),
        F.min(F.when(missed, place)).alias("first_miss"),
        F.max(F.when(~missed, place)).alias("last_hit"),
    )
    by_user = Window.partitionBy("username").orderBy("slot")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(by_user))
    slots = slots.withColumn("starts", F.coalesce(pause > longest, F.lit(True)).cast("int")).withColumn("session", F.sum("starts").over(by_user))
    sessions = slots.groupBy("username", "session").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_lookups").alias("n_lookups"),
        F.sum("n_missed").alias("n_missed"),
        F.min("first_miss").alias("first_miss"),
        F.max("last_hit").alias("last_hit"),
    )
    recovered = F.when(F.col("first_miss").isNotNull(), F.coalesce(F.col("last_hit") > F.col("first_miss"), F.lit(False)))
    return sessions.select("username", "started_at", "ended_at", "n_lookups", "n_missed", recovered.alias("recovered"))
