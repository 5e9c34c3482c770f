"""Schemas of the catalog and of the logs the jobs read.

Every reader applies one of these explicitly; nothing is inferred from the data.
"""

from pyspark.sql import types as T

# The two content types the catalog queries compare with, matched exactly.
TV_SHOW = "TV Show"
MOVIE = "Movie"
CONTENT_TYPES = (TV_SHOW, MOVIE)

_S = T.StringType()
_ARR = T.ArrayType(T.StringType(), containsNull=True)

# The twelve catalog fields, in the order of an export line.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("show_id", _S),
        T.StructField("type", _S),
        T.StructField("title", _S),
        T.StructField("director", _ARR),
        T.StructField("cast", _ARR),
        T.StructField("country", _ARR),
        T.StructField("date_added", T.DateType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("rating", _S),
        T.StructField("duration", _S),
        T.StructField("listed_in", _S),
        T.StructField("description", _ARR),
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]
ARRAY_COLUMNS = ("director", "cast", "country", "description")

# A stored catalog row: the platform it belongs to, then the twelve fields.
LISTINGS_SCHEMA = T.StructType([T.StructField("platform", _S)] + list(CATALOG_SCHEMA.fields))
LISTING_COLUMNS = [f.name for f in LISTINGS_SCHEMA.fields]

PLATFORMS_SCHEMA = T.StructType(
    [
        T.StructField("platform_id", T.IntegerType()),
        T.StructField("code", _S),
        T.StructField("label", _S),
    ]
)

# One row per delivered export line, before any parsing.
CATALOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", _S),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", _S),
        T.StructField("platform", _S),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SEARCH_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("username", _S),
        T.StructField("platform_id", T.IntegerType()),
        T.StructField("kind", _S),
        T.StructField("term", _S),
    ]
)

SHARE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("username", _S),
        T.StructField("platform_id", T.IntegerType()),
        T.StructField("content_type", _S),
        T.StructField("year", T.IntegerType()),
    ]
)

# A typed catalog row produced from an export line: where it came from, then the twelve fields.
INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("platform", _S),
        T.StructField("source_file", _S),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + list(CATALOG_SCHEMA.fields)
)
DELIVERY_COLUMNS = ["platform", "source_file", "line_no", "received_at"]
INGESTED_COLUMNS = [f.name for f in INGESTED_SCHEMA.fields]
