"""The hot-key splitting join gives exactly the plain join's rows when hot keys are split."""

from pyspark.sql import functions as F

from marquee.operators import compare, requests
from marquee.operators.skew import hot_keys, key_counts, split_hot_join
from marquee.sources.readers import Tables
from tests.compare import spark_rows

#: So many parts that keys of a few rows are hot.
FORCE = dict(parts=300)


def test_split_join_equals_plain_join_on_made_up_rows(spark):
    # Made-up rows: key 'a' is hot on the left, 'b' on both sides, 'z' only left, NULL keys both.
    left = spark.createDataFrame(
        [("a", i) for i in range(40)] + [("b", i) for i in range(9)] + [("z", 1), (None, 2), (None, 2)],
        "k string, l int",
    )
    right = spark.createDataFrame([("a", 100), ("a", 101), ("b", 7)] + [("b", 8)] * 6 + [(None, 0)], "k string, r int")
    for how in ("inner", "left"):
        for parts in (2, 5, 40):
            got = split_hot_join(left, right, ["k"], how=how, parts=parts)
            want = left.join(right, ["k"], how).select("k", "l", "r")
            assert spark_rows(got) == spark_rows(want), (how, parts)
            # The same rows with the sides swapped: now the right side holds the hot keys.
            got = split_hot_join(right, left, ["k"], how=how, parts=parts)
            want = right.join(left, ["k"], how).select("k", "r", "l")
            assert spark_rows(got) == spark_rows(want), (how, parts)


def test_hot_keys_are_those_with_a_share_of_the_rows_or_pairs(spark):
    # Made-up counts: 'a' holds half of the left rows, 'b' half of the right ones, 'c' most pairs.
    left = spark.createDataFrame([("a", 500), ("c", 90)] + [(f"k{i}", 1) for i in range(410)], "k string, n long")
    right = spark.createDataFrame([("b", 500), ("c", 90)] + [(f"k{i}", 1) for i in range(410)], "k string, n long")
    grids = {r["k"]: (r["__down"], r["__across"]) for r in hot_keys(left, right, ["k"], 10).collect()}
    assert grids == {"a": (5, 1), "b": (1, 5), "c": (4, 3)}
    assert {r["k"]: (r["__down"], r["__across"]) for r in hot_keys(left, None, ["k"], 10, False).collect()} == {"a": (5, 1)}


def test_the_pairs_of_a_title_repeated_on_both_sides_spread_over_tasks(spark):
    rows = spark.range(400).select(F.lit("a").alias("k"), F.col("id").alias("l"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = split_hot_join(rows, rows.withColumnRenamed("l", "r"), ["k"], parts=64)
        tasks = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(tasks) == 400 * 400
    assert len(tasks) == 8 and max(tasks) < 400 * 400 / 3


def test_common_titles_with_split_hot_titles(spark, sf_dir):
    listings = Tables(spark, sf_dir).listings
    got = compare.common_titles(listings, "netflix", "netflix", **FORCE)
    plain = listings.where("platform = 'netflix' AND title IS NOT NULL").select("title", "date_added")
    want = plain.alias("a").join(plain.alias("b"), "title").select(
        F.col("title").alias("left_title"), F.col("title").alias("right_title"),
        F.col("a.date_added").alias("left_date"), F.col("b.date_added").alias("right_date"),
    )
    assert spark_rows(got) == spark_rows(want)


def test_common_titles_with_the_hot_title_on_the_right(spark, sf_dir):
    listings = Tables(spark, sf_dir).listings
    got = compare.common_titles(listings, "disney", "netflix", **FORCE)
    assert spark_rows(got) == spark_rows(compare.common_titles(listings, "disney", "netflix"))


def test_all_pairs_with_split_hot_titles(spark, sf_dir):
    t = Tables(spark, sf_dir)
    got = compare.common_titles_all_pairs(t.listings, t.platforms, **FORCE)
    assert spark_rows(got) == spark_rows(compare.common_titles_all_pairs(t.listings, t.platforms))


def test_lookup_answers_with_split_hot_terms(spark, sf_dir):
    t = Tables(spark, sf_dir)
    got = requests.lookup_answers(t.search_requests, t.platforms, t.listings, **FORCE)
    assert spark_rows(got) == spark_rows(requests.lookup_answers(t.search_requests, t.platforms, t.listings))


def test_fuzzy_titles_with_split_hot_keys(spark, sf_dir):
    t = Tables(spark, sf_dir)
    got = compare.fuzzy_common_titles(t.listings, t.platforms, **FORCE)
    assert spark_rows(got) == spark_rows(compare.fuzzy_common_titles(t.listings, t.platforms))


def test_the_table_of_hot_keys_is_bounded_by_the_number_of_parts(spark):
    # Made-up rows: a hundred keys of ten rows each, of which none holds more than its share.
    left = spark.range(1000).select((F.col("id") % 100).alias("k"), F.col("id").alias("l"))
    counts = key_counts(left, ["k"])
    assert hot_keys(counts, counts, ["k"], 100).count() == 0
    assert hot_keys(counts, counts, ["k"], 101).count() == 100
