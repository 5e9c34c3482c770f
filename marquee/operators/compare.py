"""Cross-catalog comparisons: titles two platforms share, pair counts and title presence.

Titles match exactly (case, spaces and Unicode form matter), NULL titles never match and the type
is ignored, so a film matches a series of the same name. Repeated rows multiply: a title with a
rows on the left and b on the right gives a * b pairs.

Listing pairs uses the hot-key splitting join, because the pair output of a hot title is large
and must not land on one task. Counting pairs never lists them: each side is first reduced to one
row per title with its row count, and the pair count is the sum of the products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.search import platform_rows
from marquee.operators.skew import SCAN_POSITION, split_hot_join, with_scan_position
from marquee.schema import TV_SHOW

RIGHT_SCAN_POSITION = "__right_scan_position"


def _titled(listings: DataFrame, platform: str) -> DataFrame:
    return platform_rows(listings, platform).where(F.col("title").isNotNull())


def common_title_rows(
    listings: DataFrame, left_platform: str, right_platform: str, columns=("date_added",), **split
) -> DataFrame:
    """Every (left row, right row) pair with equal non-NULL titles: ``title`` plus each side's
    requested columns prefixed ``left_`` and ``right_`` (and each row's scan position)."""
    left = with_scan_position(
        _titled(listings, left_platform).select("title", *[F.col(c).alias(f"left_{c}") for c in columns])
    )
    right = with_scan_position(
        _titled(listings, right_platform).select("title", *[F.col(c).alias(f"right_{c}") for c in columns])
    ).withColumnRenamed(SCAN_POSITION, RIGHT_SCAN_POSITION)
    return split_hot_join(left, right, ["title"], **split)


def common_titles(listings: DataFrame, left_platform: str, right_platform: str, **split) -> DataFrame:
    """``left_title, right_title, left_date, right_date`` for every title-matched row pair."""
    pairs = common_title_rows(listings, left_platform, right_platform, **split)
    return pairs.select(
        F.col("title").alias("left_title"),
        F.col("title").alias("right_title"),
        F.col("left_date_added").alias("left_date"),
        F.col("right_date_added").alias("right_date"),
    )


def common_tv_shows(listings: DataFrame, left_platform: str, right_platform: str, **split) -> DataFrame:
    """``common_titles`` restricted to pairs where both rows have type exactly 'TV Show'."""
    return common_titles(listings.where(F.col("type") == F.lit(TV_SHOW)), left_platform, right_platform, **split)


def title_counts(listings: DataFrame) -> DataFrame:
    """``platform, title, n``: rows per non-NULL title and platform."""
    return listings.where(F.col("title").isNotNull()).groupBy("platform", "title").agg(F.count("*").alias("n"))


def common_title_count(listings: DataFrame, left_platform: str, right_platform: str) -> DataFrame:
    """One row, ``n``: the number of title-matched row pairs, computed without listing them."""
    counts = title_counts(listings.where(F.col("platform").isin(left_platform, right_platform)))
    left = counts.where(F.col("platform") == left_platform).select("title", F.col("n").alias("a"))
    right = counts.where(F.col("platform") == right_platform).select("title", F.col("n").alias("b"))
    pairs = left.join(right, "title").agg(F.sum(F.col("a") * F.col("b")).alias("n"))
    return pairs.select(F.coalesce("n", F.lit(0).cast("long")).alias("n"))


def platform_pairs(platforms: DataFrame) -> DataFrame:
    """``left_platform, right_platform, left_id, right_id``: unordered pairs of different
    platforms, the left one with the smaller platform_id. Built from the platforms dimension."""
    a = platforms.select(F.col("code").alias("left_platform"), F.col("platform_id").alias("left_id"))
    b = platforms.select(F.col("code").alias("right_platform"), F.col("platform_id").alias("right_id"))
    return a.join(b, F.col("left_id") < F.col("right_id"))


def common_titles_all_pairs(listings: DataFrame, platforms: DataFrame, **split) -> DataFrame:
    """Every title-matched row pair for every unordered pair of different platforms.

    Each row is tagged with the platform pairs it can take part in, as the left member or as the
    right one, and the two sides join on (title, pair), so no task ever forms the pairs of a title
    within one platform. Rows are counted once per (platform, title); the hot titles of all pairs follow
    from that.
    """
    pairs = platform_pairs(platforms)
    rows = with_scan_position(
        listings.where(F.col("title").isNotNull()).select("platform", "title", "show_id", "date_added")
    )
    counts = title_counts(listings)

    def side(name: str, position: str) -> DataFrame:
        return tag_platform_pairs(rows, pairs, name).select(
            "title", "left_platform", "right_platform", F.col("show_id").alias(f"{name}_show_id"),
            F.col("date_added").alias(f"{name}_date"), F.col(SCAN_POSITION).alias(position),
        )

    joined = split_hot_join(
        side("left", SCAN_POSITION),
        side("right", RIGHT_SCAN_POSITION),
        ["title", "left_platform", "right_platform"],
        counts=(tag_platform_pairs(counts, pairs, "left"), tag_platform_pairs(counts, pairs, "right")),
        **split,
    )
    return joined.select(
        "left_platform", "right_platform", "title", "left_show_id", "right_show_id", "left_date", "right_date"
    )


def common_title_count_by_pair(listings: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per unordered platform pair: row pairs (``n_pairs``) and distinct titles (``n_titles``)
    shared. Each title contributes at most one row per platform before pairing."""
    ids = platforms.select(F.col("code").alias("platform"), F.col("platform_id").alias("pid"))
    counts = title_counts(listings).join(ids, "platform")
    a = counts.select("title", F.col("platform").alias("left_platform"), F.col("pid").alias("lp"), F.col("n").alias("a"))
    b = counts.select("title", F.col("platform").alias("right_platform"), F.col("pid").alias("rp"), F.col("n").alias("b"))
    shared = a.join(b, "title").where(F.col("lp") < F.col("rp"))
    sums = shared.groupBy("left_platform", "right_platform").agg(
        F.sum(F.col("a") * F.col("b")).alias("n_pairs"), F.count("*").alias("n_titles")
    )
    grid = platform_pairs(platforms).select("left_platform", "right_platform")
    out = grid.join(sums, ["left_platform", "right_platform"], "left")
    return out.select(
        "left_platform",
        "right_platform",
        F.coalesce("n_pairs", F.lit(0).cast("long")).alias("n_pairs"),
        F.coalesce("n_titles", F.lit(0).cast("long")).alias("n_titles"),
    )


def title_platform_presence(listings: DataFrame) -> DataFrame:
    """``title, platforms, n_rows`` for titles on two or more platforms; ``platforms`` sorted.

    ``collect_set`` of platforms is bounded by the number of platforms and combines map-side, so a
    hot title costs one small partial row per task.
    """
    per_title = listings.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.array_sort(F.collect_set("platform")).alias("platforms"), F.count("*").alias("n_rows")
    )
    return per_title.where(F.size("platforms") >= 2)


def tag_platform_pairs(rows: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    """Copy each row once per platform pair it belongs to as the ``side`` ('left' or 'right')
    member, adding ``left_platform`` and ``right_platform``. A row meets at most the number of
    platforms minus one pairs, and equi-joining the two tagged sides on (key, pair) pairs rows of
    different platforms only."""
    member = pairs.select("left_platform", "right_platform", F.col(f"{side}_platform").alias("platform"))
    return rows.join(F.broadcast(member), "platform")  # a few rows per platform


def fuzzy_common_titles(listings: DataFrame, platforms: DataFrame, **split) -> DataFrame:
    """Works two platforms share although their titles differ in case, spacing, Unicode form,
    punctuation or a quote cut off by the naive load.

    One row per pair of titles on different platforms (left with the smaller platform_id):
    ``left_platform, right_platform, left_title, right_title, match, left_rows, right_rows``.
    Titles are compared by a key of their letters and digits after NFKC and case folding. A title
    the naive split cut at a comma (``"Wait``) is rebuilt from the fields its rest spilled into
    (``Wait, Please``). ``match``, strongest first:

    * ``exact`` — equal titles;
    * ``normalized`` — equal keys;
    * ``cut_off`` — a rebuilt title has the other title's key;
    * ``cut_off_prefix`` — a cut title's visible text has the other title's key, or the key of
      the other title's part before its first comma; a weaker signal, since several titles can
      share a prefix.

    Matching works on distinct titles, so a title repeated on many rows costs one row. A beginning
    that very many titles share is split over several tasks.
    """
    from marquee.functions.text import fold_unicode, head_before_comma, is_cut_off, match_key, repaired_title
    from marquee.sources.storage import new_run_dir

    spill = [F.array_join("director", "|"), F.array_join("cast", "|"), F.array_join("country", "|")]
    rows = listings.where(F.col("title").isNotNull()).select(
        "platform", "title", repaired_title(F.col("title"), spill).alias("repaired")
    )
    units = rows.groupBy("platform", "title", "repaired").agg(F.count("*").alias("n"))
    of_title = Window.partitionBy("platform", "title")
    # Fold each distinct title once (and each rebuilt title once); keys come from the folded text.
    folded = units.select(
        "platform", "title",
        F.sum("n").over(of_title).alias("n"),  # all rebuilt forms
        (F.row_number().over(of_title.orderBy("repaired")) == 1).alias("first"),
        is_cut_off(F.col("title")).alias("cut"),
        fold_unicode("title").alias("ft"),
        fold_unicode("repaired").alias("fr"),
    )
    full_key = F.when(~F.col("cut"), match_key(F.col("ft"))).when(F.col("fr").isNotNull(), match_key(F.col("fr")))
    own = F.col("cut") & F.col("first")  # what a cut title is compared by, whatever it is rebuilt to
    # Every key of a title and what it is: the ``whole`` title, what a ``cut`` one shows, or a ``beginning`` it may show.
    keys = [
        ("whole", F.col("full_key")),
        ("whole", F.when(own, F.concat(F.lit('"'), "title"))),
        ("cut", F.when(own, match_key(F.substring("ft", 2, 1 << 30)))),
        ("beginning", F.when(~F.col("cut"), F.col("full_key"))),
        ("beginning", F.when(~F.col("cut"), match_key(head_before_comma(F.col("ft"))))),
    ]
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), key.alias("key")) for kind, key in keys))
    keyed = folded.withColumn("full_key", full_key).select("platform", "title", "n", "cut", F.inline(kinds)).where("key <> ''")
    # Both sides of the join and their counts read the keys: write them once to a table in the shared
    # folder, so the folding runs once.
    keys_path = f"{new_run_dir(listings.sparkSession, 'fuzzy_common_titles')}/keys"
    keyed.write.parquet(keys_path)
    keyed = listings.sparkSession.read.schema(keyed.schema).parquet(keys_path)
    pairs, match_on = platform_pairs(platforms), ["left_platform", "right_platform", "compared", "key"]

    def side(rows: DataFrame, name: str) -> DataFrame:
        """Keys with what they are compared as: ``whole``, or the beginning of a title that was cut off on the
        left or on the right."""
        other = "right" if name == "left" else "left"
        compared = F.when(F.col("kind") == "cut", name).when(F.col("kind") == "beginning", other).otherwise("whole")
        return tag_platform_pairs(rows.withColumn("compared", compared), pairs, name)

    def titles(name: str) -> DataFrame:
        renamed = (F.col(c).alias(f"{name}_{to}") for c, to in (("title", "title"), ("n", "rows"), ("cut", "cut")))
        return side(keyed, name).select(*match_on, *renamed)

    counts = keyed.groupBy("platform", "kind", "key").agg(F.count("*").alias("n"))
    candidates = split_hot_join(titles("left"), titles("right"), match_on, counts=(side(counts, "left"), side(counts, "right")), **split)
    strength = (
        F.when(F.col("compared") != "whole", 4)
        .when(F.col("left_title") == F.col("right_title"), 1)
        .when(F.col("left_cut") | F.col("right_cut"), 3)
        .otherwise(2)
    )
    candidates = candidates.withColumn("strength", strength)
    names = F.array(*[F.lit(m) for m in ("exact", "normalized", "cut_off", "cut_off_prefix")])
    columns = ["left_platform", "right_platform", "left_title", "right_title"]
    best = candidates.groupBy(*columns).agg(
        F.min(F.struct("strength", "left_rows", "right_rows")).alias("best")
    )
    return best.select(
        *columns,
        F.element_at(names, F.col("best.strength")).alias("match"),
        F.col("best.left_rows").alias("left_rows"),
        F.col("best.right_rows").alias("right_rows"),
    )
