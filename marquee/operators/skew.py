"""An equi-join (inner or left) that splits hot keys across tasks.

A single title can hold a large share of a catalog's rows. A plain shuffle join sends every row
of that key to one task, which then builds all its pairs. Here the rows of each key are counted
first (a partial aggregation, so the shuffle carries one row per key and task). With P shuffle
partitions, a key is hot when it holds more than 1/P of the rows of a side or of all pairs. Fewer
than P keys can exceed each of these shares, so the table of hot keys, which is found by a query of
its own and broadcast to every task, has fewer than 3 P rows at any size of the data.

The pairs of a hot key form a grid: its left rows are dealt out to the grid's rows and copied
along them, its right rows to the columns. The grid has so many cells that each holds about 1/P of
all pairs or less. Every other key takes an ordinary shuffle join, so the result is exact.

A row's place in the grid is a hash of its own values, so a task retried after a lost executor
computes the same one. Where identical copies of a row can be many (stored catalogs hold repeated
rows), the caller first adds ``with_scan_position`` right after the scan: the position of a row in
its file split is fixed, so copies spread over the grid and retries still agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DOWN = "__down"
_ACROSS = "__across"
_SALT = "__salt"
SCAN_POSITION = "__scan_position"


def with_scan_position(df: DataFrame) -> DataFrame:
    """Add ``__scan_position``, a row's position in its scan split. Apply it directly on a scan
    (after filters and projections only), where the position is the same on every retry."""
    return df.withColumn(SCAN_POSITION, F.monotonically_increasing_id())


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(Column.__or__, [F.col(k).isNull() for k in keys])


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys and ``n``, the rows of each; rows with a NULL key are left out."""
    return df.where(~_any_null(keys)).groupBy(*keys).agg(F.count("*").alias("n"))


def hot_keys(left: DataFrame, right: DataFrame | None, keys: Sequence[str], parts: int, split_right: bool = True) -> DataFrame:
    """The keys with more than 1/``parts`` of the rows of a side or of all pairs, and the grid of each:
    ``__down`` (groups of left rows) and ``__across`` (groups of right rows, 1 without ``split_right``).

    ``left`` and ``right`` hold the keys and their row counts ``n``; without ``right`` only left rows
    count.
    """
    counts = left.select(*keys, F.col("n").cast("double").alias("a"))
    if right is None:
        counts = counts.withColumn("b", F.lit(0.0))
    else:
        right = right.select(*keys, F.col("n").cast("double").alias("b"))
        counts = counts.join(right, list(keys), "full_outer").fillna(0, ["a", "b"])
    sizes = F.col("a"), F.col("b"), F.col("a") * F.col("b")
    total = counts.agg(F.array(*map(F.sum, sizes))).scalar()
    share = F.greatest(*(F.try_divide(size, total[i]) for i, size in enumerate(sizes)))
    hot = counts.withColumn("cells", F.ceil(share * parts)).where("cells > 1")
    down = F.col("cells")
    if split_right:
        square = F.ceil(F.sqrt(F.try_divide(down * F.col("a"), F.col("b"))))  # NULL without right rows
        down = F.least(down, F.greatest(F.coalesce(square, down), F.lit(1)))
    hot = hot.withColumn(_DOWN, down.cast("int"))
    return hot.select(*keys, _DOWN, F.ceil(F.col("cells") / F.col(_DOWN)).cast("int").alias(_ACROSS))


def split_hot_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    right_unique: bool = False,
    counts: tuple[DataFrame, DataFrame] | None = None,
    parts: int | None = None,
) -> DataFrame:
    """``left.join(right, keys, how)`` with hot keys split over several tasks.

    ``right_unique`` says that the right side has one row per key, which saves counting it.
    ``counts`` are the row counts of both sides where the caller has them (see ``key_counts``), and
    ``parts`` replaces the session's number of shuffle partitions. A left join only deals out
    left rows, since copies of them would repeat their NULL matches. Left rows with a NULL key match
    nothing; a left join keeps them, spread by their hash so that they never pile up on one task.
    Output columns: the keys, the other left columns, the other right columns.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type: {how}")
    keys = list(keys)
    parts = parts or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_right = how == "inner" and not right_unique
    left_counts, right_counts = counts or (key_counts(left, keys), None if right_unique else key_counts(right, keys))
    found = hot_keys(left_counts, right_counts, keys, parts, split_right).toArrow()
    output = [*keys, *(c for c in [*left.columns, *right.columns] if c not in keys)]
    if how == "inner" and not found.num_rows:
        return left.join(right, keys).select(output)
    hot = F.broadcast(left.sparkSession.createDataFrame(found))

    down, across = F.col(_DOWN), F.col(_ACROSS)
    row_hash = F.xxhash64(*left.columns)
    along = F.transform(F.sequence(F.lit(0), across - 1), lambda j: (F.pmod(row_hash, down) * across + j).cast("int"))
    column = F.pmod(F.xxhash64(*right.columns), across) if split_right else F.lit(0)
    below = F.transform(F.sequence(F.lit(0), down - 1), lambda i: (i * across + column).cast("int"))
    cold = F.array(F.lit(0))
    left_salts = F.when(down.isNotNull(), along).when(_any_null(keys), F.array(F.pmod(row_hash, F.lit(parts)).cast("int")))
    left = left if how == "left" else left.where(~_any_null(keys))
    salted_left = left.join(hot, keys, "left").withColumn(_SALT, F.explode(left_salts.otherwise(cold)))
    salted_right = right.where(~_any_null(keys)).join(hot, keys, "left")
    salted_right = salted_right.withColumn(_SALT, F.explode(F.when(down.isNotNull(), below).otherwise(cold)))
    joined = salted_left.drop(_DOWN, _ACROSS).join(salted_right.drop(_DOWN, _ACROSS), [*keys, _SALT], how)
    return joined.select(output)
