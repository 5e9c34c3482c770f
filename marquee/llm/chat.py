"""Chat transcripts as training windows of limited length.

Prefix sums of turn tokens cut each conversation into stretches of bounded size, and these into turn-aligned
spans that fill a window. Every span after the first starts with the system turn and the last turns before it
again, as far as a history budget allows, and only the assistant texts that are new in a window are training targets.

Turns stand between ``<|im_start|>`` and ``<|im_end|>``. Control strings inside texts are escaped:
every ``<``, any number of ``!``, ``|`` gets one more ``!``, which reading takes off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Windows that a stretch of a conversation fills; each stretch begins a new window.
STRETCH = 64


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(!*)\|", r"<!$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<!(!*)\|", r"<$1|")


def token_estimate(text: Column) -> Column:
    """About how many tokens a turn has, rather too many than too few: one for every four letters of a Latin word,
    one for every other character but the spaces behind words, and those of the template."""
    return F.length(F.regexp_replace(text, "[A-Za-z]{1,4} *", "a")) + 5


def _window_starts(turns: Column, room: Column, first_room: Column) -> Column:
    """The positions in a stretch of turns at which a new window begins: where the next turn no longer fits."""

    def step(s: Column, turn: Column) -> Column:
        full = (s["used"] > 0) & (s["used"] + turn["tokens"] > F.when(F.size(s["starts"]) == 1, first_room).otherwise(room))
        return F.struct(
            F.when(full, F.concat(s["starts"], F.array(s["at"]))).otherwise(s["starts"]).alias("starts"),
            (F.when(full, F.lit(0).cast("long")).otherwise(s["used"]) + turn["tokens"]).alias("used"),
            (s["at"] + 1).alias("at"),
        )

    start = F.struct(F.array(F.lit(0)).alias("starts"), F.lit(0).cast("long").alias("used"), F.lit(0).alias("at"))
    return F.aggregate(turns, start, step, lambda s: s["starts"])


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 256, tokens: Column | None = None) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) as windows of at most ``budget`` tokens.

    Returns ``conv_id``; ``window``, a number that rises with their order; ``text``; ``targets``, the ranges of assistant text to learn
    (``start`` and ``length`` in code points); and ``repeated``, the number of turns at its beginning that
    earlier windows had. ``tokens`` counts the tokens of a turn, one at least; by default they are estimated.

    Turns stay whole, so a window exceeds the budget only where a single turn and the system turn do. The history
    is left out where it doesn't fit. Turns go by number;
    those that share one by role and text, and repeated rows stay repeated. A null text or role is empty,
    and turns without a conv_id are one conversation.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    size = F.greatest(F.coalesce(tokens if tokens is not None else token_estimate(text), F.lit(1)), F.lit(1)).cast("long")
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), size.alias("tokens"))
    whole = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumn("place", F.row_number().over(whole))
    rows = rows.withColumn("formatted", F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"), escaped(F.col("text")), F.lit(END + "\n")))
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    before = Window.partitionBy("conv_id").orderBy("place")
    system = F.first(F.when(is_system, F.struct("formatted", "tokens"))).over(before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rows = rows.withColumn("system", system).withColumn("tokens", F.when(is_system, 0).otherwise(F.col("tokens")))
    rows = rows.withColumn("before", F.sum("tokens").over(before) - F.col("tokens"))

    # A stretch is collected into one row. Its size is bounded by the budget, whatever the length of the conversation.
    own = F.struct("place", "tokens", "before", "role", "text", "formatted", "system")
    stretches = rows.groupBy("conv_id", F.floor(F.col("before") / (STRETCH * budget)).alias("stretch")).agg(F.array_sort(F.collect_list(own)).alias("turns"))
    left = budget - F.coalesce(F.col("turns")[0]["system"]["tokens"], F.lit(0))
    starts = _window_starts(F.col("turns"), left - history, F.when(F.col("stretch") == 0, left).otherwise(left - history))
    number = lambda i: F.shiftleft(F.col("stretch"), 32) + F.size(F.filter("starts", lambda x: x <= i)) - 1
    rows = stretches.withColumn("starts", starts).select("conv_id", F.inline(F.transform("turns", lambda t, i: F.struct(t.alias("t"), number(i).alias("window")))))
    rows = rows.select("conv_id", "window", "t.*")

    # A turn is repeated in the next window if all turns from it on fit into the history and into that window.
    span = Window.partitionBy("conv_id", "window")
    rows = rows.withColumn("total", F.sum("tokens").over(span))
    rows = rows.withColumn("next", F.lead(F.struct("window", "total")).over(before))
    rows = rows.withColumns({"end": F.max(F.col("before") + F.col("tokens")).over(span), "next": F.max("next").over(span)})
    allowed = F.least(F.lit(history), budget - F.coalesce("system.tokens", F.lit(0)) - F.col("next.total"))
    again = ~is_system & (F.col("next.window") > F.col("window")) & (F.col("end") - F.col("before") <= allowed)
    own = F.struct(F.col("window").alias("window"), F.lit(False).alias("repeat"))
    copy = F.struct(F.col("next.window").alias("window"), F.lit(True).alias("repeat"))
    placed = rows.select("conv_id", "place", "role", "text", "formatted", F.col("system.formatted").alias("system"), F.inline(F.when(again, F.array(own, copy)).otherwise(F.array(own))))

    inside = Window.partitionBy("conv_id", "window").orderBy("place")
    lead = F.when((F.col("window") > 0), F.coalesce(F.length("system"), F.lit(0))).otherwise(0)
    start = lead + F.coalesce(F.sum(F.length("formatted")).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    head = F.length(F.url_encode("role")) + len(START) + 1
    target = F.struct((start + head).alias("start"), (F.length("formatted") - head - len(END) - 1).cast("long").alias("length"))
    placed = placed.withColumn("target", F.when((F.col("role") == "assistant") & ~F.col("repeat"), target))
    windows = placed.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("place", "formatted"))).alias("turns"),
        F.array_sort(F.collect_list("target")).alias("targets"),
        F.count_if("repeat").alias("repeated"),
        F.first("system").alias("system"),
    )
    later = (F.col("window") > 0) & F.col("system").isNotNull()
    return windows.select(
        "conv_id",
        "window",
        F.concat(F.when(later, F.col("system")).otherwise(""), F.array_join(F.col("turns.formatted"), "")).alias("text"),
        "targets",
        (F.col("repeated") + later.cast("long")).alias("repeated"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """The conversations that formatted windows hold: ``conv_id``, ``turns`` (``role``, ``text``), ``learned``,
    the text of all targets in order, and ``formatted_chars``, the length of all windows."""
    parts = F.slice(F.split("text", r"<\|im_start\|>"), F.col("repeated").cast("int") + 2, F.length("text") + 1)
    end = len(END) + 1
    turns = F.transform(
        parts,
        lambda p: F.struct(
            F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
            unescaped(F.substring(p, F.locate("\n", p) + 1, F.length(p) - F.locate("\n", p) - end)).alias("text"),
        ),
    )
    learned = F.array_join(F.transform("targets", lambda t: unescaped(F.substring("text", (t["start"] + 1).cast("int"), t["length"].cast("int")))), "")
    read = windows.select("conv_id", "window", turns.alias("turns"), learned.alias("learned"), F.length("text").alias("chars"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "turns", "learned"))).alias("w"), F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", F.flatten("w.turns").alias("turns"), F.array_join("w.learned", "").alias("learned"), "formatted_chars")


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What a reader gets back from formatted windows, as counts and SHA-256 digests: the turns (role and
    text, each closed by a line end) and the text to learn."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_windows(windows).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
