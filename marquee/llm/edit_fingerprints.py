"""Order MinHash fingerprints: document signatures that follow the edit distance.

A text's k-mers are runs of consecutive words. Very long words, as in scripts without spaces, count as one word for
each character. Equal k-mers are numbered by occurrence, so that repeats
count. All numbered k-mers are hashed once; the leading bits of the hash deal them out to the places
of the signature, and each place keeps its smallest ones. These are put back into text order and hashed
together, so that a place agrees between two texts only if they share the k-mers and their order.

Everything is done with DataFrame expressions on arrays within a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Places of a signature (a power of two), k-mers kept in each, and words in a k-mer.
PLACES, KEPT, WORDS = 64, 2, 2
_POSITION_BITS = 31
#: Characters of the longest word that isn't cut up.
LONGEST_WORD = 32


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _run_starts(values: Column, key: Callable[[Column], Column]) -> Column:
    """Where the key of a sorted array changes, and at last the array's size."""
    changed = F.filter(F.sequence(F.lit(0), F.size(values) - 1), lambda i: (i == 0) | (key(F.get(values, i)) != key(F.get(values, i - 1))))
    return F.concat(changed, F.array(F.size(values)))


def signature(text: Column) -> Column:
    """The signature of a text without nulls: an array of (place, hash) by place, as one long each.
    Short texts leave places out; a text without words has none."""

    def kmers(words: Column) -> Column:
        """Hash of each k-mer (32 bits) and its position, packed in a long, sorted."""
        positions = F.sequence(F.lit(0), F.greatest(F.size(words) - WORDS, F.lit(0)))
        return F.sort_array(
            F.transform(positions, lambda i: F.shiftleft(F.xxhash64(*(F.get(words, i + j) for j in range(WORDS))).bitwiseAND(0xFFFFFFFF), _POSITION_BITS).bitwiseOR(i.cast("long")))
        )

    def numbered(packed: Column) -> Column:
        """The same for the hashes of k-mer and occurrence number."""
        kmer = lambda x: F.shiftright(x, _POSITION_BITS)
        return _let(_run_starts(packed, kmer), lambda starts: F.sort_array(F.flatten(F.transform(
            F.sequence(F.lit(0), F.size(starts) - 2),
            lambda r: F.transform(
                F.sequence(F.get(starts, r), F.get(starts, r + 1) - 1),
                lambda i: F.shiftleft(F.xxhash64(kmer(F.get(packed, i)), i - F.get(starts, r)).bitwiseAND(0xFFFFFFFF), _POSITION_BITS).bitwiseOR(F.get(packed, i).bitwiseAND((1 << _POSITION_BITS) - 1)),
            ),
        ))))

    def places(packed: Column) -> Column:
        place = lambda x: F.shiftright(x, _POSITION_BITS + 32 - (PLACES - 1).bit_length())
        order = lambda x: F.struct(x.bitwiseAND((1 << _POSITION_BITS) - 1).alias("position"), F.shiftright(x, _POSITION_BITS).alias("kmer"))
        return _let(_run_starts(packed, place), lambda starts: F.transform(
            F.sequence(F.lit(0), F.size(starts) - 2),
            lambda r: F.shiftleft(place(F.get(packed, F.get(starts, r))), 56).bitwiseOR(F.shiftrightunsigned(F.xxhash64(
                F.array_sort(F.transform(F.slice(packed, F.get(starts, r) + 1, F.least(F.lit(KEPT), F.get(starts, r + 1) - F.get(starts, r))), order))["kmer"]
            ), 8)),
        ))

    words = F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    is_long = lambda w: F.length(w) > LONGEST_WORD
    characters = lambda ws: F.flatten(F.transform(ws, lambda w: F.when(is_long(w), F.split(w, "")).otherwise(F.array(w))))
    words = _let(words, lambda ws: F.when(F.exists(ws, is_long), characters(ws)).otherwise(ws))
    nothing = F.array().cast("array<long>")
    return _let(words, lambda w: F.when(F.size(w) == 0, nothing).otherwise(_let(kmers(w), lambda k: _let(numbered(k), places))))


def likeness(a: Column, b: Column) -> Column:
    """The share of places, of those that either signature fills, on which they agree; 1 for two
    empty ones."""
    places = F.size(F.array_union(F.transform(a, lambda x: F.shiftrightunsigned(x, 56)), F.transform(b, lambda x: F.shiftrightunsigned(x, 56))))
    return F.when(places == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / places)


def fingerprint(signature_: Column) -> Column:
    """A signature as text."""
    return F.array_join(F.transform(signature_, lambda x: F.lower(F.hex(x))), "")


def with_next(documents: DataFrame, columns: list[str], ranges: int | None = None) -> DataFrame:
    """``documents`` with ``next``, a struct of ``columns`` of the row that follows by doc_id; the
    first row follows the last. Rows of one doc_id go by text, those without one come first.

    The ids are cut into about ``ranges`` equal ranges at actual ids, by default four for each shuffle partition.
    Each range is ordered by itself; the first row of a range is also sent to the range before it.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    ranges = ranges or 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges + 1)]
    lowest, inner = documents.agg(F.min(key), F.percentile_approx(key, shares, 10 * ranges + 10_000)).first()
    if lowest is None:
        return documents.withColumn("next", F.struct(*columns))
    bounds = sorted({lowest, *inner[:-1]})
    width = max(1, int(len(bounds) ** 0.5))
    coarse, fine = F.array(*map(F.lit, bounds[::width])), F.array(*map(F.lit, bounds))
    block = (F.size(F.filter(coarse, lambda x: x <= F.col("key"))) - 1) * width
    rows = documents.withColumn("key", key).withColumn("block", block)
    rows = rows.withColumn("range", F.col("block") + F.size(F.filter(F.slice(fine, F.col("block") + 1, width), lambda x: x <= F.col("key"))) - 1)
    own = F.struct(F.col("range").alias("group"), F.lit(0).alias("turn"))
    before = F.struct(F.pmod(F.col("range") - 1, F.lit(len(bounds))).alias("group"), F.lit(1).alias("turn"))
    opens = F.get(fine, F.col("range")) == F.col("key")
    placed = rows.select(*documents.columns, "key", F.inline(F.when(opens, F.array(own, before)).otherwise(F.array(own))))
    order = Window.partitionBy("group").orderBy("turn", "key", "text")
    return placed.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("turn = 0").select(*documents.columns, "next")


def edit_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of all texts of ``documents`` (``doc_id``, ``text``), and how they react to an edit.

    The edited text has its last quarter (in code points, rounded down) replaced by as many from the beginning of the
    next document, or all it has. Returns a row for each row: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness of the
    fingerprint to those of the edited text and of the next document (0 to 1). A null text is empty; its
    fingerprint is too.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts.withColumn("signature", signature(F.col("text"))), ["text", "signature"])
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    moved = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - moved).cast("int")), F.substring("next.text", F.lit(1), moved))
    rows = rows.withColumn("edited", edited).withColumn("edited_signature", signature(F.col("edited")))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("signature")).alias("fingerprint"),
        fingerprint(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next.signature")).alias("near_next"),
    )
