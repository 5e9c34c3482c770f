"""Title normalisation for matching the same work across catalogs.

Spark has no Unicode normalisation function, so one small vectorised helper (a pandas UDF over
Arrow batches) applies NFKC and case folding; everything else is Spark string expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def fold_unicode(titles: pd.Series) -> pd.Series:
    """NFKC-normalise and case-fold each title; NULL stays NULL."""
    return titles.map(lambda t: unicodedata.normalize("NFKC", t).casefold() if isinstance(t, str) else None)


@pandas_udf(StringType())
def compose(texts: pd.Series) -> pd.Series:
    """Unicode form NFC, which Spark has no function for."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else None)


def composed(text: Column) -> Column:
    """``compose``, where only texts with characters that can change go to Python."""
    return F.coalesce(compose(F.when(text.rlike("[^\\x{0}-\\x{2FF}]"), text)), text)


def match_key(folded: Column) -> Column:
    """Letters (with their combining marks) and digits of a folded title, separated by single spaces;
    the trimmed title itself when it has none."""
    key = F.trim(F.regexp_replace(folded, r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.when(key == "", F.trim(folded)).otherwise(key)


def is_cut_off(title: Column) -> Column:
    """A title the naive comma split cut short: it opens a quote that never closes."""
    return title.startswith('"') & ~F.substring(title, 2, 1 << 30).contains('"')


def repaired_title(title: Column, spill: list[Column]) -> Column:
    """The full title of a row the naive comma split cut short, rebuilt from the fields its rest
    spilled into (``director``, ``cast``, ``country`` joined back with their pipes), up to the
    field that closes the quote; NULL when the title was not cut or no field closes it."""
    pieces = [F.substring(title, 2, 1 << 30)]
    rebuilt = F.lit(None).cast("string")
    candidates = []
    for field_text in spill:
        pieces = pieces + [field_text]
        candidates.append((field_text.endswith('"'), F.concat_ws(",", *pieces)))
    for closes, text in reversed(candidates):
        rebuilt = F.when(closes, text).otherwise(rebuilt)
    unquoted = F.replace(F.regexp_replace(rebuilt, '"\\z', ""), F.lit('""'), F.lit('"'))
    return F.when(is_cut_off(title), unquoted)


def head_before_comma(title: Column) -> Column:
    """The part of a title before its first comma, NULL when it has none."""
    return F.when(title.contains(","), F.split_part(title, F.lit(","), F.lit(1)))
