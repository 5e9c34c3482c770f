"""Credentials in texts: candidates by form, false positives removed by a random forest.

A candidate is a long run of letters, digits and signs that holds a digit, an access id by its prefix, or
whatever a credential's name is assigned; a word without spaces, such as minified JSON, can hold many. The forest decides by its length, how often the kind of character
changes, how much of it dictionary words cover, the path of the text and what stands around it. All of
it runs in DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The name of a credential up to its assignment, and the same with nothing but a quote behind it.
NAMED = (
    r"""(?:(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|bearer|credential|api[_-]?key)|(?<![A-Za-z])(?i:pass|key|auth)|(?<=[a-z])(?:Pass|Key|Auth))"""
    r"""[sS]?(?![a-z])[A-Za-z0-9_.-]{0,40}['"\]]{0,2}\s?[=:]"""
)
ASSIGNED = NAMED + r"""[=:>\s]*['"]?$"""
#: Forms of words that may hold a credential, and of such that may continue an assignment.
LONG_WORD = r"^(?=.*[0-9]).{12,}$"
ACCESS_ID = r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[a-z]_[A-Za-z0-9]{36}"
ASSIGNMENT_END = r"""[=:]>?['"]?$"""
#: What a word is read as: signs between, then a run that may be a credential. Behind an assignment, a run
#: can hold more signs. Signs of equality belong to a run as its padding, not where a value follows them.
PIECE = r"""(?s)(.*?)((?:(?<=[=:>]|[=:>]['"])[A-Za-z0-9+/_.@!#$%^*~-]++|[A-Za-z0-9+/_.@-]++)(?:={1,2}(?!=|['"]?[A-Za-z0-9+/_.@!#$%^*~-]))?)"""
CANDIDATE = rf"^(?=.*[0-9])[^=]{{12,}}|^(?:{ACCESS_ID})"
#: Characters before a candidate that are looked at.
LEAD = 80
#: Words that names, paths and placeholders are made of.
DICTIONARY = (
    "access", "account", "api", "auth", "bool", "changeme", "com", "config", "data", "demo", "doc", "enter", "env", "example", "false", "file", "first", "get", "home", "http",
    "image", "int", "key", "lambda", "last", "list", "local", "mail", "name", "none", "null", "optional", "order", "page", "pass", "password", "phone", "public", "report",
    "required", "secret", "self", "server", "share", "str", "string", "test", "text", "the", "token", "true", "update", "user", "usr", "value", "www", "your",
)
NAMES = r"(?i)(pass(word|wd)?|token|secret|key|auth|bearer|credential)"
CHECKSUMS = r"(?i)(commit|sha|md5|checksum|digest|hash|revision)"
FEATURES = ("length", "changes", "digits", "upper", "coverage", "slashes", "dots", "documentation", "named", "checksum", "assigned", "name")


def candidates(texts: DataFrame, path: Column, *keep: str) -> DataFrame:
    """A row for each candidate in ``text``: the columns ``keep``, ``word`` (its word number, from 0),
    ``value`` and the features."""
    words = texts.select(*keep, path.alias("path"), F.split(F.coalesce("text", F.lit("")), r"\s+").alias("words"))

    def may_hold(i: Column) -> Column:
        own, before = F.get("words", i), F.get("words", i - 1)
        long = (F.length(own) >= 12) & (own.rlike(LONG_WORD) | own.rlike(ACCESS_ID))
        continues = (before.rlike(ASSIGNMENT_END) | own.rlike("^[=:]")) & F.concat_ws(" ", F.get("words", i - 2), before, F.substring(own, 1, 1)).rlike(NAMED)
        return long | (own.rlike("[=:]") & own.rlike(NAMED)) | F.coalesce(continues, F.lit(False))

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), may_hold)
    found = words.select(*keep, "path", F.explode(F.transform(places, lambda i: F.struct(
        i.alias("word"), F.get("words", i).alias("own"), F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1)).alias("before"), F.get("words", i + 1).alias("behind")
    ))).alias("c")).select(*keep, "path", "c.*")
    own = F.concat(F.when(F.col("before").rlike(ASSIGNMENT_END), "=").otherwise(""), "own")
    pieces = found.withColumn("own", own).withColumns({"between": F.regexp_extract_all("own", F.lit(PIECE), F.lit(1)), "runs": F.regexp_extract_all("own", F.lit(PIECE), F.lit(2))})

    def lead(i: Column) -> Column:
        """What stands before a run: the words before or the run before, and the signs between."""
        return F.right(F.concat(F.when(i == 0, F.concat("before", F.lit(" "))).otherwise(F.get("runs", i - 1)), F.get("between", i)), F.lit(LEAD))

    places = F.filter(F.sequence(F.lit(0), F.size("runs") - 1), lambda i: F.get("runs", i).rlike(CANDIDATE) | lead(i).rlike(ASSIGNED))
    found = pieces.select(*keep, "path", "word", "before", "behind", F.explode(F.transform(places, lambda i: F.struct(
        F.get("runs", i).alias("value"),
        lead(i).alias("lead"),
        F.get("between", i + 1).alias("after"),
        (i == F.size("runs") - 1).alias("last"),
    ))).alias("c")).select(*keep, "path", "word", "behind", "c.*")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    length = F.length("value")
    features = {
        "length": length,
        "changes": F.length(kinds) / length,
        "digits": F.length(F.regexp_replace("value", "[^0-9]", "")) / length,
        "upper": F.length(F.regexp_replace("value", "[^A-Z]", "")) / length,
        "coverage": 1 - F.length(F.regexp_replace(F.lower("value"), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")) / length,
        "slashes": F.length(F.regexp_replace("value", "[^/@]", "")),
        "dots": F.length(F.regexp_replace("value", "[^.-]", "")),
        "documentation": F.coalesce(F.col("path").rlike("(?i)(doc|test|example)"), F.lit(False)),
        "named": F.col("lead").rlike(NAMES),
        "checksum": F.concat_ws(" ", "lead", F.when(F.col("last"), F.col("behind"))).rlike(CHECKSUMS),
        "assigned": F.col("lead").rlike(ASSIGNMENT_END),
        "name": F.coalesce(F.col("after").rlike("^['\"]?[=:]"), F.lit(False)),
    }
    return found.select(*keep, "word", "value", *(f.cast("double").alias(name) for name, f in features.items()))


def _assembled(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found)


def train_secret_model(findings: DataFrame, trees: int = 40, depth: int = 8) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings: ``text`` with one candidate, ``path`` and ``label`` (0 or 1)."""
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=3)
    return forest.fit(_assembled(candidates(findings, F.col("path"), "label")))


def find_secrets(documents: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """The candidates in ``documents`` (``doc_id``, ``text``, ``source``: the path of a text).

    Returns a row for each: ``doc_id``; ``word``, the number of the word it stands in; ``n_chars``; its
    ``value_sha256``, so that the report holds no secret; ``score``, the probability that it is one; and
    ``is_secret``, from 0.5 on. A text without candidates, null or empty has no row; repeated rows
    report theirs again.
    """
    scored = model.transform(_assembled(candidates(documents, F.col("source"), "doc_id")))
    return scored.select(
        "doc_id", "word", F.col("length").cast("long").alias("n_chars"), F.sha2(F.col("value").cast("binary"), 256).alias("value_sha256"), vector_to_array("probability")[1].alias("score")
    ).withColumn("is_secret", F.col("score") >= 0.5)
