"""Corpus jobs over a table folder, each a function ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontaminate import find_passages
from marquee.llm.edit_fingerprints import edit_fingerprints
from marquee.llm.language import identify_language, train_language_model
from marquee.llm.likelihood import score_texts, vocabulary
from marquee.llm.map_text import in_part
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.packing import pack
from marquee.llm.periodic_runs import collapse_runs
from marquee.llm.personal_data import KINDS, find_personal_data, train_personal_data_model
from marquee.llm.personal_examples import labelled_lines
from marquee.llm.quality import score_quality, train_quality_model
from marquee.llm.ranked_search import ranked_search
from marquee.llm.repeated_passages import remove_repeated_passages
from marquee.llm.secret_examples import labelled_findings
from marquee.llm.secrets import find_secrets, train_secret_model
from marquee.sources.readers import table_path


def _table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of two thirds of the ids."""
    documents = _table(spark, tables_dir, "documents", "doc_id", "text")
    labels = _table(spark, tables_dir, "labels", "doc_id", F.col("quality").alias("label"))
    model = train_quality_model(documents, labels.where(~in_part("doc_id", 3, 1)))
    return score_quality(documents, model).select("doc_id", in_part("doc_id", 3, 1).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the known languages of two thirds of the ids."""
    documents = _table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    model = train_language_model(documents.where(~in_part("doc_id", 3, 1)))
    found = identify_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", in_part("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = find_passages(_table(spark, tables_dir, "documents", "doc_id", "text"), _table(spark, tables_dir, "benchmark", "item_id", "text"))
    items = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their pairs of neighbouring words."""
    return near_duplicates(_table(spark, tables_dir, "documents", "doc_id", "text"), shingle_words=2, percent=80)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of up to 4096 tokens."""
    packed = pack(_table(spark, tables_dir, "documents", "doc_id", "text"), tokenizer_definition(), end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tokenizer_definition(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file's text; the folder is that in TOKENIZER_DIR unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likelihood of every document under word counts and a subword lattice, both learned from
    six sevenths of the ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces, scores = vocabulary(file.read())
    held_out = in_part("doc_id", 7, 2)
    found = score_texts(_table(spark, tables_dir, "documents", "doc_id", "text"), ~held_out, pieces, scores)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document: numbers and a digest of what the patterns find, and all spans."""
    model = train_personal_data_model(labelled_lines())
    found = find_personal_data(_table(spark, tables_dir, "documents", "doc_id", "text"), model).drop("text", "redacted")
    base = F.filter("spans", lambda s: s["base"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate for a credential in the documents, with the probability that it is one."""
    documents = _table(spark, tables_dir, "documents", "doc_id", "text", "source")
    return find_secrets(documents, train_secret_model(labelled_findings(spark)))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit-sensitive fingerprints of every document, its edited text and the next document."""
    return edit_fingerprints(_table(spark, tables_dir, "documents", "doc_id", "text"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 20 words or more that an earlier one has."""
    found = remove_repeated_passages(_table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search(_table(spark, tables_dir, "documents", "doc_id", "text"), _table(spark, tables_dir, "benchmark", "item_id", "text"))


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """The number of periodic runs of every document, the one with most repetitions, and digests of all
    runs and of the collapsed text."""
    found = collapse_runs(documents.select("doc_id", "text"))
    more = lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    found = found.withColumn("best", F.aggregate("runs", none, more))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
