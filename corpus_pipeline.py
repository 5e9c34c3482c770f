"""A training corpus from raw documents: language filter, near-duplicate removal, benchmark
decontamination, redaction of personal data, and packing into training sequences.

    run(spark, "/data/corpus", "/data/training/2024-06")

reads ``documents`` and ``benchmark`` of a table folder. Each stage is written as a Parquet table below the
target and read again by the next. Run again with the same target, finished stages are not repeated, so an
interruption costs one stage. Without a target, every run writes to a new folder below the shared folder
(``spark.checkpoint.dir``).

All stages but the last return the columns they get, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontaminate import decontaminate
from marquee.llm.jobs import tokenizer_definition
from marquee.llm.language import identify_language, rarity_limit, train_language_model
from marquee.llm.map_text import in_part, set_apart
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.packing import pack
from marquee.llm.personal_data import find_personal_data, train_personal_data_model
from marquee.llm.personal_examples import labelled_lines
from marquee.llm.scratch import Scratch
from marquee.sources.readers import table_path
from marquee.sources.storage import new_run_dir
from marquee.sources.versions import TableVersions

#: Probability from which a predicted language replaces the one a document is labelled with.
SURE = 0.999


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language that the corpus names. Null texts, those without a letter and
    those of n-grams too rare for any of these languages go. ``lang`` becomes the predicted language where
    it is null or the prediction is sure."""
    docs, restored = set_apart(docs, "doc_id", "text", "lang")
    held_out = in_part("doc_id", 3, 1)
    model = train_language_model(docs.where(~held_out))
    limit = rarity_limit(docs.where(held_out), model)
    found = identify_language(docs.withColumn("known_lang", F.col("lang")), model, rarity=True).where("lang_pred <> 'und'")
    if limit is not None:
        found = found.where(F.col("rarity") <= limit)
    lang = F.when(F.col("known_lang").isNull() | (F.col("score") >= SURE), F.col("lang_pred")).otherwise(F.col("known_lang"))
    return restored(found.withColumn("lang", lang))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates (sets of five-word shingles, similarity 0.8 or
    more): that with the smallest doc_id. Rows are told apart by a number of their own, so doc_ids may
    repeat or be null."""
    docs, restored = set_apart(docs, "doc_id", "text")
    numbered = docs.withColumn("row_number", F.monotonically_increasing_id())
    # Neighbouring rows stay together in the stored table, and only the numbers of those to keep come to them.
    rows = Scratch(spark, "row-numbers").keep_by(numbered.withColumn("shelf", F.shiftright("row_number", 10)), "shelf")
    groups = near_duplicates(rows.select(F.col("row_number").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_number"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_number", "shelf")
    first = rows.select("doc_id", "row_number", "shelf").join(groups, "row_number").groupBy("component_id").agg(F.min(order).alias("first"))
    kept = first.groupBy("first.shelf").agg(F.collect_list("first.row_number").alias("kept"))  # 1024 at most
    return restored(rows.join(kept, "shelf").where(F.array_contains("kept", F.col("row_number"))))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those of which a twentieth or more stands in benchmark items."""
    return decontaminate(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    sizes = ["n_chars"] if "n_chars" in docs.columns else []
    texts, restored = set_apart(docs, "text", *sizes)
    found = find_personal_data(texts, train_personal_data_model(labelled_lines())).withColumn("text", F.col("redacted"))
    for name in sizes:
        length = F.length("text").cast(docs.schema[name].dataType)
        found = found.withColumn(name, F.when(F.size("spans") > 0, length).otherwise(F.col(name)))
    return restored(found)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of training sequences of up to 4096 tokens."""
    return pack(docs, tokenizer_definition(), end_id=2)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """All stages over ``documents``, each written below ``target`` and read again; returns the last one's table.
    Stages that an earlier run on the target finished are read as they are."""
    stored = TableVersions(spark, target or new_run_dir(spark, "corpus-pipeline"))
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        if not stored.folder(name):
            stored.commit({(name, None): stored.write(stage(spark, docs, sf_dir), in_parts=False)})
        docs = spark.read.parquet(stored.folder(name))
    return docs
