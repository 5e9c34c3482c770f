"""Texts kept in chunks of some megabytes that stay where they are between the steps of a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.text_arrays import blocks


Batches = Iterator[pa.RecordBatch]


def in_chunks(documents: DataFrame, chunk_bytes: int, more: Callable[[Batches], Batches] | None = None, fields: str = "") -> DataFrame:
    """``doc_id`` (long) and ``text`` (null: empty) with ``chunk``, the number of a group of neighbouring rows
    with about so many bytes of text, and ``row``, the row's place in it. ``more`` adds the columns ``fields``
    (DDL) in the same pass, which takes half the Python processes of a pass of its own."""

    def number(batches: Batches) -> Batches:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in blocks(batch["text"], chunk_bytes):
                part = batch.slice(block.first, block.last - block.first)
                places = pa.array(np.full(len(part), chunk)), pa.array(np.arange(len(part)))
                yield pa.RecordBatch.from_arrays([*part.columns, *places], ["doc_id", "text", "chunk", "row"])
                chunk += 1

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id long, text string, chunk long, row long"
    return rows.mapInArrow((lambda batches: more(number(batches))) if more else number, f"{schema}, {fields}" if fields else schema)


def with_texts(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """``wanted`` (``chunk``, ``row`` and others) with the ``text`` of each row. ``texts`` is bucketed by chunk, so
    only the wanted texts leave their place."""

    def take(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        if not texts.num_rows or not wanted.num_rows:
            return wanted.slice(0, 0).append_column("text", pa.array([], pa.string()))
        row = texts["row"].to_numpy()
        order = np.argsort(row)
        place = order[np.searchsorted(row[order], wanted["row"].to_numpy())]
        return wanted.append_column("text", texts["text"].take(pa.array(place)))

    schema = T.StructType([*wanted.schema.fields, T.StructField("text", T.StringType())])
    return texts.select("chunk", "row", "text").groupBy("chunk").cogroup(wanted.groupBy("chunk")).applyInArrow(take, schema)
