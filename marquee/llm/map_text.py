"""Columns computed from whole texts in Python, block by block, beside the columns that are there."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marquee.llm.text_arrays import BLOCK_BYTES, Block, blocks


def with_columns_from_text(
    documents: DataFrame, prepare: Callable[[], Callable[[Block], list]], fields: str, rows: int = 1 << 20, size: int = BLOCK_BYTES
) -> DataFrame:
    """``documents`` with the columns ``fields`` (DDL) computed from ``text``.

    ``prepare`` runs once in each task and returns a function from a block of texts to a list of
    arrays, one for each new column. Earlier columns of the same names are replaced. Rows stay where
    they are; nothing is shuffled.
    """
    added = T.StructType.fromDDL(fields)
    taken = {name.lower() for name in added.names}
    kept = [f for f in documents.schema.fields if f.name.lower() not in taken]
    at = [f.name.lower() for f in kept].index("text")
    schema = T.StructType(kept + added.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            for block in blocks(batch.column(at), size, rows):
                part = batch.slice(block.first, block.last - block.first)
                new = [x if isinstance(x, (pa.Array, pa.ChunkedArray)) else pa.array(x) for x in function(block)]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names)

    return documents.select(*(f"`{f.name}`" for f in kept)).mapInArrow(run, schema)


def in_part(column: str, parts: int, part: int):
    """Whether crc32 of a value as text falls into one part of several; false for null."""
    from pyspark.sql import functions as F

    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts == part, F.lit(False))


def set_apart(documents: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``documents`` with every column but those ``used`` under a name that no operator takes, and a function
    that turns a table derived from it into one with exactly the columns of ``documents``."""
    apart = {name: name if name in used else f"column {i} set apart" for i, name in enumerate(documents.columns)}
    quoted = lambda name: "`" + name.replace("`", "``") + "`"
    rename = lambda table, names: table.select(*(table[quoted(old)].alias(new) for old, new in names))
    return rename(documents, apart.items()), lambda table: rename(table, [(new, old) for old, new in apart.items()])
