"""Encoding texts to SentencePiece ids and back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.chunks import chunk_table
from refinery.llm.words import text_slices


def encode_pieces(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ids of each whole text, as an array of ints, equal to those of the sentencepiece library.

    ``model`` is the path of a model file that every executor can open. Its pieces may hold the
    space marker only in front (checked), so each distinct marked word of a batch is segmented once
    and its ids are joined back by position. Nothing is added before or after a text. Null and empty
    texts have no ids. One row for each input row: the id as it was, null or repeated, and ``ids``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = chunk_table(model)
        for batch in text_slices(batches, most=8 << 20):
            ids, bounds = table.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], names=["id", "ids"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def round_trip_pieces(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ids of each whole text, see :func:`encode_pieces`, and the text that they decode to in ``decoded``.

    Both steps share one Python worker and one word table, and work on a few megabytes of text at a time.
    """

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = chunk_table(model)
        for batch in text_slices(batches, most=2 << 20):
            ids, bounds = table.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            decoded = [table.library.decode(ids[a:b].tolist()) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists, pa.array(decoded, pa.string())], names=["id", "ids", "decoded"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(both, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_column)


def decode_pieces(encoded: DataFrame, model: str, column: str = "ids") -> DataFrame:
    """The input with the text of each id array in ``decoded``, as the library's decode gives it.

    Null arrays give null. An input column named ``decoded`` is replaced.
    """

    @F.pandas_udf("string")
    def decode(ids):
        library = chunk_table(model).library
        return ids.map(lambda x: None if x is None else library.decode(x.tolist()))

    return encoded.withColumn("decoded", decode(F.col(column)))
