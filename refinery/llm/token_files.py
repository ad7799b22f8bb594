"""Token ids of a corpus in ORC files, in document order.

ORC stores the ids as integer runs of few bits, in stripes that tasks read in parallel. Row indexes
and Bloom filters on the document id let a reader skip what it doesn't need.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from refinery.llm.chunks import chunk_table
from refinery.llm.words import text_slices

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, append ``end_id`` to each, and write the ids to the new ``folder`` by ascending id.

    ``parts`` in it has the tokens before each file, so that a reader needn't count them. Each file of ``documents`` holds one range of ids and has the columns ``doc_id``, ``part`` (the file's place in
    the order), ``first_token`` (tokens of the part before the document), ``n_tokens`` and ``ids``. Null and empty
    texts give the end id alone. Null ids come first; rows with the same id are ordered by a hash of
    their text, which also lets a very frequent id span several files.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, before = chunk_table(tokenizer), TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, most=8 << 20):
            ids, bounds = table.encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            parts = pa.array(np.full(len(batch), part, np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), parts, pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)), lists], names=["doc_id", "part", "first_token", "n_tokens", "ids"])
            before += int(bounds[-1])

    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"), F.xxhash64(docs[text_column]).alias("tie"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    rows.mapInArrow(encode, f"doc_id {kind}, part int, first_token long, n_tokens long, ids array<int>").write.options(**ORC_OPTIONS).orc(f"{folder}/documents")
    written = docs.sparkSession.read.orc(f"{folder}/documents")
    totals = written.groupBy("part").agg(F.max(F.col("first_token") + F.col("n_tokens")).alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file.
    totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before")).write.orc(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder: ``doc_id``, ``start`` (tokens of all documents before) and ``ids``.

    A filter on ``doc_id`` reaches the files, so that only matching stripes and row groups are read, and no ids of
    other documents are needed to place one.
    """
    rows, parts = (spark.read.orc(f"{folder}/{name}") for name in ("documents", "parts"))
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("first_token")).alias("start"), "ids")


@F.pandas_udf(LongType())
def ids_crc32(ids):
    """Unsigned CRC-32 of an id array as little-endian unsigned 32-bit integers."""
    return ids.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes()))
