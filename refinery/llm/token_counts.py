"""Token counts of documents, without building their ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from refinery.llm.chunks import chunk_table
from refinery.llm.words import text_slices


def whole_tokens(tokenizer: str) -> np.ndarray:
    """Sorted hashes of the vocabulary strings that the tokenizer encodes, alone, as one token.

    Being in the vocabulary is no proof of that: merges may never reach an entry. Each string is
    therefore encoded once, here, before any document is read.
    """
    table = chunk_table(tokenizer)
    strings = pa.array(table.vocabulary())
    words = table.split(strings)
    single = words.counts == 1
    at = words.bounds[:-1][single]
    alone = [len(x) == 4 for x in table.encode_chunks(words.take(at))]
    return np.unique(words.hashes()[at[alone]])


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of each whole text, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file that
    every executor can open. Counts are those of its library without begin, end or other added
    tokens. Words that are known to be one token are counted as such; only the rest is merged, once
    for each distinct word. A null text counts as empty. The result has one row for each input row,
    with the id as it was, null or repeated, and no other input column.
    """
    # One number for each vocabulary entry at most, whatever the size of the input.
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = chunk_table(tokenizer)
        for batch in text_slices(batches):
            texts = batch.column("text")
            words = table.split(texts)
            hashes = words.hashes()
            at = np.minimum(np.searchsorted(whole.value, hashes), max(len(whole.value) - 1, 0))
            counts = np.ones(len(words), np.int64)
            rest = np.flatnonzero(whole.value[at] != hashes) if len(whole.value) else np.arange(len(words))
            distinct, first, which = np.unique(hashes[rest], return_index=True, return_inverse=True)
            counts[rest] = table.look_up(words, distinct, rest[first])[1][which]
            n = np.diff(np.concatenate([[0], np.cumsum(counts)])[words.bounds])
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), size, pa.array(n), pa.array(n > limit)], names=["id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id_column)
