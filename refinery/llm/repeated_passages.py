"""Passages of many words that occur more than once in a corpus.

A window of 35 words can only repeat if the shorter windows inside it do. The search therefore starts
with short windows, keeps the places where they repeat, and goes on there with twice the length.
From the shorter lengths it takes one window in each long one: that of the smallest hash, which is
the same wherever the long window occurs. So nothing is missed, and few windows travel.

Documents are dealt into blocks once, and every length reads the same shuffled blocks. A block sends
hashes with counts, and gets back those that repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.words import Words

BLOCK_BYTES = 4 << 20


def doubled_lengths(length: int, least: int = 9) -> list[int]:
    """Window lengths up to ``length``, each at most twice the one before."""
    lengths = [length]
    while lengths[0] > least:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """For each place, the least of the ``span`` values from there on; the last places see fewer."""
    values = np.concatenate([values, np.full(span - 1, 2**64 - 1, np.uint64)])
    width = 1
    while width * 2 <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = span - width
    return np.minimum(values[: len(values) - rest], values[rest:])


class _Block:
    """The words of one block's documents."""

    def __init__(self, texts: pa.Array, target: int):
        self.words = Words(texts)
        self.hashes = self.words.hashes()
        self.whole = self.words.fits(target)
        self.target = target

    def marks(self, length: int) -> np.ndarray:
        """For each long window, the smallest hash of its windows of ``length`` words."""
        return _smallest(self.words.windows(self.hashes, length), self.target - length + 1)

    def repeated(self, length: int, found: np.ndarray) -> np.ndarray:
        """Which long windows have a mark among those found to repeat."""
        if not len(found):
            return np.zeros(len(self.words), bool)
        found, marks = np.sort(found), self.marks(length)
        return self.whole & (found[np.minimum(np.searchsorted(found, marks), len(found) - 1)] == marks)

    def counts(self, length: int, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The marks of the long windows ``where``, and how many windows of the block have each hash."""
        marks = np.unique(self.marks(length)[where])
        every, n = np.unique(self.words.windows(self.hashes, length)[self.words.fits(length)], return_counts=True)
        return marks, n[np.searchsorted(every, marks)]


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name)
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def drop_repeated_passages(docs: DataFrame, length: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, ``n_words``, ``n_removed``, and the ``text`` of the words left, joined by one space.

    A word goes if it lies in a window of ``length`` words of its document whose word sequence also
    starts anywhere else, in the same document or another. All windows are judged on the input, so no
    copy is kept. Words are runs without a space or the ASCII controls from tab to carriage return.
    Null texts have none. One row for each input row; rows that repeat count as separate documents.
    Windows are compared by 64-bit hashes.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = rows.select(F.pmod(F.xxhash64("id", "text"), F.lit(1 + size // BLOCK_BYTES)).cast("int").alias("block"), "id", "text")

    def send(length: int, earlier: int | None):
        def count(table: pa.Table, found: pa.Table | None = None) -> pa.Table:
            block = _Block(_column(table, "text"), target)
            where = block.whole if found is None else block.repeated(earlier, _column(found, "mark").to_numpy().view(np.uint64))
            marks, n = block.counts(length, where)
            number = np.full(len(marks), table.column("block")[0].as_py() if len(table) else 0, np.int32)
            return pa.table({"mark": marks.view(np.int64), "n": n, "block": number})

        return (lambda table: count(table)) if earlier is None else (lambda table, found: count(table, found))

    def rest(table: pa.Table, found: pa.Table) -> pa.Table:
        texts = _column(table, "text")
        block = _Block(texts, target)
        starts = block.repeated(target, _column(found, "mark").to_numpy().view(np.uint64))
        change = np.zeros(len(starts) + target + 1, np.int64)
        change[: len(starts)] += starts
        change[target : target + len(starts)] -= starts
        gone = np.cumsum(change)[: len(starts)] > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[block.words.bounds])
        left = []
        for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
            words = (text or b"").split()
            if removed[i]:
                words = [w for w, g in zip(words, gone[block.words.bounds[i] : block.words.bounds[i + 1]].tolist(), strict=True) if not g]
            left.append(b" ".join(words))
        return pa.table({"id": _column(table, "id"), "n_words": block.words.counts, "n_removed": removed, "text": pa.array(left, pa.binary()).cast(pa.string())})

    target, earlier, found = length, None, None
    for size in doubled_lengths(length):
        if found is None:
            counts = blocks.groupBy("block").applyInArrow(send(size, None), "mark long, n long, block int")
        else:
            counts = blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(send(size, earlier), "mark long, n long, block int")
        # A hash has at most one row from each block, however often it occurs. The rows of one are never put together
        # in memory: the window spills.
        everywhere = F.sum("n").over(Window.partitionBy("mark"))
        found, earlier = counts.select("mark", "block", everywhere.alias("n")).where("n > 1").select("mark", "block"), size
    done = blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(rest, f"id {kind}, n_words long, n_removed long, text string")
    return done.withColumnRenamed("id", id_column)
