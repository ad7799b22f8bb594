"""Benchmark items inside documents, by containment of word shingles.

Similarity measures fail here: an item of thirty shingles is a tiny part of a long document. What
counts is how much of the item the document contains. Items are partitioned by size, and each size
has its own number of MinHash values: enough that an item contained to the wanted share has one of
them in the document for certain. Documents are probed with all their shingles, so their length
doesn't matter, and every hit is verified on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.words import Words, mix, text_slices

#: Characters of items that are searched in one pass over the documents.
BLOCK_CHARACTERS = 32 << 20


class ItemIndex:
    """Shingles of some items, and the MinHash values that lead to them."""

    def __init__(self, texts: list[str], shingle: int, share: float):
        words = Words(pc.utf8_lower(pa.array(texts, pa.string())))
        hashes = words.hashes()
        self.shingles: list[np.ndarray] = []
        self.lengths = np.minimum(words.counts, shingle)
        values, items = [], []
        for i, (begin, end) in enumerate(zip(words.bounds, words.bounds[1:], strict=False)):
            length = int(self.lengths[i])
            own = np.unique(words.windows(hashes[begin:end], length)[: end - begin - length + 1]) if length else np.zeros(0, np.uint64)
            self.shingles.append(own)
            # If at most this many may be missing, one of so many and one more is there.
            missing = int(np.floor(len(own) * (1 - share) + 1e-9))
            least = own[np.argsort(mix(own))][: missing + 1]
            values.append(least)
            items.append(np.full(len(least), i))
        value, item = np.concatenate([np.zeros(0, np.uint64), *values]), np.concatenate([np.zeros(0, np.int64), *items])
        order = np.argsort(value, kind="stable")
        self.values, self.items = value[order], item[order]

    def found_in(self, words: Words, share: float) -> Iterator[tuple[int, int, float]]:
        """Text, item and contained share of every item in every text."""
        hashes = words.hashes()
        for length in np.unique(self.lengths[self.lengths > 0]):
            ours = self.lengths[self.items] == length
            values, items = self.values[ours], self.items[ours]
            shingles = words.windows(hashes, int(length))
            fits = words.fits(int(length))
            first = np.searchsorted(values, shingles)
            at = np.flatnonzero(fits & (values[np.minimum(first, len(values) - 1)] == shingles))
            first, last = first[at], np.searchsorted(values, shingles[at], side="right")
            texts = np.repeat(np.searchsorted(words.bounds, at, side="right") - 1, last - first)
            places = np.repeat(first - np.cumsum(last - first) + (last - first), last - first) + np.arange(len(texts))
            pairs = np.unique(np.column_stack([texts, items[places]]), axis=0)
            own, text = None, -1
            for i, item in pairs.tolist():
                if i != text:
                    begin, end = words.bounds[i], words.bounds[i + 1]
                    own, text = np.unique(shingles[begin:end][fits[begin:end]]), i
                contained = float(np.isin(self.shingles[item], own, assume_unique=True).mean())
                if contained >= share - 1e-9:
                    yield i, item, contained


def find_items(docs: DataFrame, items: DataFrame, shingle: int = 5, share: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every pair of a document and an item of which it contains ``share`` or more of the shingles.

    ``items`` has ``item_id`` and ``text``. Shingles are ``shingle`` lower-cased words; an item with
    fewer words is one shingle. Items without words are in no document. The result has the id column,
    ``item_id`` and ``contained``, once for each row of either table. Items are read in blocks of
    bounded size, with one pass over the documents for each.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    spark, kind = docs.sparkSession, rows.schema["id"].dataType.simpleString()
    items = items.select(F.col("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARACTERS
    item_type = items.schema["item_id"].dataType.simpleString()
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(own)], f"item long, item_id {item_type}")
        index = spark.sparkContext.broadcast(ItemIndex([r.text for r in own], shingle, share))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                texts = batch.column("text")
                hits = list(index.value.found_in(Words(pc.utf8_lower(texts)), share))
                ids = batch.column("id").take(pa.array([h[0] for h in hits], pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array([h[1] for h in hits], pa.int64()), pa.array([h[2] for h in hits], pa.float64())], names=["id", "item", "contained"])

        hits = rows.mapInArrow(search, f"id {kind}, item long, contained double").join(F.broadcast(names), "item")
        found = hits if found is None else found.union(hits)
    return found.select(F.col("id").alias(id_column), "item_id", "contained")
