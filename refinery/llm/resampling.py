"""Drawing the documents that look most like a target collection.

Each document is weighted by how much likelier its words and word pairs are in the target than in the
corpus, counted in hash buckets. Noise that depends on the document alone is added, so that the highest
scores are a random draw without replacement, with probabilities in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.words import crc32, text_slices, xxh64

#: Bytes of text whose n-grams are interned together. Each takes about 60 bytes for a moment.
_SLICE_BYTES = 1 << 19
#: Letters are lower-cased in A-Z; digits, letters and all that isn't ASCII make words; the rest parts them.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)
_TAIL = np.array([(1 << 8 * k) - 1 for k in range(8)] + [2**64 - 1], np.uint64)


class NgramTable:
    """The distinct n-grams of some texts in an open-addressed table of numpy arrays.

    A slot is found by an n-gram's XXH64 key and belongs to it only if the bytes are equal, so that equal
    keys of different n-grams do no harm. ``slots`` has the slot of each occurrence, in text order;
    ``texts`` has the text of each. ``buckets`` and ``counts`` are those of each slot.
    """

    def __init__(self, texts: pa.Array, longest: int, n_buckets: int):
        joined = b"\n".join(pc.fill_null(texts, "").cast(pa.binary()).to_pylist())
        body = _FOLD[np.frombuffer(joined, np.uint8)]
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        inside = np.concatenate([[False], body != 32, [False]])
        starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
        of_text = np.searchsorted(np.cumsum(sizes + 1), starts, side="right")
        self.words = np.bincount(of_text, minlength=len(texts))
        # One space after each word, whatever stood there.
        keep = inside[1:-1] | inside[:-2]
        self.data = np.concatenate([body[keep], np.full(9, 32, np.uint8)])
        sizes = ends - starts
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes

        spans = [np.zeros((0, 3), np.int64)]
        for n in range(1, longest + 1):
            last = np.arange(n - 1, len(starts))
            last = last[of_text[last] == of_text[last - n + 1]]
            spans.append(np.column_stack([starts[last - n + 1], ends[last], of_text[last]]))
        self.begins, self.ends, self.texts = np.concatenate(spans).T
        self._intern(n_buckets)

    def _intern(self, n_buckets: int) -> None:
        n = len(self.begins)
        keys = xxh64(self.data, self.begins, self.ends)
        size = 1 << max(4, (2 * n).bit_length())
        owner = np.full(size, -1, np.int32)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        left = np.arange(n)
        while len(left):
            at = self.slots[left]
            free = owner[at] < 0
            owner[at[free]] = left[free]
            first = owner[at]
            # Occurrences of one n-gram move on together, so it never gets two slots.
            left = left[~((keys[first] == keys[left]) & self._same_bytes(first, left))]
            self.slots[left] = (self.slots[left] + 1) & (size - 1)
        self.counts = np.bincount(self.slots, minlength=size)
        self.buckets = np.zeros(size, np.int64)
        used = np.flatnonzero(owner >= 0)
        self.buckets[used] = crc32(self.data, self.begins[owner[used]], self.ends[owner[used]]) % n_buckets

    def _same_bytes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the n-grams ``a[i]`` and ``b[i]`` have the same bytes, read eight at a time."""
        lanes = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        rest = self.ends[a] - self.begins[a]
        same = rest == self.ends[b] - self.begins[b]
        left = np.flatnonzero(same & (a != b))
        x, y, rest = self.begins[a[left]], self.begins[b[left]], rest[left]
        while len(left):
            unequal = ((lanes[x] ^ lanes[y]) & _TAIL[np.minimum(rest, 8)]) != 0
            same[left[unequal]] = False
            more = ~unequal & (rest > 8)
            left, x, y, rest = left[more], x[more] + 8, y[more] + 8, rest[more] - 8
        return same


def bucket_counts(texts: DataFrame, longest: int = 2, n_buckets: int = 10_000, text_column: str = "text") -> list[int]:
    """How many n-grams of up to ``longest`` words all texts have in each hash bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in text_slices(batches, most=_SLICE_BYTES):
            table = NgramTable(batch.column("text"), longest, n_buckets)
            np.add.at(total, table.buckets, table.counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_buckets)), pa.array(total)], names=["bucket", "n"])

    # One row for each bucket, whatever the size of the input.
    rows = texts.select(texts[text_column].alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    found = [0] * n_buckets
    for r in rows:
        found[r.bucket] = r.n
    return found


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """For each bucket, 1000 times the log of how much likelier it is in the target, rounded down."""
    s, t, n = sum(corpus), sum(target), len(corpus)
    return [math.floor(1000 * math.log(float(b + 1) * float(s + n) / (float(a + 1) * float(t + n)))) for a, b in zip(corpus, target, strict=True)]


def gumbel_noise(id_column: str, seed: int) -> Column:
    """1000 times a Gumbel-distributed number that depends on the seed and the id alone, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def resample_to_target(
    docs: DataFrame, target: DataFrame, percent: int = 25, longest: int = 2, n_buckets: int = 10_000, least_words: int = 20, seed: int = 7, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's ``n_features``, ``weight``, ``score`` and, if it is drawn, ``rank`` from 1.

    ``target`` has a column of the same name with texts. Of the documents with at least ``least_words``
    words, ``percent`` in a hundred are drawn, those of the highest scores, ties by the smaller id. A null text
    has no words and weight 0. Null ids come last among ties and share their noise. Rows with the same id
    each take part, in an order that depends on their texts. One row comes back for each input row, with
    no other input column.
    """
    gains = np.array(bucket_gains(bucket_counts(docs, longest, n_buckets, text_column), bucket_counts(target, longest, n_buckets, text_column)), np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=_SLICE_BYTES):
            table = NgramTable(batch.column("text"), longest, n_buckets)
            features = np.bincount(table.texts, minlength=len(batch))
            total = np.zeros(len(batch), np.int64)
            np.add.at(total, table.texts, gains[table.buckets][table.slots])
            columns = [batch.column("id"), batch.column("tie"), pa.array(features), pa.array(total // np.maximum(features, 1)), pa.array(table.words >= least_words)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "tie", "n_features", "weight", "long_enough"])

    rows = docs.select(docs[id_column].alias("id"), F.xxhash64(docs[text_column]).alias("tie"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    weighed = rows.mapInArrow(weigh, f"id {kind}, tie long, n_features long, weight long, long_enough boolean")
    # Written first, as ranges are found by reading the scores once more.
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise("id", seed)).checkpoint()

    # Ranks over all rows: sorted ranges, counted, with each range's rows ranked on their own.
    order = [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("id"), F.asc("tie")]
    ranges = scored.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    # One row for each range.
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n"), F.count_if("long_enough").alias("eligible"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(1))
    drawn = F.floor(F.sum("eligible").over(whole) * percent / 100)
    starts = sizes.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), drawn.alias("drawn"))
    placed = ranges.join(F.broadcast(starts), "range")
    rank = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    placed = placed.withColumn("rank", rank)
    return placed.select(F.col("id").alias(id_column), "n_features", "weight", "score", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).alias("rank"))
