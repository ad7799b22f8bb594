"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Vectors are searched vertically. A batch is held as columns, one for each dimension, and each anchor reads
them from its largest component to its smallest. After a few, the least and greatest that the rest can add
bound every row's score, and rows that can't be wanted are dropped. What is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Anchors that are sent to every task at once, in bytes of their vectors.
BLOCK_BYTES = 8 << 20
#: Dimensions read between two looks at the bounds.
_STEP = 8
#: Components are at most this large, so that sums of products are exact in doubles.
LARGEST = 2.0**14


class Columns:
    """The vectors of a batch by dimension, sorted by label, with the range of each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(labels, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        self.values = np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def of_label(self, label: int) -> tuple[int, int]:
        return int(np.searchsorted(self.labels, label)), int(np.searchsorted(self.labels, label, side="right"))

    def search(self, anchor: np.ndarray, rows: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``rows`` that stay ``wanted`` and their exact scores.

        ``wanted`` gets the least and greatest score that each row can reach and tells which rows to keep.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        rest_low, rest_high = (np.append(np.cumsum(x[::-1])[::-1], 0.0) for x in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(rows))
        for begin in range(0, len(order) if len(rows) else 0, _STEP):
            dims = order[begin : begin + _STEP]
            begin_row, end_row = rows[0], rows[-1] + 1
            if end_row - begin_row < 4 * len(rows):
                # Reading a dimension in one piece is faster than picking most of it.
                scores += (anchor[dims] @ self.values[dims, begin_row:end_row])[rows - begin_row]
            else:
                scores += anchor[dims] @ self.values[dims[:, None], rows]
            done = begin + len(dims)
            left = wanted(scores + rest_low[done], scores + rest_high[done])
            if not left.all():
                rows, scores = rows[left], scores[left]
            if not len(rows):
                break
        return rows, scores


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, ties by the smaller id."""
    return np.lexsort((ids, -scores))[:most]


class _Kept:
    """The best rows so far, for one anchor or one window."""

    def __init__(self, most: int):
        self.most, self.ids, self.scores = most, np.zeros(0, np.int64), np.zeros(0)

    def least(self) -> float:
        return self.scores[-1] if len(self.scores) == self.most else -np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        best = _best(ids, scores, self.most)
        self.ids, self.scores = ids[best], scores[best]


def _columns(batch: pa.RecordBatch) -> Columns:
    vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return Columns(batch.column("id").to_numpy(), batch.column("label").to_numpy(), vectors.reshape(len(batch), -1))


def _positives(anchors: list, batches: Iterator[pa.RecordBatch], most: int) -> list[_Kept]:
    """For each anchor of (id, label, vector), its best other rows of the same label in these batches."""
    kept = [_Kept(most) for _ in anchors]
    for batch in batches:
        if not len(batch):
            continue
        columns = _columns(batch)
        for (own, label, vector), best in zip(anchors, kept, strict=True):
            rows = np.arange(*columns.of_label(label))
            rows = rows[columns.ids[rows] != own]

            def wanted(low: np.ndarray, high: np.ndarray, best=best) -> np.ndarray:
                # As many rows reach this score for certain.
                sure = np.partition(low, -most)[-most] if len(low) > most else -np.inf
                return high >= max(sure, best.least())

            rows, scores = columns.search(vector, rows, wanted)
            best.add(columns.ids[rows], scores)
    return kept


def _negatives(anchors: list, batches: Iterator[pa.RecordBatch], most: int, low_share: int, high_share: int) -> list[list[_Kept]]:
    """For each anchor of (label, vector, positive scores) and positive, its best rows of other labels in the window."""
    kept = [[_Kept(most) for _ in scores] for _, _, scores in anchors]
    for batch in batches:
        if not len(batch):
            continue
        columns = _columns(batch)
        for (label, vector, positives), best in zip(anchors, kept, strict=True):
            begin, end = columns.of_label(label)
            rows = np.concatenate([np.arange(begin), np.arange(end, len(columns.ids))])
            lows, highs = low_share * positives, high_share * positives

            def wanted(low: np.ndarray, high: np.ndarray, best=best, lows=lows, highs=highs) -> np.ndarray:
                found = np.zeros(len(low), bool)
                for window, least, most in zip(best, lows, highs, strict=True):
                    found |= (100 * high >= max(least, 100 * window.least())) & (100 * low <= most)
                return found

            rows, scores = columns.search(vector, rows, wanted)
            for window, least, greatest in zip(best, lows, highs, strict=True):
                inside = np.flatnonzero((100 * scores >= least) & (100 * scores <= greatest))
                window.add(columns.ids[rows[inside]], scores[inside])
    return kept


def _batch(kept: list[_Kept], **keys: list[int]) -> pa.RecordBatch:
    """All kept rows in one batch, with the keys of what each was kept for."""
    sizes = [len(k.ids) for k in kept]
    columns = {name: np.repeat(np.array(values, np.int64), sizes) for name, values in keys.items()}
    columns["other"] = np.concatenate([np.zeros(0, np.int64), *(k.ids for k in kept)])
    columns["score"] = np.concatenate([np.zeros(0), *(k.scores for k in kept)]).astype(np.int64)
    return pa.RecordBatch.from_pydict(columns)


def _ranked(found: DataFrame, by: list[str], most: int) -> DataFrame:
    """The best rows of all tasks; each task sends ``most`` at most, and Spark keeps no more of them before it shuffles."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def usable_vectors(table: DataFrame, id_column: str, label_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector``, whose components are whole numbers: ``scale`` times the given ones, rounded down.

    Rows without an id or a label take no part, nor do vectors that are null, hold a null, NaN or infinity or
    a component beyond ``LARGEST``, or have another length than most.
    """
    vector = F.col("vector")
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & fit)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("vector") == (lengths.length if lengths else 0))
    return rows.withColumn("vector", F.transform(vector, lambda x: F.floor(x * scale).cast("double")))


def mine_hard_negatives(
    table: DataFrame,
    is_anchor: str,
    n_positives: int = 5,
    n_negatives: int = 3,
    low_share: int = 50,
    high_share: int = 95,
    scale: int = 256,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives in a window below the positive's score.

    Anchors are the rows for which the SQL condition ``is_anchor`` on ``id`` holds. Scores are inner products
    of whole-numbered vectors, see :func:`usable_vectors`; higher ones come first, ties by the smaller id.
    Positives have the anchor's label and another id. A negative has another label and from ``low_share`` to
    ``high_share`` hundredths of the positive's score. Fewer come back where there are fewer. Rows that repeat an
    id each count. The result has ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Anchors are taken in blocks of bounded size, with two passes over the table for each: every anchor has to
    meet every row, but neither anchors nor rows are ever in one place.
    """
    rows = usable_vectors(table, id_column, label_column, vector_column, scale).checkpoint()
    spark, anchors = table.sparkSession, rows.where(is_anchor)
    size = anchors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    blocks = 1 + size.n * 8 * (size.width or 0) // BLOCK_BYTES
    result = None
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == block).collect()
        vectors = [np.array(a.vector) for a in own]
        first = spark.sparkContext.broadcast([(a.id, a.label, v) for a, v in zip(own, vectors, strict=True)])

        def positives(batches: Iterator[pa.RecordBatch], first=first) -> Iterator[pa.RecordBatch]:
            kept = _positives(first.value, batches, n_positives)
            yield _batch(kept, anchor=list(range(len(kept))))

        best = _ranked(rows.mapInArrow(positives, "anchor long, other long, score long"), ["anchor"], n_positives).orderBy("anchor", "rank").collect()
        of_anchor: list[list] = [[] for _ in own]
        for r in best:
            of_anchor[r.anchor].append(r)
        second = spark.sparkContext.broadcast([(a.label, v, np.array([r.score for r in p], np.float64)) for a, v, p in zip(own, vectors, of_anchor, strict=True)])

        def negatives(batches: Iterator[pa.RecordBatch], second=second) -> Iterator[pa.RecordBatch]:
            kept = _negatives(second.value, batches, n_negatives, low_share, high_share)
            places = [(a, p) for a, windows in enumerate(kept) for p in range(len(windows))]
            yield _batch([kept[a][p] for a, p in places], anchor=[a for a, _ in places], positive=[p for _, p in places])

        found = _ranked(rows.mapInArrow(negatives, "anchor long, positive long, other long, score long"), ["anchor", "positive"], n_negatives)
        pairs = [(r.anchor, r.rank - 1, own[r.anchor].id, r.other, r.score) for r in best]
        pairs = spark.createDataFrame(pairs, "anchor long, positive long, anchor_id long, positive_id long, positive_score long")
        found = found.join(F.broadcast(pairs), ["anchor", "positive"])
        found = found.select("anchor_id", "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).checkpoint()
        first.destroy()
        second.destroy()
        result = found if result is None else result.union(found)
    return result
