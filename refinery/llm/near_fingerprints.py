"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a small Hamming distance are found by comparing many at once in bit-sliced
form: plane ``b`` holds bit ``b`` of 64 fingerprints in each machine word, and distances are counted
in vertical counters, one bitwise operation for 64 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.components import components
from refinery.llm.words import text_slices

_SEED = 42
_UPPER = bytes(range(65, 91))
_LOWER = bytes.maketrans(_UPPER, _UPPER.lower())
#: Groups up to this size are compared together, larger ones each alone.
_SMALL = 16


def simhash(text: bytes, shingle: int) -> int:
    """The 64-bit fingerprint of a text: each bit is what over half the shingles' hashes have there.

    Words are lower-cased in A-Z. A text with fewer words than a shingle is one shingle; one without
    words has fingerprint 0.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    k = min(shingle, len(words))
    begins = (ends + 1 - sizes)[: len(words) - k + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in zip(begins, ends[k - 1 :].tolist(), strict=True)), np.uint64, len(begins))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id and its SimHash as a signed 64-bit integer in ``fingerprint``; a null text is empty."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [simhash(x or b"", shingle) for x in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.array(found, np.uint64).view(np.int64))], names=["id", "fingerprint"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(prints, f"id {kind}, fingerprint long").withColumnRenamed("id", id_column)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows of machine words; bit ``i`` of row ``b`` is bit ``b`` of value ``i``."""
    padded = np.zeros(-(-len(values) // 64) * 64 + 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def _shifted(planes: np.ndarray, by: int) -> np.ndarray:
    """The planes with value ``i + by`` in the place of value ``i``."""
    words, bits = divmod(by, 64)
    out = np.zeros_like(planes)
    width = planes.shape[-1] - words
    out[..., :width] = planes[..., words:] >> np.uint64(bits)
    if bits:
        out[..., : width - 1] |= planes[..., words + 1 :] << np.uint64(64 - bits)
    return out


def within(planes: np.ndarray, by: int, radius: int, wanted: np.ndarray) -> np.ndarray:
    """Of the ``wanted`` pairs (i, i + by), as a bit vector, those at most ``radius`` bits apart.

    Each plane's differences are added to vertical binary counters by carry-save steps. The rest of
    the planes is left out once every wanted pair is beyond the radius.
    """
    counters = [np.zeros(planes.shape[1], np.uint64) for _ in range(max(1, radius.bit_length()))]
    beyond = np.zeros(planes.shape[1], np.uint64)
    for b in range(0, 64, 8):
        for carry in planes[b : b + 8] ^ _shifted(planes[b : b + 8], by):
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            beyond |= carry
        more, equal = beyond.copy(), ~beyond
        for k in reversed(range(len(counters))):
            if radius >> k & 1:
                equal &= counters[k]
            else:
                more |= equal & counters[k]
                equal &= ~counters[k]
        if not (wanted & ~more).any():
            break
    return wanted & ~more


class _Forest:
    """Which values of an array are linked, directly or through others."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self) -> np.ndarray:
        while not np.array_equal(self.parent, up := self.parent[self.parent]):
            self.parent = up
        return self.parent

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            roots = self.roots()
            x, y = roots[a], roots[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.parent, np.maximum(x, y), np.minimum(x, y))


def near_links(keys: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values of one key that chains of near values connect.

    Both arrays are sorted by key. At most one link comes back for a value, not one for each pair.
    """
    forest = _Forest(len(values))
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(edges)
    small = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= _SMALL), sizes))
    for at in [small, *(np.arange(edges[g], edges[g + 1]) for g in np.flatnonzero(sizes > _SMALL))]:
        planes, own = bit_planes(values[at]), keys[at]
        for by in range(1, min(len(at), _SMALL) if at is small else len(at)):
            wanted = np.zeros(planes.shape[1] * 64, bool)
            wanted[: len(at) - by] = own[by:] == own[:-by]
            near = within(planes, by, radius, np.packbits(wanted, bitorder="little").view("<u8"))
            i = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little")) if near.any() else np.zeros(0, np.int64)
            forest.link(at[i], at[i + by])
    roots = forest.roots()
    linked = np.flatnonzero(roots != np.arange(len(values)))
    return values[linked], values[roots[linked]]


def near_classes(prints: DataFrame, radius: int) -> DataFrame:
    """Classes of ``fingerprint`` values linked at ``radius`` or fewer differing bits, as ``node`` and ``root``.

    The 64 bits are cut into ``radius + 4`` blocks. Two near values agree in four blocks at least, so
    each value is put under every choice of four blocks and compared with those that share one. Four
    blocks fix about 43 bits at radius 2, which bounds what one key can hold whatever the input.
    Fingerprints that are near no other aren't returned.
    """
    cuts = [64 * k // (radius + 4) for k in range(radius + 5)]
    masks = [sum((1 << b) - (1 << a) for a, b in chosen) for chosen in combinations(list(zip(cuts, cuts[1:], strict=False)), 4)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("fingerprint").distinct().select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "shared")
    )

    return components(_links(keyed, radius))


def _links(keyed: DataFrame, radius: int) -> DataFrame:
    """The links within each choice and shared bits; tasks read their keys in order, one at a time."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_keys, rest = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)

        def found(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            new = np.concatenate([[False], (keys[1:] != keys[:-1]).any(axis=1)])
            a, b = near_links(np.cumsum(new), values, radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            keys = np.column_stack([batch.column("choice").to_numpy().astype(np.int64), batch.column("shared").to_numpy()])
            keys, values = np.concatenate([rest_keys, keys]), np.concatenate([rest, batch.column("fingerprint").to_numpy().view(np.uint64)])
            # The last key may go on in the next batch.
            last = len(keys) - int(np.argmin(np.append((keys[::-1] == keys[-1]).all(axis=1), False))) if len(keys) else 0
            if last:
                yield found(keys[:last], values[:last])
            rest_keys, rest = keys[last:], values[last:]
        if len(rest):
            yield found(rest_keys, rest)

    return keyed.repartition("choice", "shared").sortWithinPartitions("choice", "shared").mapInArrow(link, "a long, b long")


def group_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, its ``fingerprint`` and the smallest id of its class in ``component_id``.

    Two documents are linked if their fingerprints differ in ``radius`` bits or fewer; a class is what
    chains of links connect. Documents without words share fingerprint 0. A class whose ids are all
    null has a null ``component_id``. One row for each input row.
    """
    prints = fingerprints(docs, shingle, id_column, text_column).withColumnRenamed(id_column, "id").checkpoint()
    classes = near_classes(prints, radius).withColumnRenamed("node", "fingerprint")
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first")).join(classes, "fingerprint", "left")
    firsts = firsts.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    of_print = firsts.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
