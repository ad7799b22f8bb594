"""Words of many texts at once, as numpy arrays over an Arrow column's bytes.

A word is a maximal run of bytes other than the space and the five ASCII controls from tab to
carriage return. Splitting and hashing work on the column's buffer, so a task never builds a
Python object for each word unless it asks for one.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 16 << 20
_LONG_WORD = 512
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xBF58476D1CE4E5B9)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_KEEP = np.array([(1 << 8 * k) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, begin = np.cumsum(sizes, dtype=np.int64), 0
        while begin < len(sizes):
            before = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, before + most, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX_2
    return h ^ (h >> np.uint64(32))


_PRIMES = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)]


def _by_size(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, out: np.ndarray, one: Callable[[bytes], int]) -> Iterator[tuple[int, np.ndarray]]:
    """The spans of each size below 32 bytes, to be hashed together; longer ones get their hash from ``one``.

    For words that is many times faster than one by one.
    """
    sizes = np.minimum(ends - begins, 32).astype(np.uint8)
    order = np.argsort(sizes, kind="stable")
    edges = np.searchsorted(sizes[order], np.arange(34))
    for size in np.flatnonzero(np.diff(edges[:33])).tolist():
        yield size, order[edges[size] : edges[size + 1]]
    if len(long := order[edges[32] :]):
        body = data.tobytes()
        out[long] = [one(body[a:b]) for a, b in zip(begins[long].tolist(), ends[long].tolist(), strict=True)]


def crc32(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The unsigned CRC-32 of each of these spans of bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    out = np.empty(len(begins), np.uint32)
    for size, which in _by_size(data, begins, ends, out, zlib.crc32):
        at, c = begins[which], np.full(len(which), 0xFFFFFFFF, np.uint32)
        for i in range(size):
            c = table[(c ^ data[at + i]) & 255] ^ c >> 8
        out[which] = ~c
    return out


def xxh64(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The XXH64 of each of these spans of bytes; ``data`` goes on for eight bytes after the last."""
    p1, p2, p3, p4, p5 = _PRIMES
    lanes, halves = (np.ndarray((len(data) - 7,), kind, data, strides=(1,)) for kind in ("<u8", "<u4"))

    def turn(x: np.ndarray, by: int) -> np.ndarray:
        return (x << np.uint64(by)) | (x >> np.uint64(64 - by))

    out = np.empty(len(begins), np.uint64)
    for size, which in _by_size(data, begins, ends, out, xxhash.xxh64_intdigest):
        at, done = begins[which], 0
        h = np.full(len(which), p5 + np.uint64(size))
        for _ in range(size // 8):
            h = turn(h ^ turn(lanes[at + done] * p2, 31) * p1, 27) * p1 + p4
            done += 8
        if size & 4:
            h = turn(h ^ halves[at + done] * p1, 23) * p2 + p3
            done += 4
        for _ in range(size & 3):
            h = turn(h ^ data[at + done] * p5, 11) * p1
            done += 1
        h = (h ^ (h >> np.uint64(33))) * p2
        h = (h ^ (h >> np.uint64(29))) * p3
        out[which] = h ^ (h >> np.uint64(32))
    return out


class Words:
    """The words of one column of texts; a null text has none.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text ``i`` are those
    from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        body = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
        self.offsets = at - at[0]
        self.data = np.concatenate([body, np.zeros(8, np.uint8)])
        cut = np.zeros(len(body) + 1, bool)
        cut[self.offsets] = True
        self._split(body, cut)

    def _split(self, body: np.ndarray, cut: np.ndarray) -> None:
        """Set ``starts``, ``ends`` and ``bounds``; ``cut`` marks where texts begin and end."""
        inside = np.zeros(len(body) + 2, bool)
        inside[1:-1] = (body != 32) & ((body - np.uint8(9)) > 4)
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.bounds)

    def take(self, which: np.ndarray) -> list[bytes]:
        """The words at these positions."""
        data = self.data.tobytes()
        return [data[a:b] for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist(), strict=True)]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, read eight bytes at a time."""
        size = self.ends - self.starts
        h = mix(size.astype(np.uint64) + _BASE)
        lanes = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        left = np.flatnonzero(size <= _LONG_WORD)
        at = self.starts[left]
        rest = size[left]
        while len(left):
            h[left] = mix(h[left] ^ (lanes[at] & _KEEP[np.minimum(rest, 8)]))
            more = rest > 8
            left, at, rest = left[more], at[more] + 8, rest[more] - 8
        long = np.flatnonzero(size > _LONG_WORD)
        h[long] = np.array([xxhash.xxh64_intdigest(x) for x in self.take(long)], np.uint64)
        return h

    def windows(self, hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
        """A hash of the ``length`` words from each position on; only those inside one text mean anything.

        The result has one value for each word; see ``fits`` for the positions that count.
        """
        n = len(hashes)
        out = np.zeros(n, np.uint64)
        if n >= length:
            h = mix(hashes + np.uint64(seed) * _MIX_2) if seed else hashes
            acc = np.zeros(n - length + 1, np.uint64)
            done, width, part = 0, 1, h
            # A window is put together from windows of 1, 2, 4, ... words.
            while True:
                if length >> (width.bit_length() - 1) & 1:
                    acc = acc * _power(width) + part[done : done + len(acc)]
                    done += width
                if width * 2 > length:
                    break
                part = part[: len(part) - width] * _power(width) + part[width:]
                width *= 2
            out[: len(acc)] = mix(acc)
        return out

    def fits(self, length: int) -> np.ndarray:
        """Whether ``length`` words of the same text begin at each word."""
        last = np.repeat(self.bounds[1:], self.counts)
        return np.arange(len(self)) + length <= last


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), n, 1 << 64))
