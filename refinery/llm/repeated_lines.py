"""Lines that repeat across documents, equal or a few edits apart.

Near lines are found by a segment-partition join. A line is split into one segment more than the
edits allowed, so a line within that distance holds one segment unchanged. Where it can stand depends
on both lengths, which leaves few substrings to look up. Pairs that share a segment are verified by
their edit distance.

In long lines, whole words count as edits, one in WORDS_AN_EDIT, so that a line with a changed word is
near. Such lines hold a run of words in common. Of each run that long, the same word groups are
looked up whatever stands around it, so their number grows only with the line.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.words import Words, mix, text_slices

#: Lines whose texts are looked up by sending their hashes to every task, 8 bytes each.
SENT_LINES = 1_000_000
_REMEMBERED = 300_000
#: Text that a task works on at once; what is kept of its words takes many times as much memory.
_SLICE_BYTES = 1 << 20
_LAST = 2**63 - 1
#: A line may differ in one word of so many, rounded: in one from half as many words on.
WORDS_AN_EDIT = 20
#: Words in a group that is looked up.
_GROUP = 6
_TAG = np.uint64(0x9E3779B97F4A7C15)


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Where the ``edits + 1`` even segments of a line begin and end."""
    cuts = [length * i // (edits + 1) for i in range(edits + 2)]
    return list(zip(cuts, cuts[1:], strict=False))


def probes(length: int, edits: int) -> Iterator[tuple[int, int, int, int]]:
    """The substrings of a line to look up: length of the other line, segment, begin and end.

    Covers other lines of the same length or up to ``edits`` shorter. If all edits before a segment
    are made, and all after it, its shift lies in both of the ranges that are cut here.
    """
    for other in range(max(1, length - edits), length + 1):
        longer = length - other
        for i, (begin, end) in enumerate(segments(other, edits)):
            low = max(0, begin - i, begin + longer - (edits - i))
            high = min(length - (end - begin), begin + i, begin + longer + (edits - i))
            for at in range(low, high + 1):
                yield other, i, at, at + end - begin


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether the edit distance of two texts is ``edits`` or less.

    Only diagonals that far from the main one matter. Each is one integer whose bits mark its
    mismatches, all compared at once; the next mismatch is the lowest bit that is left.
    """
    return _within(*(np.frombuffer(s.encode("utf-32-le"), np.uint32) for s in (a, b)), edits)


def word_edits(words: int | np.ndarray) -> int | np.ndarray:
    """How many words may be changed, added or missing in a line, by the words of the longer one."""
    return (words + WORDS_AN_EDIT // 2) // WORDS_AN_EDIT


def _uneven(x: Words, p: np.ndarray, y: Words, q: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """For some pairs of lines: how often words come in one line and not in the other."""
    hashes, owners, signs = [], [], []
    for words, own, sign in ((x, p, 1), (y, q, -1)):
        sizes = words.counts[pairs]
        at = np.repeat(words.bounds[pairs] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        hashes.append(own[at])
        owners.append(np.repeat(np.arange(len(pairs)), sizes))
        signs.append(np.full(len(at), sign))
    mixed = np.concatenate(hashes) ^ mix(np.concatenate(owners).astype(np.uint64))
    order = np.argsort(mixed)
    begins = np.flatnonzero(np.append(True, mixed[order][1:] != mixed[order][:-1]))[: len(order)]
    times = np.abs(np.add.reduceat(np.concatenate(signs)[order], begins)) if len(order) else np.zeros(0, np.int64)
    return np.bincount(np.concatenate(owners)[order][begins], times, minlength=len(pairs))


def near_in_words(a: pa.Array, b: pa.Array) -> np.ndarray:
    """For each pair of lines, whether they differ in no more words than the longer one allows."""
    x, y = Words(a), Words(b)
    p, q = x.hashes(), y.hashes()
    allowed = (np.maximum(x.counts, y.counts) + WORDS_AN_EDIT // 2) // WORDS_AN_EDIT
    near = np.zeros(len(a), bool)
    # Most near lines have changed words alone, which are counted for all pairs at once.
    same_size = np.flatnonzero((x.counts == y.counts) & (x.counts > 0))
    if len(same_size):
        sizes = x.counts[same_size]
        begins = np.cumsum(sizes) - sizes
        step = np.arange(sizes.sum()) - np.repeat(begins, sizes)
        unequal = p[np.repeat(x.bounds[same_size], sizes) + step] != q[np.repeat(y.bounds[same_size], sizes) + step]
        near[same_size] = np.add.reduceat(unequal.astype(np.int64), begins) <= allowed[same_size]
    unsure = ~near & (allowed > 0) & (np.abs(x.counts - y.counts) <= allowed)
    # One edit changes the number of times that a word comes for two words at most, by one each.
    unsure[unsure] = _uneven(x, p, y, q, np.flatnonzero(unsure)) <= 2 * allowed[unsure]
    for i in np.flatnonzero(unsure).tolist():
        near[i] = _within(p[x.bounds[i] : x.bounds[i + 1]], q[y.bounds[i] : y.bounds[i + 1]], int(allowed[i]))
    return near


def _within(x: np.ndarray, y: np.ndarray, edits: int) -> bool:
    if abs(len(x) - len(y)) > edits:
        return False
    # What both begin and end with needs no edits.
    for _ in range(2):
        unequal = x[: len(y)] != y[: len(x)]
        same = int(unequal.argmax()) if unequal.any() else len(unequal)
        x, y = x[same:][::-1], y[same:][::-1]
    if max(len(x), len(y)) <= edits:
        return True
    band = {}
    for d in range(-edits, edits + 1):
        begin, end = max(0, -d), min(len(x), len(y) - d)
        unequal = np.ones(len(x) + 1, bool)
        if end > begin:
            unequal[begin:end] = x[begin:end] != y[begin + d : end + d]
        band[d] = int.from_bytes(np.packbits(unequal, bitorder="little").tobytes(), "little")

    def slide(d: int, i: int) -> int:
        left = band[d] >> i
        return i + (left & -left).bit_length() - 1 if left else i

    reach = {0: slide(0, 0)}
    for _ in range(edits):
        if reach.get(len(y) - len(x), -1) >= len(x):
            return True
        further = {}
        for d in band:
            i = max(reach.get(d, -2) + 1, reach.get(d - 1, -2), reach.get(d + 1, -2) + 1)
            if i >= max(0, -d) and (i := min(i, len(x), len(y) - d)) >= 0:
                further[d] = slide(d, i)
        reach = further
    return reach.get(len(y) - len(x), -1) >= len(x)


def _letters(line: str) -> int:
    """Which characters come an odd number of times, in 64 bits; an edit changes two at most."""
    codes = np.frombuffer(line.encode("utf-32-le"), np.uint32)
    return int(np.bitwise_xor.reduce(np.uint64(1) << (codes & np.uint32(63)).astype(np.uint64), initial=np.uint64(0)))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each position on; shorter at the end."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.append(np.minimum(values[:-step], values[step:]), values[-step:])
        done += step
    return values


class LineWords:
    """The words of each line of some texts, as hashes, and keys by which near lines find each other.

    Words are what spaces and tabs part. ``size`` is the number of words of each line.
    """

    def __init__(self, lines: pa.Array):
        self.words = Words(lines)
        self.hashes, self.size = self.words.hashes(), self.words.counts
        self.begins = self.words.bounds[:-1]

    def odd(self, shift: int) -> np.ndarray:
        """For each line, which word hashes come an odd number of times, in 64 bits; an edit changes two at most.

        Six bits of each hash count, from ``shift`` on, so that different shifts give independent sketches.
        """
        bits = np.append(np.uint64(1) << (self.hashes >> np.uint64(shift) & np.uint64(63)), np.uint64(0))
        found = np.bitwise_xor.reduceat(bits, self.begins) if len(self.begins) else np.zeros(0, np.uint64)
        return np.where(self.size > 0, found, np.uint64(0))

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Lines and hashes, of which a line shares one with every line that it may be near to."""
        edits = (self.size + WORDS_AN_EDIT // 2) // WORDS_AN_EDIT
        one = np.flatnonzero((edits <= 1) & (self.size + 1 >= WORDS_AN_EDIT // 2))
        parts = [self._halves(one, self.size[one] - 1), self._halves(one, self.size[one])]
        several = np.where(self.size + 2 >= 3 * WORDS_AN_EDIT // 2, np.maximum(edits, 2), 0)
        groups = self.words.windows(self.hashes, _GROUP)
        of_word = np.repeat(several, self.size)
        line_of_word = np.repeat(np.arange(len(self.size)), self.size)
        ends = np.repeat(self.words.bounds[1:], self.size)
        for allowed in np.unique(several[several > 0]).tolist():
            at = np.flatnonzero(of_word == allowed)
            run = _unchanged_run(allowed)
            least = _least(groups[at], run - _GROUP + 1)
            fits = at + run <= ends[at]
            least, lines = least[fits], line_of_word[at[fits]]
            # Neighbouring windows mostly have the same least group.
            new = np.append(True, (least[1:] != least[:-1]) | (lines[1:] != lines[:-1]))[: len(least)]
            parts.append((lines[new], least[new]))
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _halves(self, lines: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of lines with ``size`` words or one more: hashes of the first and of the last half.

        One edit leaves one of them unchanged in the shorter line.
        """
        odd = np.uint64(0xD6E8FEB86659FD93)
        powers = np.cumprod(np.append(np.uint64(1), np.full(len(self.hashes), odd)))
        inverse = np.cumprod(np.append(np.uint64(1), np.full(len(self.hashes), np.uint64(pow(int(odd), -1, 1 << 64)))))
        sums = np.append(np.uint64(0), np.cumsum(self.hashes * powers[:-1]))
        begins, ends = self.begins[lines], self.words.bounds[1:][lines]
        both = []
        for a, b, tag in ((begins, begins + size // 2, 0), (ends - size + size // 2, ends, 1)):
            both.append(mix((sums[b] - sums[a]) * inverse[a] + (2 * size + tag).astype(np.uint64) * _TAG))
        return np.tile(lines, 2), np.concatenate(both)


def _unchanged_run(edits: int) -> int:
    """Words that stay unchanged in a row in the shortest line that allows so many edits.

    More edits come with longer lines and runs, and what is least in a longer window is so in a shorter one too.
    """
    least = WORDS_AN_EDIT * edits - WORDS_AN_EDIT // 2
    return -(-(least - edits) // (edits + 1))


def _new_lines(batches: Iterator[pa.RecordBatch], least_chars: int) -> Iterator[tuple[list[str], list[int], list[int]]]:
    """Lines that a task hasn't just seen at the same or an earlier place, with their hashes and places."""
    seen: dict[int, int] = {}
    for part in text_slices(batches, most=_SLICE_BYTES):
        lines, names, places = [], [], []
        for text, place in zip(part.column("text").to_pylist(), part.column("place").to_pylist(), strict=True):
            for line in (text or "").split("\n"):
                if len(line) >= least_chars and seen.get(name := xxhash.xxh64_intdigest(line.encode(), 42), _LAST + 1) > place:
                    if len(seen) >= _REMEMBERED:
                        seen.clear()
                    seen[name] = place
                    lines.append(line)
                    names.append(name)
                    places.append(place)
        yield lines, names, places


_SKETCHES = [f"sketch_{i}" for i in range(3)]
#: What is known of a line: its size is in words, or in characters and then negative.
_LINE = ["line", *_SKETCHES, "size"]
_KEYED = ", ".join(f"{c} long" for c in ["key", *_LINE, "place"])


def _keyed_batch(keys: np.ndarray, of_line: np.ndarray, names: list[int], sketches: list[np.ndarray], sizes: np.ndarray, places: list[int]) -> pa.RecordBatch:
    of_lines = [np.array(names, np.uint64), *sketches, sizes, np.array(places, np.int64)]
    columns = [keys, *(c[of_line] for c in of_lines)]
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c).view(np.int64)) for c in columns], names=["key", *_LINE, "place"])


def _segment_keys(lines: list[str], which: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines and hashes of their own segments, and of the substrings where another line's segment can stand."""
    found, of_line, digest = [], [], xxhash.xxh64_intdigest
    for i in which.tolist():
        line = lines[i]
        cuts = {(len(line), j, a, b) for j, (a, b) in enumerate(segments(len(line), edits))} | set(probes(len(line), edits))
        found += [digest(line[a:b].encode(), n * (edits + 1) + j) for n, j, a, b in cuts]
        of_line += [i] * len(cuts)
    return np.array(of_line, np.int64), np.array(found, np.uint64)


def _by_words_alone(size: np.ndarray, edits: int) -> np.ndarray:
    """Whether the keys of words also find all lines within ``edits`` characters, by the number of words.

    An edit changes one word, or parts one in two or joins two. That is at most two edits of words. A single one
    changes one word of the shorter line, so that one of its halves stays.
    """
    return (word_edits(size) >= 2 * edits) | ((edits == 1) & (size >= WORDS_AN_EDIT // 2))


def _keys(docs: DataFrame, least_chars: int, edits: int, words: bool) -> DataFrame:
    """All lines with the keys by which near ones find each other, by characters and, with ``words``, by words."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines, names, places in _new_lines(batches, least_chars):
            by_characters = np.arange(len(lines))
            if words:
                of = LineWords(pa.array(lines, pa.string()))
                of_line, found = of.keys()
                yield _keyed_batch(found, of_line, names, [of.odd(6 * i) for i in range(len(_SKETCHES))], of.size, places)
                by_characters = np.flatnonzero(~_by_words_alone(of.size, edits))
            letters, sizes = np.zeros(len(lines), np.uint64), -np.fromiter(map(len, lines), np.int64, len(lines))
            letters[by_characters] = [_letters(lines[i]) for i in by_characters.tolist()]
            of_line, found = _segment_keys(lines, by_characters, edits)
            yield _keyed_batch(found, of_line, names, [letters] * len(_SKETCHES), sizes, places)

    return docs.select("text", "place").mapInArrow(keys, _KEYED)


def _shared_keys(docs: DataFrame, least_chars: int, edits: int, words: bool) -> DataFrame:
    """Lines with each key that another line has too.

    Near lines share a key and have alike sketches and sizes, see :func:`_alike`. Few keys are shared, so most rows
    end here, after one shuffle and sort. A window keeps no more than a few thousand rows of a key in memory.
    """
    of_key = Window.partitionBy("key")
    keyed = _keys(docs, least_chars, edits, words).withColumns({"low": F.min("line").over(of_key), "high": F.max("line").over(of_key)})
    # Each line once, at its own first place.
    return keyed.where("low <> high").groupBy("key", *_LINE).agg(F.min("place").alias("place")).checkpoint()


def _pairs(shared: DataFrame, others: DataFrame, condition: str, edits: int) -> DataFrame:
    """Each line with those that share a key and may be near, where the condition on both holds."""
    renamed = others.select("key", *[F.col(c).alias(f"other_{c}") for c in [*_LINE, "place"]])
    return shared.join(renamed, "key").where(condition).where(_alike(edits)).select("line", F.col("other_line").alias("other"))


def _alike(edits: int) -> Column:
    """Whether no more words or characters differ, by sketches and sizes, than near lines may have."""
    sizes = F.col("size"), F.col("other_size")
    allowed = F.when(sizes[0] < 0, edits).otherwise(F.greatest(F.lit(1), F.floor((F.greatest(*sizes) + WORDS_AN_EDIT // 2) / WORDS_AN_EDIT)))
    longer = F.abs(sizes[0] - sizes[1])
    # A change flips two bits at most, something added or missing one, and there are ``longer`` of those at least.
    # A space more or less makes two words of one, which flips three.
    flips = F.greatest(2 * allowed - longer, F.when((sizes[0] > 0) & (longer == 1), 3))
    return reduce(Column.__and__, [F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) <= flips for c in _SKETCHES], longer <= allowed)


def _near(docs: DataFrame, pairs: DataFrame, edits: int, words: bool) -> DataFrame:
    """Those of the distinct ``pairs`` of line hashes (``line``, ``other``) whose texts are near."""
    pairs = pairs.distinct().checkpoint()
    wanted = pairs.select("line").union(pairs.select("other")).distinct().toDF("hash").checkpoint()
    few = wanted.count() <= SENT_LINES
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line_text")).withColumn("hash", F.xxhash64("line_text"))
    texts = lines.join(F.broadcast(wanted) if few else wanted, "hash").groupBy("hash").agg(F.min("line_text").alias("line_text"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "x", _SLICE_BYTES):
            near = near_in_words(batch.column("x"), batch.column("y")) if words else np.zeros(len(batch), bool)
            sizes = [pc.utf8_length(batch.column(c)).to_numpy() for c in "xy"]
            for i in np.flatnonzero(~near & (np.abs(sizes[0] - sizes[1]) <= edits)).tolist():
                near[i] = within_edits(batch.column("x")[i].as_py(), batch.column("y")[i].as_py(), edits)
            yield batch.select(["line", "other"]).filter(pa.array(near, pa.bool_()))

    both = pairs.join(texts.toDF("line", "x"), "line").join(texts.toDF("other", "y"), "other")
    return both.select("line", "other", "x", "y").mapInArrow(verify, "line long, other long").checkpoint()


def near_lines(docs: DataFrame, least_chars: int, edits: int, words: bool = False) -> DataFrame:
    """Pairs of hashes (``a``, ``b``) of different lines within ``edits`` edits, each pair once.

    With ``words``, also pairs that differ in no more words than :func:`word_edits` allows. Lines that are all
    near each other give all their pairs; :func:`later_near_lines` doesn't.
    """
    shared = _shared_keys(docs.select("text", F.lit(0).cast("long").alias("place")), least_chars, edits, words)
    return _near(docs, _pairs(shared, shared, "line < other_line", edits), edits, words).toDF("a", "b")


def later_near_lines(docs: DataFrame, least_chars: int, edits: int) -> DataFrame:
    """Hashes (``line``) of the lines to which another one is near that comes at an earlier ``place``.

    Each line is compared with the first line of each of its keys. In a group of near lines that settles
    nearly all of them, at one pair for each. Only lines that are left are compared with all earlier ones.
    """
    shared = _shared_keys(docs, least_chars, edits, words=True)
    first = shared.groupBy("key").agg(F.min("place").alias("place"), *[F.min_by(c, "place").alias(c) for c in _LINE])
    earlier = "other_place < place and other_line <> line"
    settled = _near(docs, _pairs(shared, first, earlier, edits), edits, words=True).select("line").distinct()
    left = shared.join(settled, "line", "left_anti")
    rest = _near(docs, _pairs(left, shared, earlier, edits), edits, words=True)
    return settled.union(rest.select("line").distinct())


def drop_repeated_lines(docs: DataFrame, edits: int = 1, least_chars: int = 20, least_equal: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The input with each repeated line left only where it comes first, and ``n_dropped`` lines less.

    Documents are ordered by id, with null ids last. A line goes if an equal one stands earlier in its
    document, or an equal or near one in an earlier document. Lines are near within ``edits`` edits or, from
    10 words on, if one word in 20 differs. Near lines of one document stay: tables
    and lists are made of them. Lines under ``least_chars`` characters go only for equal ones, and
    stay if they are under ``least_equal`` or a single word, as ordinary text repeats those. Rows with the same id don't count as earlier than each other. Every row comes back,
    with an empty text if all its lines went, and a null text stays null. An input column named
    ``n_dropped`` is replaced.
    """
    order = F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST))
    rows = docs.select(order.alias("place"), F.col(text_column).alias("text"), F.xxhash64(id_column, text_column).alias("row"))
    lines = rows.select("row", "place", F.explode(F.split("text", "\n")).alias("line"))
    several = (F.length("line") >= least_equal) & F.trim("line").contains(" ")
    lines = lines.where((F.length("line") >= least_chars) | several)
    lines = lines.select("row", "place", F.xxhash64("line").alias("line"))
    first = lines.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("n")).checkpoint()
    # A line that is near an earlier one goes wherever it stands.
    near = later_near_lines(rows, least_chars, edits).withColumn("near", F.lit(True))
    repeated = first.join(near, "line", "left").where("n > 1 or near").select("line", F.when(F.col("near"), F.lit(-(2**63))).otherwise(F.col("first")).alias("first"))
    later = lines.join(repeated, "line").where("place > first").groupBy("row").agg(F.collect_set("line").alias("later"))

    @F.pandas_udf("text string, n_dropped long")
    def keep(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_kept(t, g, least_chars, least_equal) for t, g in zip(texts, gone, strict=True)], columns=["text", "n_dropped"])

    joined = docs.withColumn("__row", F.xxhash64(id_column, text_column)).join(later.toDF("__row", "__later"), "__row", "left")
    joined = joined.withColumn("__kept", keep(text_column, "__later"))
    return joined.withColumns({text_column: F.col("__kept.text"), "n_dropped": F.col("__kept.n_dropped")}).drop("__row", "__later", "__kept")


def _kept(text: str | None, gone: Iterable[int] | None, least_chars: int, least_equal: int) -> tuple[str | None, int]:
    """The text without the lines whose hashes are in ``gone`` and without equal later lines."""
    if text is None:
        return None, 0
    drop = set() if gone is None else {int(x) % 2**64 for x in gone}
    lines, left, seen = text.split("\n"), [], set()
    for line in lines:
        if len(line) >= least_chars or (len(line) >= least_equal and " " in line.strip(" ")):
            if line in seen or (drop and xxhash.xxh64_intdigest(line.encode(), 42) in drop):
                continue
            seen.add(line)
        left.append(line)
    return "\n".join(left), len(lines) - len(left)
