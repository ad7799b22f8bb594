"""Toxic passages by maximum-scoring segments.

Every word has a log-odds score: how much likelier it is in toxic than in clean labelled texts, with
a Dirichlet prior that keeps rare words near zero. Words without evidence cost a little. The passages
of a text are its maximal segments of positive total score, all found in one pass. The best segment
of a long text is high by chance alone; extreme-value statistics say how high, and the text is judged
by what remains.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def maximal_segments(hits: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, score).

    ``hits`` are the positions and scores of the scoring words, in order; every other word costs
    ``drift``. Takes time linear in the number of hits.
    """
    left: list[float] = []
    right: list[float] = []
    span: list[tuple[int, int]] = []
    below: list[int] = []  # the nearest earlier segment that starts at a lower total
    gained = 0.0
    for at, (position, score) in enumerate(hits):
        before = gained - drift * (position - at)
        gained += score
        low, high, first = before, before + score, position
        j = len(left) - 1
        while True:
            while j >= 0 and left[j] >= low:
                j = below[j]
            if j < 0 or right[j] >= high:
                break
            low, first = left[j], span[j][0]
            del left[j:], right[j:], span[j:], below[j + 1 :]
            j = below.pop()
        left.append(low)
        right.append(high)
        span.append((first, position))
        below.append(j)
    return [(a, b, high - low) for (a, b), low, high in zip(span, left, right, strict=True)]


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the chance statistics of clean text, and probabilities by significance."""

    scores: dict[str, float]
    drift: float
    decay: float
    rate: float
    levels: tuple[float, ...] = ()
    chances: tuple[float, ...] = ()

    def passages(self, words: list[str]) -> list[tuple[int, int, float]]:
        """Maximal segments with their significance: minus the log of how many as good ones chance gives a text this long."""
        hits = [(i, s) for i, s in enumerate(map(self.scores.get, words)) if s is not None]
        chance = math.log(self.rate * max(1, len(words)))
        return [(a, b, self.decay * s - chance) for a, b, s in maximal_segments(hits, self.drift)]

    def level(self, passages: list[tuple[int, int, float]]) -> float:
        """The significance of a text: that of its best passage, between -20 and 60."""
        return min(60.0, max((s for *_, s in passages), default=-20.0))

    def chance(self, level: float) -> float:
        return float(np.interp(level, self.levels, self.chances))


def count_words(texts: DataFrame) -> DataFrame:
    """In how many clean and toxic texts of each ``part`` each word is, from rows of ``text``, ``toxic`` (1 or not) and ``part``.

    A word counts once for each text, so that a text which repeats it is no more evidence than another.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bool, Counter] = {False: Counter(), True: Counter()}
            for text, toxic, part in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "part")), strict=True):
                found[toxic == 1].update((part, w) for w in set(words_of(text)))
            both = list(found[False].keys() | found[True].keys())
            columns = [[p for p, _ in both], [w for _, w in both], [found[False][k] for k in both], [found[True][k] for k in both]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.string(), pa.int64(), pa.int64()), strict=True)], names=["part", "word", "clean", "toxic"])

    counts = texts.select("text", "toxic", "part").mapInArrow(count, "part int, word string, clean long, toxic long")
    return counts.groupBy("part", "word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint()


def score_words(counts: DataFrame, prior: float = 0.1, least_z: float = 2.0, most_words: int = 50_000, drift: float = 0.1) -> ToxicityModel:
    """Word scores from a result of ``count_words``, all parts together.

    ``prior`` is the weight of the Dirichlet prior, which has the word shares of all texts, against
    the counts themselves. A word scores if its log-odds is ``least_z`` standard errors above zero. ``most_words``
    bounds the model, and so what is sent to the executors, by keeping the words of the largest z.
    """
    counts = counts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    n = counts.agg(F.coalesce(F.sum("clean"), F.lit(0)).alias("clean"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    weight = prior * (n.clean + n.toxic)
    share = (F.col("clean") + F.col("toxic")) * prior
    toxic, clean = F.col("toxic") + share, F.col("clean") + share
    odds = F.log(toxic / (n.toxic + weight - toxic + 1)) - F.log(clean / (n.clean + weight - clean + 1))
    scored = counts.select("word", "clean", odds.alias("odds"), (odds / F.sqrt(1 / toxic + 1 / clean)).alias("z"))
    best = scored.where(F.col("z") >= least_z).orderBy(F.desc("z"), "word").limit(most_words).collect()
    scores = {r.word: r.odds for r in best}
    # Of clean text: how often each scoring word comes, with half an occurrence for those never seen.
    often = [(max(r.clean, 0.5) / max(1, n.clean), r.odds) for r in best]
    rest = max(0.0, 1 - sum(p for p, _ in often))

    def excess(decay: float) -> float:
        return sum(p * math.exp(decay * s) for p, s in often) + rest * math.exp(-decay * drift) - 1

    low, high = 1e-6, 1.0
    while often and excess(high) < 0 and high < 50:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return ToxicityModel(scores, drift, low, max(1e-9, 1 - rest * math.exp(-low * drift)))


def calibrate(model: ToxicityModel, judges: Sequence[ToxicityModel], texts: DataFrame) -> ToxicityModel:
    """Add the share of toxic rows at each level of significance, made to rise with the level.

    The level of a row is the one that the judge of its ``part`` gives it.
    """
    shared = texts.sparkSession.sparkContext.broadcast(judges)

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judges = shared.value
        for batch in batches:
            rows = zip(batch.column("text").to_pylist(), batch.column("part").to_pylist(), strict=True)
            found = [round(2 * judges[part].level(judges[part].passages(words_of(t)))) for t, part in rows]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), batch.column("toxic").cast(pa.int64())], names=["level", "toxic"])

    counts = texts.select("text", "toxic", "part").mapInArrow(levels, "level long, toxic long")
    # At most one row for each half step from -20 to 60.
    rows = counts.groupBy("level").agg(F.count("*").alias("n"), F.count_if(F.col("toxic") == 1).alias("toxic")).orderBy("level").collect()
    total = sum(r.n for r in rows)
    base = sum(r.toxic for r in rows) / total if total else 0.0
    pools: list[list[float]] = []  # weight, toxic share, and the levels pooled so far
    for r in rows:
        pools.append([r.n + 1.0, (r.toxic + base) / (r.n + 1.0), r.level / 2, r.level / 2])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            n, share, _, end = pools.pop()
            m, other, begin, _ = pools.pop()
            pools.append([n + m, (n * share + m * other) / (n + m), begin, end])
    points = {x: share for _, share, begin, end in pools for x in (begin, end)} or {0.0: base}
    return ToxicityModel(model.scores, model.drift, model.decay, model.rate, tuple(points), tuple(points.values()))


def fit_toxicity(texts: DataFrame, parts: int = 4, **options) -> ToxicityModel:
    """Learn word scores and probabilities from all rows of ``text`` and ``toxic``; see ``score_words``.

    Words look stronger in the texts that they were learned from than in new ones. So each of ``parts`` parts of the rows
    is judged by words of the others, and the probabilities follow from that. Equal texts are in one part. Rows with a
    null label are left out. Without any rows, every text scores 0.
    """
    texts = texts.where("toxic is not null").withColumn("part", F.pmod(F.xxhash64("text"), F.lit(parts)).cast("int"))
    counts = count_words(texts)
    judges = [score_words(counts.where(F.col("part") != part), **options) for part in range(parts)]
    return calibrate(score_words(counts, **options), judges, texts)


def score_toxicity(docs: DataFrame, model: ToxicityModel, least: float = 3.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, the probability ``score`` that its whole text is toxic, and its toxic ``passages``.

    Passages are the segments of significance ``least`` or more: their first and last word, counted
    from 0, and the significance. A null or empty text has no passage and the score of a text without
    scoring words. One row for each input row, with no other input column.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        kind = pa.list_(pa.struct({"first_word": pa.int64(), "last_word": pa.int64(), "significance": pa.float64()}))
        for batch in batches:
            found = [model.passages(words_of(t)) for t in batch.column("text").to_pylist()]
            scores = pa.array([model.chance(model.level(p)) for p in found], pa.float64())
            toxic = [[dict(zip(("first_word", "last_word", "significance"), x, strict=True)) for x in p if x[2] >= least] for p in found]
            yield pa.RecordBatch.from_arrays([batch.column("id"), scores, pa.array(toxic, kind)], names=["id", "score", "passages"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    passages = "array<struct<first_word: long, last_word: long, significance: double>>"
    return rows.mapInArrow(score, f"id {kind}, score double, passages {passages}").withColumnRenamed("id", id_column)


def drop_toxic(docs: DataFrame, model: ToxicityModel, most: float = 0.3, text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, whose probability of being toxic is below ``most``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model = shared.value
        return texts.map(lambda t: model.chance(model.level(model.passages(words_of(t))))).astype("float64")

    return docs.where(score(text_column) < most)
