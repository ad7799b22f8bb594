"""Resampling towards a target against a plain version, on texts made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash

from refinery.llm.resampling import NgramTable, bucket_counts, resample_to_target
from refinery.llm.words import crc32, xxh64


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def plain_draw(docs, target, buckets):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for x in texts for f in plain_features(x)[1]) for texts in ([x for _, x in docs], target))
    n_s, n_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n_s + buckets) / ((s[b] + 1) * (n_t + buckets))))
    rows, eligible = {}, []
    for i, text in docs:
        words, features = plain_features(text)
        weight = sum(gain(bucket(f)) for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(features), weight, score, None]
        if words >= 20:
            eligible.append((-score, i))
    for rank, (_, i) in enumerate(sorted(eligible)[: 25 * len(eligible) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


def some_texts(draw, n):
    vocabulary = ["wort", "Wört", "WORT", "a", "b7", "naïve", "x" * 40, "x" * 39 + "y", "日本", "end."] + [f"w{i}" for i in range(50)]
    texts = [None, "", " ,. ", "one", "ONE, two", "Zoë's\x00tail\x7fend"]
    return texts + [draw.choice(["", " ", "\n"]) + draw.choice([" ", ", ", "\n\n"]).join(draw.choices(vocabulary, k=draw.randrange(60))) for _ in range(n)]


def test_draws_against_a_plain_version(spark):
    draw = random.Random(1)
    texts = some_texts(draw, 300)
    texts += texts[50:80] + [" ".join(draw.choices(["long", "text", "of", "words"], k=200_000))]
    docs = list(enumerate(texts))
    target = some_texts(draw, 40)
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, rank int, n string").repartition(5)
    found = resample_to_target(table, spark.createDataFrame([(t,) for t in target], "text string"), n_buckets=97)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == plain_draw(docs, target, 97)


def test_hashes_equal_those_of_the_library():
    data = np.random.default_rng(1).integers(0, 256, 5000, np.uint8)
    begins = np.arange(4000)
    ends = begins + begins % 45
    spans = [data[a:b].tobytes() for a, b in zip(begins, ends, strict=True)]
    assert xxh64(data, begins, ends).tolist() == list(map(xxhash.xxh64_intdigest, spans))
    assert crc32(data, begins, ends).tolist() == list(map(zlib.crc32, spans))


def test_equal_keys_of_other_ngrams_do_no_harm(monkeypatch):
    texts = pa.array(["a b a b c", None, "abcdefghi abcdefghj abcdefghi"])
    want = NgramTable(texts, 2, 1000)
    monkeypatch.setattr("refinery.llm.resampling.xxh64", lambda data, begins, ends: np.full(len(begins), 5, np.uint64))
    found = NgramTable(texts, 2, 1000)
    assert sorted(want.counts[want.counts > 0]) == sorted(found.counts[found.counts > 0])
    assert (want.buckets[want.slots] == found.buckets[found.slots]).all()
    assert want.words.tolist() == [5, 0, 3]


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample_to_target(none, none).count() == 0
    assert sum(bucket_counts(none)) == 0
    text = "word " * 30
    docs = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text + "x")], "doc_id long, text string")
    found = resample_to_target(docs, none, percent=50).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2] and len(found) == 4
