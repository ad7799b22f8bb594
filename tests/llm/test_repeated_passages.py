"""Repeated passages against a plain version, on texts made up for the test."""

import random
import re
from collections import Counter

from refinery.llm import repeated_passages
from refinery.llm.repeated_passages import doubled_lengths, drop_repeated_passages


def plain(rows, length):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(w[i : i + length]) for w in texts for i in range(len(w) - length + 1))
    for (doc_id, _), words in zip(rows, texts, strict=True):
        gone = {j for i in range(len(words) - length + 1) if seen[tuple(words[i : i + length])] > 1 for j in range(i, i + length)}
        yield doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


def test_lengths():
    assert doubled_lengths(35) == [9, 18, 35] and doubled_lengths(5) == [5]


def test_against_a_plain_version(spark, monkeypatch):
    draw = random.Random(4)
    words = [f"ß{i}" for i in range(50)] + ["a\x85b", "Z"]
    shared = [draw.choices(words, k=n) for n in (34, 35, 36, 50, 90)]
    rows = [(None, None), (0, ""), (0, " \n"), (1, "one two"), (2, "a " * 36), (3, "a " * 35), (4, "x y " * 40), (5, "q " * 35 + "r")]
    for i in range(60):
        body = []
        for _ in range(draw.randrange(4)):
            body += draw.choices(words, k=draw.randrange(60)) + draw.choice(shared)
        rows.append((i % 50, draw.choice((" ", "\n", "\t ")).join(body)))
    rows += [rows[20], rows[20]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 3000)
    for length in (35, 7):
        found = [tuple(r) for r in drop_repeated_passages(docs, length).collect()]
        assert sorted(found, key=str) == sorted(plain(rows, length), key=str)
    assert drop_repeated_passages(docs.where("false")).count() == 0
