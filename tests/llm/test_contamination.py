"""Benchmark items in documents, against a plain search; all texts are made up for the test."""

import random
import re

from refinery.llm import contamination
from refinery.llm.contamination import find_items


def plain(text, length=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}, len(words)


def test_against_a_plain_search(spark, monkeypatch):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    items = [" ".join(draw.choices(words, k=n)) for n in (3, 4, 5, 6, 12, 30, 30, 60, 60)] + ["", None, "w1 w2 w3"]
    docs = []
    for i in range(150):
        body = draw.choices(words, k=draw.choice((0, 3, 40, 3000)))
        for item in draw.sample(items[:9], 2):
            copy = item.split()
            for _ in range(i % 4):
                copy[draw.randrange(len(copy))] = "changed"
            at = draw.randrange(len(body) + 1)
            body[at:at] = copy
        docs.append((i % 140, "  ".join(body).upper(), "x", 0.5))
    docs += [(200, None, "x", 0.5), (None, items[6], "x", 0.5)]
    want = set()
    for doc_id, text, *_ in docs:
        for k, item in enumerate(items):
            length = min(5, plain(item)[1])
            if length and (own := plain(item, length)[0]) and (share := len(own & plain(text, length)[0]) / len(own)) >= 0.8:
                want.add((doc_id, k, round(share, 6)))
    monkeypatch.setattr(contamination, "BLOCK_CHARACTERS", 500)
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string, contained double")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_items(table, benchmark).collect()
    assert {(r.doc_id, r.item_id, round(r.contained, 6)) for r in found} == want and len(want) > 100
    assert find_items(table, benchmark.where("false")).count() == 0
    assert find_items(table.where("false"), benchmark).count() == 0
