"""Text statistics and verdicts against a plain version, on texts made up for the test."""

import random
import re
from collections import Counter

from refinery.llm.quality_rules import judge_quality, order_rules, passes, quality_rules, text_statistics

PROSE = "The quick brown fox jumps over the lazy dog, and then it sleeps until Monday morning in the tall grass."


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics(spark):
    draw = random.Random(6)
    texts = [None, "", " \n\t", "a b c d", "a b c d e", "a " * 9, "a " * 500, "é\x85ö \x1c x\x0by", "x\nx\n\nx \n \nx", PROSE]
    texts += [draw.choice(" \n").join(draw.choices(["a", "b", "c#", "𝒳*"], k=draw.randrange(60))) for _ in range(60)]
    docs = spark.createDataFrame([(i % 50, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    found = [tuple(r)[:6] for r in judge_quality(docs).collect()]
    assert sorted(found) == sorted((i % 50, *plain(t)) for i, t in enumerate(texts))


def test_verdicts(spark):
    texts = {
        "clean": PROSE,
        "short": "Too short.",
        "null": None,
        "symbols": " ".join(w + "###" for w in PROSE.split()),
        "stutter": " ".join(f"{w} {w}" for w in PROSE.split()),
        "numbers": " ".join(map(str, range(1000, 1040))),
        "capitals": PROSE.upper(),
        "repeats": f"{PROSE} {PROSE}",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert [r.doc_id for r in judge_quality(docs).where("kept").collect()] == ["clean"]
    assert {r.doc_id for r in judge_quality(docs).where("base_failed").collect()} == {"short", "null", "repeats"}
    assert judge_quality(docs.where("false")).count() == 0


def test_order_never_changes_verdicts(spark):
    docs = spark.createDataFrame([(i, f"{PROSE} {i}" if i % 3 else "$ # % " * 9) for i in range(30)], "doc_id long, text string")
    rules = quality_rules()
    order = order_rules(docs, rules)
    assert sorted(order) == sorted(rules)
    statistics = text_statistics(docs)
    verdicts = [statistics.select("doc_id", passes(rules, o).alias("kept")).orderBy("doc_id").collect() for o in (order, order[::-1])]
    assert verdicts[0] == verdicts[1]
