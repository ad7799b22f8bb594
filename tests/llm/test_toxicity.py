"""Toxic segments and held-out accuracy; words, labels and texts are made up for the test."""

import random

from refinery.llm.toxicity import drop_toxic, fit_toxicity, maximal_segments, score_toxicity


def plain_segments(scores):
    """The best segment, then those left and right of it, as long as they are positive."""
    if not scores:
        return []
    spans = [(sum(s for _, s in scores[a : b + 1]), a - b, -a, a, b) for a in range(len(scores)) for b in range(a, len(scores))]
    best, _, _, a, b = max(spans)
    if best <= 0:
        return []
    return plain_segments(scores[:a]) + [(scores[a][0], scores[b][0], best)] + plain_segments(scores[b + 1 :])


def test_maximal_segments():
    draw = random.Random(8)
    for _ in range(300):
        words = [draw.choice((None, None, None, 1.5, 4.25, 0.5)) for _ in range(draw.randrange(25))]
        hits = [(i, s) for i, s in enumerate(words) if s is not None]
        assert maximal_segments(hits, 1.0) == plain_segments([(i, -1.0 if s is None else s) for i, s in enumerate(words)])


def test_held_out_accuracy(spark):
    draw = random.Random(9)
    bad, good = [f"bad{i}" for i in range(6)], [f"w{i}" for i in range(500)]

    def text(toxic):
        words = draw.choices(good, k=draw.choice((20, 200, 1000)))
        for _ in range(draw.randrange(2, 6) if toxic else 0):
            words[draw.randrange(len(words))] = draw.choice(bad).upper() + ","
        return " ".join(words)

    rows = [(i, t := int(draw.random() < 0.2), text(t), 1.0) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, toxic int, text string, score double")
    model = fit_toxicity(docs.where("doc_id < 400"))
    found = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    right = sum((found[i].score >= 0.3) == (t == 1) for i, t, *_ in rows[400:])
    assert right >= 390 and all(0 <= r.score <= 1 for r in found.values())
    first = next(i for i, t, *_ in rows if t)
    words = next(t for i, _, t, _ in rows if i == first).lower().split()
    assert all(words[p.first_word].startswith("bad") and words[p.last_word].startswith("bad") for p in found[first].passages)
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.score < 0.3}


def test_odd_rows(spark):
    odd = spark.createDataFrame([(None, None, None), (1, "", 0), (1, "", 0), (2, " . ", 1)], "doc_id long, text string, toxic int")
    for training in (odd, odd.where("false")):
        found = score_toxicity(odd, fit_toxicity(training)).collect()
        assert len(found) == 4 and all(0 <= r.score <= 1 and r.passages == [] for r in found)


def test_a_word_repeated_in_one_text_is_no_evidence(spark):
    # Texts and labels are made up for the test.
    rows = [(f"plain words about topic{i} today", 0) for i in range(40)] + [(f"you awful person number{i}", 1) for i in range(20)]
    rows.append(("again " * 500, 1))
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert "awful" in model.scores and "again" not in model.scores
