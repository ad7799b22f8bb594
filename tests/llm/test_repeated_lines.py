"""Line dedup against a plain version, on lines made up for the test."""

import random

from refinery.llm.repeated_lines import drop_repeated_lines, near_lines, within_edits, word_edits


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(draw, line, edits):
    for _ in range(edits if line else 0):
        line = line or "a"
        at, kind = draw.randrange(len(line)), draw.randrange(3)
        line = line[:at] + ("" if kind == 0 else draw.choice("abcdé𝒳")) + line[at + (kind < 2) :]
    return line


def test_edit_distance():
    draw = random.Random(2)
    for _ in range(3000):
        a = "".join(draw.choices("ab", k=draw.randrange(1, 12)))
        b = edited(draw, a, draw.randrange(4)) if draw.random() < 0.7 else "".join(draw.choices("ab", k=draw.randrange(12)))
        a = a if b else ""
        for edits in range(4):
            assert within_edits(a, b, edits) == (distance(a, b) <= edits), (a, b, edits)


def test_every_near_pair_is_found(spark):
    draw = random.Random(3)
    lines = {"".join(draw.choices("abcd ", k=draw.randrange(8, 14))) for _ in range(40)}
    lines |= {edited(draw, x, draw.randrange(1, 5)) for x in list(lines) for _ in range(5)}
    lines = sorted(x for x in lines if len(x) >= 8)
    table = spark.createDataFrame([("\n".join(lines[i::7]),) for i in range(7)], "text string")
    for edits in (1, 2, 3):
        want = sum(distance(a, b) <= edits for i, a in enumerate(lines) for b in lines[:i])
        pairs = near_lines(table, 8, edits)
        assert pairs.count() == pairs.distinct().count() == want > 30


def test_changed_words_in_long_lines(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=draw.randrange(2, 10))) for _ in range(300)]
    lines = set()
    for n in [9, 10, 11, 28, 29, 30, 31, 49, 50, 70, 110, 205] * 3:
        line = draw.choices(words, k=n)
        lines.add(" ".join(line))
        # A space more, less or overwritten, and a letter less.
        at = draw.randrange(n - 1)
        for cut in (" ".join(line[:at]), " ".join(line[: at + 1])):
            rest = " ".join(line)[len(cut) :]
            lines |= {(cut + rest[1:]).strip(), (cut + "x" + rest[1:]).strip(), (cut + rest[:2] + " " + rest[2:]).strip()}
        for _ in range(4):
            other = list(line)
            # Evenly spread, edits leave the shortest runs unchanged.
            for i in range(edits := word_edits(n) + draw.randrange(2)):
                at = min(len(other) - 1, (i + 1) * n // (edits + 1))
                other[at : at + draw.randrange(2)] = draw.choices(words, k=draw.randrange(2))
            lines.add(" ".join(other))
    lines = sorted(lines)
    split = [x.split(" ") for x in lines]
    near = lambda a, b: abs(len(a) - len(b)) <= 12 and distance(a, b) <= word_edits(max(len(a), len(b)))
    want = {(lines[i], lines[j]) for i in range(len(lines)) for j in range(i) if near(split[i], split[j]) or within_edits(lines[i], lines[j], 1)}
    table = spark.createDataFrame([("\n".join(lines[i::7]),) for i in range(7)], "text string")
    names = {r.h: r.t for r in spark.createDataFrame([(x,) for x in lines], "t string").selectExpr("t", "xxhash64(t) h").collect()}
    found = [tuple(sorted((names[r.a], names[r.b]), reverse=True)) for r in near_lines(table, 8, 1, words=True).collect()]
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 60


def test_a_changed_word_makes_no_new_line(spark):
    line = "The committee will publish its full report on the harbour works next spring"
    docs = spark.createDataFrame([(1, line), (2, line.replace("harbour", "railway")), (3, line.replace("full report on the harbour", "plans for a"))], "doc_id long, text string")
    assert {r.doc_id: r.n_dropped for r in drop_repeated_lines(docs).collect()} == {1: 0, 2: 1, 3: 0}


def test_short_lines_go_only_for_equal_ones(spark):
    rows = [(1, "All rights kept.\nOf.\n\nContinued...\nOn it"), (2, "All rights kept.\nOf.\n\nContinued...\nOn it"), (3, "All rights kept!")]
    found = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "Of.\n\nContinued...\nOn it", 3: "All rights kept!"}


def test_documents(spark):
    a, b, c = "a line that is long enough", "another line, long enough too", "item 1 of a list in a text"
    rows = [
        (5, f"{a}\nshort\n\n{b}\nshort"),
        (2, f"{a}\n{a}\n{c}\n{c.replace('1', '2')}"),
        (9, f"{a.replace('that', 'thet')}\n{a.replace('long', 'quite long')}"),
        (9, f"{b}"),
        (None, f"{b}\nnew and also long enough"),
        (10, None),
        (11, ""),
        (12, c),
        (12, c),
    ]
    docs = spark.createDataFrame([(i, t, "en", 3) for i, t in rows], "doc_id long, text string, lang string, n_dropped int")
    found = sorted(((r.doc_id, r.text, r.lang, r.n_dropped) for r in drop_repeated_lines(docs).collect()), key=str)
    want = [
        (5, f"short\n\n{b}\nshort", "en", 1),
        (2, f"{a}\n{c}\n{c.replace('1', '2')}", "en", 1),
        (9, a.replace("long", "quite long"), "en", 1),
        (9, "", "en", 1),
        (None, "new and also long enough", "en", 1),
        (10, None, "en", 0),
        (11, "", "en", 0),
        (12, "", "en", 1),
        (12, "", "en", 1),
    ]
    assert found == sorted(want, key=str)
    assert drop_repeated_lines(docs.where("false")).count() == 0
