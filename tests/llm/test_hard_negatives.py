"""Hard negatives against a plain version, on vectors made up for the test."""

import math
import random

import numpy as np
import pytest

from refinery.llm import hard_negatives
from refinery.llm.hard_negatives import Columns, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score int"


def plain(rows, every):
    usable = []
    for i, vector, label in rows:
        if i is not None and label is not None and vector and len(vector) == 12 and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((i, [math.floor(256 * float(np.float32(x))) for x in vector], label))
    result = []
    for i, anchor, label in usable:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(anchor, v, strict=True)), j, other) for j, v, other in usable)
        for score, j, _ in [s for s in scored if s[2] == label and s[1] != i][:5]:
            near = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            result += [(i, j, rank, n, -score, -negative) for rank, (negative, n, _) in enumerate(near, 1)]
    return sorted(result)


@pytest.mark.parametrize("block_bytes", [hard_negatives.BLOCK_BYTES, 600])
def test_mining_against_a_plain_version(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    draw = random.Random(block_bytes)
    centres = [[draw.gauss(0, 0.4) for _ in range(12)] for _ in range(4)]
    rows = [(i, [c + draw.gauss(0, 0.2) for c in draw.choice(centres)], draw.randrange(4)) for i in range(400)]
    # Ties, rows that take no part, and a label of one row.
    rows += [(400 + i, rows[i % 3][1], i % 2) for i in range(40)]
    rows += [(500, None, 1), (510, [None] * 12, 1), (520, [math.nan] * 12, 1), (530, [math.inf] * 12, 2), (540, rows[0][1], None), (550, [1.0], 1), (560, [], 1), (570, rows[1][1], 77), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(7)
    found = mine_hard_negatives(table, "id % 10 = 0")
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = plain(rows, 10)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 300


def test_rows_are_dropped_before_all_dimensions_are_read():
    draw = np.random.default_rng(3)
    vectors = np.floor(256 * draw.normal(0, 0.1, (5000, 64)))
    columns = Columns(np.arange(5000), np.zeros(5000, np.int64), vectors)
    anchor, left = vectors[7] * np.geomspace(1, 0.01, 64), []

    def wanted(low, high):
        left.append(len(low))
        return high >= np.partition(low, -5)[-5]

    rows, scores = columns.search(anchor, np.arange(5000), wanted)
    exact = columns.values.T @ anchor
    assert set(np.argsort(-exact)[:5]) <= set(rows) and np.allclose(scores, exact[rows]) and left[-1] < 500


def test_empty_tables_and_no_anchors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5], 1, "x", 1), (1, [0.5, 0.5], 1, "x", 1), (2, [0.5, 0.5], 1, "x", 1), (3, [0.4, 0.4], 2, "x", 1)], SCHEMA)
    assert mine_hard_negatives(table, "id > 9").count() == 0 == mine_hard_negatives(table.where("false"), "id > 0").count()
    # Both rows with id 1 are anchors of their own, and positives of row 2.
    found = mine_hard_negatives(table, "id < 3").select("anchor_id", "positive_id", "negative_id").collect()
    assert sorted(map(tuple, found)) == [(1, 2, 3), (1, 2, 3), (2, 1, 3), (2, 1, 3)]
