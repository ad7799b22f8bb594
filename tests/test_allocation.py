"""The capped allocation and running totals on hand-made groups, checked against a
brute-force statement of the rule, with block sizes small enough to cross block edges."""

import random

import pytest
from pyspark.sql import functions as F

from refinery.operators.allocate import capped_allocation, running_total, tie_prefix
from refinery.plans import silver
from refinery.sources.feeds import read_inputs
from refinery.sources.storage import TableStore, unique_root

CAP = 500000.0
SCHEMA = "ClientGroup string, ClientSecuredIND boolean, ClientNumber int, AmountEUR double, _rowkey bigint"


def _frame(spark, groups):
    rows, k = [], 0
    for g, members in groups.items():
        for n, (amount, flag) in enumerate(members):
            k += 1
            rows.append((g, flag, n + 1, amount, k))
    return spark.createDataFrame(rows, SCHEMA)


CASES = [
    ([(100000.0, True), (200000.0, False), (300000.0, True)], [100000.0, 0.0, 300000.0]),
    ([(300000.0, True), (300000.0, True), (100000.0, True)], [300000.0, 200000.0, 0.0]),
    ([(250000.0, True), (100000.0, False), (400000.0, True)], [250000.0, 0.0, 250000.0]),
    ([(600000.0, True), (50000.0, False)], [500000.0, 0.0]),
    ([(500000.0, True), (10.0, True)], [500000.0, 0.0]),
    ([(None, True), (600000.0, True)], [0.0, 500000.0]),
    ([(100.0, True), (None, True), (200.0, True)], [100.0, None, 200.0]),
    ([(600000.0, True), (None, True)], [500000.0, 0.0]),
    ([(600000.0, True), (-50000.0, True)], [500000.0, 0.0]),
    ([(600000.0, True), (-200000.0, True), (150000.0, True)], [500000.0, -200000.0, 100000.0]),
    ([(100.0, None), (200.0, None)], [0.0, 0.0]),
]


@pytest.mark.parametrize("block_bits", [16, 1])
def test_known_groups(spark, block_bits):
    groups = {f"g{i}": members for i, (members, _) in enumerate(CASES)}
    df = _frame(spark, groups)
    import refinery.operators.allocate as alloc

    old = alloc.BLOCK_BITS
    try:
        out = capped_allocation(df) if block_bits == 16 else _alloc_with_bits(df, block_bits)
        got = {(r["ClientGroup"], r["ClientNumber"]): r["SecuredAmount"] for r in out.collect()}
    finally:
        alloc.BLOCK_BITS = old
    for i, (members, want) in enumerate(CASES):
        assert [got[(f"g{i}", n + 1)] for n in range(len(members))] == want, (i, members)


def _alloc_with_bits(df, bits):
    import refinery.operators.allocate as alloc

    original = alloc.tie_prefix

    def small(*a, **k):
        k["block_bits"] = bits
        return original(*a, **k)

    alloc.tie_prefix = small
    try:
        return capped_allocation(df).cache()
    finally:
        alloc.tie_prefix = original


def test_tie_gives_one_share(spark):
    df = spark.createDataFrame([("g", True, 7, 300000.0, 1), ("g", True, 7, 300000.0, 2), ("g", True, 9, 5.0, 3)], SCHEMA)
    got = sorted((r["ClientNumber"], r["SecuredAmount"]) for r in capped_allocation(df).collect())
    assert got == [(7, 0.0), (7, 500000.0), (9, 0.0)]


def _brute(rows, cap=CAP):
    """Direct statement of the rule over a list of (group, flag, number, amount, key)."""
    out = {}
    parts = {}
    for r in rows:
        parts.setdefault((r[0], r[1]), []).append(r)
    for (g, f), members in parts.items():
        keys = sorted({m[2] for m in members}, key=lambda n: (n is not None, n if n is not None else 0))
        running, seen = 0.0, 0
        for n in keys:
            tie = [m for m in members if m[2] == n]
            before = running if seen else None
            vals = [m[3] for m in tie if m[3] is not None]
            running += sum(vals)
            seen += len(vals)
            total = running if seen else None
            first = min(m[4] for m in tie)
            for m in tie:
                headroom = cap - total if (f is True and total is not None) else None
                if f is not True or total is None:
                    share = 0.0
                elif total <= cap:
                    share = m[3]
                elif m[4] == first:
                    share = max(cap - (before or 0.0), 0.0)
                else:
                    share = 0.0
                prev = (cap - before if (f is True and before is not None) else None) if m[4] == first else headroom
                out[m[4]] = (total, headroom, prev, share)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_groups_match_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for k in range(1, 400):
        g = rng.choice(["77", "77", "77", "1", "2", None, "77 "])
        f = rng.choice([True, True, True, False, None])
        n = rng.choice([None] + list(range(-9, 40)))
        a = rng.choice([None, -1000.0] + [float(rng.randint(0, 90000)) for _ in range(10)])
        rows.append((g, f, n, a, k))
    df = spark.createDataFrame(rows, SCHEMA)
    want = _brute(rows)
    import refinery.operators.allocate as alloc

    original = alloc.tie_prefix
    alloc.tie_prefix = lambda *a, **k: original(*a, **{**k, "block_bits": 2})
    try:
        shares = {r["_rowkey"]: r["SecuredAmount"] for r in capped_allocation(df).collect()}
        totals = {r["_rowkey"]: (r["running_total"], r["headroom"], r["previous_headroom"]) for r in running_total(df).collect()}
    finally:
        alloc.tie_prefix = original
    for key, (total, headroom, prev, share) in want.items():
        assert shares[key] == pytest.approx(share) if share is not None else shares[key] is None, key
        t, h, p = totals[key]
        assert (t is None and total is None) or t == pytest.approx(total)
        assert (h is None and headroom is None) or h == pytest.approx(headroom)
        assert (p is None and prev is None) or p == pytest.approx(prev), (key, p, prev)


def test_cap_law_for_non_negative_amounts(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["a", "b", "c"]), True, rng.randint(1, 50), float(rng.randint(0, 200000)), k) for k in range(300)]
    out = capped_allocation(spark.createDataFrame(rows, SCHEMA).repartition(7))
    per = out.groupBy("ClientGroup").agg(F.sum("AmountEUR").alias("s"), F.sum("SecuredAmount").alias("a")).collect()
    for r in per:
        assert r["a"] == pytest.approx(min(CAP, r["s"]))
    # the tie's single share may exceed that row's amount, but never the tie's amount
    ties = out.groupBy("ClientGroup", "ClientNumber").agg(F.sum("AmountEUR").alias("s"), F.sum("SecuredAmount").alias("a"))
    assert ties.where((F.col("a") < 0) | (F.col("a") > F.col("s") + 1e-6)).count() == 0


def test_tie_prefix_blocks_are_bounded(spark):
    df = spark.createDataFrame([("g", i * 3 - 50, 1.0) for i in range(200)], "g string, n int, v double")
    got = {r["n"]: (r["_before"], r["_total"]) for r in tie_prefix(df, ["g"], "n", "v", block_bits=3).collect()}
    for i in range(200):
        assert got[i * 3 - 50] == ((float(i) if i else None), float(i + 1))


def test_amounts_are_staged_without_other_columns(spark, folders):
    store = TableStore(spark, unique_root(spark, "amounts"))
    staged = silver.stage_amounts(store, read_inputs(spark, folders["sf0.001"]))
    assert staged.columns == ["ClientGroup", "ClientSecuredIND", "ClientNumber", "AmountEUR", "_rowkey"]
