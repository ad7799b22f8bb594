"""Audits with results worked out by hand. All rows are made up for the tests."""

import datetime as dt

from refinery.operators import audits, reports
from refinery.operators.allocate import client_sums

JAN, FEB, MAR, APR = (dt.date(2025, m, 28) for m in (1, 2, 3, 4))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_group_history_ends_a_period_only_when_groups_change(spark):
    rows = [(1, "a", JAN), (1, "a", JAN), (1, "a", MAR), (1, "b", APR), (1, "a", APR), (2, None, JAN), (2, "c", FEB), (2, None, APR), (None, "a", JAN), (3, "a", None)]
    df = spark.createDataFrame(rows, "ClientNumber int, ClientGroup string, SnapshotDate date")
    assert _sorted(audits.group_history(df)) == [
        (1, ["a", "b"], APR, None, 1),
        (1, ["a"], JAN, APR, 2),
        (2, ["c"], FEB, APR, 1),
        (2, [], JAN, FEB, 1),
        (2, [], APR, None, 1),
    ]


def test_split_groups_share_one_cap(spark):
    rows = [("77", 1, 400_000.0, True), (" 077", 2, 300_000.0, True), (" 077", 3, 50.0, None), ("00", 1, 5.0, True), ("0", 1, None, True), ("8", 1, 9.0, True), ("", 1, 1.0, True), (None, 1, 1.0, True)]
    df = spark.createDataFrame(rows, "ClientGroup string, ClientNumber int, AmountEUR double, ClientSecuredIND boolean")
    assert _sorted(audits.split_groups(client_sums(df))) == [
        ("0", ["0", "00"], 2, 5.0, 5.0, 0.0),
        ("77", [" 077", "77"], 3, 700_000.0, 500_000.0, 200_000.0),
    ]


def test_movement_of_clients_that_enter_leave_and_return(spark):
    rows = [(None, 1, JAN, 10.0), (None, 2, JAN, 5.0), (None, 1, FEB, 12.0), (None, 2, MAR, None), (None, 1, MAR, 12.0)]
    df = spark.createDataFrame(rows, "SourceSystem string, ClientNumber int, SnapshotDate date, AmountEUR double")
    assert _sorted(audits.exposure_movement(df)) == [
        (None, JAN, None, 0.0, 2, 15.0, 0, 0.0, 0.0, 15.0),
        (None, FEB, JAN, 15.0, 0, 0.0, 1, 5.0, 2.0, 12.0),
        (None, MAR, FEB, 12.0, 1, 0.0, 0, 0.0, 0.0, 12.0),
    ]


def test_snapshot_totals_sum_per_client_before_flags_are_joined(spark):
    rows = [(JAN, "a", 1, 10.0), (JAN, "a", 1, 5.0), (JAN, "a", 2, 1.0), (JAN, "a", None, 2.0), (FEB, None, 3, None), (FEB, None, 4, 7.0)]
    converted = spark.createDataFrame(rows, "SnapshotDate date, SourceSystem string, ClientNumber int, AmountEUR double")
    # Client 1 is listed as both, so its rows count twice; client 2 twice with the same code.
    flags = spark.createDataFrame([(1, "Y"), (1, "N"), (2, "Y"), (2, "Y"), (3, "Y"), (4, None), (None, "Y")], "ClientNumber int, ClientSecuredInd string")
    found = reports.snapshot_exposure_totals(converted, flags)
    assert _sorted(found) == [(JAN, "a", 6, 2, 33.0, 16.0), (FEB, None, 2, 2, 7.0, None)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "sum(AmountEUR" in plan[plan.index("Join LeftOuter") :]
