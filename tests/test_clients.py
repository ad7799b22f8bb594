"""Master records and dated flags with results worked out by hand. All rows are made up for the tests."""

import datetime as dt
from dataclasses import replace

from refinery.operators import clients
from refinery.plans import silver
from refinery.sources.feeds import read_flag_history, read_inputs
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

JAN, FEB, MAR, APR = (dt.date(2025, m, 28) for m in (1, 2, 3, 4))
HISTORY = "change_id long, ClientNumber long, ClientSecuredInd string, ValidFrom date"


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_the_latest_known_values_make_a_master_record(spark):
    rows = [
        ("B", 1, "x", "", 5, JAN, FEB),
        ("B", 1, "x", "", 6, None, FEB),
        ("A", 1, "y", "nl", None, None, FEB),
        ("A", 1, "", "NL", 9, None, None),
        ("A", 1, "z", "NL", 9, MAR, JAN),
        (None, 2, None, "", None, None, None),
        ("A", None, "x", "NL", 1, JAN, JAN),
        ("A", 3, "b", "", -7, None, None),
        ("A", 3, "a", "", -7, None, None),
    ]
    df = spark.createDataFrame(rows, "SourceSystem string, ClientNumber int, ClientGroup string, Country string, NumberOfEmployees int, OnboardingDate date, SnapshotDate date")
    assert _sorted(clients.master_records(df)) == [
        (1, "x", "nl", 5, JAN, ["ClientGroup", "NumberOfEmployees"], ["A", "B"], JAN, FEB),
        (2, None, None, None, None, [], [], None, None),
        (3, "a", None, -7, None, ["ClientGroup"], ["A"], None, None),
    ]


def test_flags_hold_from_their_day_until_the_next_entry(spark):
    entries = [(1, 1, "Y", FEB), (2, 1, "N", FEB), (3, 1, "?", APR), (4, None, "Y", JAN), (5, 2, "Y", None)]
    rows = [(c, d) for c in (1, 1, 2, None) for d in (JAN, FEB, MAR, APR, None)]
    found = clients.flag_at_snapshot(spark.createDataFrame(rows, "ClientNumber int, SnapshotDate date"), spark.createDataFrame(entries, HISTORY))
    want = [(c, d, False if c == 1 and d in (FEB, MAR) else None) for c, d in rows]
    assert _sorted(found) == sorted(want, key=str)


def test_changes_name_the_first_snapshot_they_affect(spark):
    entries = [(1, 1, "Y", JAN), (2, 1, "Y", FEB), (5, 1, "N", MAR), (4, 1, "Y", APR), (6, 2, "N", JAN), (7, 2, None, FEB), (8, 2, "?", MAR)]
    rows = [(1, MAR, 2.0), (1, MAR, 3.0), (1, JAN, 7.0), (2, APR, None), (None, APR, 1.0), (1, None, 1.0)]
    found = clients.flag_changes(spark.createDataFrame(entries, HISTORY), spark.createDataFrame(rows, "ClientNumber int, SnapshotDate date, AmountEUR double"))
    assert _sorted(found) == [(1, MAR, True, False, True, MAR, 5.0), (1, APR, False, True, False, None, None), (2, FEB, False, None, False, APR, None)]


def test_silver_with_dated_flags_keeps_every_converted_row(spark, folders):
    inputs = replace(read_inputs(spark, folders["odd"]), flag_history=read_flag_history(spark, folders["odd"]))
    rows = silver.silver(inputs).checkpoint()
    converted = silver.converted(inputs)
    assert_same_rows(spark_rows(rows.select(converted.columns))[1], spark_rows(converted)[1])
    _, flags = duckdb_rows(folders["odd"], """
        SELECT ClientNumber, SnapshotDate, (SELECT CASE ClientSecuredInd WHEN 'Y' THEN TRUE WHEN 'N' THEN FALSE END FROM client_secured_history h
            WHERE h.ClientNumber = s.ClientNumber AND ValidFrom <= s.SnapshotDate ORDER BY ValidFrom DESC, change_id DESC LIMIT 1)
        FROM (SELECT DISTINCT TRY_CAST(ClientNumber AS INT) AS ClientNumber, TRY_CAST(SnapshotDate AS DATE) AS SnapshotDate FROM source1
            WHERE regexp_full_match(ClientNumber, '[0-9]+') AND regexp_full_match(SnapshotDate, '....-..-..')) s""")
    held = {(r.ClientNumber, r.SnapshotDate): r.ClientSecuredIND for r in rows.select("ClientNumber", "SnapshotDate", "ClientSecuredIND").distinct().collect()}
    assert {(c, d): f for c, d, f in flags if c is not None}.items() <= held.items()
    assert rows.where("SecuredAmount > 0 and not coalesce(ClientSecuredIND, false)").isEmpty()


def test_master_records_shuffle_rows_and_then_clients_only(spark, folders):
    plan = clients.master_records(silver.conformed_union(read_inputs(spark, folders["sf0.001"])))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
