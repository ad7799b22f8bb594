"""Quality audits with results worked out by hand. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from refinery import jobs
from refinery.operators import quality
from refinery.plans import  silver
from tests.compare import assert_same_rows

COLUMNS = "row_id string, ClientNumber string, ClientAmount string, NumberOfEmployees string, ClientSince string, SnapshotDate string"


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        ("1", "7", "1.5", "10", "2020-01-31", "2025-01-31"),
        ("2", "x", "1e3", None, None, "2025-01-31"),
        ("3", "8", "many", "", "soon", "31/01/2025"),
        ("4", None, " ", "3", "2020-02-30", None),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_date_quality(feed):
    assert _sorted(quality.date_quality({"s": feed})) == [
        ("s", "ClientSince", 4, 1, 1, 0, 2),
        ("s", "SnapshotDate", 4, 1, 1, 0, 1),
    ]


def test_cast_failures(feed):
    assert _sorted(quality.cast_failures({"s": feed})) == [
        ("s", "ClientAmount", 4, 1, 1),
        ("s", "ClientNumber", 4, 1, 1),
        ("s", "ClientSince", 4, 1, 2),
        ("s", "NumberOfEmployees", 4, 2, 0),
        ("s", "SnapshotDate", 4, 1, 1),
    ]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_column_profile_keeps_only_a_count_with_each_text(feed):
    plan = _plan(quality.column_profile({"s": feed}))
    assert "count(distinct" not in plan and plan.count("max(char_length") == 1


def test_repeated_rows_compare_only_rows_whose_hash_repeats(spark):
    rows = [("a", None), (None, "a"), ("", None), (None, None), (None, None), ("a", "b"), ("a", "b"), ("a", "b"), ("ab", "")]
    df = spark.createDataFrame(rows, "x string, y string")
    found = quality.repeated_rows(df)
    assert _sorted(found) == [("a", "b", 3), (None, None, 2)]
    assert _sorted(quality.repeated_rows(df, 3)) == [("a", "b", 3)]
    assert "Join LeftSemi" in _plan(found)


def test_row_hashes_differ_where_values_are_missing(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", None)], "x string, y string")
    for seed in (1, 2):
        assert rows.select(quality.row_hash(["x", "y"], seed)).distinct().count() == 4
    assert rows.where(quality.row_hash(["x", "y"], 1) == quality.row_hash(["x", "y"], 2)).count() == 0


def test_column_profile(feed):
    found = _sorted(quality.column_profile({"s": feed.select("ClientNumber", "NumberOfEmployees")}))
    assert found == [("s", "ClientNumber", 4, 1, 0, 3, 1), ("s", "NumberOfEmployees", 4, 1, 1, 3, 2)]


def test_quarantine_names_every_failing_column(feed):
    found = quality.quarantine(feed, "s", "row_id").select("source", "row_id", "reasons")
    assert _sorted(found) == [("s", "2", ["ClientNumber"]), ("s", "3", ["ClientAmount", "ClientSince", "SnapshotDate"]), ("s", "4", ["ClientSince"])]


def test_unconverted_rows_of_a_stream(spark, folders):
    found = jobs.stream_unconverted_rows(spark, folders["odd"])
    totals = found.groupBy("OriginalCurrency", "SnapshotDate").agg(F.count("*").alias("rows"), F.sum("OriginalAmount").alias("total"))
    assert_same_rows([tuple(r) for r in totals.collect()], [tuple(r) for r in jobs.unconverted_amounts(spark, folders["odd"]).collect()], "unconverted")
