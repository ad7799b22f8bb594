"""End-to-end checks of the stored, exported, streamed and refreshed silver table."""

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from refinery import jobs
from refinery.operators import reports
from refinery.plans import silver
from refinery.sources.feeds import read_inputs
from refinery.sources.storage import TableStore, export_csv, read_csv_export, unique_root
from refinery.streaming.feeds import live_allocation
from tests.compare import assert_same_rows


def _rows(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


@pytest.fixture(scope="module")
def small(folders):
    return folders["odd"]


def test_silver_build_twice_and_export_round_trip(spark, small):
    first = jobs.silver_build(spark, small)
    second = jobs.silver_build(spark, small)
    assert first.columns == silver.SILVER_COLUMNS
    assert first.count() == second.count()
    export = jobs.silver_csv_export(spark, small)
    stored = jobs.warehouse(spark, small).read(silver.SILVER_LAYER, silver.SILVER_TABLE)
    assert_same_rows(_rows(export), _rows(stored), "export")
    assert stored.where(F.col("LoanCheck") == "").count() > 0


def test_csv_keeps_empty_text_apart_from_null(spark):
    # made-up rows with awkward text for the round trip
    df = spark.createDataFrame(
        [("a,b", "", None, 1.5), ('say "hi"', "x\ny", "\\N?", None), (None, " ", "é", -0.25)],
        "t1 string, t2 string, t3 string, d double",
    )
    store = TableStore(spark, unique_root(spark, "csv-test"))
    v = export_csv(store, df, "exports", "t")
    back = read_csv_export(store, "exports", "t", df.schema, v)
    assert_same_rows(_rows(back), _rows(df), "csv")


def test_stage_counts_add_up(spark, small):
    counts = dict(_rows(jobs.silver_stage_counts(spark, small)))
    i = read_inputs(spark, small)
    assert counts["feed_a"] == i.feed_a.count()
    assert counts["feed_b"] == i.feed_b.count()
    assert counts["union"] == counts["feed_a"] + counts["feed_b"]
    assert counts["after_bands"] == counts["after_flags"] >= counts["after_rates"] >= counts["union"]


def test_preview_shows_rows_of_the_table(spark, small):
    inputs = read_inputs(spark, small)
    shown = jobs.silver_preview(spark, small)
    assert shown.columns == silver.SILVER_COLUMNS and shown.count() == 20
    # The last bits of shares may differ, as sums are taken in another order.
    rounded = F.round("SecuredAmount", 6).alias("SecuredAmount")
    table = silver.silver(inputs)
    for n in (20, 300):
        some = silver.preview(inputs, n).select(*silver.SILVER_COLUMNS[:-1], rounded)
        assert some.count() == n and some.exceptAll(table.select(*silver.SILVER_COLUMNS[:-1], rounded)).isEmpty()
    few = replace(inputs, feed_a=inputs.feed_a.limit(3), feed_b=inputs.feed_b.where("false"))
    assert_same_rows(_rows(silver.preview(few, 50)), _rows(silver.silver(few)), "all rows")


def test_a_batch_writes_only_its_own_groups(spark):
    store = TableStore(spark, unique_root(spark, "live-test"))
    columns = "ClientGroup string, ClientNumber int, AmountEUR double, ClientSecuredIND boolean"
    # The last client of "a" arrives first; a null group, a null amount and an unsecured row come along.
    arrivals = [
        [("a", 9, 400000.0, True), ("b", 1, 5.0, True), (None, 2, 7.0, True), ("c", 3, None, True)],
        [("a", 1, 300000.0, True), ("a", 9, 50000.0, True)],
        [("b", 1, 600000.0, True), ("d", 4, 9.0, False)],
    ]
    expected = [
        {"a": (400000.0, 400000.0), "b": (5.0, 5.0), None: (7.0, 7.0), "c": (None, 0.0)},
        {"a": (750000.0, 500000.0)},
        {"b": (600005.0, 500000.0), "d": (None, 0.0)},
    ]
    known = {}
    for batch, (rows, changed) in enumerate(zip(arrivals, expected, strict=True)):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{store.root}/arriving")
        stream = spark.readStream.schema(columns).parquet(f"{store.root}/arriving")
        known |= changed
        # Merging after the second batch changes nothing, nor does a run without new rows.
        for _ in range(2):
            found = live_allocation(stream, store, merge_every=2)
            assert {r.ClientGroup: (r.secured_eur, r.allocated) for r in found.collect()} == known
        written = store.read("stream", "group_allocation").where(F.col("batch") == batch)
        assert {r.ClientGroup for r in written.collect()} == set(changed)


def test_streams_equal_batch(spark, small):
    batch = silver.enriched(read_inputs(spark, small), keyed=False)
    assert_same_rows(_rows(jobs.silver_stream_enrich(spark, small)), _rows(batch), "stream enrich")
    assert_same_rows(_rows(jobs.feed_b_stream_ingest(spark, small)), _rows(read_inputs(spark, small).feed_b), "ingest b")
    assert_same_rows(_rows(jobs.feed_a_stream_ingest(spark, small)), _rows(read_inputs(spark, small).feed_a), "ingest a")
    converted = silver.converted(read_inputs(spark, small))
    totals = converted.groupBy("SourceSystem", "SnapshotDate").agg(F.count(F.lit(1)).alias("rows"), F.sum("AmountEUR").alias("eur_total"))
    assert_same_rows(_rows(jobs.stream_snapshot_totals(spark, small)), _rows(totals, ["SourceSystem", "SnapshotDate", "rows", "eur_total"]), "totals")
    summary = jobs.group_exposure_summary(spark, small).select("ClientGroup", "secured_eur", "allocated")
    got = jobs.stream_group_allocation(spark, small)
    assert_same_rows(_rows(got), _rows(summary), "group allocation")


def test_rerun_of_stream_adds_nothing(spark, small):
    n = jobs.feed_b_stream_ingest(spark, small).count()
    assert jobs.feed_b_stream_ingest(spark, small).count() == n == read_inputs(spark, small).feed_b.count()


def test_incremental_refresh_equals_full_build(spark, small):
    merged = jobs.silver_incremental_refresh(spark, small)
    full = silver.silver(read_inputs(spark, small))
    cols = silver.SILVER_COLUMNS[:-1]
    assert_same_rows(_rows(merged, cols), _rows(full, cols), "refresh rows")
    secured, shares = F.count_if("ClientSecuredIND").alias("secured_rows"), F.sum("SecuredAmount").alias("secured_amount")
    of_merged, of_full = (df.groupBy("ClientGroup", "ClientNumber").agg(F.count("*").alias("rows"), secured, shares) for df in (merged, full))
    assert_same_rows(_rows(of_merged), _rows(of_full), "refresh shares")
    history = jobs.silver_table_history(spark, small)
    assert history.count() >= 2


def test_bronze_load_twice(spark, small):
    a = dict(_rows(jobs.bronze_load(spark, small)))
    b = dict(_rows(jobs.bronze_load(spark, small)))
    assert a == b
    assert jobs.bronze_schema_check(spark, small).count() == 26


def test_allocation_check_holds(spark, folders):
    out = jobs.allocation_check(spark, folders["sf0.01"])
    assert out.where(F.col("holds") == F.lit(False)).count() == 0


def test_allocation_check_fails_on_wrong_rows(spark, small, monkeypatch):
    right = silver.capped_allocation
    monkeypatch.setattr(silver, "capped_allocation", lambda rows: right(rows).withColumn("SecuredAmount", F.col("SecuredAmount") * 2))
    with pytest.raises(AssertionError, match="cap law"):
        jobs.allocation_check(spark, small)


def test_estimates_within_bounds(spark, small):
    conformed = silver.conformed_union(read_inputs(spark, small))
    exact = dict(_rows(conformed.groupBy("ClientGroup").agg(F.countDistinct("ClientNumber"))))
    for g, rows, est in _rows(jobs.approx_distinct_clients_by_group(spark, small)):
        want = exact[g]
        assert (est == 0) if want == 0 else abs(est - want) <= 0.05 * want, (g, est, want)
    amounts = {}
    for cur, amt in _rows(conformed.where(F.col("OriginalAmount").isNotNull()), ["OriginalCurrency", "OriginalAmount"]):
        amounts.setdefault(cur, []).append(amt)
    for cur, n, *ps in _rows(jobs.amount_quantiles_by_currency(spark, small)):
        vals = sorted(amounts[cur])
        assert n == len(vals)
        for q, p in zip((0.5, 0.9, 0.99), ps):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (cur, q, p)


def test_top_k_keeps_boundary_ties(spark):
    df = spark.createDataFrame([("g", 1, 5.0), ("g", 2, 5.0), ("g", 3, 4.0), ("g", 4, 4.0), ("h", 5, 1.0), ("g", 6, None)], "ClientGroup string, ClientNumber int, eur_total double")
    got = sorted(_rows(reports.top_with_ties(df, "eur_total", 3, by=["ClientGroup"])))
    assert got == [("g", 1, 5.0, 1), ("g", 2, 5.0, 1), ("g", 3, 4.0, 3), ("g", 4, 4.0, 3), ("h", 5, 1.0, 1)]
