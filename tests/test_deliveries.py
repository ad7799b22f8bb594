"""Deliveries in several layouts, refreshes that stop half-way, and totals of exactly the cap."""

import pytest
from pyspark.sql import functions as F

from refinery.operators.allocate import capped_allocation, running_total
from refinery.plans import silver
from refinery.sources.feeds import read_inputs
from refinery.sources.storage import unique_root
from refinery.streaming.feeds import feed_stream, run_available


@pytest.mark.parametrize("layout", ["folder", "late"])
def test_batch_and_stream_read_the_same_rows(spark, folders, layout):
    given, folder = read_inputs(spark, folders["sf0.001"]), unique_root(spark, f"delivery-{layout}")
    given.rates.write.parquet(f"{folder}/exchange_rates.parquet")
    given.flags.write.parquet(f"{folder}/client_secured_ind.parquet")
    given.feed_a.repartition(3).write.parquet(f"{folder}/source1.parquet")
    if layout == "folder":
        given.feed_b.repartition(3).write.parquet(f"{folder}/source2.parquet")
    else:
        late = F.col("SnapshotDate") > "2025-06-30"
        given.feed_b.where(~late | late.isNull()).write.parquet(f"{folder}/source2.parquet")
        given.feed_b.where(late).write.parquet(f"{folder}/source2_late.parquet")
    out = unique_root(spark, "stream")
    run_available(feed_stream(spark, folder, "feed_b", files_per_batch=2).writeStream.format("parquet").option("path", f"{out}/rows").option("checkpointLocation", f"{out}/progress"))
    for found in (read_inputs(spark, folder).feed_b, spark.read.parquet(f"{out}/rows")):
        assert found.count() == given.feed_b.count() and found.exceptAll(given.feed_b).isEmpty()


def test_a_total_of_exactly_the_cap(spark):
    rows = []
    for g in range(40):
        cents = [(g * 7919 + i * 104729) % 900_000 + 1 for i in range(60)]
        cents.append(50_000_000 - sum(cents))
        rows += [(str(g), True, min(i, 59), c / 100, g * 100 + i) for i, c in enumerate(cents)]
    df = spark.createDataFrame(rows, "ClientGroup string, ClientSecuredIND boolean, ClientNumber int, AmountEUR double, _rowkey long")
    for order in ("_rowkey", "AmountEUR"):
        assert capped_allocation(df.orderBy(order)).where("SecuredAmount <> AmountEUR").isEmpty()


def test_totals_of_any_size(spark):
    schema = "ClientGroup string, ClientSecuredIND boolean, ClientNumber int, AmountEUR double, _rowkey long"
    amounts = {"large": [1e25, -3e20, 5.0], "cancels": [1e25, -1e25, 499_999.99, 0.01, 1.0], "minus": [-1e25, 7e5], "none": [None, 2.0]}
    rows = [(g, True, i, a, 10 * i) for g, of_group in amounts.items() for i, a in enumerate(of_group)]
    wanted = {"large": [500_000.0, 0.0, 0.0], "cancels": [500_000.0, -1e25, 499_999.99, 0.01, 0.0], "minus": [-1e25, 7e5], "none": [0.0, 2.0]}
    totals = {"large": [1e25, 1e25 - 3e20, 1e25 - 3e20 + 5], "cancels": [1e25, 0.0, 499_999.99, 500_000.0, 500_001.0], "minus": [-1e25, -1e25 + 7e5], "none": [None, 2.0]}
    for given in (rows, rows[::-1]):
        df = spark.createDataFrame(given, schema).repartition(3)
        assert {(r.ClientGroup, r.ClientNumber): r.SecuredAmount for r in capped_allocation(df).collect()} == {(g, i): s for g, of_group in wanted.items() for i, s in enumerate(of_group)}
        assert {(r.ClientGroup, r.ClientNumber): r.running_total for r in running_total(df).collect()} == {(g, i): s for g, of_group in totals.items() for i, s in enumerate(of_group)}


def test_ties_are_summed_once(spark):
    df = spark.range(100).selectExpr("cast(id % 3 as string) ClientGroup", "true ClientSecuredIND", "cast(id as int) ClientNumber", "1.0D AmountEUR", "id _rowkey")
    plan = capped_allocation(df)
    plan.collect()
    assert "ReusedExchange" in plan._jdf.queryExecution().executedPlan().toString()
