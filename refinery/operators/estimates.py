"""Approximate aggregates with a stated error: distinct clients and amount percentiles.

Both are sketches merged across partitions (theta sketches and Greenwald-Khanna summaries),
so a hot group costs one sketch, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Entries of the distinct-count sketch as a power of two: exact up to that many clients, and a
# relative standard deviation of 0.4% beyond.
DISTINCT_ENTRIES = 16
# Percentile summary accuracy: rank error at most rows / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_clients(conformed: DataFrame, entries: int = DISTINCT_ENTRIES) -> DataFrame:
    """Per client group: exact rows and an estimate of distinct client numbers from one sketch."""
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg("ClientNumber", entries))
    clients = F.coalesce(sketch.cast("bigint"), F.lit(0).cast("bigint"))
    return conformed.groupBy("ClientGroup").agg(F.count(F.lit(1)).alias("rows"), clients.alias("clients_estimate"))


def amount_quantiles(conformed: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("OriginalAmount", [0.5, 0.9, 0.99], accuracy)
    g = (
        conformed.where(F.col("OriginalAmount").isNotNull())
        .groupBy("OriginalCurrency")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    )
    return g.select(
        "OriginalCurrency", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )
