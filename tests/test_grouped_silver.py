"""Changes to the stored silver table: what they give, and which files they leave alone."""

from dataclasses import replace
from datetime import date

import pytest

from refinery.plans import silver
from refinery.sources.feeds import FEED_A_SCHEMA, FEED_B_SCHEMA, FLAGS_SCHEMA, RATES_SCHEMA
from refinery.sources.storage import TableStore, unique_root

DATE = "2025-01-31"


def feed_b(spark, rows):
    """Made-up rows of (group, client, amount) in euros, read from files as a delivery is."""
    path = unique_root(spark, "feed")
    given = [("Source2", g, str(c), str(a), "EUR", "5", "2010-01-01", "No", DATE) for g, c, a in rows]
    spark.createDataFrame(given, FEED_B_SCHEMA).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def lookups(spark):
    flags = spark.createDataFrame([(c, "N" if c >= 900 else "Y") for c in range(1000)], FLAGS_SCHEMA)
    return spark.createDataFrame([], FEED_A_SCHEMA), spark.createDataFrame([], RATES_SCHEMA), flags


def shares(df):
    return sorted((r.ClientGroup, r.ClientNumber, r.AmountEUR, r.SecuredAmount) for r in df.collect())


def test_batches_are_added_once(spark):
    store, rows = TableStore(spark, unique_root(spark, "warehouse")), spark.range(3)
    store.add(rows, "bronze", "t", "s-0")
    assert store.read("bronze", "t").count() == 3
    store.write(rows, "bronze", "t")
    for batch in ("s-0", "s-1", "s-1"):
        store.add(rows, "bronze", "t", batch)
    store.name_in_sql("bronze", "t")
    assert store.read("bronze", "t").count() == spark.table("bronze.t").count() == 9
    store.write(rows, "bronze", "t")
    assert store.read("bronze", "t").count() == 3
