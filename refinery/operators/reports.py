"""Report and audit aggregations over the silver table and its intermediate stages.

All counts and sums are plain aggregations (partial aggregation before the shuffle), so a
hot client group only adds partial buffers. Distinct counts are rewritten by Spark into a
first aggregation on (keys, value), which spreads a hot key over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery import CAP
from refinery.operators.enrich import decode_flag, distinct_flags

TOLERANCE = 0.01


def _is_true(c: str) -> Column:
    return F.col(c) == F.lit(True)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def client_secured_amount(silver: DataFrame, client: int = 6991) -> DataFrame:
    """Secured amounts of the rows of one client number."""
    return silver.where(F.col("ClientNumber") == F.lit(client)).select("SecuredAmount")


def count_in_band(silver: DataFrame, label: str = "M", name: str = "NumberMSizedEnterprizes") -> DataFrame:
    return silver.where(F.col("EnterprizeSize") == F.lit(label)).agg(F.count(F.lit(1)).alias(name))


def source_eur_total(silver: DataFrame, source: str = "Source2", name: str = "TotalSumAmountEURSource2") -> DataFrame:
    return silver.where(F.col("SourceSystem") == F.lit(source)).agg(F.sum("AmountEUR").alias(name))


def unsecured_original_total(silver: DataFrame, name: str = "TotalSumOriginalAmountClientSecuredFalse") -> DataFrame:
    """Sum of original amounts (currencies mixed) of rows whose flag is false; NULL flags excluded."""
    return silver.where(F.col("ClientSecuredIND") == F.lit(False)).agg(F.sum("OriginalAmount").alias(name))


def size_band_counts(silver: DataFrame) -> DataFrame:
    return silver.groupBy("SourceSystem", "EnterprizeSize").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("AmountEUR").alias("eur_total")
    )


def eur_total_by_source(silver: DataFrame) -> DataFrame:
    return silver.groupBy("SourceSystem").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("AmountEUR").alias("eur_total"),
        F.sum("OriginalAmount").alias("original_total"),
    )


def original_total_by_flag(silver: DataFrame) -> DataFrame:
    return silver.groupBy("ClientSecuredIND").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("OriginalAmount").alias("original_total"),
        F.sum("AmountEUR").alias("eur_total"),
    )


def group_exposure_summary(shares: DataFrame) -> DataFrame:
    """Per client group, from the shares of its clients: clients, rows, amounts and what the cap allows."""
    return shares.groupBy("ClientGroup").agg(
        F.count("ClientNumber").alias("clients"),
        F.sum("rows").alias("rows"),
        F.sum("eur_total").alias("eur_total"),
        F.sum("secured_eur").alias("secured_eur"),
        F.sum("secured_amount").alias("allocated"),
    )


def capped_groups(silver: DataFrame, cap: float = CAP) -> DataFrame:
    g = (
        silver.where(_is_true("ClientSecuredIND"))
        .groupBy("ClientGroup")
        .agg(F.countDistinct("ClientNumber").alias("secured_clients"), F.sum("AmountEUR").alias("secured_eur"))
    )
    return g.where(F.col("secured_eur") > F.lit(cap)).withColumn("excess", F.col("secured_eur") - F.lit(cap))


def secured_by_client(shares: DataFrame) -> DataFrame:
    return shares.select("ClientGroup", "ClientNumber", "rows", "secured_rows", "secured_amount")


def allocation_check(silver: DataFrame, cap: float = CAP, tolerance: float = TOLERANCE) -> DataFrame:
    """Per group with secured rows: whether the allocated total equals min(cap, secured total).

    Both are sums over the silver rows, so the check doesn't depend on how the cap was shared out.
    ``holds`` is NULL for groups with a negative amount, where the law does not apply.
    """
    g = (
        silver.where(_is_true("ClientSecuredIND"))
        .groupBy("ClientGroup")
        .agg(
            F.count(F.lit(1)).alias("secured_rows"),
            F.sum("AmountEUR").alias("secured_total"),
            F.sum("SecuredAmount").alias("allocated"),
            F.coalesce(F.max(F.col("AmountEUR") < 0), F.lit(False)).alias("has_negative"),
        )
    )
    expected = F.least(F.lit(cap), F.col("secured_total"))
    holds = (
        F.when(F.col("has_negative"), F.lit(None).cast("boolean"))
        .when(F.col("secured_total").isNull(), F.col("allocated").isNull() | (F.col("allocated") == 0))
        .otherwise(F.coalesce(F.abs(F.col("allocated") - expected) <= F.lit(tolerance), F.lit(False)))
    )
    return g.withColumn("holds", holds)


def snapshot_exposure_totals(converted: DataFrame, flags: DataFrame) -> DataFrame:
    """Rows, clients and euros of each snapshot and source, all and secured, each row once for each distinct flag of its client.

    Amounts are summed per client before flags are joined to them, so no row is shuffled and each client is counted once.
    """
    keys = ["SnapshotDate", "SourceSystem"]
    sums = converted.groupBy(*keys, "ClientNumber").agg(F.count(F.lit(1)).alias("_rows"), F.sum("AmountEUR").alias("_eur"))
    listed = distinct_flags(flags).where("ClientNumber is not null").withColumn("_on", decode_flag("ClientSecuredInd"))
    listed = listed.groupBy(F.col("ClientNumber").alias("_client")).agg(F.count(F.lit(1)).alias("_codes"), _count_if(_is_true("_on")).alias("_secured"))
    times, secured = F.coalesce("_codes", F.lit(1)), F.col("_secured")
    return sums.join(listed, F.col("ClientNumber") == F.col("_client"), "left").groupBy(*keys).agg(
        F.sum(F.col("_rows") * times).alias("rows"),
        F.count("ClientNumber").alias("clients"),
        F.sum(F.col("_eur") * times).alias("eur_total"),
        F.sum(F.when(secured > 0, F.col("_eur") * secured)).alias("secured_eur"),
    )


def client_snapshot_changes(converted: DataFrame) -> DataFrame:
    """Per (source, client, snapshot): the euro amount and its change since the previous snapshot.

    The window runs per (source, client) over at most one row per snapshot date, so its
    partitions stay small however many rows a client has.
    """
    per = (
        converted.where(F.col("ClientNumber").isNotNull() & F.col("SnapshotDate").isNotNull())
        .groupBy("SourceSystem", "ClientNumber", "SnapshotDate")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("AmountEUR").alias("amount_eur"))
    )
    w = Window.partitionBy("SourceSystem", "ClientNumber").orderBy("SnapshotDate")
    return (
        per.withColumn("previous_snapshot", F.lag("SnapshotDate").over(w))
        .withColumn("previous_amount_eur", F.lag("amount_eur").over(w))
        .withColumn("change", F.col("amount_eur") - F.col("previous_amount_eur"))
    )


def latest_client_snapshot(conformed: DataFrame) -> DataFrame:
    """Per (source, client): its latest snapshot, the rows and amount then, and their currencies."""
    per = (
        conformed.where(F.col("ClientNumber").isNotNull() & F.col("SnapshotDate").isNotNull())
        .groupBy("SourceSystem", "ClientNumber", "SnapshotDate")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("OriginalAmount").alias("original_total"),
            F.array_sort(F.collect_set("OriginalCurrency")).alias("currencies"),
        )
    )
    at_latest = F.max_by(F.struct("rows", "original_total", "currencies"), "SnapshotDate").alias("_at")
    latest = per.groupBy("SourceSystem", "ClientNumber").agg(F.max("SnapshotDate").alias("latest_snapshot"), at_latest)
    return latest.select("SourceSystem", "ClientNumber", "latest_snapshot", "_at.*")


def clients_in_both_feeds(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    a = feed_a.select("ClientNumber", "SnapshotDate", F.lit(1).alias("_a"), F.lit(0).alias("_b"))
    b = feed_b.select("ClientNumber", "SnapshotDate", F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    per_date = (
        a.unionByName(b)
        .where(F.col("ClientNumber").isNotNull())
        .groupBy("ClientNumber", "SnapshotDate")
        .agg(F.sum("_a").alias("_ar"), F.sum("_b").alias("_br"))
    )
    both_on_date = F.col("SnapshotDate").isNotNull() & (F.col("_ar") > 0) & (F.col("_br") > 0)
    per = per_date.groupBy("ClientNumber").agg(
        F.sum("_ar").alias("feed_a_rows"), F.sum("_br").alias("feed_b_rows"), _count_if(both_on_date).alias("common_snapshots")
    )
    return per.where((F.col("feed_a_rows") > 0) & (F.col("feed_b_rows") > 0))


def group_client_counts(conformed: DataFrame) -> DataFrame:
    return conformed.groupBy("ClientGroup").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("ClientNumber").alias("clients"),
        F.countDistinct("SnapshotDate").alias("snapshots"),
    )


def top_with_ties(totals: DataFrame, value: str, k: int, by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + number of rows in the same ``by`` partition with a strictly larger
    ``value``) is at most ``k``; NULL values are left out.

    Only distinct values are ranked: per partition at most ``k`` distinct values can reach
    rank ``k``, and the row-number filter lets Spark keep just the top ``k`` values of each
    partition on the map side before the shuffle, so a large partition never reaches one
    task whole. The kept values are joined back to the rows holding them.
    """
    by = list(by)
    values = totals.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(*by).orderBy(F.col(value).desc())
    top = values.withColumn("_pos", F.row_number().over(order)).where(F.col("_pos") <= k)
    before = Window.partitionBy(*by).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = top.withColumn(rank_col, (F.lit(1) + F.coalesce(F.sum("_n").over(before), F.lit(0))).cast("int"))
    kept = ranked.where(F.col(rank_col) <= k).select(*[F.col(c).alias(f"_k_{c}") for c in [*by, value]], rank_col)
    cond = F.col(value) == F.col(f"_k_{value}")
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    return totals.join(kept, cond, "inner").drop(*[f"_k_{c}" for c in [*by, value]])


def eur_by_group(converted: DataFrame) -> DataFrame:
    return converted.groupBy("ClientGroup").agg(F.sum("AmountEUR").alias("eur_total"))


def eur_by_client(converted: DataFrame) -> DataFrame:
    return (
        converted.where(F.col("ClientNumber").isNotNull())
        .groupBy("ClientGroup", "ClientNumber")
        .agg(F.sum("AmountEUR").alias("eur_total"))
    )


def onboarding_cohorts(conformed: DataFrame) -> DataFrame:
    return (
        conformed.withColumn("onboarding_year", F.year("OnboardingDate"))
        .groupBy("onboarding_year", "SourceSystem")
        .agg(
            F.countDistinct("ClientNumber").alias("clients"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("OriginalAmount").alias("original_total"),
        )
    )


def country_exposure(converted_feed_a: DataFrame) -> DataFrame:
    return converted_feed_a.groupBy("Country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("ClientNumber").alias("clients"),
        F.sum("AmountEUR").alias("eur_total"),
    )


def loan_discount_mix(conformed: DataFrame) -> DataFrame:
    return conformed.groupBy("SourceSystem", "LoanCheck", "DiscountCheck").agg(F.count(F.lit(1)).alias("rows"))
