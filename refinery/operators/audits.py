"""Audits of what the build's rules do to the data, and what other rules would give.

They aggregate before they join. Windows run over one client's snapshots or one currency's rates,
which are as few as there are snapshot dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery import CAP
from refinery.functions import round_half_away
from refinery.operators.allocate import client_shares, merged_sums
from refinery.operators.enrich import checked_broadcast, distinct_flags


def snapshot_headroom(enriched: DataFrame, cap: float = CAP) -> DataFrame:
    """Cap headroom per client group and snapshot date, if each snapshot had a cap of its own."""
    on = F.col("ClientSecuredIND") == F.lit(True)
    secured = F.coalesce(F.sum(F.when(on, F.col("AmountEUR"))), F.lit(0.0))
    per = enriched.groupBy("ClientGroup", "SnapshotDate").agg(F.count(F.when(on, F.lit(1))).alias("secured_rows"), secured.alias("secured_eur"))
    return per.withColumn("headroom", F.lit(cap) - F.col("secured_eur"))


def flag_conflicts(converted: DataFrame, flags: DataFrame) -> DataFrame:
    """Converted rows that the flag join repeats because their client is listed as both Y and N.

    ``silver_rows`` is how many rows each becomes, one for each distinct code of the client, and
    ``extra_eur`` the amount that is counted beyond the first time.
    """
    codes = distinct_flags(flags).where("ClientNumber is not null").groupBy(F.col("ClientNumber").alias("_client"))
    code = F.col("ClientSecuredInd")
    both = codes.agg(F.count(F.lit(1)).alias("silver_rows"), F.count(F.when(code.isin("Y", "N"), F.lit(1))).alias("_known")).where("_known = 2")
    rows = converted.join(both, F.col("ClientNumber") == F.col("_client"))
    own = ["SourceSystem", "ClientGroup", "ClientNumber", "SnapshotDate", "OriginalAmount", "OriginalCurrency", "AmountEUR"]
    return rows.select(*own, "silver_rows", (F.col("AmountEUR") * (F.col("silver_rows") - 1)).alias("extra_eur"))


def carried_rates(conformed: DataFrame, rates: DataFrame) -> DataFrame:
    """What the last known rate would change for amounts without a rate on their date.

    A rate is carried from the day after its date to the day before the currency's next rate, so
    each row meets at most one. Of several rates on a date, the smallest counts.
    """
    known = rates.where("Currency is not null and SnapshotDate is not null and ExchangeRate is not null")
    known = known.groupBy("Currency", F.col("SnapshotDate").alias("rate_date")).agg(F.min("ExchangeRate").alias("carried_rate"))
    known = known.withColumn("_next", F.lead("rate_date").over(Window.partitionBy("Currency").orderBy("rate_date")))
    date = F.col("SnapshotDate")
    carried = (F.col("OriginalCurrency") == F.col("Currency")) & (date > F.col("rate_date")) & (F.col("_next").isNull() | (date < F.col("_next")))
    rows = conformed.where("OriginalCurrency <> 'EUR'").join(checked_broadcast(known), carried)
    filled = round_half_away(F.col("OriginalAmount") * F.col("carried_rate"), 2)
    sums = [F.count(F.lit(1)).alias("rows"), F.sum("OriginalAmount").alias("passed_eur"), F.sum(filled).alias("filled_eur")]
    per = rows.groupBy("OriginalCurrency", "SnapshotDate", "rate_date", "carried_rate").agg(*sums)
    return per.withColumn("difference", F.col("filled_eur") - F.col("passed_eur"))


def exposure_movement(converted: DataFrame) -> DataFrame:
    """How each source's euro exposure moved between successive snapshots.

    Each client's amount at a snapshot counts twice: there as closing, and at the source's next
    snapshot as opening. ``closing_eur = opening_eur + entered_eur - left_eur + changed_eur``.
    """
    amount = F.coalesce(F.sum("AmountEUR"), F.lit(0.0)).alias("amount")
    per = converted.where("ClientNumber is not null and SnapshotDate is not null").groupBy("SourceSystem", "ClientNumber", "SnapshotDate").agg(amount).checkpoint()
    in_source = Window.partitionBy("_source").orderBy("_date")
    dates = per.select(F.col("SourceSystem").alias("_source"), F.col("SnapshotDate").alias("_date")).distinct()
    dates = dates.withColumns({"_before": F.lag("_date").over(in_source), "_after": F.lead("_date").over(in_source)})
    of_client = Window.partitionBy("SourceSystem", "ClientNumber").orderBy("SnapshotDate")
    rows = per.withColumns({"_last": F.lag("SnapshotDate").over(of_client), "_then": F.lag("amount").over(of_client), "_next": F.lead("SnapshotDate").over(of_client)})
    rows = rows.join(checked_broadcast(dates), F.col("SourceSystem").eqNullSafe(F.col("_source")) & (F.col("SnapshotDate") == F.col("_date")))

    now, none = F.col("amount"), F.lit(0.0)
    stayed = F.coalesce(F.col("_last") == F.col("_before"), F.lit(False))
    stays = F.coalesce(F.col("_next") == F.col("_after"), F.lit(False))

    def part(date: str, previous: str, **values: Column) -> Column:
        names = ["opening_eur", "entered_clients", "entered_eur", "left_clients", "left_eur", "changed_eur", "closing_eur"]
        filled = [values.get(n, F.lit(0)).cast("bigint" if n.endswith("clients") else "double").alias(n) for n in names]
        return F.struct(F.col(date).alias("SnapshotDate"), F.col(previous).alias("previous_snapshot"), *filled)

    entered, left = F.when(stayed, none).otherwise(now), F.when(stays, none).otherwise(now)
    here = part("_date", "_before", entered_clients=(~stayed).cast("int"), entered_eur=entered, changed_eur=F.when(stayed, now - F.col("_then")).otherwise(none), closing_eur=now)
    there = part("_after", "_date", opening_eur=now, left_clients=(~stays).cast("int"), left_eur=left)
    parts = rows.select("SourceSystem", F.explode(F.array(here, there)).alias("part")).select("SourceSystem", "part.*").where("SnapshotDate is not null")
    sums = [F.sum(c).alias(c) for c in parts.columns[3:]]
    return parts.groupBy("SourceSystem", "SnapshotDate").agg(F.max("previous_snapshot").alias("previous_snapshot"), *sums)


def group_history(conformed: DataFrame) -> DataFrame:
    """One row per client and period in which its set of client groups stayed the same.

    Only dates at which the client has rows count. ``valid_to`` is the start of its next period.
    """
    groups = F.array_sort(F.collect_set("ClientGroup")).alias("client_groups")
    per = conformed.where("ClientNumber is not null and SnapshotDate is not null").groupBy("ClientNumber", "SnapshotDate").agg(groups)
    w = Window.partitionBy("ClientNumber").orderBy("SnapshotDate")
    counted = per.withColumns({
        "_place": F.row_number().over(w),
        "_last": F.lag("client_groups").over(w),
        "_all": F.count(F.lit(1)).over(Window.partitionBy("ClientNumber")),
    })
    starts = counted.where(F.col("_last").isNull() | (F.col("_last") != F.col("client_groups")))
    ends = F.coalesce(F.lead("_place").over(w), F.col("_all") + 1)
    valid_to = F.lead("SnapshotDate").over(w)
    return starts.select("ClientNumber", "client_groups", F.col("SnapshotDate").alias("valid_from"), valid_to.alias("valid_to"), (ends - F.col("_place")).cast("bigint").alias("snapshots"))


def plain_code(group: str = "ClientGroup") -> Column:
    """A group code without outer spaces and leading zeros, though never without its last character."""
    return F.regexp_replace(F.trim(F.col(group)), r"(?s)\A0+(?=.)", "")


def split_groups(sums: DataFrame) -> DataFrame:
    """Client groups written in several ways, and what they get in excess of one shared cap.

    ``sums`` are the exact sums of each client of a group. The shared cap is applied to the same sums,
    added up under the plain code.
    """
    sums = sums.where("ClientGroup is not null").checkpoint()
    texts = client_shares(sums).groupBy("ClientGroup").agg(F.sum("rows").alias("rows"), F.sum("secured_amount").alias("given"))
    allocated = F.coalesce(F.sum("given"), F.lit(0.0)).alias("allocated")
    split = texts.groupBy(plain_code().alias("plain_code")).agg(F.array_sort(F.collect_list("ClientGroup")).alias("variants"), F.sum("rows").alias("rows"), allocated)
    split = split.where(F.size("variants") > 1)
    joined = client_shares(merged_sums(sums.withColumn("ClientGroup", plain_code()))).groupBy(F.col("ClientGroup").alias("plain_code"))
    both = split.join(joined.agg(F.coalesce(F.sum("secured_amount"), F.lit(0.0)).alias("joined_allocated")), "plain_code")
    return both.withColumn("excess", F.col("allocated") - F.col("joined_allocated"))


def reconciliation(conformed: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows and original amounts of the feeds and of silver, per source, currency and snapshot."""
    keys = ["SourceSystem", "OriginalCurrency", "SnapshotDate"]
    sides = [df.select(*keys, "OriginalAmount", F.lit(name).alias("_side")) for df, name in ((conformed, "bronze"), (silver, "silver"))]
    of = {n: F.col("_side") == n for n in ("bronze", "silver")}
    counts = [F.count(F.when(on, F.lit(1))).alias(f"{n}_rows") for n, on in of.items()]
    totals = [F.sum(F.when(on, F.col("OriginalAmount"))).alias(f"{n}_total") for n, on in of.items()]
    per = sides[0].unionByName(sides[1]).groupBy(*keys).agg(*counts, *totals)
    return per.withColumn("extra_amount", F.col("silver_total") - F.col("bronze_total"))
