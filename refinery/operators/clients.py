"""What is known about each client over time: one master record, and the history of its secured flag.

The history holds numbered entries, each with the day from which its code applies. Entries may be recorded late
or correct an earlier one of the same day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions import decode_flag

#: Attributes of a master record that texts, numbers and dates are known for, in the order of ``contested``.
ATTRIBUTES = {"ClientGroup": "string", "Country": "string", "NumberOfEmployees": "int", "OnboardingDate": "date"}


def master_records(conformed: DataFrame) -> DataFrame:
    """One record per client number: the last known value of each attribute, and which of them are contested.

    NULL and '' are unknown. The rows of the latest snapshot where an attribute is known decide it: their most frequent
    value wins, then the smallest. It is contested if they hold several. Rows are shuffled once, by client and
    day, before they are split into one row per attribute: all that is counted lies within a day.
    """
    days = F.unix_date("SnapshotDate")

    def value(name: str, kind: str) -> Column:
        number = {"int": F.col(name), "date": F.unix_date(name)}.get(kind, F.lit(None)).cast("int")
        text = F.col(name) if kind == "string" else F.lit(None).cast("string")
        return F.struct(F.lit(name).alias("name"), text.alias("text"), number.alias("number"))

    values = [value(name, kind) for name, kind in ({"SourceSystem": "string"} | ATTRIBUTES).items()]
    given = conformed.where("ClientNumber is not null").select("ClientNumber", days.alias("day"), "SourceSystem", *ATTRIBUTES)
    rows = given.repartition("ClientNumber", "day").select("ClientNumber", "day", F.inline(F.array(*values)))
    rows = rows.where("name = 'SourceSystem' or text != '' or number is not null")
    counts = rows.groupBy("ClientNumber", "name", "day", "text", "number").agg(F.count("*").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("n"), "text", "number")).alias("best")
    labels = F.collect_set(F.when(F.col("name") == "SourceSystem", F.col("text"))).alias("labels")
    per_day = counts.groupBy("ClientNumber", "name", "day").agg(best, (F.count("*") > 1).alias("contested"), labels)

    def last(name: str) -> Column:
        # Days are negated, so that the latest comes first and a missing one last.
        age = F.coalesce(-F.col("day").cast("long"), F.lit(2**40)).alias("age")
        return F.min(F.when(F.col("name") == name, F.struct(age, "best", "contested"))).alias(name)

    of_source = F.when(F.col("name") == "SourceSystem", F.col("day"))
    found = per_day.groupBy("ClientNumber").agg(*map(last, ATTRIBUTES), F.flatten(F.collect_set("labels")).alias("labels"), F.min(of_source).alias("first"), F.max(of_source).alias("last"))
    known = {"string": lambda c: c.text, "int": lambda c: c.number, "date": lambda c: F.date_from_unix_date(c.number)}
    contested = F.array_compact(F.array(*[F.when(F.col(name).contested, F.lit(name)) for name in ATTRIBUTES]))
    return found.select(
        "ClientNumber",
        *[known[kind](F.col(name).best).alias(name) for name, kind in ATTRIBUTES.items()],
        contested.alias("contested"),
        F.array_sort(F.array_distinct("labels")).alias("sources"),
        F.date_from_unix_date("first").alias("first_snapshot"),
        F.date_from_unix_date("last").alias("last_snapshot"),
    )


def flag_entries(history: DataFrame) -> DataFrame:
    """Per client and day the entry that counts, the one of the greatest number: its decoded ``flag`` and ``change_id``.

    ``first_id`` is the smallest number among all entries of that day. Entries without a client or a day are left out.
    """
    dated = history.where("ClientNumber is not null and ValidFrom is not null")
    newest = F.max(F.struct("change_id", "ClientSecuredInd")).alias("newest")
    per = dated.groupBy("ClientNumber", "ValidFrom").agg(newest, F.min("change_id").alias("first_id"))
    return per.select("ClientNumber", "ValidFrom", decode_flag("newest.ClientSecuredInd").alias("flag"), "newest.change_id", "first_id")


def flag_periods(history: DataFrame) -> DataFrame:
    """The periods in which each client's flag stayed the same entry, from ``_from`` until before ``_to``."""
    w = Window.partitionBy("ClientNumber").orderBy("ValidFrom")
    return flag_entries(history).select(F.col("ClientNumber").alias("_client"), F.col("ValidFrom").alias("_from"), F.lead("ValidFrom").over(w).alias("_to"), F.col("flag").alias("ClientSecuredIND"))


def flag_at_snapshot(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Attach ``ClientSecuredIND``, the flag that held for the row's client on its snapshot date; NULL if none did.

    The periods of a client don't overlap, so no row is repeated.
    """
    periods = flag_periods(history)
    date = F.col("SnapshotDate")
    held = (F.col("ClientNumber").cast("long") == F.col("_client")) & (date >= F.col("_from")) & (F.col("_to").isNull() | (date < F.col("_to")))
    return rows.join(periods, held, "left").drop("_client", "_from", "_to")


def flag_changes(history: DataFrame, converted: DataFrame) -> DataFrame:
    """Every change of a client's flag, with the client's first snapshot from that day on and its exposure there.

    A change was recorded late if an entry with a smaller number applies from a later day.
    """
    by_day = Window.partitionBy("ClientNumber").orderBy("ValidFrom")
    # Backwards, so that both windows only ever add rows.
    later = Window.partitionBy("ClientNumber").orderBy(F.desc("ValidFrom")).rowsBetween(Window.unboundedPreceding, -1)
    entries = flag_entries(history).withColumns({
        "place": F.row_number().over(by_day),
        "old_flag": F.lag("flag").over(by_day),
        "recorded_late": F.coalesce(F.min("first_id").over(later) < F.col("change_id"), F.lit(False)),
    })
    changes = entries.where((F.col("place") > 1) & ~F.col("flag").eqNullSafe(F.col("old_flag")))
    changes = changes.select("ClientNumber", F.col("ValidFrom").alias("day"), F.struct("old_flag", F.col("flag").alias("new_flag"), "recorded_late").alias("change"))
    dated = converted.where("ClientNumber is not null and SnapshotDate is not null")
    exposure = dated.groupBy(F.col("ClientNumber").cast("long").alias("ClientNumber"), F.col("SnapshotDate").alias("day")).agg(F.sum("AmountEUR").alias("eur"))
    both = changes.unionByName(exposure.select("ClientNumber", "day", F.struct(F.col("day").alias("date"), "eur").alias("snapshot")), allowMissingColumns=True)
    # A snapshot on the day of the change comes before it here, as it is already affected.
    from_then_on = Window.partitionBy("ClientNumber").orderBy(F.desc("day"), F.col("snapshot").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("snapshot", F.last("snapshot", ignorenulls=True).over(from_then_on)).where("change is not null")
    return found.select("ClientNumber", F.col("day").alias("changed_on"), "change.*", F.col("snapshot.date").alias("snapshot"), F.col("snapshot.eur").alias("exposure_eur"))
