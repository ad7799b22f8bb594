"""The silver build: conform and append both feeds, convert to euros, attach the secured
flag and size band, then share the group cap.

Everything up to the allocation is one lazy chain of projections, a broadcast rate join
and a flag join. For stored tables, :func:`staged_silver` first sums amounts per client of a group, stores those
sums with the client's flags and its share of the cap, and then joins them to the rows: whole rows are
shuffled once, and written only as silver. :func:`publish_silver` commits that table and exports it as CSV.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.operators.allocate import attach_ties, capped_allocation, row_share, running_ties, tie_sums
from refinery.operators.clients import flag_at_snapshot, flag_periods
from refinery.operators.conform import CONFORMED_COLUMNS, FEED_A_FIELDS, FEED_B_FIELDS, Field, conform, union_feeds
from refinery.operators.enrich import convert_amount, currency_convert, dated_rate_join, decode_flag, distinct_flags, flag_lookup, size_band
from refinery.plans.bronze import BRONZE_LAYER, BRONZE_TABLES, load_bronze, read_bronze
from refinery.sources.feeds import Inputs, with_row_key
from refinery.sources.storage import TableStore, export_csv

ENRICHED_COLUMNS = [*CONFORMED_COLUMNS, "AmountEUR", "ClientSecuredIND", "EnterprizeSize"]
SILVER_COLUMNS = [*ENRICHED_COLUMNS, "SecuredAmount"]
STAGES = ("feed_a", "feed_b", "union", "after_rates", "after_flags", "after_bands")

SILVER_LAYER = "silver"
SILVER_TABLE = "Final"
STAGING_LAYER = "staging"
EXPORT_LAYER = "exports"
AUDIT_LAYER = "audit"


def conformed_feed_a(inputs: Inputs, keyed: bool = False) -> DataFrame:
    raw = with_row_key(inputs.feed_a, "a", "row_id") if keyed else inputs.feed_a
    return conform(raw, FEED_A_FIELDS, keep=["_src", "_rk"] if keyed else [])


def conformed_feed_b(inputs: Inputs, keyed: bool = False) -> DataFrame:
    raw = with_row_key(inputs.feed_b, "b") if keyed else inputs.feed_b
    return conform(raw, FEED_B_FIELDS, keep=["_src", "_rk"] if keyed else [])


def conformed_union(inputs: Inputs, keyed: bool = False) -> DataFrame:
    return union_feeds(conformed_feed_a(inputs, keyed), conformed_feed_b(inputs, keyed))


def converted(inputs: Inputs, keyed: bool = False) -> DataFrame:
    """Conformed rows of both feeds with ``AmountEUR`` (rate fan-out included)."""
    return currency_convert(conformed_union(inputs, keyed), inputs.rates, keep_rate_id=keyed)


def _hash_keys(rows: DataFrame) -> DataFrame:
    """Replace the keys of the raw row and of its rate row by their hash ``_rowkey``."""
    return rows.withColumn("_rowkey", F.xxhash64(F.col("_rk"), F.coalesce(F.col("_rate_id"), F.lit("")))).drop("_rk", "_rate_id")


def enriched(inputs: Inputs, keyed: bool = True, only: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The 14 silver columns before allocation; with ``keyed`` also ``_rowkey``, unique per row.

    The row key hashes the raw row's key with the matched rate row, which is what tells
    fan-out rows of one feed row apart among rows flagged true. A 64-bit key keeps the
    per-tie minimum a hash aggregate with map-side combine. It is made before flags are joined, so
    that the longer keys that it stands for aren't shuffled. ``only`` picks some of the converted rows,
    so that no others are shuffled to their flags.
    """
    rows, history = converted(inputs, keyed), inputs.flag_history
    if keyed:
        rows = _hash_keys(rows)
    if only:
        rows = only(rows)
    s = size_band(flag_lookup(rows, inputs.flags) if history is None else flag_at_snapshot(rows, history))
    cols = [F.col(x) for x in ENRICHED_COLUMNS]
    if keyed:
        cols += [F.col("_rowkey"), F.col("_src")]
    return s.select(*cols)


def allocate(enriched_rows: DataFrame) -> DataFrame:
    """Add ``SecuredAmount`` to keyed enriched rows and return the 15 silver columns."""
    return capped_allocation(enriched_rows).select(*SILVER_COLUMNS)


def silver(inputs: Inputs) -> DataFrame:
    """The silver table as one lazy plan; the allocation reads the enriched rows more than once,
    so for large inputs prefer :func:`staged_silver` or :func:`publish_silver`."""
    return allocate(enriched(inputs))


def preview(inputs: Inputs, n: int = 20) -> DataFrame:
    """A first look at the silver table: ``n`` of its rows, in no defined order.

    No join of the build loses rows, so ``n`` rows of each feed are enough. Only their client groups are allocated.
    """
    few = replace(inputs, feed_a=inputs.feed_a.limit(n), feed_b=inputs.feed_b.limit(n))
    shown = enriched(few).limit(n).checkpoint()
    groups = [r.ClientGroup for r in shown.select("ClientGroup").distinct().collect()]
    same = F.col("ClientGroup").isin([g for g in groups if g is not None])
    among = enriched(inputs).where(same | F.col("ClientGroup").isNull() if None in groups else same)
    return capped_allocation(shown, among=among).select(*SILVER_COLUMNS)


def _rows_by_rate_key(feed: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """How many rows of a raw feed have each currency and snapshot date; only distinct texts are parsed."""
    keys = [f for f in fields if f.target in ("OriginalCurrency", "SnapshotDate")]
    return feed.groupBy(*[f.source for f in keys]).agg(F.count("*").alias("rows")).select(*[f.column() for f in keys], "rows")


def stage_counts(inputs: Inputs, enriched_rows: DataFrame | None = None) -> DataFrame:
    """Rows after each stage of the build, which expose lost rows and joins that multiply them.

    The feeds' own counts come from the file footers, and rates are joined to row counts instead of rows.
    ``enriched_rows`` saves the flag join where the enriched rows are stored already.
    """
    a, b = inputs.feed_a.count(), inputs.feed_b.count()
    keys = _rows_by_rate_key(inputs.feed_a, FEED_A_FIELDS).unionByName(_rows_by_rate_key(inputs.feed_b, FEED_B_FIELDS))
    rated = dated_rate_join(keys, inputs.rates).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    flagged = (enriched(inputs, keyed=False) if enriched_rows is None else enriched_rows).count()
    # The size band is a column rule and keeps every row of the flag join.
    counts = [a, b, a + b, rated, flagged, flagged]
    return inputs.feed_a.sparkSession.createDataFrame(list(zip(STAGES, counts)), "stage string, rows bigint")


def stage_enriched(store: TableStore, inputs: Inputs) -> DataFrame:
    """Write the keyed enriched rows once as a staging table and read them back."""
    version = store.write(enriched(inputs), STAGING_LAYER, "silver_enriched")
    return store.read(STAGING_LAYER, "silver_enriched", version)


def stage_amounts(store: TableStore, inputs: Inputs) -> DataFrame:
    """The keyed enriched rows, stored with only the columns that running totals and allocations are made from."""
    rows = enriched(inputs).select("ClientGroup", "ClientSecuredIND", "ClientNumber", "AmountEUR", "_rowkey")
    return store.read(STAGING_LAYER, "silver_amounts", store.write(rows, STAGING_LAYER, "silver_amounts"))


def _flags_by_client(inputs: Inputs) -> DataFrame:
    """Per client number ``_flags``: its secured flags with the days ``since`` and ``until`` between which each holds.

    Flags without a history have no days and always hold.
    """
    always = F.lit(None).cast("date")
    if inputs.flag_history is None:
        flags = distinct_flags(inputs.flags).where("ClientNumber is not null")
        entries = flags.select(F.col("ClientNumber").cast("long").alias("_client"), decode_flag("ClientSecuredInd").alias("flag"), always.alias("since"), always.alias("until"))
    else:
        entries = flag_periods(inputs.flag_history).select("_client", F.col("ClientSecuredIND").alias("flag"), F.col("_from").alias("since"), F.col("_to").alias("until"))
    return entries.groupBy("_client").agg(F.collect_list(F.struct("flag", "since", "until")).alias("_flags"))


def _held(entry: Column) -> Column:
    """Whether a flag of :func:`_flags_by_client` holds on the row's snapshot date."""
    date = F.col("SnapshotDate")
    return F.coalesce(date >= entry.since, entry.since.isNull()) & F.coalesce(date < entry.until, entry.until.isNull())


def _client_ties(store: TableStore, inputs: Inputs) -> DataFrame:
    """For each client group and client number of the feeds, the client's flags and the running sums of secured amounts.

    The sums are stored before they are added up, as they are read several times.
    """
    keys, parts = ["ClientGroup", "ClientNumber"], ["_tie_sum", "_tie_huge", "_tie_cnt"]
    dated = [] if inputs.flag_history is None else ["SnapshotDate"]
    amounts = _hash_keys(converted(inputs, keyed=True))
    sums = tie_sums(amounts, ["ClientGroup", *dated], "ClientNumber", "AmountEUR", [F.min("_rowkey").alias("_first_rk")])
    flagged = sums.join(_flags_by_client(inputs), F.col("ClientNumber").cast("long") == F.col("_client"), "left")
    secured = F.coalesce(F.exists("_flags", lambda f: (_held(f) if dated else F.lit(True)) & F.coalesce(f.flag, F.lit(False))), F.lit(False))
    ties = flagged.select(*keys, "_flags", *[F.when(secured, F.col(c)).alias(c) for c in (*parts, "_first_rk")])
    if dated:
        added = [F.sum(c).cast(ties.schema[c].dataType).alias(c) for c in parts]
        ties = ties.groupBy(*keys).agg(F.first("_flags").alias("_flags"), *added, F.min("_first_rk").alias("_first_rk"))
    ties = store.read(STAGING_LAYER, "client_ties", store.write(ties, STAGING_LAYER, "client_ties"))
    running = running_ties(ties.where("_first_rk is not null").drop("_flags"), keys[:1], keys[1])
    return attach_ties(ties.select(*keys, "_flags"), running.drop("_tie_sum", "_tie_cnt"), keys)


def staged_silver(store: TableStore, inputs: Inputs, keep: Sequence[str] = ()) -> DataFrame:
    """The silver table, lazy once the sums of each client are stored; ``keep`` may name ``_rowkey`` and ``_src``.

    Rows are shuffled with their rates, which compress better than the amounts in euros.
    """
    rows = _hash_keys(dated_rate_join(conformed_union(inputs, keyed=True), inputs.rates, keep_rate_id=True))
    priced = attach_ties(rows, _client_ties(store, inputs), ["ClientGroup", "ClientNumber"]).withColumn("AmountEUR", convert_amount())
    held = F.col("_flags") if inputs.flag_history is None else F.filter("_flags", _held)
    flagged = priced.select("*", F.explode_outer(held.flag).alias("ClientSecuredIND"))
    share = F.when(F.col("ClientSecuredIND"), row_share("AmountEUR", "_rowkey")).otherwise(F.lit(0.0))
    return size_band(flagged).withColumn("SecuredAmount", share).select(*SILVER_COLUMNS, *keep)


@dataclass
class SilverRun:
    store: TableStore
    silver_version: int
    export_version: int

    def table(self) -> DataFrame:
        return self.store.read(SILVER_LAYER, SILVER_TABLE, self.silver_version)


def publish_silver(store: TableStore, inputs: Inputs, export: bool = True) -> SilverRun:
    """Build and commit the silver table, export it as headed CSV and store the rows of each stage.

    The counts go to the table ``audit.silver_stage_counts``. The allocation keeps every row, so the
    last ones are counted in the stored table.
    """
    version = store.write(staged_silver(store, inputs), SILVER_LAYER, SILVER_TABLE)
    store.write(stage_counts(inputs, store.read(SILVER_LAYER, SILVER_TABLE, version)), AUDIT_LAYER, "silver_stage_counts")
    export_version = 0
    if export:
        export_version = export_csv(store, store.read(SILVER_LAYER, SILVER_TABLE, version), EXPORT_LAYER, "silver_final")
    return SilverRun(store, version, export_version)


def publish_from_bronze(store: TableStore, inputs: Inputs, export: bool = True) -> SilverRun:
    """Replace the bronze tables by ``inputs``, whatever files those come from, build silver from the
    stored tables, and name all five in SQL: ``bronze.Source1`` and so on, and ``silver.Final``."""
    load_bronze(store, inputs)
    run = publish_silver(store, replace(read_bronze(store), flag_history=inputs.flag_history), export)
    for name in BRONZE_TABLES:
        store.name_in_sql(BRONZE_LAYER, name)
    store.name_in_sql(SILVER_LAYER, SILVER_TABLE, run.silver_version)
    return run
