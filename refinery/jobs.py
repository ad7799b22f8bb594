"""Ready-made jobs. Each takes a Spark session and the folder holding one delivery of the
four raw inputs (``source1``, ``source2``, ``exchange_rates``, ``client_secured_ind`` as
Parquet) and returns a DataFrame.

Jobs that store tables write them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), in a warehouse named after the input folder, so a rerun on the
same inputs replaces the tables it wrote before.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators import audits, clients, estimates, quality, reports
from refinery.operators.allocate import capped_allocation as capped_allocation_op
from refinery.operators.allocate import client_shares, client_sums
from refinery.operators.allocate import running_total as running_total_op
from refinery.operators.conform import CONFORMED_COLUMNS, FEED_A_FIELDS, FEED_B_FIELDS, typed_casts
from refinery.operators.enrich import dated_rate_join, decode_flag, flag_lookup, size_band
from refinery.functions import initial
from refinery.plans import bronze, silver
from refinery.sources.feeds import FEED_B_SCHEMA, Inputs, input_specs, read_flag_history, read_inputs
from refinery.sources.storage import TableStore, read_csv_export, shared_root


def warehouse(spark: SparkSession, folder: str) -> TableStore:
    """The table store for one input folder, under the shared checkpoint folder."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, shared_root(spark, "refinery", f"warehouse-{tag}"))


def _feeds(spark, folder):
    i = read_inputs(spark, folder)
    return {"source1": i.feed_a, "source2": i.feed_b}


def _staged_amounts(spark, folder) -> DataFrame:
    return silver.stage_amounts(warehouse(spark, folder), read_inputs(spark, folder))


def _enriched(spark, folder) -> DataFrame:
    return silver.enriched(read_inputs(spark, folder), keyed=False)


def _client_shares(spark, folder) -> DataFrame:
    return client_shares(client_sums(_enriched(spark, folder)))


# ---- bronze layer -------------------------------------------------------------------------


def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four inputs into the bronze layer; one row per table with its stored rows."""
    return bronze.load_bronze(warehouse(spark, folder), read_inputs(spark, folder))


def _bronze_table(spark, folder, name) -> DataFrame:
    store = warehouse(spark, folder)
    frame = bronze.bronze_frames(read_inputs(spark, folder))[name]
    version = store.write(frame, bronze.BRONZE_LAYER, name)
    return store.read(bronze.BRONZE_LAYER, name, version)


def bronze_feed_a(spark: SparkSession, folder: str) -> DataFrame:
    return _bronze_table(spark, folder, "Source1")


def bronze_feed_b(spark: SparkSession, folder: str) -> DataFrame:
    return _bronze_table(spark, folder, "Source2")


def bronze_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    return _bronze_table(spark, folder, "Exchange_Rates")


def bronze_client_secured(spark: SparkSession, folder: str) -> DataFrame:
    return _bronze_table(spark, folder, "Client_Secured_Ind")


def bronze_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the delivered columns, load the bronze tables, check their schemas and list their columns."""
    store = warehouse(spark, folder)
    bronze.check_delivered_columns(spark, input_specs(folder))
    bronze.load_bronze(store, read_inputs(spark, folder))
    return bronze.check_bronze_schemas(store)


# ---- silver build -------------------------------------------------------------------------


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and export the silver table; return the stored rows."""
    return silver.publish_silver(warehouse(spark, folder), read_inputs(spark, folder)).table()


def silver_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return silver.stage_counts(read_inputs(spark, folder))


def silver_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the silver table as headed CSV and read the export back with the silver types."""
    store = warehouse(spark, folder)
    run = silver.publish_silver(store, read_inputs(spark, folder))
    schema = run.table().schema
    return read_csv_export(store, silver.EXPORT_LAYER, "silver_final", schema, version=run.export_version)


def silver_preview(spark: SparkSession, folder: str) -> DataFrame:
    return silver.preview(read_inputs(spark, folder))


# ---- steps of the build -------------------------------------------------------------------


def date_shape_flag(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return quality.date_shape_rows(f["source1"]).unionByName(quality.date_shape_rows(f["source2"]))


def date_repair(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return quality.date_repair_rows(f["source1"]).unionByName(quality.date_repair_rows(f["source2"]))


def feed_typed_cast(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return typed_casts(f["source1"], FEED_A_FIELDS).unionByName(typed_casts(f["source2"], FEED_B_FIELDS))


def initial_code(spark: SparkSession, folder: str) -> DataFrame:
    a = read_inputs(spark, folder).feed_a
    return a.select("row_id", initial("EligibleForDiscount").alias("DiscountCheck"))


def conform_feed_a(spark: SparkSession, folder: str) -> DataFrame:
    return silver.conformed_feed_a(read_inputs(spark, folder))


def conform_feed_b(spark: SparkSession, folder: str) -> DataFrame:
    return silver.conformed_feed_b(read_inputs(spark, folder))


def conformed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return silver.conformed_union(read_inputs(spark, folder))


def decoded_flags(spark: SparkSession, folder: str) -> DataFrame:
    flags = read_inputs(spark, folder).flags
    return flags.select("ClientNumber", decode_flag("ClientSecuredInd").alias("ClientSecuredIND"))


def banded_rows(spark: SparkSession, folder: str) -> DataFrame:
    u = silver.conformed_union(read_inputs(spark, folder))
    return size_band(u).select("NumberOfEmployees", "EnterprizeSize")


def rate_joined_rows(spark: SparkSession, folder: str) -> DataFrame:
    i = read_inputs(spark, folder)
    return dated_rate_join(silver.conformed_union(i), i.rates).select(*CONFORMED_COLUMNS, "ExchangeRate")


def converted_rows(spark: SparkSession, folder: str) -> DataFrame:
    return silver.converted(read_inputs(spark, folder)).select(*CONFORMED_COLUMNS, "AmountEUR")


def flagged_rows(spark: SparkSession, folder: str) -> DataFrame:
    i = read_inputs(spark, folder)
    return flag_lookup(silver.conformed_union(i), i.flags).select(*CONFORMED_COLUMNS, "ClientSecuredIND")


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    out = running_total_op(_staged_amounts(spark, folder))
    return out.select("ClientGroup", "ClientSecuredIND", "ClientNumber", "AmountEUR", "running_total", "headroom")


def previous_headroom(spark: SparkSession, folder: str) -> DataFrame:
    out = running_total_op(_staged_amounts(spark, folder))
    return out.select("ClientGroup", "ClientSecuredIND", "ClientNumber", "AmountEUR", "headroom", "previous_headroom")


def capped_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return capped_allocation_op(_staged_amounts(spark, folder)).select("ClientGroup", "ClientSecuredIND", "ClientNumber", "AmountEUR", "SecuredAmount")


# ---- reports on the silver table ----------------------------------------------------------


def report_client_secured_amount(spark: SparkSession, folder: str) -> DataFrame:
    """The secured amounts of client 6991, allocated within its groups up to its own number only."""
    store, client = warehouse(spark, folder), 6991
    rows = silver.enriched(read_inputs(spark, folder)).where(F.coalesce(F.col("ClientNumber") <= client, F.lit(True)))
    groups = rows.where(F.col("ClientNumber") == client).select(F.col("ClientGroup").alias("_g")).distinct()
    needed = rows.join(groups, rows["ClientGroup"].eqNullSafe(groups["_g"]), "left_semi")
    staged = store.read("staging", "rows_of_client", store.write(needed, "staging", "rows_of_client"))
    return reports.client_secured_amount(silver.allocate(staged), client)


def report_size_m_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_in_band(_enriched(spark, folder), "M")


def report_source_eur_total(spark: SparkSession, folder: str) -> DataFrame:
    return reports.source_eur_total(_enriched(spark, folder), "Source2")


def report_unsecured_total(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unsecured_original_total(_enriched(spark, folder))


def size_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.size_band_counts(_enriched(spark, folder))


def eur_total_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return reports.eur_total_by_source(_enriched(spark, folder))


def original_total_by_flag(spark: SparkSession, folder: str) -> DataFrame:
    return reports.original_total_by_flag(_enriched(spark, folder))


def group_exposure_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.group_exposure_summary(_client_shares(spark, folder))


def capped_groups(spark: SparkSession, folder: str) -> DataFrame:
    return reports.capped_groups(_enriched(spark, folder))


def secured_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return reports.secured_by_client(_client_shares(spark, folder))


def allocation_check(spark: SparkSession, folder: str) -> DataFrame:
    """The cap law per group; fails when a group without negative amounts breaks it."""
    store = warehouse(spark, folder)
    checked = reports.allocation_check(silver.capped_allocation(_staged_amounts(spark, folder)))
    version = store.write(checked, "audit", "allocation_check")
    result = store.read("audit", "allocation_check", version)
    broken = result.where(F.col("holds") == F.lit(False)).limit(5).collect()
    if broken:
        raise AssertionError(f"capped allocation breaks the cap law for groups {[r['ClientGroup'] for r in broken]}")
    return result


def snapshot_exposure_totals(spark: SparkSession, folder: str) -> DataFrame:
    i = read_inputs(spark, folder)
    return reports.snapshot_exposure_totals(silver.converted(i), i.flags)


def client_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_snapshot_changes(silver.converted(read_inputs(spark, folder)))


def latest_client_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_client_snapshot(silver.conformed_union(read_inputs(spark, folder)))


def clients_in_both_feeds(spark: SparkSession, folder: str) -> DataFrame:
    i = read_inputs(spark, folder)
    return reports.clients_in_both_feeds(silver.conformed_feed_a(i), silver.conformed_feed_b(i))


def group_client_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.group_client_counts(silver.conformed_union(read_inputs(spark, folder)))


def _stored(spark, folder, df, name) -> DataFrame:
    """Write an intermediate result once so that later steps read identical values."""
    store = warehouse(spark, folder)
    version = store.write(df, "work", name)
    return store.read("work", name, version)


def top_groups_by_eur(spark: SparkSession, folder: str) -> DataFrame:
    totals = _stored(spark, folder, reports.eur_by_group(silver.converted(read_inputs(spark, folder))), "eur_by_group")
    return reports.top_with_ties(totals, "eur_total", 10)


def top_clients_per_group(spark: SparkSession, folder: str) -> DataFrame:
    totals = _stored(spark, folder, reports.eur_by_client(silver.converted(read_inputs(spark, folder))), "eur_by_client")
    return reports.top_with_ties(totals, "eur_total", 3, by=["ClientGroup"])


def onboarding_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.onboarding_cohorts(silver.conformed_union(read_inputs(spark, folder)))


def country_exposure(spark: SparkSession, folder: str) -> DataFrame:
    i = read_inputs(spark, folder)
    from refinery.operators.enrich import currency_convert

    return reports.country_exposure(currency_convert(silver.conformed_feed_a(i), i.rates))


def loan_discount_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.loan_discount_mix(silver.conformed_union(read_inputs(spark, folder)))


# ---- data quality -------------------------------------------------------------------------


def date_quality_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_quality(_feeds(spark, folder))


def cast_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cast_failures(_feeds(spark, folder))


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_profile(_feeds(spark, folder))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write rows with unparsable typed text to their own table and return that table."""
    f = _feeds(spark, folder)
    q = quality.quarantine(f["source1"], "source1", "row_id").unionByName(quality.quarantine(f["source2"], "source2"))
    store = warehouse(spark, folder)
    version = store.write(q, "quarantine", "feed_rows")
    return store.read("quarantine", "feed_rows", version)


def unconverted_amounts(spark: SparkSession, folder: str) -> DataFrame:
    i = read_inputs(spark, folder)
    return quality.unconverted_amounts(dated_rate_join(silver.conformed_union(i), i.rates))


def rate_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rate_key_duplicates(read_inputs(spark, folder).rates)


def conflicting_secured_flags(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_flags(read_inputs(spark, folder).flags)


def unmatched_clients(spark: SparkSession, folder: str) -> DataFrame:
    i = read_inputs(spark, folder)
    return quality.unmatched_clients(silver.conformed_union(i, keyed=True), i.flags)


def orphan_flags(spark: SparkSession, folder: str) -> DataFrame:
    i = read_inputs(spark, folder)
    return quality.orphan_flags(silver.conformed_union(i), i.flags)


def feed_b_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_rows(read_inputs(spark, folder).feed_b.select(*FEED_B_SCHEMA.fieldNames()))


# ---- what the rules do to the data, and what others would give --------------------------------


def group_headroom_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Cap headroom per client group and snapshot, if the cap applied to each snapshot alone."""
    return audits.snapshot_headroom(_enriched(spark, folder))


def client_flag_conflicts_in_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows that silver holds several times, as their client is both secured and not secured."""
    i = read_inputs(spark, folder)
    return audits.flag_conflicts(silver.converted(i), i.flags)


def rate_gap_fill_preview(spark: SparkSession, folder: str) -> DataFrame:
    """What carrying the last known rate forward would change, per currency and snapshot."""
    i = read_inputs(spark, folder)
    return audits.carried_rates(silver.conformed_union(i), i.rates)


def exposure_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure of clients that entered, left or changed between snapshots, per source."""
    return audits.exposure_movement(silver.converted(read_inputs(spark, folder)))


def client_group_history(spark: SparkSession, folder: str) -> DataFrame:
    """The client groups of each client over time, one row per unchanged period."""
    return audits.group_history(silver.conformed_union(read_inputs(spark, folder)))


def split_client_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Client groups written in several ways, each with a cap of its own, and the excess that gives."""
    return audits.split_groups(client_sums(_enriched(spark, folder)))


def bronze_silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Store bronze, build silver from it, and compare the two by their SQL names."""
    store = warehouse(spark, folder)
    silver.publish_from_bronze(store, read_inputs(spark, folder), export=False)
    feeds = Inputs(*[spark.table(f"bronze.{name}") for name in bronze.BRONZE_TABLES])
    return audits.reconciliation(silver.conformed_union(feeds), spark.table("silver.Final"))


# ---- clients over time --------------------------------------------------------------------


def client_master(spark: SparkSession, folder: str) -> DataFrame:
    """Write one master record per client of both feeds and return the stored table."""
    store = warehouse(spark, folder)
    version = store.write(clients.master_records(silver.conformed_union(read_inputs(spark, folder))), silver.SILVER_LAYER, "Client_Master")
    return store.read(silver.SILVER_LAYER, "Client_Master", version)


def secured_flag_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of clients' secured flags, whether recorded late, and the exposure first affected."""
    return clients.flag_changes(read_flag_history(spark, folder), silver.converted(read_inputs(spark, folder)))


def silver_dated_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and export silver with the flag that held on each row's snapshot date."""
    inputs = replace(read_inputs(spark, folder), flag_history=read_flag_history(spark, folder))
    return silver.publish_silver(warehouse(spark, folder), inputs).table()


# ---- estimates ----------------------------------------------------------------------------


def approx_distinct_clients_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_clients(silver.conformed_union(read_inputs(spark, folder)))


def amount_quantiles_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.amount_quantiles(silver.conformed_union(read_inputs(spark, folder)))


# ---- streaming ----------------------------------------------------------------------------


def _stream_root(spark, folder) -> str:
    return warehouse(spark, folder).root


def _streamed(spark: SparkSession, folder: str) -> TableStore:
    """A warehouse whose bronze feeds are filled by streams alone, so that no row arrives twice."""
    return TableStore(spark, f"{warehouse(spark, folder).root}-streamed")


def feed_a_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from refinery.streaming.feeds import ingest_feed

    return ingest_feed(spark, folder, "feed_a", _streamed(spark, folder))


def feed_b_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from refinery.streaming.feeds import ingest_feed

    return ingest_feed(spark, folder, "feed_b", _streamed(spark, folder))


def silver_stream_enrich(spark: SparkSession, folder: str) -> DataFrame:
    from refinery.streaming.feeds import enrich_to_table

    i = read_inputs(spark, folder)
    return enrich_to_table(spark, folder, i.rates, i.flags, _stream_root(spark, folder))


def stream_snapshot_totals(spark: SparkSession, folder: str) -> DataFrame:
    from refinery.streaming.feeds import snapshot_totals

    return snapshot_totals(spark, folder, read_inputs(spark, folder).rates, warehouse(spark, folder))


def stream_unconverted_rows(spark: SparkSession, folder: str) -> DataFrame:
    from refinery.streaming.feeds import unconverted_to_table

    return unconverted_to_table(spark, folder, read_inputs(spark, folder).rates, _stream_root(spark, folder))


def stream_group_allocation(spark: SparkSession, folder: str) -> DataFrame:
    from refinery.streaming.feeds import group_allocation

    i = read_inputs(spark, folder)
    return group_allocation(spark, folder, i.rates, i.flags, warehouse(spark, folder))


# ---- refresh and history ------------------------------------------------------------------


def silver_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from the rows before July 2025, merge the rest, and return the merged table."""
    from refinery.plans.incremental import read_silver, refresh_in_two_steps

    store = warehouse(spark, folder)
    _, version = refresh_in_two_steps(store, read_inputs(spark, folder))
    return read_silver(store, version)


def silver_table_history(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the silver table, audit both new versions, and return the audits stored so far."""
    from refinery.plans.incremental import audit_version, refresh_in_two_steps, version_audits

    store = warehouse(spark, folder)
    built, merged = refresh_in_two_steps(store, read_inputs(spark, folder))
    audit_version(store, built)
    audit_version(store, merged, base=built)
    return version_audits(store)
