"""Every job with a fixed result equals its DuckDB statement on the odd and sf0.01 inputs."""

import pytest

from refinery import jobs
from refinery.sql import STATEMENTS
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

JOBS = {
    "bronze_load": jobs.bronze_load,
    "bronze_feed_a": jobs.bronze_feed_a,
    "bronze_feed_b": jobs.bronze_feed_b,
    "bronze_exchange_rates": jobs.bronze_exchange_rates,
    "bronze_client_secured": jobs.bronze_client_secured,
    "silver_stage_counts": jobs.silver_stage_counts,
    "date_shape_flag": jobs.date_shape_flag,
    "date_repair": jobs.date_repair,
    "feed_typed_cast": jobs.feed_typed_cast,
    "initial_code": jobs.initial_code,
    "conform_feed_a": jobs.conform_feed_a,
    "conform_feed_b": jobs.conform_feed_b,
    "union_feeds": jobs.conformed_rows,
    "decode_flag": jobs.decoded_flags,
    "size_band": jobs.banded_rows,
    "dated_rate_join": jobs.rate_joined_rows,
    "currency_convert": jobs.converted_rows,
    "flag_lookup": jobs.flagged_rows,
    "running_total": jobs.running_total,
    "secured_by_client": jobs.secured_by_client,
    "allocation_check": jobs.allocation_check,
    "report_client_secured_amount": jobs.report_client_secured_amount,
    "report_size_m_count": jobs.report_size_m_count,
    "report_source_eur_total": jobs.report_source_eur_total,
    "report_unsecured_total": jobs.report_unsecured_total,
    "size_band_counts": jobs.size_band_counts,
    "eur_total_by_source": jobs.eur_total_by_source,
    "original_total_by_flag": jobs.original_total_by_flag,
    "group_exposure_summary": jobs.group_exposure_summary,
    "capped_groups": jobs.capped_groups,
    "snapshot_exposure_totals": jobs.snapshot_exposure_totals,
    "client_snapshot_changes": jobs.client_snapshot_changes,
    "latest_client_snapshot": jobs.latest_client_snapshot,
    "clients_in_both_feeds": jobs.clients_in_both_feeds,
    "group_client_counts": jobs.group_client_counts,
    "top_groups_by_eur": jobs.top_groups_by_eur,
    "top_clients_per_group": jobs.top_clients_per_group,
    "onboarding_cohorts": jobs.onboarding_cohorts,
    "country_exposure": jobs.country_exposure,
    "loan_discount_mix": jobs.loan_discount_mix,
    "group_headroom_by_snapshot": jobs.group_headroom_by_snapshot,
    "client_flag_conflicts_in_silver": jobs.client_flag_conflicts_in_silver,
    "rate_gap_fill_preview": jobs.rate_gap_fill_preview,
    "exposure_movement": jobs.exposure_movement,
    "bronze_silver_reconciliation": jobs.bronze_silver_reconciliation,
    "unconverted_amounts": jobs.unconverted_amounts,
    "rate_key_duplicates": jobs.rate_key_duplicates,
    "conflicting_secured_flags": jobs.conflicting_secured_flags,
    "unmatched_clients": jobs.unmatched_clients,
    "orphan_flags": jobs.orphan_flags,
    "client_master": jobs.client_master,
    "secured_flag_changes": jobs.secured_flag_changes,
    "feed_b_repeats": jobs.feed_b_repeats,
}


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, folders, name, folder_name):
    folder = folders[folder_name]
    cols, got = spark_rows(JOBS[name](spark, folder))
    want_cols, want = duckdb_rows(folder, STATEMENTS[name])
    assert cols == want_cols
    assert_same_rows(got, want, f"{name}@{folder_name}")
