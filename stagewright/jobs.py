"""Registry of jobs by name. Each takes a session, a warehouse directory and optional `Settings`."""

from stagewright.plans.accounts.checks import (
    account_integrity_check,
    account_snapshot_diff,
    orphan_accounts,
)
from stagewright.plans.accounts.master import account_master
from stagewright.plans.accounts.roles import (
    account_hierarchy,
    account_role_repair,
    chain_levels_unbounded,
    role_transitions,
)
from stagewright.plans.accounts.staging import (
    account_append_new,
    account_partial_upsert,
    settlement_flag,
)
from stagewright.plans.accounts.structure import (
    account_ancestors,
    account_roots,
    hierarchy_cycles,
    hierarchy_fee_rollup,
    linked_account_groups,
)
from stagewright.plans.documents.text import (
    document_account_index,
    document_pages,
    document_text,
)
from stagewright.plans.documents.upload import folder_upload
from stagewright.plans.exchange.extracts import query_source_extract, row_json_dump
from stagewright.plans.exchange.scripts import sql_script_export
from stagewright.plans.exchange.statements import (
    batched_export,
    dimension_refresh,
    fee_change_export,
)
from stagewright.plans.fees.archive import fee_load_archive
from stagewright.plans.fees.categories import (
    fee_categorise,
    fee_category_audit,
    fee_category_backfill,
    fee_category_rollup,
    fee_lookup_enrich,
)
from stagewright.plans.fees.checks import (
    fee_amount_outliers,
    fee_merge_conflicts,
    fee_reconciliation,
    late_arrival_profile,
    missing_fee_periods,
)
from stagewright.plans.fees.estimates import (
    approx_active_accounts,
    approx_fee_quantiles,
    approx_heavy_accounts,
    approx_staged_key_screen,
    fee_audit_sample,
)
from stagewright.plans.fees.files import fee_file_ingest, fee_files_to_stage
from stagewright.plans.fees.loads import (
    fee_catch_up_load,
    fee_incremental_load,
    first_staged_match,
)
from stagewright.plans.fees.repair import fee_stage_repair
from stagewright.plans.fees.rollback import fee_load_rollback
from stagewright.plans.fees.statements import account_fee_statements
from stagewright.plans.merchants.performance import (
    merchant_performance,
    top_chargeback_merchants,
)
from stagewright.plans.merchants.portfolios import manager_portfolio
from stagewright.plans.merchants.rate_changes import (
    merchant_rate_change,
    rate_change_impact,
)
from stagewright.plans.models.closure_risk import account_closure_risk
from stagewright.plans.models.fee_families import fee_category_suggest
from stagewright.plans.models.profit_forecast import pnl_forecast
from stagewright.plans.models.segments import merchant_segments
from stagewright.plans.profit.history import (
    pnl_history,
    pnl_restatements,
    pnl_version_history,
)
from stagewright.plans.profit.reports import pnl_as_of, pnl_trailing_year
from stagewright.plans.quality.audits import load_file_audit, table_key_audit
from stagewright.plans.quality.errors import (
    error_row_quarantine,
    validation_error_report,
)
from stagewright.plans.quality.profiles import warehouse_column_profile
from stagewright.plans.rates.checks import service_rate_check
from stagewright.plans.rates.pricing import (
    interchange_rates,
    merchant_margin,
    pence_rates,
)
from stagewright.plans.rates.tariffs import (
    missing_rates,
    rate_outlier_tagging,
    tariff_membership,
)
from stagewright.plans.runs.daily import daily_curation_run
from stagewright.plans.runs.rates import rates_curation_run
from stagewright.streaming.deduplicate import stream_fee_deduplicate
from stagewright.streaming.files import stream_file_ingest
from stagewright.streaming.intake import stream_landing_intake
from stagewright.streaming.merges import (
    stream_fee_merge,
    stream_pnl_history,
    stream_rate_change,
)
from stagewright.streaming.monitors import stream_error_monitor, stream_load_sessions

_ALL_JOBS = (
    account_snapshot_diff,
    account_integrity_check,
    orphan_accounts,
    account_master,
    account_hierarchy,
    account_role_repair,
    chain_levels_unbounded,
    role_transitions,
    settlement_flag,
    account_partial_upsert,
    account_append_new,
    account_ancestors,
    account_roots,
    hierarchy_cycles,
    hierarchy_fee_rollup,
    linked_account_groups,
    document_text,
    document_pages,
    document_account_index,
    folder_upload,
    query_source_extract,
    row_json_dump,
    dimension_refresh,
    batched_export,
    fee_change_export,
    sql_script_export,
    fee_categorise,
    fee_category_backfill,
    fee_lookup_enrich,
    fee_category_audit,
    fee_category_rollup,
    fee_merge_conflicts,
    fee_reconciliation,
    late_arrival_profile,
    missing_fee_periods,
    fee_amount_outliers,
    approx_active_accounts,
    approx_fee_quantiles,
    approx_heavy_accounts,
    approx_staged_key_screen,
    fee_audit_sample,
    fee_file_ingest,
    fee_files_to_stage,
    fee_incremental_load,
    fee_catch_up_load,
    fee_load_archive,
    first_staged_match,
    fee_stage_repair,
    fee_load_rollback,
    account_fee_statements,
    merchant_performance,
    top_chargeback_merchants,
    manager_portfolio,
    merchant_rate_change,
    rate_change_impact,
    account_closure_risk,
    fee_category_suggest,
    pnl_forecast,
    merchant_segments,
    pnl_history,
    pnl_restatements,
    pnl_version_history,
    pnl_trailing_year,
    pnl_as_of,
    table_key_audit,
    load_file_audit,
    validation_error_report,
    error_row_quarantine,
    warehouse_column_profile,
    service_rate_check,
    interchange_rates,
    pence_rates,
    merchant_margin,
    tariff_membership,
    missing_rates,
    rate_outlier_tagging,
    daily_curation_run,
    rates_curation_run,
    stream_fee_deduplicate,
    stream_file_ingest,
    stream_landing_intake,
    stream_fee_merge,
    stream_pnl_history,
    stream_rate_change,
    stream_error_monitor,
    stream_load_sessions,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
