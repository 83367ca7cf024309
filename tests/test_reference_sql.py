"""Every job that has reference SQL returns exactly the rows DuckDB computes from it."""

import os

import pytest

from ledgerloom import jobs
from ledgerloom.plans import reference_sql as ref

from .helpers import assert_same_rows, duck

CASES = {
    "stg_customer": (jobs.stg_customer, ref.STG_CUSTOMER_SQL),
    "stg_branch": (jobs.stg_branch, ref.STG_BRANCH_SQL),
    "stg_product": (jobs.stg_product, ref.STG_PRODUCT_SQL),
    "stg_account": (jobs.stg_account, ref.STG_ACCOUNT_SQL),
    "stg_card": (jobs.stg_card, ref.STG_CARD_SQL),
    "stg_transactions": (jobs.stg_transactions, ref.STG_TRANSACTIONS_SQL),
    "dim_customer": (jobs.dim_customer, ref.DIM_CUSTOMER_SQL),
    "dim_branch": (jobs.dim_branch, ref.DIM_BRANCH_SQL),
    "dim_product": (jobs.dim_product, ref.DIM_PRODUCT_SQL),
    "dim_account": (jobs.dim_account, ref.DIM_ACCOUNT_SQL),
    "dim_card": (jobs.dim_card, ref.DIM_CARD_SQL),
    "fct_account_balance": (jobs.fct_account_balance, ref.FCT_ACCOUNT_BALANCE_SQL),
    "fct_transactions": (jobs.fct_transactions, ref.FCT_TRANSACTIONS_SQL),
    "balance_star": (jobs.balance_star, ref.BALANCE_STAR_SQL),
    "geo_rollup": (jobs.geo_rollup, ref.GEO_ROLLUP_SQL),
    "product_stats": (jobs.product_stats, ref.PRODUCT_STATS_SQL),
    "kpi_account": (jobs.kpi_account, ref.KPI_ACCOUNT_SQL),
    "kpi_transactions": (jobs.kpi_transactions, ref.KPI_TRANSACTIONS_SQL),
    "kpi_summary": (jobs.kpi_summary, ref.KPI_SUMMARY_SQL),
    "kpi_casa_ratio": (jobs.kpi_casa_ratio, ref.KPI_SQL["CASA_RATIO"]),
    "kpi_total_deposits": (jobs.kpi_total_deposits, ref.KPI_SQL["TOTAL_DEPOSITS"]),
    "kpi_loan_portfolio": (jobs.kpi_loan_portfolio, ref.KPI_SQL["LOAN_PORTFOLIO"]),
    "kpi_loan_to_deposit": (jobs.kpi_loan_to_deposit, ref.KPI_SQL["LOAN_TO_DEPOSIT_RATIO"]),
    "kpi_active_accounts": (jobs.kpi_active_accounts, ref.KPI_SQL["ACTIVE_ACCOUNTS"]),
    "kpi_avg_deposit_balance": (jobs.kpi_avg_deposit_balance, ref.KPI_SQL["AVG_DEPOSIT_BALANCE"]),
    "kpi_closure_rate": (jobs.kpi_closure_rate, ref.KPI_SQL["ACCOUNT_CLOSURE_RATE"]),
    "kpi_accounts_per_customer": (jobs.kpi_accounts_per_customer, ref.KPI_SQL["ACCOUNTS_PER_CUSTOMER"]),
    "kpi_card_penetration": (jobs.kpi_card_penetration, ref.KPI_SQL["CARD_PENETRATION"]),
    "kpi_txn_count": (jobs.kpi_txn_count, ref.KPI_SQL["TXN_COUNT"]),
    "kpi_txn_value": (jobs.kpi_txn_value, ref.KPI_SQL["TXN_VALUE"]),
    "kpi_net_cash_flow": (jobs.kpi_net_cash_flow, ref.KPI_SQL["NET_CASH_FLOW"]),
    "kpi_lookup": (jobs.kpi_lookup, ref.KPI_LOOKUP_SQL),
    "incr_high_water": (jobs.incr_high_water, ref.INCR_HIGH_WATER_SQL),
    "incr_merge": (jobs.incr_merge, ref.INCR_MERGE_SQL),
    "incr_schema_sync": (jobs.incr_schema_sync, ref.INCR_SCHEMA_SYNC_SQL),
    "incr_lookback": (jobs.incr_lookback, ref.INCR_LOOKBACK_SQL),
    "incr_append": (jobs.incr_append, ref.INCR_APPEND_SQL),
    "incr_full_refresh": (jobs.incr_full_refresh, ref.INCR_FULL_REFRESH_SQL),
    "scd2_snapshot": (jobs.scd2_snapshot, ref.SCD2_SNAPSHOT_SQL),
    "account_history": (jobs.account_history, ref.ACCOUNT_HISTORY_SQL),
    "warehouse_full_build": (jobs.warehouse_full_build, ref.WAREHOUSE_FULL_BUILD_SQL),
    "warehouse_incremental_run": (jobs.warehouse_incremental_run, ref.WAREHOUSE_INCREMENTAL_RUN_SQL),
    "dq_unique": (jobs.dq_unique, ref.DQ_UNIQUE_SQL),
    "dq_not_null": (jobs.dq_not_null, ref.DQ_NOT_NULL_SQL),
    "dq_accepted_values": (jobs.dq_accepted_values, ref.DQ_ACCEPTED_VALUES_SQL),
    "dq_relationships": (jobs.dq_relationships, ref.DQ_RELATIONSHIPS_SQL),
    "dq_scheme_matches_product": (jobs.dq_scheme_matches_product, ref.DQ_SCHEME_MATCHES_PRODUCT_SQL),
    "dq_accounts_reconcile": (jobs.dq_accounts_reconcile, ref.DQ_ACCOUNTS_RECONCILE_SQL),
    "dq_transactions_reconcile": (jobs.dq_transactions_reconcile, ref.DQ_TRANSACTIONS_RECONCILE_SQL),
    "dq_no_negative_balance": (jobs.dq_no_negative_balance, ref.DQ_NO_NEGATIVE_BALANCE_SQL),
    "dq_fx_positive": (jobs.dq_fx_positive, ref.DQ_FX_POSITIVE_SQL),
    "dq_fx_coverage": (jobs.dq_fx_coverage, ref.DQ_FX_COVERAGE_SQL),
    "dq_converted_not_null": (jobs.dq_converted_not_null, ref.DQ_CONVERTED_NOT_NULL_SQL),
    "dq_deposits_reconcile": (jobs.dq_deposits_reconcile, ref.DQ_DEPOSITS_RECONCILE_SQL),
    "dq_casa_bounds": (jobs.dq_casa_bounds, ref.DQ_CASA_BOUNDS_SQL),
    "dq_all_kpis_present": (jobs.dq_all_kpis_present, ref.DQ_ALL_KPIS_PRESENT_SQL),
    "dq_bronze_checks": (jobs.dq_bronze_checks, ref.DQ_BRONZE_CHECKS_SQL),
    "point_in_time_balances": (jobs.point_in_time_balances, ref.POINT_IN_TIME_BALANCES_SQL),
    "branch_monthly_cash_flow": (jobs.branch_monthly_cash_flow, ref.BRANCH_MONTHLY_CASH_FLOW_SQL),
    "customer_portfolio": (jobs.customer_portfolio, ref.CUSTOMER_PORTFOLIO_SQL),
    "currency_exposure": (jobs.currency_exposure, ref.CURRENCY_EXPOSURE_SQL),
    "account_statements": (jobs.account_statements, ref.ACCOUNT_STATEMENTS_SQL),
    "interbranch_settlement": (jobs.interbranch_settlement, ref.INTERBRANCH_SETTLEMENT_SQL),
    "balance_trend": (jobs.balance_trend, ref.BALANCE_TREND_SQL),
    "split_cash_deposits": (jobs.split_cash_deposits, ref.SPLIT_CASH_DEPOSITS_SQL),
    "closed_month_ledger": (jobs.closed_month_ledger, ref.CLOSED_MONTH_LEDGER_SQL),
    "lookback_coverage": (jobs.lookback_coverage, ref.LOOKBACK_COVERAGE_SQL),
    "staging_repair": (jobs.staging_repair, ref.STAGING_REPAIR_SQL),
    "account_rejects": (jobs.account_rejects, ref.ACCOUNT_REJECTS_SQL),
    "transaction_rejects": (jobs.transaction_rejects, ref.TRANSACTION_REJECTS_SQL),
    "bronze_load": (jobs.bronze_load, ref.ROW_COUNTS_SQL),
    "source_scan": (jobs.source_scan, ref.SOURCE_SCAN_SQL),
    "seed_fx_rates": (jobs.seed_fx_rates, ref.SEED_FX_RATES_SQL),
    "materialize": (jobs.materialize, ref.STG_CUSTOMER_SQL),
    "row_counts": (jobs.row_counts_job, ref.ROW_COUNTS_SQL),
    "lookup": (jobs.transaction_lookup, ref.TRANSACTION_LOOKUP_SQL),
    "scheme_consistency": (jobs.scheme_consistency, ref.SCHEME_CONSISTENCY_SQL),
    "drop_orphans": (jobs.drop_orphans, ref.DROP_ORPHANS_SQL),
    "fx_convert": (jobs.fx_convert, ref.FX_CONVERT_SQL),
    "missing_keys": (jobs.missing_keys, ref.MISSING_KEYS_SQL),
    "dedup_latest": (jobs.dedup_latest, ref.DEDUP_LATEST_SQL),
    "stack_kpis": (jobs.stack_kpis_job, ref.STACK_KPIS_SQL),
    "used_currencies": (jobs.used_currencies, ref.USED_CURRENCIES_SQL),
    "fn_normalize_id": (jobs.fn_normalize_id, ref.FN_NORMALIZE_ID_SQL),
    "fn_normalize_code": (jobs.fn_normalize_code, ref.FN_NORMALIZE_CODE_SQL),
    "fn_title_case": (jobs.fn_title_case, ref.FN_TITLE_CASE_SQL),
    "fn_digits_only": (jobs.fn_digits_only, ref.FN_DIGITS_ONLY_SQL),
    "fn_valid_phone": (jobs.fn_valid_phone, ref.FN_VALID_PHONE_SQL),
    "fn_valid_email": (jobs.fn_valid_email, ref.FN_VALID_EMAIL_SQL),
    "fn_main_branch": (jobs.fn_main_branch, ref.FN_MAIN_BRANCH_SQL),
    "fn_mask_card": (jobs.fn_mask_card, ref.FN_MASK_CARD_SQL),
    "fn_tran_direction": (jobs.fn_tran_direction, ref.FN_TRAN_DIRECTION_SQL),
    "fn_money": (jobs.fn_money, ref.FN_MONEY_SQL),
    "fn_signed_amount": (jobs.fn_signed_amount, ref.FN_SIGNED_AMOUNT_SQL),
    "fn_expired": (jobs.fn_expired, ref.FN_EXPIRED_SQL),
    "fn_month_label": (jobs.fn_month_label, ref.FN_MONTH_LABEL_SQL),
    "fn_safe_ratio": (jobs.fn_safe_ratio, ref.FN_SAFE_RATIO_SQL),
}

# The two-run warehouse jobs are the slowest; the dirty copy covers them.
SLOW = {"warehouse_full_build", "warehouse_incremental_run"}


def _check(spark, folder, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder).collect(), duck(folder).sql(sql).fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
def test_dirty_tables_match_reference(spark, data_dir, name):
    folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no dirty copy of the tables beside the test data")
    _check(spark, folder, name)


@pytest.mark.parametrize("name", sorted(set(CASES) - SLOW))
def test_smallest_scale_matches_reference(spark, data_dir, name):
    _check(spark, os.path.join(data_dir, "sf0.001"), name)
