"""Runnable jobs: each takes a session and the folder holding the Bronze tables and
returns the job's result as a DataFrame.

Jobs whose result is a published table write it to the warehouse (see
``ledgerloom.session.warehouse_root``) and return the stored rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.constants import KPI_CODES
from ledgerloom.functions import normalize_code, normalize_id
from ledgerloom.operators import quality
from ledgerloom.operators.incremental import (
    history_of,
    merge_upsert,
    newer_than,
    snapshot_scd2,
    within_lookback,
)
from ledgerloom.operators.relational import (
    convert_currency,
    distinct_values,
    keep_first,
    lookup,
    missing_from,
    require_parent,
    stack_kpis,
)
from ledgerloom.plans import analytics, audits, checks, closing, kpis, ledgers, lookback, silver, warehouse
from ledgerloom.plans.model import STAGED_TABLES, Bronze, Model
from ledgerloom.schemas import BRONZE_KEYS, BRONZE_SCHEMAS, HISTORY_CHECK_COLUMNS, HISTORY_COLUMNS
from ledgerloom.session import warehouse_root
from ledgerloom.sources.bronze import load_bronze, read_rates, read_source, row_counts
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.store import materialize as publish
from ledgerloom.streaming import daily_feed

AS_OF = "2026-12-31"


def _model(spark: SparkSession, source: str) -> Model:
    return Model(Bronze.read(spark, source), as_of=AS_OF)


def _shared_model(spark: SparkSession, source: str) -> Model:
    """A model for jobs that read the staged accounts more than once."""
    return _model(spark, source).with_staged_accounts_materialised()


def _publish(spark: SparkSession, source: str, table: str, df: DataFrame, scope: str = "reporting") -> DataFrame:
    """Write ``df`` as a fully replaced table and return the stored rows."""
    return TableStore(spark, warehouse_root(spark, source, scope)).replace(df, table)


# --- staged tables -------------------------------------------------------------

def stg_customer(spark: SparkSession, source: str) -> DataFrame:
    """Staged customers: one row per customer id with cleaned names, contacts and validity flags."""
    return _model(spark, source).stg_customer


def stg_branch(spark: SparkSession, source: str) -> DataFrame:
    """Staged branches: one row per branch id with title-cased names and a main-branch flag."""
    return _model(spark, source).stg_branch


def stg_product(spark: SparkSession, source: str) -> DataFrame:
    """Staged products: one row per product id with a known scheme type."""
    return _model(spark, source).stg_product


def stg_account(spark: SparkSession, source: str) -> DataFrame:
    """Staged accounts (full build): the latest eligible version of every account."""
    return _model(spark, source).stg_account


def stg_card(spark: SparkSession, source: str) -> DataFrame:
    """Staged cards: debit and credit cards of staged accounts, with customer and expiry flag."""
    return _model(spark, source).stg_card


def stg_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Staged transactions (full build): the latest dated, non-negative version of
    every transaction on a staged account."""
    return _model(spark, source).stg_transactions


# --- dimensions and facts ------------------------------------------------------

def dim_customer(spark: SparkSession, source: str) -> DataFrame:
    """Customer dimension, published as a fully replaced table."""
    return _publish(spark, source, "gold/dim_customer", _model(spark, source).dim_customer)


def dim_branch(spark: SparkSession, source: str) -> DataFrame:
    """Branch dimension, published as a fully replaced table."""
    return _publish(spark, source, "gold/dim_branch", _model(spark, source).dim_branch)


def dim_product(spark: SparkSession, source: str) -> DataFrame:
    """Product dimension with category and KPI group, published as a fully replaced table."""
    return _publish(spark, source, "gold/dim_product", _model(spark, source).dim_product)


def dim_account(spark: SparkSession, source: str) -> DataFrame:
    """Account dimension with an ACTIVE or CLOSED status, published as a fully replaced table."""
    return _publish(spark, source, "gold/dim_account", _model(spark, source).dim_account)


def dim_card(spark: SparkSession, source: str) -> DataFrame:
    """Card dimension with a masked number and validity status, published as a fully replaced table."""
    return _publish(spark, source, "gold/dim_card", _model(spark, source).dim_card)


def fct_account_balance(spark: SparkSession, source: str) -> DataFrame:
    """Balance fact with NPR balances, published as a fully replaced table."""
    return _publish(spark, source, "gold/fct_account_balance", _model(spark, source).fct_account_balance)


def fct_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Transaction fact with NPR and signed NPR amounts, published as a fully replaced table."""
    return _publish(spark, source, "gold/fct_transactions", _model(spark, source).fct_transactions)


def balance_star(spark: SparkSession, source: str) -> DataFrame:
    """Balances joined to known branches and products: the population of the balance KPIs."""
    return _model(spark, source).balance_star


# --- KPIs ----------------------------------------------------------------------

def geo_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Open-account deposit, loan and count totals by branch, province and overall."""
    return _model(spark, source).geo_rollup


def product_stats(spark: SparkSession, source: str) -> DataFrame:
    """Average open deposit balance and closure rate per product category."""
    return _model(spark, source).product_stats


def kpi_account(spark: SparkSession, source: str) -> DataFrame:
    """The nine account KPIs in long form, published as a fully replaced table."""
    return _publish(spark, source, "gold/kpi_account", _shared_model(spark, source).kpi_account)


def kpi_transactions(spark: SparkSession, source: str) -> DataFrame:
    """The three monthly transaction KPIs in long form, published as a fully replaced table."""
    return _publish(spark, source, "gold/kpi_transactions", _model(spark, source).kpi_transactions)


def kpi_summary(spark: SparkSession, source: str) -> DataFrame:
    """Every KPI value with its name and definition, rounded to four places, published as a fully replaced table."""
    return _publish(spark, source, "gold/kpi_summary", _shared_model(spark, source).kpi_summary)


# --- incremental runs ------------------------------------------------------------

# The first run sees the feeds as landed before this moment; the second sees all rows.
FIRST_RUN_CUTOFF = "2026-01-01 00:00:00"
FIRST_RUN_TS = "2026-01-01 00:00:00"
SECOND_RUN_TS = "2027-05-01 00:00:00"
HISTORY_ACCOUNT = "AC00000007"


def _store(spark: SparkSession, source: str, scope: str) -> TableStore:
    return TableStore(spark, warehouse_root(spark, source, scope))


def _first_run_accounts(store: TableStore, bronze: Bronze) -> DataFrame:
    """Run 1: a full build of staged accounts over the rows landed before the cutoff."""
    first = Model(bronze.landed_before(FIRST_RUN_CUTOFF), AS_OF)
    return store.replace(first.stg_account, "silver/stg_account")


def _first_run(store: TableStore, bronze: Bronze) -> tuple[DataFrame, DataFrame]:
    """Run 1 of accounts and transactions, stored."""
    first = Model(bronze.landed_before(FIRST_RUN_CUTOFF), AS_OF)
    accounts = store.replace(first.stg_account, "silver/stg_account")
    txns = store.replace(first.with_tables(stg_account=accounts).stg_transactions, "silver/stg_transactions")
    return accounts, txns


def incr_high_water(spark: SparkSession, source: str) -> DataFrame:
    """Raw account rows a second run picks up: changed strictly after the run-1 table's
    latest change."""
    bronze = Bronze.read(spark, source)
    target = Model(bronze.landed_before(FIRST_RUN_CUTOFF), AS_OF).stg_account
    return newer_than(bronze.account, target, "lchg_time")


def incr_merge(spark: SparkSession, source: str) -> DataFrame:
    """Staged accounts after upserting the second run's newer account versions."""
    bronze = Bronze.read(spark, source)
    store = _store(spark, source, "incr_merge")
    _first_run_accounts(store, bronze)
    return warehouse.merge_accounts(store, bronze, Model(bronze, AS_OF).stg_product, f"run:{SECOND_RUN_TS}")


def incr_schema_sync(spark: SparkSession, source: str) -> DataFrame:
    """The second run's merge with a batch that carries ``ingested_at`` as a new column;
    stored rows gain it as NULL before the upsert."""
    bronze = Bronze.read(spark, source)
    store = _store(spark, source, "incr_schema_sync")
    target = _first_run_accounts(store, bronze)
    batch = silver.stage_accounts(silver.normalized_accounts(newer_than(bronze.account, target, "lchg_time")),
                                  Model(bronze, AS_OF).stg_product, extra=("ingested_at",))
    return store.replace(merge_upsert(target, batch, "account_id"), "silver/stg_account")


def incr_lookback(spark: SparkSession, source: str) -> DataFrame:
    """Raw transaction rows a second run reads: created at or after the run-1 table's
    latest creation time minus three days."""
    bronze = Bronze.read(spark, source)
    first = Model(bronze.landed_before(FIRST_RUN_CUTOFF), AS_OF)
    return within_lookback(bronze.transactions, first.stg_transactions, "created_date")


def _second_run_staged(spark: SparkSession, source: str, scope: str) -> tuple[TableStore, Bronze, DataFrame, DataFrame]:
    bronze = Bronze.read(spark, source)
    store = _store(spark, source, scope)
    _first_run(store, bronze)
    tag = f"run:{SECOND_RUN_TS}"
    accounts = warehouse.merge_accounts(store, bronze, Model(bronze, AS_OF).stg_product, tag)
    txns = warehouse.append_transactions(store, bronze, accounts, tag)
    return store, bronze, accounts, txns


def incr_append(spark: SparkSession, source: str) -> DataFrame:
    """Staged transactions after appending the second run's new transaction ids."""
    return _second_run_staged(spark, source, "incr_append")[3]


def incr_full_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Replace the stored staged accounts and transactions by full builds over all of
    Bronze; returns the staged transactions."""
    bronze = Bronze.read(spark, source)
    store = _store(spark, source, "incr_full_refresh")
    return warehouse.full_refresh(store, bronze, AS_OF).stg_transactions


def staging_repair(spark: SparkSession, source: str) -> DataFrame:
    """What two incremental runs missed or left outdated in the staged tables, after repairing it."""
    store, bronze, _, _ = _second_run_staged(spark, source, "staging_repair")
    return warehouse.repair_staging(store, bronze, AS_OF)


def rate_restatement(spark: SparkSession, source: str, seed: str) -> DataFrame:
    """The KPI summary of a full build after its exchange rates were replaced by those of the CSV file ``seed``."""
    bronze, store = Bronze.read(spark, source), _store(spark, source, "rate_restatement")
    warehouse.publish_staged(store, Model(bronze, AS_OF), STAGED_TABLES)
    return warehouse.restate_rates(store, bronze, seed, AS_OF).kpi_summary


def _two_snapshots(spark: SparkSession, source: str) -> DataFrame:
    bronze = Bronze.read(spark, source)
    store = _store(spark, source, "scd2_snapshot")
    accounts = _first_run_accounts(store, bronze)
    store.replace(snapshot_scd2(None, accounts, "account_id", HISTORY_COLUMNS, HISTORY_CHECK_COLUMNS, FIRST_RUN_TS),
                  warehouse.HISTORY)
    tag = f"run:{SECOND_RUN_TS}"
    merged = warehouse.merge_accounts(store, bronze, Model(bronze, AS_OF).stg_product, tag)
    return warehouse.snapshot_accounts(store, merged, SECOND_RUN_TS, tag)


def scd2_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Type-2 account history after a snapshot of run 1 and one of run 2."""
    return _two_snapshots(spark, source)


def account_history(spark: SparkSession, source: str, account_id: str = HISTORY_ACCOUNT) -> DataFrame:
    """One account's history versions in time order."""
    return history_of(_two_snapshots(spark, source), "account_id", account_id)


# --- warehouse runs --------------------------------------------------------------

def bronze_ingest(spark: SparkSession, source: str, replace_existing: bool = False) -> DataFrame:
    """Land the seven raw tables with their declared types and report row counts.

    Tables already landed are kept unless ``replace_existing`` is set.  A headed CSV
    rate seed (``fx_rates.csv``) is preferred to the Parquet one when present.
    """
    store = _store(spark, source, "bronze_ingest")
    landed = {}
    for name, schema in BRONZE_SCHEMAS.items():
        df = read_rates(spark, source) if name == "fx_rates" else read_source(spark, name, source)
        landed[name] = load_bronze(df, schema, store, name, replace=replace_existing)
    return row_counts(landed)


def warehouse_full_build(spark: SparkSession, source: str) -> DataFrame:
    """Build and store the whole warehouse from Bronze; returns the KPI summary."""
    store = _store(spark, source, "warehouse_full_build")
    return warehouse.full_build(store, Bronze.read(spark, source), AS_OF, FIRST_RUN_TS).kpi_summary


def _incremental_warehouse(spark: SparkSession, source: str, scope: str) -> tuple[TableStore, Model]:
    bronze = Bronze.read(spark, source)
    store = _store(spark, source, scope)
    warehouse.full_build(store, bronze.landed_before(FIRST_RUN_CUTOFF), AS_OF, FIRST_RUN_TS)
    return store, warehouse.incremental_run(store, bronze, AS_OF, SECOND_RUN_TS)


def warehouse_incremental_run(spark: SparkSession, source: str) -> DataFrame:
    """A full build over the rows landed before the cutoff, then an incremental run over
    all rows; returns the refreshed KPI summary."""
    return _incremental_warehouse(spark, source, "warehouse_incremental_run")[1].kpi_summary


def warehouse_changes(spark: SparkSession, source: str) -> DataFrame:
    """Which rows of the published dimensions and facts an incremental run added, changed or removed."""
    bronze, store = Bronze.read(spark, source), _store(spark, source, "warehouse_changes")
    warehouse.full_build(store, bronze.landed_before(FIRST_RUN_CUTOFF), AS_OF, FIRST_RUN_TS)
    before = warehouse.published_positions(store)
    warehouse.incremental_run(store, bronze, AS_OF, SECOND_RUN_TS)
    return warehouse.published_changes(store, before)


def dq_report(spark: SparkSession, source: str) -> DataFrame:
    """The 49 data tests after the incremental run, with failures per test."""
    store, _ = _incremental_warehouse(spark, source, "dq_report")
    return store.read(warehouse.REPORT)


def kpi_lookup(spark: SparkSession, source: str, kpi_name: str = "CASA Ratio", grain: str = "BRANCH") -> DataFrame:
    """One KPI at one grain from the published summary."""
    return lookup(kpi_summary(spark, source), kpi_name=kpi_name, grain=grain)


# --- KPIs one by one -------------------------------------------------------------

def _kpi(spark: SparkSession, source: str, code: str) -> DataFrame:
    m = _model(spark, source)
    geo = m.geo_rollup
    stats = m.product_stats
    build = {
        "CASA_RATIO": lambda: kpis.casa_ratio(geo),
        "TOTAL_DEPOSITS": lambda: kpis.total_deposits(geo),
        "LOAN_PORTFOLIO": lambda: kpis.loan_portfolio(geo),
        "LOAN_TO_DEPOSIT_RATIO": lambda: kpis.loan_to_deposit(geo),
        "ACTIVE_ACCOUNTS": lambda: kpis.active_accounts(geo),
        "AVG_DEPOSIT_BALANCE": lambda: kpis.avg_deposit_balance(stats),
        "ACCOUNT_CLOSURE_RATE": lambda: kpis.closure_rate(stats),
        "ACCOUNTS_PER_CUSTOMER": lambda: kpis.accounts_per_customer(m.balance_star),
        "CARD_PENETRATION": lambda: kpis.card_penetration(m.fct_account_balance, m.dim_card),
    }
    if code in build:
        return stack_kpis(build[code]())
    return kpis.kpi_single(m.kpi_transactions, code)


def kpi_casa_ratio(spark: SparkSession, source: str) -> DataFrame:
    """CASA ratio by branch, province and overall."""
    return _kpi(spark, source, "CASA_RATIO")


def kpi_total_deposits(spark: SparkSession, source: str) -> DataFrame:
    """Total NPR deposits of open accounts by branch, province and overall."""
    return _kpi(spark, source, "TOTAL_DEPOSITS")


def kpi_loan_portfolio(spark: SparkSession, source: str) -> DataFrame:
    """Outstanding NPR loan portfolio of open accounts by branch, province and overall."""
    return _kpi(spark, source, "LOAN_PORTFOLIO")


def kpi_loan_to_deposit(spark: SparkSession, source: str) -> DataFrame:
    """Loan-to-deposit ratio of open accounts by branch, province and overall."""
    return _kpi(spark, source, "LOAN_TO_DEPOSIT_RATIO")


def kpi_active_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Open accounts by branch, province and overall."""
    return _kpi(spark, source, "ACTIVE_ACCOUNTS")


def kpi_avg_deposit_balance(spark: SparkSession, source: str) -> DataFrame:
    """Average NPR balance of open deposit accounts per product category."""
    return _kpi(spark, source, "AVG_DEPOSIT_BALANCE")


def kpi_closure_rate(spark: SparkSession, source: str) -> DataFrame:
    """Share of closed accounts per product category."""
    return _kpi(spark, source, "ACCOUNT_CLOSURE_RATE")


def kpi_accounts_per_customer(spark: SparkSession, source: str) -> DataFrame:
    """Open accounts per distinct customer holding one."""
    return _kpi(spark, source, "ACCOUNTS_PER_CUSTOMER")


def kpi_card_penetration(spark: SparkSession, source: str) -> DataFrame:
    """Share of open accounts holding at least one staged card."""
    return _kpi(spark, source, "CARD_PENETRATION")


def kpi_txn_count(spark: SparkSession, source: str) -> DataFrame:
    """Staged transactions per calendar month of value date."""
    return _kpi(spark, source, "TXN_COUNT")


def kpi_txn_value(spark: SparkSession, source: str) -> DataFrame:
    """Unsigned NPR value of staged transactions per month."""
    return _kpi(spark, source, "TXN_VALUE")


def kpi_net_cash_flow(spark: SparkSession, source: str) -> DataFrame:
    """NPR credits minus debits of staged transactions per month."""
    return _kpi(spark, source, "NET_CASH_FLOW")


# --- data quality ----------------------------------------------------------------

def dq_unique(spark: SparkSession, source: str) -> DataFrame:
    """Raw key values repeated within a Bronze table, after key normalisation."""
    parts = []
    for table, key in BRONZE_KEYS.items():
        df = getattr(Bronze.read(spark, source), _BRONZE_ATTR[table])
        norm = df.select(normalize_id(key, upper=(table != "bronze_card")).alias("key"))
        parts.append(quality.unique(norm, "key").select(
            F.lit(table).alias("table_name"), F.col("value").alias("key_value"),
            F.col("occurrences").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_not_null(spark: SparkSession, source: str) -> DataFrame:
    """NULL counts of the source schema's mandatory columns."""
    return quality.null_counts(Bronze.read(spark, source).named())


def dq_accepted_values(spark: SparkSession, source: str) -> DataFrame:
    """Staged values outside their allowed code lists, with counts."""
    return checks.accepted_value_violations(_shared_model(spark, source))


def dq_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Staged foreign keys without a parent row, with counts."""
    return checks.relationship_violations(_shared_model(spark, source))


def dq_scheme_matches_product(spark: SparkSession, source: str) -> DataFrame:
    """Staged accounts whose product is unknown or disagrees on the scheme type."""
    m = _model(spark, source)
    return quality.scheme_mismatches(m.stg_account, m.stg_product)


def dq_accounts_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """Eligible Bronze accounts missing after the incremental merge."""
    store, bronze, accounts, _ = _second_run_staged(spark, source, "dq_accounts_reconcile")
    return checks.missing_accounts(bronze.account, accounts)


def dq_transactions_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """Eligible Bronze transactions missing after the incremental append."""
    store, bronze, accounts, txns = _second_run_staged(spark, source, "dq_transactions_reconcile")
    return checks.missing_transactions(bronze.transactions, accounts, txns)


def dq_no_negative_balance(spark: SparkSession, source: str) -> DataFrame:
    """Raw account versions with a negative balance that are not loans."""
    raw = Bronze.read(spark, source).account.select(
        normalize_id("account_id").alias("account_id"), normalize_code("schm_type").alias("schm_type"),
        "account_balance", "lchg_time")
    return quality.negative_non_loans(raw)


def dq_fx_positive(spark: SparkSession, source: str) -> DataFrame:
    """Exchange rates that are zero or negative."""
    return quality.non_positive_rates(Bronze.read(spark, source).rates)


def dq_fx_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Currencies used by staged accounts or transactions that have no rate."""
    m = _shared_model(spark, source)
    return quality.uncovered_currencies(m.stg_account, m.stg_transactions, m.bronze.rates)


def dq_converted_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Fact rows whose NPR conversion is missing."""
    m = _shared_model(spark, source)
    return quality.unconverted(m.fct_account_balance, m.fct_transactions)


def dq_deposits_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """One diagnostic row when branch deposit totals do not reconcile to the overall total."""
    return quality.deposits_reconcile(_shared_model(spark, source).kpi_account)


def dq_casa_bounds(spark: SparkSession, source: str) -> DataFrame:
    """CASA ratio values outside zero to one in the KPI summary."""
    return quality.out_of_bounds(_shared_model(spark, source).kpi_summary, "CASA Ratio", 0, 1)


def dq_all_kpis_present(spark: SparkSession, source: str) -> DataFrame:
    """Expected KPI codes that produced no row."""
    m = _shared_model(spark, source)
    return quality.missing_kpis(m.kpi_account.unionByName(m.kpi_transactions), KPI_CODES)


def dq_bronze_constraints(spark: SparkSession, source: str) -> DataFrame:
    """Every violation of the source schema's keys, mandatory columns, lengths, references and checks."""
    return quality.constraint_violations(Bronze.read(spark, source).named())


def dq_bronze_checks(spark: SparkSession, source: str) -> DataFrame:
    """Raw rows breaking the source schema's six value checks."""
    b = Bronze.read(spark, source)
    return quality.bronze_check_violations(b.account, b.card, b.transactions)


# --- further reporting -----------------------------------------------------------

POINT_IN_TIME = "2025-06-30 23:59:59"


def point_in_time_balances(spark: SparkSession, source: str, at: str = POINT_IN_TIME) -> DataFrame:
    """Staged NPR balances as they stood at a past moment, rebuilt from the version history."""
    m = _model(spark, source)
    return analytics.point_in_time_balances(m.bronze.account, m.stg_product, m.bronze.rates, at)


def branch_monthly_cash_flow(spark: SparkSession, source: str) -> DataFrame:
    """Transaction count, NPR value and net flow per transaction branch and month."""
    return analytics.branch_monthly_cash_flow(_model(spark, source).fct_transactions)


def customer_portfolio(spark: SparkSession, source: str) -> DataFrame:
    """Per customer: open and closed accounts, NPR deposits and loans, and cards."""
    m = _shared_model(spark, source)
    return analytics.customer_portfolio(m.fct_account_balance, m.dim_customer, m.dim_product, m.dim_card)


def currency_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Open-account balances per account currency, in the currency and in NPR."""
    m = _model(spark, source)
    return analytics.currency_exposure(m.fct_account_balance, m.bronze.rates)


def account_statements(spark: SparkSession, source: str) -> DataFrame:
    """Monthly statements of every account: its transactions in order, with a running NPR total."""
    return ledgers.account_statements(fct_transactions(spark, source))


def interbranch_settlement(spark: SparkSession, source: str) -> DataFrame:
    """What branches owe one another per month for transactions served away from the home branch."""
    return ledgers.interbranch_settlement(fct_transactions(spark, source), Bronze.read(spark, source).account)


def balance_trend(spark: SparkSession, source: str, first: str = "2023-01", last: str = "2026-12") -> DataFrame:
    """Open accounts, deposits and loans per branch at every month end from ``first`` to ``last``."""
    m = _model(spark, source)
    return ledgers.balance_trend(m.bronze.account, m.dim_product, m.bronze.rates, first, last)


def split_cash_deposits(spark: SparkSession, source: str) -> DataFrame:
    """Customers whose cash deposits each stay below the reporting limit but together reach it within a week."""
    return ledgers.split_cash_deposits(fct_transactions(spark, source))


def closed_month_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Transactions booked by accounting month over two runs; what lands late adjusts the month still open."""
    bronze, store = Bronze.read(spark, source), _store(spark, source, "closed_month_ledger")
    full = Model(bronze, AS_OF)
    first = replace(bronze, transactions=bronze.landed_before(FIRST_RUN_CUTOFF).transactions)
    closing.book_landed(store, Model(first, AS_OF, {"stored_accounts": full.stored_accounts}))
    return closing.month_totals(closing.book_landed(store, full))


def lookback_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Per lookback length: late transactions that daily runs would miss, and rows they would read again."""
    return lookback.lookback_coverage(Bronze.read(spark, source).transactions)


def account_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Raw account rows a full build does not stage, written to a quarantine table."""
    out = analytics.account_rejects(Bronze.read(spark, source).account)
    return _publish(spark, source, "quarantine/account_rejects", out, scope="quarantine")


def transaction_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Raw transaction rows a full build does not stage, written to a quarantine table."""
    m = _model(spark, source)
    out = analytics.transaction_rejects(m.bronze.transactions, m.stored_accounts)
    return _publish(spark, source, "quarantine/transaction_rejects", out, scope="quarantine")


def approx_accounts_per_customer(spark: SparkSession, source: str) -> DataFrame:
    """Accounts per customer with an estimated distinct customer count, for very large tables."""
    return analytics.approx_accounts_per_customer(_model(spark, source).balance_star)


def approx_customers_by_geo(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct customers with open accounts by branch, province and overall."""
    return analytics.approx_customers_by_geo(_model(spark, source).balance_star)


# --- streaming -------------------------------------------------------------------

def _stream_accounts(spark: SparkSession, source: str, store: TableStore) -> DataFrame:
    products = Model(Bronze.read(spark, source), AS_OF).stg_product
    products = store.replace(products, "silver/stg_product")
    feed = daily_feed.read_table_feed(spark, source, "bronze_account")
    daily_feed.run_stream(feed, daily_feed.AccountFeed(store, products), f"{store.root}/_streams/accounts")
    return store.read(daily_feed.ACCOUNTS)


def _stream_all(spark: SparkSession, source: str, scope: str) -> TableStore:
    store = _store(spark, source, scope)
    accounts = _stream_accounts(spark, source, store)
    rates = Bronze.read(spark, source).rates
    feed = daily_feed.read_table_feed(spark, source, "bronze_hist_transactional")
    daily_feed.run_stream(feed, daily_feed.TransactionFeed(store, accounts, rates),
                          f"{store.root}/_streams/transactions")
    return store


def daily_stream_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Staged accounts kept current from the account feed, one landing day at a time."""
    return _stream_accounts(spark, source, _store(spark, source, "stream_accounts"))


def daily_snapshot_history(spark: SparkSession, source: str) -> DataFrame:
    """Account history snapshotted after every landing day of the account feed."""
    store = _store(spark, source, "stream_history")
    _stream_accounts(spark, source, store)
    return store.read(daily_feed.HISTORY)


def daily_stream_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Staged transactions appended from the transaction feed, one landing day at a time."""
    return _stream_all(spark, source, "stream_transactions").read(daily_feed.TRANSACTIONS)


def stream_txn_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Monthly transaction KPIs maintained from the streamed staged transactions."""
    store = _stream_all(spark, source, "stream_kpis")
    return daily_feed.monthly_kpis(store.read(daily_feed.MONTHLY))


# --- sources and sinks ----------------------------------------------------------

def source_scan(spark: SparkSession, source: str) -> DataFrame:
    """The raw transaction feed read with its declared schema."""
    return read_source(spark, "bronze_hist_transactional", source)


def seed_fx_rates(spark: SparkSession, source: str) -> DataFrame:
    """The exchange-rate seed with declared types: a headed ``fx_rates.csv`` when the
    folder has one (a malformed row fails the read), else the Parquet table."""
    return read_rates(spark, source)


def bronze_load(spark: SparkSession, source: str) -> DataFrame:
    """Land every raw table again, replacing what was landed, and report row counts."""
    return bronze_ingest(spark, source, replace_existing=True)


def materialize(spark: SparkSession, source: str) -> DataFrame:
    """Publish the staged customers as a fully replaced Silver table, and the staged
    branches as a Silver view; returns the stored customers."""
    m = _model(spark, source)
    store = _store(spark, source, "materialize")
    publish(store, m.stg_branch, "silver", "stg_branch", kind="view")
    return publish(store, m.stg_customer, "silver", "stg_customer", kind="table")


def row_counts_job(spark: SparkSession, source: str) -> DataFrame:
    """Row counts of the seven raw tables as they are, repeats included."""
    return row_counts(Bronze.read(spark, source).named())


def transaction_lookup(spark: SparkSession, source: str, tran_id: str = "TXN000000000001") -> DataFrame:
    """One transaction of the published transaction fact, by id."""
    return lookup(fct_transactions(spark, source), tran_id=tran_id)


# --- relational operators on whole tables ----------------------------------------

def scheme_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Staged accounts with their product's scheme type and whether the two agree."""
    return _model(spark, source).stg_account.select(
        "account_id", "product_id", "schm_type", "product_schm_type", "is_schm_type_consistent")


def drop_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Latest eligible transaction versions that survive the parent check, with the
    account's customer carried along."""
    m = _model(spark, source)
    latest = keep_first(silver.normalized_transactions(m.bronze.transactions), "tran_id", silver.transaction_order())
    kept = require_parent(latest.where(silver.transaction_is_eligible()), m.stored_accounts, "account_id",
                          carry=["cust_id"])
    return kept.select("tran_id", "account_id", "cust_id")


def fx_convert(spark: SparkSession, source: str) -> DataFrame:
    """Every raw transaction amount converted to NPR at the exactly matching rate."""
    b = Bronze.read(spark, source)
    out = convert_currency(b.transactions, b.rates, "tran_amount", "tran_crncy", "amount_npr", rate_out="rate_to_npr")
    return out.select("tran_id", "tran_amount", "tran_crncy", "rate_to_npr", "amount_npr")


def missing_keys(spark: SparkSession, source: str) -> DataFrame:
    """Raw transactions whose normalised account id has no staged account."""
    m = _model(spark, source)
    norm = silver.normalized_transactions(m.bronze.transactions)
    return missing_from(norm, m.stored_accounts, "account_id").select("tran_id", "account_id")


def dedup_latest(spark: SparkSession, source: str) -> DataFrame:
    """The latest normalised version of every account, before the balance rule."""
    m = _model(spark, source)
    return keep_first(silver.normalized_accounts(m.bronze.account), "account_id", silver.account_order()) \
        .drop("ingested_at")


def stack_kpis_job(spark: SparkSession, source: str) -> DataFrame:
    """Account and transaction KPIs stacked into one long table."""
    m = _shared_model(spark, source)
    return stack_kpis(m.kpi_account, m.kpi_transactions)


def used_currencies(spark: SparkSession, source: str) -> DataFrame:
    """Distinct currencies in use by staged accounts and transactions."""
    m = _shared_model(spark, source)
    return distinct_values((m.stg_account, "acct_crncy_code"), (m.stg_transactions, "tran_crncy"),
                           name="currency_code")


# --- cleansing audits ------------------------------------------------------------

def fn_normalize_id(spark: SparkSession, source: str) -> DataFrame:
    """Cleansing audit: raw and normalised transaction, account and branch ids."""
    return audits.normalized_ids(Bronze.read(spark, source).transactions)


def fn_normalize_code(spark: SparkSession, source: str) -> DataFrame:
    """Cleansing audit: raw and normalised transaction currency codes."""
    return audits.normalized_codes(Bronze.read(spark, source).transactions)


def fn_title_case(spark: SparkSession, source: str) -> DataFrame:
    """Cleansing audit: raw and title-cased customer names."""
    return audits.title_cased_names(Bronze.read(spark, source).customer)


def fn_digits_only(spark: SparkSession, source: str) -> DataFrame:
    """Cleansing audit: raw phone numbers and their digits."""
    return audits.phone_digits(Bronze.read(spark, source).customer)


def fn_valid_phone(spark: SparkSession, source: str) -> DataFrame:
    """Cleansing audit: phone validity of every raw customer phone."""
    return audits.phone_validity(Bronze.read(spark, source).customer)


def fn_valid_email(spark: SparkSession, source: str) -> DataFrame:
    """Cleansing audit: e-mail validity of every raw customer e-mail."""
    return audits.email_validity(Bronze.read(spark, source).customer)


def fn_main_branch(spark: SparkSession, source: str) -> DataFrame:
    """Cleansing audit: main-branch flag of every raw branch name."""
    return audits.main_branch_flags(Bronze.read(spark, source).branch)


def fn_mask_card(spark: SparkSession, source: str) -> DataFrame:
    """Cleansing audit: masked form of every raw card number."""
    return audits.masked_cards(Bronze.read(spark, source).card)


def fn_tran_direction(spark: SparkSession, source: str) -> DataFrame:
    """Cleansing audit: direction of every raw transaction description."""
    return audits.directions(Bronze.read(spark, source).transactions)


def fn_money(spark: SparkSession, source: str) -> DataFrame:
    """Cleansing audit: every raw account balance as money, NULL as 0."""
    return audits.money_amounts(Bronze.read(spark, source).account)


def fn_signed_amount(spark: SparkSession, source: str) -> DataFrame:
    """Cleansing audit: signed NPR amount of every fact transaction."""
    return audits.signed_amounts(_model(spark, source).fct_transactions)


def fn_expired(spark: SparkSession, source: str) -> DataFrame:
    """Cleansing audit: expiry flag of every raw card."""
    return audits.card_expiry(Bronze.read(spark, source).card, AS_OF)


def fn_month_label(spark: SparkSession, source: str) -> DataFrame:
    """Cleansing audit: month label of every raw value date."""
    return audits.month_labels(Bronze.read(spark, source).transactions)


def fn_safe_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Exact share of credit transactions per transaction branch."""
    return audits.credit_share_by_branch(_model(spark, source).stg_transactions)


_BRONZE_ATTR = {
    "bronze_customer": "customer", "bronze_branch": "branch", "bronze_product": "product",
    "bronze_account": "account", "bronze_card": "card", "bronze_hist_transactional": "transactions",
}
