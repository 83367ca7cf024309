"""Warehouse runs that publish every table to a ``TableStore``.

A full build stages all of Bronze, then builds dimensions, facts and KPIs from the
stored staged tables, opens the first history version of every account and stores
the data-test report.  An incremental run merges newer account versions, appends new
transactions, adds history versions and rebuilds everything downstream.

Every step reads stored inputs and writes a new table version, so each step's
lineage starts at stored files.  Incremental steps are tagged with the run id: a run
that stops midway and restarts skips the steps already committed and never applies
a merge or an append twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.incremental import append_new, merge_upsert, newer_than, snapshot_scd2, within_lookback
from ledgerloom.plans import silver
from ledgerloom.plans.checks import warehouse_report
from ledgerloom.plans.model import DIMENSIONS, FACTS, Bronze, Model
from ledgerloom.schemas import HISTORY_CHECK_COLUMNS, HISTORY_COLUMNS
from ledgerloom.sources.bronze import checked_rates
from ledgerloom.sources.store import TableStore

HISTORY = "snapshots/snap_account"
REPORT = "audit/dq_report"
DRIFT = "audit/staging_drift"
RATES = "bronze/fx_rates"


def _silver(name: str) -> str:
    return f"silver/{name}"


def _gold(name: str) -> str:
    return f"gold/{name}"


def stored_model(store: TableStore, bronze: Bronze, as_of: str) -> Model:
    """A model whose staged and reporting tables are the stored ones, where stored."""
    names = ("stg_product", "stg_branch", "stg_customer", "stg_account", "stg_card", "stg_transactions",
             *DIMENSIONS, *FACTS, "kpi_definitions", "kpi_account", "kpi_transactions", "kpi_summary")
    tables = {n: store.read(p) for n in names if store.exists(p := (_silver(n) if n.startswith("stg_") else _gold(n)))}
    return Model(bronze, as_of, tables)


def _publish_layer(store: TableStore, m: Model, names: tuple[str, ...], path) -> Model:
    """Write tables that do not depend on one another, side by side.

    Each write is its own Spark job; submitting them together lets the scheduler
    run their tasks at the same time instead of leaving the cluster idle between
    small jobs.
    """
    frames = {name: m.table(name) for name in names}
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        futures = {name: pool.submit(store.replace, df, path(name)) for name, df in frames.items()}
        stored = {name: f.result() for name, f in futures.items()}
    return m.with_tables(**stored)


# Staged tables in dependency order: each group reads only stored earlier groups.
STAGED_LAYERS = (("stg_product", "stg_branch", "stg_customer"), ("stg_account",), ("stg_card", "stg_transactions"))


def publish_staged(store: TableStore, m: Model, names: tuple[str, ...]) -> Model:
    """Write the named staged tables; later dependency layers read the stored earlier ones."""
    for layer in STAGED_LAYERS:
        todo = tuple(n for n in layer if n in names)
        if todo:
            m = _publish_layer(store, m, todo, _silver)
    return m


def publish_reporting(store: TableStore, m: Model, tag: str | None = None) -> Model:
    """Write the five dimensions and two facts, then the KPI tables from the stored facts."""
    return publish_facts(store, m, DIMENSIONS, tag)


def publish_facts(store: TableStore, m: Model, dimensions: tuple[str, ...] = (), tag: str | None = None) -> Model:
    """Write the two facts, with the named ``dimensions``, then the KPI tables; ``tag`` marks the summary, written last."""
    m = _publish_layer(store, m, (*dimensions, *FACTS), _gold)
    m = m.with_tables(balance_star=m.balance_star)
    m = _publish_layer(store, m, ("kpi_definitions", "kpi_account", "kpi_transactions"), _gold)
    return m.with_tables(kpi_summary=store.replace(m.kpi_summary, _gold("kpi_summary"), tag))


def publish_report(store: TableStore, m: Model, tag: str | None = None) -> DataFrame:
    return store.replace(warehouse_report(m), REPORT, tag)


def full_build(store: TableStore, bronze: Bronze, as_of: str, run_ts: str) -> Model:
    """Build the whole warehouse from all of ``bronze``.

    Accounts are staged before cards and transactions, so children of unstaged
    accounts are dropped.  Rebuilding over unchanged input writes identical tables.
    """
    m = Model(bronze, as_of)
    m = publish_staged(store, m, ("stg_product", "stg_branch", "stg_customer", "stg_account",
                                  "stg_card", "stg_transactions"))
    history = snapshot_scd2(None, m.stg_account, "account_id", HISTORY_COLUMNS, HISTORY_CHECK_COLUMNS, run_ts)
    with ThreadPoolExecutor(max_workers=2) as pool:
        snapshot = pool.submit(store.replace, history, HISTORY)
        m = publish_reporting(store, m)
        snapshot.result()
    publish_report(store, m)
    return m


def merge_accounts(store: TableStore, bronze: Bronze, products: DataFrame, tag: str) -> DataFrame:
    """Upsert account versions newer than the stored high-water mark."""
    table = _silver("stg_account")
    if not store.has_tag(table, tag):
        target = store.read(table)
        batch = silver.stage_accounts(silver.normalized_accounts(newer_than(bronze.account, target, "lchg_time")),
                                      products)
        store.replace(merge_upsert(target, batch, "account_id"), table, tag)
    return store.read(table)


def append_transactions(store: TableStore, bronze: Bronze, accounts: DataFrame, tag: str) -> DataFrame:
    """Append staged transactions from the lookback window whose ids are new."""
    table = _silver("stg_transactions")
    if not store.has_tag(table, tag):
        target = store.read(table)
        window = within_lookback(bronze.transactions, target, "created_date")
        batch = silver.stage_transactions(silver.normalized_transactions(window), accounts)
        store.append(append_new(target, batch, "tran_id"), table, tag)
    return store.read(table)


def snapshot_accounts(store: TableStore, accounts: DataFrame, run_ts: str, tag: str) -> DataFrame:
    """Add history versions for new and changed accounts as of ``run_ts``."""
    if not store.has_tag(HISTORY, tag):
        history = store.read_or_none(HISTORY)
        store.replace(snapshot_scd2(history, accounts, "account_id", HISTORY_COLUMNS, HISTORY_CHECK_COLUMNS, run_ts),
                      HISTORY, tag)
    return store.read(HISTORY)


def incremental_run(store: TableStore, bronze: Bronze, as_of: str, run_ts: str) -> Model:
    """Second and later runs: merge accounts, then append transactions, then snapshot
    history, then rebuild customers, branches, products, cards and every reporting
    table.  The run id is ``run_ts``."""
    tag = f"run:{run_ts}"
    m = publish_staged(store, Model(bronze, as_of), ("stg_product", "stg_branch", "stg_customer"))
    accounts = merge_accounts(store, bronze, m.stg_product, tag)
    m = m.with_tables(stg_account=accounts)
    # The append, the snapshot and the card rebuild each read only the merged accounts.
    with ThreadPoolExecutor(max_workers=3) as pool:
        transactions = pool.submit(append_transactions, store, bronze, accounts, tag)
        snapshot = pool.submit(snapshot_accounts, store, accounts, run_ts, tag)
        cards = pool.submit(store.replace, m.stg_card, _silver("stg_card"))
        m = m.with_tables(stg_transactions=transactions.result(), stg_card=cards.result())
        snapshot.result()
    m = publish_reporting(store, m)
    publish_report(store, m)
    return m


def _drift(table: str, stored: DataFrame, correct: DataFrame, key: str, times: tuple[str, ...]) -> DataFrame:
    """Keys on which ``stored`` and ``correct`` differ: only one has the key, or their versions' ``times`` differ."""
    old, new = (df.select(F.col(key).alias(f"{side}_key"), F.struct(*times).alias(side))
                for side, df in (("stored", stored), ("correct", correct)))
    both = old.join(new, F.col("stored_key") == F.col("correct_key"), "full_outer")
    kind = (F.when(F.col("stored_key").isNull(), "missing").when(F.col("correct_key").isNull(), "extra")
            .when(~F.col("stored").eqNullSafe(F.col("correct")), "stale"))
    return both.select(F.lit(table).alias("table_name"), F.coalesce("correct_key", "stored_key").alias("key_value"),
                       kind.alias("drift")).where(F.col("drift").isNotNull())


def repair_staging(store: TableStore, bronze: Bronze, as_of: str) -> DataFrame:
    """Bring the stored staged accounts and transactions to what all of Bronze says they should be.

    Incremental runs miss what lands too late for their marks, and keep rows whose account was
    corrected since.  Each difference is reported as one row: ``missing``, ``extra`` or ``stale``.  The
    report is stored before anything is repaired; then the staged tables are replaced, and cards,
    dimensions, facts and KPIs rebuilt from them.  The KPI summary, written last, is tagged with the
    versions of the staged tables that it stands for, so a repair that stopped midway is finished by the
    next one, and one that finds nothing to do rebuilds nothing.
    """
    accounts, transactions = _silver("stg_account"), _silver("stg_transactions")
    m = publish_staged(store, Model(bronze, as_of), ("stg_product", "stg_branch", "stg_customer"))
    # The correct tables are stored beside the current ones, so they are compared and published without staging twice.
    m = m.with_tables(stg_account=store.replace(m.stg_account, "repair/stg_account"))
    m = m.with_tables(stg_transactions=store.replace(m.stg_transactions, "repair/stg_transactions"))
    found = _drift("stg_account", store.read(accounts), m.stg_account, "account_id", ("lchg_time",)).unionByName(
        _drift("stg_transactions", store.read(transactions), m.stg_transactions, "tran_id", ("modified_date", "created_date")))
    report = store.replace(found, DRIFT)
    if not report.isEmpty():
        store.share("repair/stg_account", accounts)
        store.share("repair/stg_transactions", transactions)
    tag = f"staged:{store.version(accounts)},{store.version(transactions)}"
    if not store.has_tag(_gold("kpi_summary"), tag):
        publish_reporting(store, publish_staged(store, m, ("stg_card",)), tag)
    return report


def _digest(columns: list[str]) -> Column:
    """128 bits that stand for the exact values of ``columns``, NULLs included."""
    return F.unhex(F.md5(F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))))


PUBLISHED_KEYS = {"dim_customer": "cust_id", "dim_branch": "branch_id", "dim_product": "product_id", "dim_account": "account_id",
                  "dim_card": "card_number", "fct_account_balance": "account_id", "fct_transactions": "tran_id"}


def published_positions(store: TableStore) -> dict[str, tuple[int, int]]:
    """Where the published dimensions and facts stand now; later changes are told from here."""
    return {name: store.position(_gold(name)) for name in PUBLISHED_KEYS}


def published_changes(store: TableStore, since: dict[str, tuple[int, int]]) -> DataFrame:
    """The rows of the dimensions and facts that were added, changed or removed since the positions ``since``.

    Each table's changes are stored under ``changes/`` for downstream readers: the key, the kind of change
    and the row's new values, NULL for a removed one.  Applied to the earlier table they give the current
    one.  Two NULLs are equal.  Of the earlier rows only keys and digests are moved to be compared.
    """
    found = []
    for name, key in PUBLISHED_KEYS.items():
        old, new = store.read(_gold(name), since[name]), store.read(_gold(name))
        both = old.select(F.col(key).alias("old_key"), _digest(new.columns).alias("old")).join(
            new.select(F.col(key).alias("new_key"), F.struct(*new.columns).alias("new")),
            F.col("old_key") == F.col("new_key"), "full_outer")
        same = F.col("old") == _digest([f"new.{c}" for c in new.columns])
        kind = (F.when(F.col("old_key").isNull(), "added").when(F.col("new_key").isNull(), "removed")
                .when(~same, "changed"))
        changed = both.select(F.coalesce("new_key", "old_key").alias("key_value"), kind.alias("change"), "new") \
            .where(F.col("change").isNotNull())
        stored = store.replace(changed, f"changes/{name}")
        found.append(stored.select(F.lit(name).alias("table_name"), "key_value", "change"))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def restate_rates(store: TableStore, bronze: Bronze, seed: str, as_of: str) -> Model:
    """Publish the exchange rates of the CSV file ``seed``, and both facts and all KPI tables at these rates.

    The file is read and checked in full first: a malformed row, a missing or repeated currency, a
    missing rate or one with more decimals than are stored raises an error, and no table changes.
    The stored staged tables and dimensions are read, not written.
    """
    rates = checked_rates(store.spark, seed)
    m = stored_model(store, replace(bronze, rates=store.replace(rates, RATES)), as_of)
    m = m.without(*FACTS, "kpi_definitions", "kpi_account", "kpi_transactions", "kpi_summary")
    return publish_facts(store, m)


def full_refresh(store: TableStore, bronze: Bronze, as_of: str) -> Model:
    """Replace the incrementally maintained staged tables by full builds over all of
    Bronze, recovering what the watermarks missed."""
    m = Model(bronze, as_of)
    return publish_staged(store, m, ("stg_product", "stg_account", "stg_transactions"))
