"""The warehouse's data tests: 21 on staged tables, 15 on reporting tables, 3 on the
rate seed and 10 business assertions; 49 in all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.constants import CARD_TYPES, CLOSURE_FLAGS, DIRECTIONS, KPI_CODES, SCHEME_TYPES
from ledgerloom.operators import quality as q
from ledgerloom.operators.relational import keep_first, orphan_keys, require_parent, without_orphans
from ledgerloom.plans import silver
from ledgerloom.plans.model import Model


def missing_accounts(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Eligible Bronze accounts (latest version is a loan or has a non-negative
    balance) absent from the staged table.  Presence is compared, not values."""
    latest = keep_first(silver.normalized_accounts(raw), "account_id", silver.account_order())
    eligible = latest.where(silver.account_is_eligible()).select("account_id")
    return eligible.join(staged.select("account_id"), "account_id", "left_anti")


def missing_transactions(raw: DataFrame, accounts: DataFrame, staged: DataFrame) -> DataFrame:
    """Eligible Bronze transactions absent from the staged table, with their account and
    creation time; this exposes arrivals older than the lookback window."""
    # Versions that differ in the last two columns of the order only are alike here, so the texts stay behind.
    order = silver.transaction_order()[:-2]
    versions = silver.normalized_transactions(raw).drop("tran_particular", "tran_remarks")
    orphans = orphan_keys(versions, accounts, "account_id")
    # Few ids with a version that could be staged are not: only theirs need to be ranked.
    good = without_orphans(versions.where(silver.transaction_is_eligible()), orphans, "account_id")
    versions = require_parent(versions, orphan_keys(good, staged, "tran_id"), "tran_id")
    latest = keep_first(versions, "tran_id", order).where(silver.transaction_is_eligible())
    return without_orphans(latest, orphans, "account_id").select("tran_id", "account_id", "created_date")


def accepted_value_violations(m: Model) -> DataFrame:
    """Staged values outside the allowed code lists, per model and column."""
    specs = [
        ("stg_product", m.stg_product, "schm_type", SCHEME_TYPES),
        ("stg_account", m.stg_account, "acct_cls_flg", CLOSURE_FLAGS),
        ("stg_card", m.stg_card, "card_type", CARD_TYPES),
        ("stg_transactions", m.stg_transactions, "tran_direction", DIRECTIONS),
    ]
    parts = [q.accepted_values(df, col, vals).select(F.lit(model).alias("model_name"), F.lit(col).alias("column_name"),
                                                     "value", "occurrences")
             for model, df, col, vals in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def relationship_violations(m: Model) -> DataFrame:
    """Staged foreign keys without a parent row, per model and column."""
    specs = [
        ("stg_account", m.stg_account, "cust_id", m.stg_customer, "cust_id"),
        ("stg_account", m.stg_account, "branch_id", m.stg_branch, "branch_id"),
        ("stg_account", m.stg_account, "product_id", m.stg_product, "product_id"),
        ("stg_card", m.stg_card, "account_id", m.stg_account, "account_id"),
        ("stg_transactions", m.stg_transactions, "account_id", m.stg_account, "account_id"),
        ("fct_transactions", m.fct_transactions, "account_id", m.fct_account_balance, "account_id"),
    ]
    parts = [q.relationships(c, col, p, f).select(F.lit(model).alias("model_name"), F.lit(col).alias("column_name"),
                                                  "value", "occurrences")
             for model, c, col, p, f in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_checks(model: str, df: DataFrame, key: str) -> DataFrame:
    """``unique`` and ``not_null`` failures of one key from a single aggregation:
    values occurring more than once, and rows with a NULL key."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    agg = per_key.agg(
        F.count(F.when(F.col(key).isNotNull() & (F.col("n") > 1), 1)).alias("dup"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("nul"),
    )
    return agg.select(F.explode(F.array(
        F.struct(F.lit(f"unique_{model}_{key}").alias("test_name"), F.col("dup").alias("failures")),
        F.struct(F.lit(f"not_null_{model}_{key}").alias("test_name"), F.col("nul").alias("failures")),
    )).alias("t")).select("t.test_name", F.col("t.failures").cast("bigint").alias("failures"))


KEYED_MODELS = (("stg_customer", "cust_id"), ("stg_branch", "branch_id"), ("stg_product", "product_id"),
                ("stg_account", "account_id"), ("stg_card", "card_number"), ("stg_transactions", "tran_id"),
                ("dim_customer", "cust_id"), ("dim_branch", "branch_id"), ("dim_product", "product_id"),
                ("dim_account", "account_id"), ("dim_card", "card_number"),
                ("fct_account_balance", "account_id"), ("fct_transactions", "tran_id"))


def warehouse_report(m: Model) -> DataFrame:
    """``(test_name, failures, status)`` for all 49 checks, computed in one job.

    The unique and not-null tests of each key share one aggregation; the other
    checks are counted one by one.
    """
    parts = [_key_checks(model, m.table(model), key) for model, key in KEYED_MODELS]
    keyed = {f"{kind}_{model}_{key}" for model, key in KEYED_MODELS for kind in ("unique", "not_null")}
    rest = {name: df for name, df in warehouse_checks(m).items() if name not in keyed}
    parts.append(q.quality_report(m.spark, rest).select("test_name", "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("test_name", "failures",
                      F.when(F.col("failures") == 0, "PASS").otherwise("FAIL").alias("status"))


def warehouse_checks(m: Model, reconcile_accounts: DataFrame | None = None,
                     reconcile_transactions: DataFrame | None = None) -> dict[str, DataFrame]:
    """All 49 checks over the tables of ``m``.

    The reconciliation checks compare Bronze with ``reconcile_accounts`` and
    ``reconcile_transactions`` (the staged tables by default).
    """
    acc = reconcile_accounts if reconcile_accounts is not None else m.stg_account
    txn = reconcile_transactions if reconcile_transactions is not None else m.stg_transactions
    checks: dict[str, DataFrame] = {}
    keys = [("stg_customer", "cust_id"), ("stg_branch", "branch_id"), ("stg_product", "product_id"),
            ("stg_account", "account_id"), ("stg_card", "card_number"), ("stg_transactions", "tran_id")]
    for model, col in keys:
        checks[f"unique_{model}_{col}"] = q.unique(m.table(model), col)
        checks[f"not_null_{model}_{col}"] = q.not_null(m.table(model), col)
    checks["accepted_values_stg_product_schm_type"] = q.accepted_values(m.stg_product, "schm_type", SCHEME_TYPES)
    checks["accepted_values_stg_account_acct_cls_flg"] = q.accepted_values(m.stg_account, "acct_cls_flg",
                                                                           CLOSURE_FLAGS)
    checks["accepted_values_stg_card_card_type"] = q.accepted_values(m.stg_card, "card_type", CARD_TYPES)
    checks["accepted_values_stg_transactions_tran_direction"] = q.accepted_values(
        m.stg_transactions, "tran_direction", DIRECTIONS)
    checks["relationships_stg_account_cust_id"] = q.relationships(m.stg_account, "cust_id", m.stg_customer, "cust_id")
    checks["relationships_stg_account_branch_id"] = q.relationships(m.stg_account, "branch_id", m.stg_branch,
                                                                    "branch_id")
    checks["relationships_stg_account_product_id"] = q.relationships(m.stg_account, "product_id", m.stg_product,
                                                                     "product_id")
    checks["relationships_stg_card_account_id"] = q.relationships(m.stg_card, "account_id", m.stg_account,
                                                                  "account_id")
    checks["relationships_stg_transactions_account_id"] = q.relationships(m.stg_transactions, "account_id",
                                                                          m.stg_account, "account_id")
    gold_keys = [("dim_customer", "cust_id"), ("dim_branch", "branch_id"), ("dim_product", "product_id"),
                 ("dim_account", "account_id"), ("dim_card", "card_number"),
                 ("fct_account_balance", "account_id"), ("fct_transactions", "tran_id")]
    for model, col in gold_keys:
        checks[f"unique_{model}_{col}"] = q.unique(m.table(model), col)
        checks[f"not_null_{model}_{col}"] = q.not_null(m.table(model), col)
    checks["relationships_fct_transactions_account_id"] = q.relationships(m.fct_transactions, "account_id",
                                                                          m.dim_account, "account_id")
    rates = m.bronze.rates
    checks["unique_fx_rates_currency_code"] = q.unique(rates, "currency_code")
    checks["not_null_fx_rates_currency_code"] = q.not_null(rates, "currency_code")
    checks["not_null_fx_rates_rate_to_npr"] = q.not_null(rates, "rate_to_npr")
    checks["scheme_matches_product"] = q.scheme_mismatches(m.stg_account, m.stg_product)
    checks["accounts_reconcile_to_bronze"] = missing_accounts(m.bronze.account, acc)
    checks["transactions_reconcile_to_bronze"] = missing_transactions(m.bronze.transactions, acc, txn)
    checks["no_negative_non_loan_balance"] = q.negative_non_loans(m.stg_account)
    checks["fx_rates_positive"] = q.non_positive_rates(rates)
    checks["fx_currency_coverage"] = q.uncovered_currencies(m.stg_account, m.stg_transactions, rates)
    checks["converted_amounts_not_null"] = q.unconverted(m.fct_account_balance, m.fct_transactions)
    checks["branch_deposits_reconcile_to_overall"] = q.deposits_reconcile(m.kpi_account)
    checks["casa_ratio_between_0_and_1"] = q.out_of_bounds(m.kpi_summary, "CASA Ratio", 0, 1)
    checks["all_kpis_present"] = q.missing_kpis(m.kpi_account.unionByName(m.kpi_transactions), KPI_CODES)
    return checks
