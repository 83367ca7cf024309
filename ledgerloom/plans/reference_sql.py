"""DuckDB SQL stating what each warehouse table contains, used to test the Spark plans.

Each constant is one self-contained query over the raw tables, registered as views
under their own names (``bronze_account``, ``fx_rates``, ...).  The SQL is written
for DuckDB; string trimming, title case, rounding and ratios are spelled out so that
both engines agree to the last digit.
"""

from __future__ import annotations

from ledgerloom.constants import (
    CREDIT_PARTICULARS,
    DEBIT_PARTICULARS,
    KPI_DEFINITIONS,
)

# --- expression helpers ------------------------------------------------------------


def _q(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _in(values) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


def _tc(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all("
            f"lower(trim({x}, ' ')), '[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+'), lambda s: upper(s[1]) || s[2:]), '') END")


def _id(x: str) -> str:
    return f"nullif(upper(trim({x}, ' ')), '')"


def _code(x: str, default: str | None = None) -> str:
    inner = f"coalesce({x}, {_q(default)})" if default is not None else x
    return f"upper(trim({inner}, ' '))"


def _ratio(n: str, d: str) -> str:
    """Exact quotient rounded half away from zero to 12 places, as DECIMAL(38,12)."""
    ni = f"CAST(({n}) * 100 AS HUGEINT)"
    di = f"CAST(({d}) * 100 AS HUGEINT)"
    return (f"CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
            f"CAST(sign({ni}) * sign({di}) * ((abs({ni}) * 2000000000000 + abs({di})) // (2 * abs({di}))) "
            f"AS DECIMAL(38,0)) * CAST(0.000000000001 AS DECIMAL(38,12)) END")


def _npr(amount: str, rate: str) -> str:
    return f"CAST(round(CAST({amount} AS DECIMAL(38,2)) * CAST({rate} AS DECIMAL(38,6)), 2) AS DECIMAL(22,2))"


def _asc(*cols: str) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


_ACCOUNT_ORDER = ("lchg_time DESC NULLS LAST, ingested_at DESC NULLS LAST, "
                  + _asc("cust_id", "branch_id", "product_id", "schm_type", "schm_code", "acct_crncy_code",
                         "account_balance", "lien_amt", "acct_cls_flg"))
_TXN_ORDER = ("modified_date DESC NULLS LAST, created_date DESC NULLS LAST, ingested_at DESC NULLS LAST, "
              + _asc("account_id", "branch_id", "tran_amount", "tran_crncy", "tran_date", "tran_particular",
                     "tran_remarks"))

_FIRST_RUN = "TIMESTAMP '2026-01-01 00:00:00'"
_AS_OF = "DATE '2026-12-31'"

# --- CTE bodies -----------------------------------------------------------------------

_STG_CUSTOMER = f"""
  SELECT cust_id, name, address, phone_number, postal_code, country, email, father_name, mother_name,
         occupation, education, nationality,
         length(phone_number) = 10 AS is_valid_phone,
         regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+') AS is_valid_email
  FROM (
    SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY {_asc(
        "name", "email", "phone_number", "address", "postal_code", "country", "father_name", "mother_name",
        "occupation", "education", "nationality")}) AS rn
    FROM (
      SELECT {_id('cust_id')} AS cust_id, {_tc('name')} AS name, trim(address, ' ') AS address,
             regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_number,
             trim(postal_code, ' ') AS postal_code, {_tc("coalesce(country, 'Unknown')")} AS country,
             lower(trim(email, ' ')) AS email, {_tc('father_name')} AS father_name,
             {_tc('mother_name')} AS mother_name, {_tc("coalesce(occupation, 'Unknown')")} AS occupation,
             trim(coalesce(education, 'Unknown'), ' ') AS education,
             {_tc("coalesce(nationality, 'Unknown')")} AS nationality
      FROM bronze_customer) n
    WHERE cust_id IS NOT NULL) r
  WHERE rn = 1 AND name IS NOT NULL"""

_STG_BRANCH = f"""
  SELECT branch_id, province, cluster_name, city_name, branch_name, branch_name ILIKE '%main%' AS is_main_branch
  FROM (
    SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY {_asc(
        "branch_name", "province", "cluster_name", "city_name")}) AS rn
    FROM (
      SELECT {_id('branch_id')} AS branch_id, {_tc('province')} AS province, {_tc('cluster_name')} AS cluster_name,
             {_tc('city_name')} AS city_name, {_tc('branch_name')} AS branch_name
      FROM bronze_branch) n
    WHERE branch_id IS NOT NULL) r
  WHERE rn = 1"""

_STG_PRODUCT = f"""
  SELECT product_id, schm_type, schm_code, product_desc
  FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {_asc(
        "schm_type", "schm_code", "product_desc")}) AS rn
    FROM (
      SELECT {_id('product_id')} AS product_id, {_code('schm_type')} AS schm_type, {_code('schm_code')} AS schm_code,
             {_tc('product_desc')} AS product_desc
      FROM bronze_product) n
    WHERE product_id IS NOT NULL) r
  WHERE rn = 1 AND schm_type IN ('SA', 'CA', 'FD', 'RD', 'LD')"""


def _raw(cols: str) -> str:
    return "".join(f", {c.strip()} AS raw_{c.strip()}" for c in cols.split(","))


def _norm_account(src: str, raw: str = "") -> str:
    return f"""
  SELECT {_id('account_id')} AS account_id, {_id('customer_id')} AS cust_id, {_id('branch_id')} AS branch_id,
         {_id('product_id')} AS product_id, {_code('schm_type')} AS schm_type, {_code('schm_code')} AS schm_code,
         {_code('acct_crncy_code', 'NPR')} AS acct_crncy_code,
         CAST(coalesce(account_balance, 0) AS DECIMAL(15,2)) AS account_balance,
         CAST(coalesce(lien_amt, 0) AS DECIMAL(15,2)) AS lien_amt,
         {_code('acct_cls_flg', 'N')} AS acct_cls_flg, lchg_time, ingested_at{raw}
  FROM {src}"""


def _stg_account(norm: str, extra: str = "") -> str:
    return f"""
  SELECT k.account_id, k.cust_id, k.branch_id, k.product_id, k.schm_type, k.schm_code, k.acct_crncy_code,
         k.account_balance, k.lien_amt, k.acct_cls_flg, k.lchg_time, k.acct_cls_flg = 'Y' AS is_closed,
         p.schm_type AS product_schm_type, k.schm_type = p.schm_type AS is_schm_type_consistent{extra}
  FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY {_ACCOUNT_ORDER}) AS rn
    FROM {norm} WHERE account_id IS NOT NULL) k
  LEFT JOIN stg_product p ON k.product_id = p.product_id
  WHERE k.rn = 1 AND (k.schm_type = 'LD' OR k.account_balance >= 0)"""


def _norm_txn(src: str, raw: str = "") -> str:
    return f"""
  SELECT {_id('tran_id')} AS tran_id, {_id('account_id')} AS account_id, {_id('branch_id')} AS branch_id,
         CAST(coalesce(tran_amount, 0) AS DECIMAL(15,2)) AS tran_amount,
         {_code('tran_crncy', 'NPR')} AS tran_crncy, tran_date,
         trim(tran_particular, ' ') AS tran_particular, trim(tran_remarks, ' ') AS tran_remarks,
         created_date, modified_date, ingested_at{raw}
  FROM {src}"""


_DIRECTION = (f"CASE WHEN tran_particular IN {_in(CREDIT_PARTICULARS)} THEN 'CREDIT' "
              f"WHEN tran_particular IN {_in(DEBIT_PARTICULARS)} THEN 'DEBIT' ELSE 'OTHER' END")
_TXN_COLS = ("tran_id, account_id, branch_id, tran_amount, tran_crncy, tran_date, tran_particular, tran_remarks, "
             "created_date, modified_date")


def _stg_txn(norm: str, accounts: str) -> str:
    return f"""
  SELECT {_TXN_COLS}, {_DIRECTION} AS tran_direction, modified_date > created_date AS is_modified
  FROM (
    SELECT *, row_number() OVER (PARTITION BY tran_id ORDER BY {_TXN_ORDER}) AS rn
    FROM {norm} WHERE tran_id IS NOT NULL) k
  WHERE rn = 1 AND tran_date IS NOT NULL AND tran_amount >= 0
    AND account_id IN (SELECT account_id FROM {accounts})"""


_STG_CARD = f"""
  SELECT k.card_number, k.account_id, k.card_balance, k.card_type, k.closing_balance, k.card_expiry_date,
         a.cust_id, k.card_expiry_date < {_AS_OF} AS is_expired
  FROM (
    SELECT *, row_number() OVER (PARTITION BY card_number ORDER BY card_expiry_date DESC NULLS LAST, {_asc(
        "account_id", "card_type", "card_balance", "closing_balance")}) AS rn
    FROM (
      SELECT nullif(trim(card_number, ' '), '') AS card_number, {_id('account_id')} AS account_id,
             CAST(coalesce(balance, 0) AS DECIMAL(15,2)) AS card_balance, {_code('card_type')} AS card_type,
             closing_balance, card_expiry_date
      FROM bronze_card) n
    WHERE card_number IS NOT NULL) k
  JOIN stg_account a ON k.account_id = a.account_id
  WHERE k.rn = 1 AND k.card_type IN ('DEBIT', 'CREDIT')"""

_DIM_PRODUCT = """
  SELECT product_id, schm_type, schm_code, product_desc,
         CASE schm_type WHEN 'SA' THEN 'Savings' WHEN 'CA' THEN 'Current' WHEN 'FD' THEN 'Fixed Deposit'
              WHEN 'RD' THEN 'Recurring Deposit' WHEN 'LD' THEN 'Loan' ELSE 'Other' END AS product_category,
         CASE WHEN schm_type IN ('CA', 'SA') THEN 'CASA' WHEN schm_type IN ('FD', 'RD') THEN 'TERM_DEPOSIT'
              WHEN schm_type = 'LD' THEN 'LOAN' ELSE 'OTHER' END AS product_group
  FROM stg_product"""

_DIM_CARD = """
  SELECT card_number, substr(trim(card_number, ' '), 1, 4) || '-****-****-' || right(trim(card_number, ' '), 4)
           AS masked_card_number,
         account_id, cust_id, card_type, card_expiry_date, is_expired,
         CASE WHEN is_expired THEN 'EXPIRED' ELSE 'VALID' END AS card_status
  FROM stg_card"""

_FCT_BALANCE = f"""
  SELECT a.account_id, a.cust_id, a.branch_id, a.product_id, a.schm_type, a.acct_crncy_code, a.account_balance,
         a.lien_amt, {_npr('a.account_balance', 'r.rate_to_npr')} AS balance_npr, a.is_closed, a.lchg_time
  FROM stg_account a LEFT JOIN fx_rates r ON a.acct_crncy_code = r.currency_code"""

_FCT_TXN = f"""
  SELECT t.tran_id, t.account_id, a.cust_id, t.branch_id, a.product_id, t.tran_date, t.tran_amount, t.tran_crncy,
         {_npr('t.tran_amount', 'r.rate_to_npr')} AS tran_amount_npr, t.tran_particular, t.tran_direction,
         CASE WHEN r.rate_to_npr IS NULL THEN NULL
              WHEN t.tran_direction = 'CREDIT' THEN {_npr('t.tran_amount', 'r.rate_to_npr')}
              WHEN t.tran_direction = 'DEBIT' THEN -{_npr('t.tran_amount', 'r.rate_to_npr')}
              ELSE CAST(0 AS DECIMAL(22,2)) END AS signed_amount_npr,
         t.created_date, t.modified_date
  FROM stg_transactions t JOIN stg_account a ON t.account_id = a.account_id
  LEFT JOIN fx_rates r ON t.tran_crncy = r.currency_code"""

_BALANCE_STAR = """
  SELECT f.account_id, f.cust_id, b.province, b.branch_name, p.product_category, p.product_group, f.is_closed,
         f.balance_npr
  FROM fct_account_balance f JOIN stg_branch b ON f.branch_id = b.branch_id
  JOIN dim_product p ON f.product_id = p.product_id"""

_GEO = """
  SELECT CASE WHEN branch_name IS NOT NULL THEN 'BRANCH' WHEN province IS NOT NULL THEN 'PROVINCE'
              ELSE 'OVERALL' END AS grain,
         coalesce(branch_name, province, 'ALL') AS grain_value,
         CAST(sum(CASE WHEN product_group = 'CASA' THEN balance_npr ELSE 0 END) AS DECIMAL(38,2)) AS casa_amt,
         CAST(sum(CASE WHEN product_group = 'TERM_DEPOSIT' THEN balance_npr ELSE 0 END) AS DECIMAL(38,2)) AS td_amt,
         CAST(sum(CASE WHEN product_group = 'LOAN' THEN abs(balance_npr) ELSE 0 END) AS DECIMAL(38,2)) AS loan_amt,
         CAST(count(*) AS BIGINT) AS active_accounts
  FROM balance_star WHERE NOT is_closed
  GROUP BY ROLLUP (province, branch_name)"""

_PRODUCT_STATS = f"""
  SELECT product_category,
         {_ratio("sum(CASE WHEN NOT is_closed AND product_group IN ('CASA', 'TERM_DEPOSIT') THEN balance_npr END)",
                 "count(CASE WHEN NOT is_closed AND product_group IN ('CASA', 'TERM_DEPOSIT') THEN balance_npr END)")}
           AS avg_deposit_balance,
         {_ratio("count(CASE WHEN is_closed THEN 1 END)", "count(*)")} AS closure_rate
  FROM balance_star GROUP BY product_category"""


def _kpi(code: str, grain: str, grain_value: str, value: str, src: str, where: str = "") -> str:
    w = f" WHERE {where}" if where else ""
    return (f"SELECT {_q(code)} AS kpi_code, {grain} AS grain, {grain_value} AS grain_value, "
            f"CAST({value} AS DECIMAL(38,12)) AS kpi_value FROM {src}{w}")


_KPI_PARTS = {
    "CASA_RATIO": _kpi("CASA_RATIO", "grain", "grain_value", _ratio("casa_amt", "casa_amt + td_amt"), "geo"),
    "TOTAL_DEPOSITS": _kpi("TOTAL_DEPOSITS", "grain", "grain_value", "casa_amt + td_amt", "geo"),
    "LOAN_PORTFOLIO": _kpi("LOAN_PORTFOLIO", "grain", "grain_value", "loan_amt", "geo"),
    "LOAN_TO_DEPOSIT_RATIO": _kpi("LOAN_TO_DEPOSIT_RATIO", "grain", "grain_value",
                                  _ratio("loan_amt", "casa_amt + td_amt"), "geo"),
    "ACTIVE_ACCOUNTS": _kpi("ACTIVE_ACCOUNTS", "grain", "grain_value", "active_accounts", "geo"),
    "AVG_DEPOSIT_BALANCE": _kpi("AVG_DEPOSIT_BALANCE", "'PRODUCT_CATEGORY'", "product_category",
                                "avg_deposit_balance", "product_stats", "avg_deposit_balance IS NOT NULL"),
    "ACCOUNT_CLOSURE_RATE": _kpi("ACCOUNT_CLOSURE_RATE", "'PRODUCT_CATEGORY'", "product_category", "closure_rate",
                                 "product_stats"),
    "ACCOUNTS_PER_CUSTOMER": _kpi("ACCOUNTS_PER_CUSTOMER", "'OVERALL'", "'ALL'",
                                  _ratio("count(*)", "count(DISTINCT cust_id)"), "balance_star", "NOT is_closed"),
    "CARD_PENETRATION": _kpi(
        "CARD_PENETRATION", "'OVERALL'", "'ALL'",
        _ratio("count(DISTINCT CASE WHEN account_id IN (SELECT account_id FROM dim_card) THEN account_id END)",
               "count(DISTINCT account_id)"),
        "fct_account_balance", "NOT is_closed"),
}

_MONTHLY = """
  SELECT strftime(tran_date, '%Y-%m') AS grain_value, count(*) AS txn_count, sum(tran_amount_npr) AS txn_value,
         sum(signed_amount_npr) AS net_cash_flow
  FROM fct_transactions GROUP BY 1"""

_TXN_KPI_PARTS = {
    "TXN_COUNT": _kpi("TXN_COUNT", "'MONTH'", "grain_value", "txn_count", "monthly"),
    "TXN_VALUE": _kpi("TXN_VALUE", "'MONTH'", "grain_value", "txn_value", "monthly"),
    "NET_CASH_FLOW": _kpi("NET_CASH_FLOW", "'MONTH'", "grain_value", "net_cash_flow", "monthly"),
}

_KPI_ACCOUNT = "\n  UNION ALL ".join(_KPI_PARTS.values())
_KPI_TRANSACTIONS = "\n  UNION ALL ".join(_TXN_KPI_PARTS.values())

_KPI_DEFINITIONS = "SELECT * FROM (VALUES " + ", ".join(
    "(" + ", ".join(_q(v) for v in row) + ")" for row in KPI_DEFINITIONS
) + ") AS t(kpi_code, kpi_name, business_definition, formula, aggregation_grouping)"

_KPI_SUMMARY = """
  SELECT d.kpi_name, d.business_definition, d.formula, d.aggregation_grouping, k.grain, k.grain_value,
         CAST(round(k.kpi_value, 4) AS DECIMAL(38,4)) AS kpi_value
  FROM (SELECT * FROM kpi_account UNION ALL SELECT * FROM kpi_transactions) k
  JOIN kpi_definitions d ON k.kpi_code = d.kpi_code"""

# Full-build tables in dependency order.
_FULL = {
    "stg_product": _STG_PRODUCT,
    "stg_branch": _STG_BRANCH,
    "stg_customer": _STG_CUSTOMER,
    "norm_account": _norm_account("bronze_account"),
    "stg_account": _stg_account("norm_account"),
    "stg_card": _STG_CARD,
    "norm_transactions": _norm_txn("bronze_hist_transactional"),
    "stg_transactions": _stg_txn("norm_transactions", "stg_account"),
    "dim_product": _DIM_PRODUCT,
    "dim_card": _DIM_CARD,
    "fct_account_balance": _FCT_BALANCE,
    "fct_transactions": _FCT_TXN,
    "balance_star": _BALANCE_STAR,
    "geo": _GEO,
    "product_stats": _PRODUCT_STATS,
    "kpi_account": _KPI_ACCOUNT,
    "monthly": _MONTHLY,
    "kpi_transactions": _KPI_TRANSACTIONS,
    "kpi_definitions": _KPI_DEFINITIONS,
    "kpi_summary": _KPI_SUMMARY,
}


def _deps(body: str, ctes: dict[str, str]) -> set[str]:
    import re

    return {n for n in ctes if re.search(rf"\b{n}\b", body)}


def with_tables(final: str, ctes: dict[str, str] | None = None) -> str:
    """``final`` preceded by the CTEs it needs, in dependency order."""
    ctes = ctes or _FULL
    needed: list[str] = []

    def visit(name: str) -> None:
        if name in needed:
            return
        for d in sorted(_deps(ctes[name], {k: v for k, v in ctes.items() if k != name})):
            visit(d)
        needed.append(name)

    for n in sorted(_deps(final, ctes)):
        visit(n)
    if not needed:
        return final
    return "WITH " + ",\n".join(f"{n} AS ({ctes[n]}\n)" for n in needed) + "\n" + final


# --- two-run scenario: run 1 sees rows landed before the cutoff, run 2 sees all ---------

_HISTORY_COLS = ("account_id, cust_id, branch_id, product_id, schm_type, account_balance, lien_amt, acct_cls_flg, "
                 "acct_crncy_code, lchg_time")

_RUNS = {
    **_FULL,
    "bronze_account_run1": f"SELECT * FROM bronze_account WHERE ingested_at < {_FIRST_RUN}",
    "norm_account_run1": _norm_account("bronze_account_run1"),
    "stg_account_run1": _stg_account("norm_account_run1"),
    "high_water": ("SELECT * FROM bronze_account WHERE lchg_time > "
                   "(SELECT coalesce(max(lchg_time), TIMESTAMP '1900-01-01 00:00:00') FROM stg_account_run1)"),
    "norm_account_batch": _norm_account("high_water"),
    "account_batch": _stg_account("norm_account_batch"),
    "account_batch_wide": _stg_account("norm_account_batch", ", k.ingested_at"),
    "stg_account_run2": ("SELECT * FROM stg_account_run1 WHERE account_id NOT IN (SELECT account_id FROM account_batch)"
                         " UNION ALL SELECT * FROM account_batch"),
    "bronze_txn_run1": f"SELECT * FROM bronze_hist_transactional WHERE ingested_at < {_FIRST_RUN}",
    "norm_txn_run1": _norm_txn("bronze_txn_run1"),
    "stg_txn_run1": _stg_txn("norm_txn_run1", "stg_account_run1"),
    "lookback": ("SELECT * FROM bronze_hist_transactional WHERE created_date >= "
                 "(SELECT coalesce(max(created_date), TIMESTAMP '1900-01-01 00:00:00') - INTERVAL 3 DAY "
                 "FROM stg_txn_run1)"),
    "norm_txn_batch": _norm_txn("lookback"),
    "txn_batch": _stg_txn("norm_txn_batch", "stg_account_run2"),
    "stg_txn_run2": ("SELECT * FROM stg_txn_run1 UNION ALL SELECT * FROM txn_batch "
                     "WHERE tran_id NOT IN (SELECT tran_id FROM stg_txn_run1)"),
    "snap1": (f"SELECT {_HISTORY_COLS}, md5(account_id || '|2026-01-01 00:00:00') AS scd_id, "
              f"{_FIRST_RUN} AS updated_at, {_FIRST_RUN} AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to "
              f"FROM stg_account_run1"),
    "snap2_new": (f"SELECT {', '.join('c.' + c.strip() for c in _HISTORY_COLS.split(','))}, "
                  f"o.account_id IS NOT NULL AS closes_open "
                  f"FROM stg_account_run2 c LEFT JOIN snap1 o ON c.account_id = o.account_id "
                  f"WHERE o.account_id IS NULL OR NOT (c.account_balance IS NOT DISTINCT FROM o.account_balance "
                  f"AND c.acct_cls_flg IS NOT DISTINCT FROM o.acct_cls_flg "
                  f"AND c.branch_id IS NOT DISTINCT FROM o.branch_id AND c.product_id IS NOT DISTINCT FROM o.product_id)"),
    "scd2": (f"SELECT {_HISTORY_COLS}, scd_id, updated_at, valid_from, "
             f"CASE WHEN account_id IN (SELECT account_id FROM snap2_new WHERE closes_open) "
             f"THEN TIMESTAMP '2027-05-01 00:00:00' ELSE valid_to END AS valid_to FROM snap1 "
             f"UNION ALL SELECT {_HISTORY_COLS}, md5(account_id || '|2027-05-01 00:00:00'), "
             f"TIMESTAMP '2027-05-01 00:00:00', TIMESTAMP '2027-05-01 00:00:00', CAST(NULL AS TIMESTAMP) "
             f"FROM snap2_new"),
}

# Reporting tables rebuilt over the second run's staged accounts and transactions.
_SECOND_RUN = {k: v for k, v in _RUNS.items() if k not in ("stg_account", "stg_transactions")}
_SECOND_RUN["stg_account"] = "SELECT * FROM stg_account_run2"
_SECOND_RUN["stg_transactions"] = "SELECT * FROM stg_txn_run2"


def _full(final: str) -> str:
    return with_tables(final, _FULL)


def _runs(final: str) -> str:
    return with_tables(final, _RUNS)


# --- staged, reporting and KPI tables --------------------------------------------------

STG_CUSTOMER_SQL = _full("SELECT * FROM stg_customer")
STG_BRANCH_SQL = _full("SELECT * FROM stg_branch")
STG_PRODUCT_SQL = _full("SELECT * FROM stg_product")
STG_ACCOUNT_SQL = _full("SELECT * FROM stg_account")
STG_CARD_SQL = _full("SELECT * FROM stg_card")
STG_TRANSACTIONS_SQL = _full("SELECT * FROM stg_transactions")
DIM_CUSTOMER_SQL = _full("SELECT cust_id, name, address, phone_number, postal_code, country, email, occupation, "
                         "education, nationality, is_valid_phone, is_valid_email FROM stg_customer")
DIM_BRANCH_SQL = _full("SELECT * FROM stg_branch")
DIM_PRODUCT_SQL = _full("SELECT * FROM dim_product")
DIM_ACCOUNT_SQL = _full("SELECT account_id, cust_id, branch_id, product_id, schm_type, schm_code, acct_crncy_code, "
                        "acct_cls_flg, CASE WHEN acct_cls_flg = 'Y' THEN 'CLOSED' ELSE 'ACTIVE' END AS account_status "
                        "FROM stg_account")
DIM_CARD_SQL = _full("SELECT * FROM dim_card")
FCT_ACCOUNT_BALANCE_SQL = _full("SELECT * FROM fct_account_balance")
FCT_TRANSACTIONS_SQL = _full("SELECT * FROM fct_transactions")
BALANCE_STAR_SQL = _full("SELECT * FROM balance_star")
GEO_ROLLUP_SQL = _full("SELECT * FROM geo")
PRODUCT_STATS_SQL = _full("SELECT * FROM product_stats")
KPI_ACCOUNT_SQL = _full("SELECT * FROM kpi_account")
KPI_TRANSACTIONS_SQL = _full("SELECT * FROM kpi_transactions")
KPI_SUMMARY_SQL = _full("SELECT * FROM kpi_summary")
KPI_LOOKUP_SQL = _full("SELECT * FROM kpi_summary WHERE kpi_name = 'CASA Ratio' AND grain = 'BRANCH'")
KPI_SQL = {code: _full(part) for code, part in {**_KPI_PARTS, **_TXN_KPI_PARTS}.items()}
WAREHOUSE_FULL_BUILD_SQL = KPI_SUMMARY_SQL
WAREHOUSE_INCREMENTAL_RUN_SQL = with_tables("SELECT * FROM kpi_summary", _SECOND_RUN)

# --- incremental runs ----------------------------------------------------------------

INCR_HIGH_WATER_SQL = _runs("SELECT * FROM high_water")
INCR_MERGE_SQL = _runs("SELECT * FROM stg_account_run2")
INCR_SCHEMA_SYNC_SQL = _runs(
    "SELECT *, CAST(NULL AS TIMESTAMP) AS ingested_at FROM stg_account_run1 "
    "WHERE account_id NOT IN (SELECT account_id FROM account_batch_wide) "
    "UNION ALL SELECT * FROM account_batch_wide")
INCR_LOOKBACK_SQL = _runs("SELECT * FROM lookback")
INCR_APPEND_SQL = _runs("SELECT * FROM stg_txn_run2")
STAGING_REPAIR_SQL = _runs("\nUNION ALL ".join(
    f"""SELECT '{table}', key_value, drift FROM (
SELECT coalesce(n.{key}, o.{key}) AS key_value, CASE WHEN o.{key} IS NULL THEN 'missing' WHEN n.{key} IS NULL THEN 'extra'
  WHEN {' OR '.join(f'n.{t} IS DISTINCT FROM o.{t}' for t in times)} THEN 'stale' END AS drift
FROM {stored} o FULL JOIN {table} n ON o.{key} = n.{key}) WHERE drift IS NOT NULL"""
    for table, stored, key, times in (("stg_account", "stg_account_run2", "account_id", ("lchg_time",)),
                                      ("stg_transactions", "stg_txn_run2", "tran_id", ("modified_date", "created_date")))))
INCR_FULL_REFRESH_SQL = STG_TRANSACTIONS_SQL
SCD2_SNAPSHOT_SQL = _runs("SELECT * FROM scd2")
ACCOUNT_HISTORY_SQL = _runs("SELECT * FROM scd2 WHERE account_id = 'AC00000007' ORDER BY valid_from")

# --- data quality ----------------------------------------------------------------------

_UNIQUE_KEYS = (("bronze_customer", "cust_id", True), ("bronze_branch", "branch_id", True),
                ("bronze_product", "product_id", True), ("bronze_account", "account_id", True),
                ("bronze_card", "card_number", False), ("bronze_hist_transactional", "tran_id", True))
def _card_id(x: str) -> str:
    return f"nullif(trim({x}, ' '), '')"


DQ_UNIQUE_SQL = "\nUNION ALL ".join(
    f"SELECT {_q(t)} AS table_name, k AS key_value, count(*) AS occurrences FROM "
    f"(SELECT {_id(c) if up else _card_id(c)} AS k FROM {t}) "
    f"WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1"
    for t, c, up in _UNIQUE_KEYS)

_NOT_NULL = (("bronze_customer", ("cust_id", "name")), ("bronze_branch", ("branch_id",)),
             ("bronze_product", ("product_id",)),
             ("bronze_account", ("account_id", "customer_id", "branch_id", "lchg_time")),
             ("bronze_card", ("card_number", "account_id")),
             ("bronze_hist_transactional", ("tran_id", "account_id", "branch_id", "tran_amount", "tran_date",
                                            "created_date", "modified_date")))
DQ_NOT_NULL_SQL = "SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT {_q(t)} AS table_name, {_q(c)} AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, cols in _NOT_NULL for c in cols) + ") WHERE null_rows > 0"

DQ_ACCEPTED_VALUES_SQL = _full("\nUNION ALL ".join(
    f"SELECT {_q(m)} AS model_name, {_q(c)} AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {m} WHERE {c} IS NOT NULL AND {c} NOT IN {_in(vals)} GROUP BY {c}"
    for m, c, vals in (("stg_product", "schm_type", ("SA", "CA", "FD", "RD", "LD")),
                       ("stg_account", "acct_cls_flg", ("Y", "N")),
                       ("stg_card", "card_type", ("DEBIT", "CREDIT")),
                       ("stg_transactions", "tran_direction", ("CREDIT", "DEBIT")))))

DQ_RELATIONSHIPS_SQL = _full("\nUNION ALL ".join(
    f"SELECT {_q(m)} AS model_name, {_q(c)} AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {m} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {f} FROM {p} WHERE {f} IS NOT NULL) GROUP BY {c}"
    for m, c, p, f in (("stg_account", "cust_id", "stg_customer", "cust_id"),
                       ("stg_account", "branch_id", "stg_branch", "branch_id"),
                       ("stg_account", "product_id", "stg_product", "product_id"),
                       ("stg_card", "account_id", "stg_account", "account_id"),
                       ("stg_transactions", "account_id", "stg_account", "account_id"),
                       ("fct_transactions", "account_id", "fct_account_balance", "account_id"))))

DQ_SCHEME_MATCHES_PRODUCT_SQL = _full(
    "SELECT a.account_id, a.product_id, a.schm_type AS account_scheme_type, p.schm_type AS product_scheme_type "
    "FROM stg_account a LEFT JOIN stg_product p ON a.product_id = p.product_id "
    "WHERE p.product_id IS NULL OR a.schm_type IS DISTINCT FROM p.schm_type")

_LATEST_ACCOUNT = ("SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY "
                   f"{_ACCOUNT_ORDER}) AS rn FROM norm_account WHERE account_id IS NOT NULL) WHERE rn = 1")
DQ_ACCOUNTS_RECONCILE_SQL = _runs(
    f"SELECT account_id FROM ({_LATEST_ACCOUNT}) WHERE (schm_type = 'LD' OR account_balance >= 0) "
    "AND account_id NOT IN (SELECT account_id FROM stg_account_run2)")
DQ_TRANSACTIONS_RECONCILE_SQL = _runs(
    "SELECT tran_id, account_id, created_date FROM (SELECT *, row_number() OVER (PARTITION BY tran_id ORDER BY "
    f"{_TXN_ORDER}) AS rn FROM norm_transactions WHERE tran_id IS NOT NULL) "
    "WHERE rn = 1 AND tran_date IS NOT NULL AND tran_amount >= 0 "
    "AND account_id IN (SELECT account_id FROM stg_account_run2) "
    "AND tran_id NOT IN (SELECT tran_id FROM stg_txn_run2)")
DQ_NO_NEGATIVE_BALANCE_SQL = (
    f"SELECT {_id('account_id')} AS account_id, {_code('schm_type')} AS schm_type, account_balance, lchg_time "
    f"FROM bronze_account WHERE {_code('schm_type')} IS DISTINCT FROM 'LD' AND account_balance < 0")
DQ_FX_POSITIVE_SQL = "SELECT currency_code, rate_to_npr FROM fx_rates WHERE rate_to_npr <= 0"
DQ_FX_COVERAGE_SQL = _full(
    "SELECT currency_code FROM (SELECT acct_crncy_code AS currency_code FROM stg_account "
    "UNION SELECT tran_crncy FROM stg_transactions) u "
    "WHERE currency_code IS NOT NULL AND currency_code NOT IN (SELECT currency_code FROM fx_rates)")
DQ_CONVERTED_NOT_NULL_SQL = _full(
    "SELECT 'fct_account_balance' AS model_name, CAST(account_id AS VARCHAR) AS record_id FROM fct_account_balance "
    "WHERE balance_npr IS NULL UNION ALL SELECT 'fct_transactions', CAST(tran_id AS VARCHAR) FROM fct_transactions "
    "WHERE tran_amount_npr IS NULL OR signed_amount_npr IS NULL")
DQ_DEPOSITS_RECONCILE_SQL = _full(
    "SELECT * FROM (SELECT count(*) FILTER (WHERE grain = 'OVERALL') AS overall_row_count, "
    "count(*) FILTER (WHERE grain = 'BRANCH') AS branch_row_count, "
    "count(*) FILTER (WHERE grain IN ('BRANCH', 'OVERALL') AND kpi_value IS NULL) AS null_value_count, "
    "CAST(sum(kpi_value) FILTER (WHERE grain = 'BRANCH') AS DECIMAL(38,12)) AS branch_total, "
    "CAST(max(kpi_value) FILTER (WHERE grain = 'OVERALL') AS DECIMAL(38,12)) AS overall_total, "
    "CAST(sum(kpi_value) FILTER (WHERE grain = 'BRANCH') - max(kpi_value) FILTER (WHERE grain = 'OVERALL') "
    "AS DECIMAL(38,12)) AS difference "
    "FROM kpi_account WHERE kpi_code = 'TOTAL_DEPOSITS') s "
    "WHERE overall_row_count <> 1 OR null_value_count > 0 "
    "OR (branch_row_count = 0 AND coalesce(overall_total <> 0, TRUE)) "
    "OR coalesce(abs(coalesce(branch_total, 0) - overall_total) > 0.01, FALSE)")
DQ_CASA_BOUNDS_SQL = _full("SELECT * FROM kpi_summary WHERE kpi_name = 'CASA Ratio' AND (kpi_value < 0 OR kpi_value > 1)")
DQ_ALL_KPIS_PRESENT_SQL = _full(
    "SELECT kpi_code AS missing_kpi_code FROM kpi_definitions WHERE kpi_code NOT IN "
    "(SELECT kpi_code FROM kpi_account UNION SELECT kpi_code FROM kpi_transactions)")
DQ_BRONZE_CHECKS_SQL = (
    "SELECT 'bronze_account' AS table_name, r.rule, account_id AS key_value FROM bronze_account, "
    "(VALUES ('balance_sign'), ('lien_non_negative'), ('flag_values'), ('currency_values')) r(rule) "
    "WHERE CASE r.rule WHEN 'balance_sign' THEN NOT (schm_type = 'LD' OR account_balance >= 0) "
    "WHEN 'lien_non_negative' THEN lien_amt < 0 WHEN 'flag_values' THEN acct_cls_flg NOT IN ('Y', 'N') "
    "ELSE acct_crncy_code NOT IN ('NPR', 'USD', 'AUD', 'EUR', 'GBP', 'INR', 'SGD', 'AED', 'JPY', 'CAD') END "
    "UNION ALL SELECT 'bronze_card', 'card_type_values', card_number FROM bronze_card "
    "WHERE card_type NOT IN ('DEBIT', 'CREDIT') "
    "UNION ALL SELECT 'bronze_hist_transactional', 'amount_non_negative', tran_id FROM bronze_hist_transactional "
    "WHERE tran_amount < 0")

# --- further reporting -------------------------------------------------------------------

POINT_IN_TIME_BALANCES_SQL = with_tables(
    f"SELECT account_id, cust_id, branch_id, product_id, acct_crncy_code, account_balance, "
    f"{_npr('account_balance', 'r.rate_to_npr')} AS balance_npr, is_closed, lchg_time "
    f"FROM stg_account_pit LEFT JOIN fx_rates r ON acct_crncy_code = r.currency_code",
    {**_FULL,
     "bronze_account_pit": "SELECT * FROM bronze_account WHERE lchg_time <= TIMESTAMP '2025-06-30 23:59:59'",
     "norm_account_pit": _norm_account("bronze_account_pit"),
     "stg_account_pit": _stg_account("norm_account_pit")})
BRANCH_MONTHLY_CASH_FLOW_SQL = _full(
    "SELECT branch_id, strftime(tran_date, '%Y-%m') AS month, count(*) AS txn_count, "
    "CAST(sum(tran_amount_npr) AS DECIMAL(38,2)) AS txn_value_npr, "
    "CAST(sum(signed_amount_npr) AS DECIMAL(38,2)) AS net_cash_flow_npr FROM fct_transactions GROUP BY 1, 2")
CUSTOMER_PORTFOLIO_SQL = _full(
    "SELECT f.cust_id, any_value(c.name) AS name, count(*) FILTER (WHERE NOT f.is_closed) AS open_accounts, "
    "count(*) FILTER (WHERE f.is_closed) AS closed_accounts, "
    "CAST(coalesce(sum(f.balance_npr) FILTER (WHERE NOT f.is_closed AND p.product_group IN ('CASA', 'TERM_DEPOSIT')), 0)"
    " AS DECIMAL(38,2)) AS deposits_npr, "
    "CAST(coalesce(sum(abs(f.balance_npr)) FILTER (WHERE NOT f.is_closed AND p.product_group = 'LOAN'), 0)"
    " AS DECIMAL(38,2)) AS loans_npr, "
    "coalesce(any_value(k.cards), 0) AS cards "
    "FROM fct_account_balance f LEFT JOIN dim_product p ON f.product_id = p.product_id "
    "LEFT JOIN stg_customer c ON f.cust_id = c.cust_id "
    "LEFT JOIN (SELECT cust_id, count(*) AS cards FROM dim_card GROUP BY cust_id) k ON f.cust_id = k.cust_id "
    "WHERE f.cust_id IS NOT NULL GROUP BY f.cust_id")
CURRENCY_EXPOSURE_SQL = _full(
    "SELECT f.acct_crncy_code, count(*) AS open_accounts, CAST(sum(f.account_balance) AS DECIMAL(38,2)) "
    "AS balance_total, CAST(sum(f.balance_npr) AS DECIMAL(38,2)) AS balance_npr_total, any_value(r.rate_to_npr) "
    "AS rate_to_npr FROM fct_account_balance f LEFT JOIN fx_rates r ON f.acct_crncy_code = r.currency_code "
    "WHERE NOT f.is_closed GROUP BY f.acct_crncy_code")

ACCOUNT_STATEMENTS_SQL = _full("""
SELECT account_id, strftime(tran_date, '%Y-%m') AS statement_month,
  row_number() OVER (PARTITION BY account_id, strftime(tran_date, '%Y-%m') ORDER BY tran_date, created_date, tran_id),
  tran_id, tran_date, tran_particular, signed_amount_npr,
  sum(coalesce(signed_amount_npr, 0)) OVER (PARTITION BY account_id ORDER BY tran_date, created_date, tran_id
                                            ROWS UNBOUNDED PRECEDING)
FROM fct_transactions""")

_ACCOUNT_VERSIONS = (f"SELECT *, row_number() OVER (PARTITION BY account_id, lchg_time ORDER BY {_ACCOUNT_ORDER}) AS rk "
                     f"FROM ({_norm_account('bronze_account')}) WHERE account_id IS NOT NULL AND lchg_time IS NOT NULL")
INTERBRANCH_SETTLEMENT_SQL = _full(f"""
SELECT strftime(tran_date, '%Y-%m'), home, branch_id, count(*), sum(tran_amount_npr), sum(signed_amount_npr)
FROM (SELECT t.*, coalesce(
        (SELECT max_by(struct_pack(b := v.branch_id), v.lchg_time) FROM versions v
         WHERE v.account_id = t.account_id AND v.lchg_time <= t.created_date),
        (SELECT min_by(struct_pack(b := v.branch_id), v.lchg_time) FROM versions v WHERE v.account_id = t.account_id)).b AS home
      FROM fct_transactions t)
WHERE home <> branch_id GROUP BY ALL""".replace("versions v", f"(SELECT * FROM ({_ACCOUNT_VERSIONS}) WHERE rk = 1) v"))

# A week is tried from every deposit date on; dates belong together when one such week holds both.
SPLIT_CASH_DEPOSITS_SQL = _full("""
SELECT cust_id, min(tran_date), max(tran_date), sum(n), sum(npr)
FROM (SELECT *, sum(CASE WHEN joined THEN 0 ELSE 1 END) OVER (PARTITION BY cust_id ORDER BY tran_date) AS grp
      FROM (SELECT d.*, EXISTS (SELECT 1 FROM weeks w WHERE w.cust_id = d.cust_id AND d.tran_date BETWEEN w.since AND w.since + 6) AS found,
              EXISTS (SELECT 1 FROM weeks w WHERE w.cust_id = d.cust_id AND d.tran_date BETWEEN w.since AND w.since + 6
                                              AND d.before BETWEEN w.since AND w.since + 6) AS joined
            FROM (SELECT *, lag(tran_date) OVER (PARTITION BY cust_id ORDER BY tran_date) AS before FROM days) d)
      WHERE found)
GROUP BY cust_id, grp""".replace("weeks w", """(
  SELECT a.cust_id, a.tran_date AS since FROM days a JOIN days b ON a.cust_id = b.cust_id AND b.tran_date BETWEEN a.tran_date AND a.tran_date + 6
  GROUP BY ALL HAVING sum(b.npr) >= 1000000) w""").replace("days", """(
  SELECT cust_id, tran_date, count(*) AS n, sum(tran_amount_npr) AS npr FROM fct_transactions
  WHERE tran_particular = 'Cash Deposit' AND tran_amount_npr < 1000000 AND cust_id IS NOT NULL GROUP BY ALL)"""))

# For every landing of a transaction, all its rows so far are ranked anew.
_WORTH = f"""
SELECT l.tran_id, l.ingested_at, r.tran_date,
  CASE WHEN r.tran_date IS NULL OR r.tran_amount < 0 OR a.account_id IS NULL OR x.rate_to_npr IS NULL THEN 0
       ELSE {_npr('r.tran_amount', 'x.rate_to_npr')} * CASE {_DIRECTION} WHEN 'CREDIT' THEN 1 WHEN 'DEBIT' THEN -1 ELSE 0 END END AS worth
FROM (SELECT DISTINCT tran_id, ingested_at FROM ({_norm_txn('bronze_hist_transactional')})) l
JOIN ({_norm_txn('bronze_hist_transactional')}) r ON r.tran_id = l.tran_id AND r.ingested_at <= l.ingested_at
LEFT JOIN stg_account a ON a.account_id = r.account_id LEFT JOIN fx_rates x ON x.currency_code = r.tran_crncy
QUALIFY row_number() OVER (PARTITION BY l.tran_id, l.ingested_at ORDER BY {", ".join(
    "r." + c for c in _TXN_ORDER.split(", "))}) = 1"""
CLOSED_MONTH_LEDGER_SQL = _full(f"""
SELECT month, count(*), sum(booked), coalesce(sum(booked) FILTER (WHERE own IS NULL OR own < month), 0)
FROM (SELECT strftime(tran_date, '%Y-%m') AS own, greatest(own, strftime(ingested_at - INTERVAL 5 DAY, '%Y-%m')) AS month,
        worth - coalesce(lag(worth) OVER (PARTITION BY tran_id ORDER BY ingested_at), 0) AS booked FROM ({_WORTH}))
WHERE booked <> 0 GROUP BY month""")

BALANCE_TREND_SQL = _full(f"""
SELECT strftime(m, '%Y-%m') AS month, branch_id, count(*) AS open_accounts,
  coalesce(sum(balance_npr) FILTER (WHERE product_group = 'CASA'), 0),
  coalesce(sum(balance_npr) FILTER (WHERE product_group = 'TERM_DEPOSIT'), 0),
  coalesce(sum(abs(balance_npr)) FILTER (WHERE product_group = 'LOAN'), 0)
FROM (SELECT m, v.*, {_npr('account_balance', 'rate_to_npr')} AS balance_npr, product_group,
        row_number() OVER (PARTITION BY m, account_id ORDER BY {_ACCOUNT_ORDER}) AS latest
      FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) months(m)
      JOIN ({_ACCOUNT_VERSIONS}) v ON v.lchg_time < m + INTERVAL 1 MONTH
      LEFT JOIN fx_rates ON acct_crncy_code = currency_code
      LEFT JOIN (SELECT product_id AS known_product, product_group FROM dim_product) ON product_id = known_product)
WHERE latest = 1 AND (schm_type = 'LD' OR account_balance >= 0) AND acct_cls_flg <> 'Y'
GROUP BY m, branch_id""")

LOOKBACK_COVERAGE_SQL = f"""
WITH landed AS (SELECT {_id('tran_id')} AS tran_id, created_date, CAST(ingested_at AS DATE) AS day FROM bronze_hist_transactional),
runs AS (SELECT day, max(max(created_date)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
         FROM landed GROUP BY day),
reads AS (SELECT n, l.tran_id, count(r.day) AS times, count(r.day) FILTER (WHERE r.day > l.day) AS again
          FROM (SELECT row_number() OVER () AS row, * FROM landed) l
          CROSS JOIN (VALUES (0), (1), (3), (7), (14), (30), (90), (180)) lookbacks(n)
          LEFT JOIN runs r ON r.day >= l.day AND (r.mark IS NULL OR l.created_date >= r.mark - n * INTERVAL 24 HOUR)
          GROUP BY n, l.row, l.tran_id)
SELECT n, count(*) FILTER (WHERE tran_id IS NOT NULL AND times = 0), sum(again)
FROM (SELECT n, tran_id, sum(times) AS times, sum(again) AS again FROM reads GROUP BY n, tran_id) GROUP BY n"""

_RAW_ACCOUNT_COLS = ("account_id, customer_id, branch_id, account_balance, lien_amt, acct_cls_flg, product_id, "
                     "schm_type, schm_code, acct_crncy_code, lchg_time, ingested_at")
_RAW_TXN_COLS = ("tran_id, account_id, branch_id, tran_amount, tran_crncy, tran_date, tran_particular, tran_remarks, "
                 "created_date, modified_date, ingested_at")


def _prefixed(cols: str, prefix: str) -> str:
    return ", ".join(f"{prefix}{c.strip()}" for c in cols.split(","))


ACCOUNT_REJECTS_SQL = (
    f"SELECT {_prefixed(_RAW_ACCOUNT_COLS, 'raw_')}, CASE WHEN account_id IS NULL THEN 'null_key' "
    f"WHEN rk > 1 THEN 'superseded' ELSE 'negative_balance' END AS reject_reason "
    f"FROM (SELECT *, CASE WHEN account_id IS NOT NULL THEN row_number() OVER "
    f"(PARTITION BY account_id ORDER BY {_ACCOUNT_ORDER}, {_asc(*_prefixed(_RAW_ACCOUNT_COLS, 'raw_').split(', '))}) "
    f"END AS rk "
    f"FROM ({_norm_account('bronze_account', _raw(_RAW_ACCOUNT_COLS))})) n "
    f"WHERE account_id IS NULL OR rk > 1 OR NOT coalesce(schm_type = 'LD' OR account_balance >= 0, FALSE)")
TRANSACTION_REJECTS_SQL = _full(
    f"SELECT {_prefixed(_RAW_TXN_COLS, 'raw_')}, CASE WHEN tran_id IS NULL THEN 'null_key' "
    f"WHEN rk > 1 THEN 'superseded' WHEN tran_date IS NULL THEN 'no_value_date' "
    f"WHEN tran_amount < 0 THEN 'negative_amount' ELSE 'unknown_account' END AS reject_reason "
    f"FROM (SELECT *, CASE WHEN tran_id IS NOT NULL THEN row_number() OVER "
    f"(PARTITION BY tran_id ORDER BY {_TXN_ORDER}, {_asc(*_prefixed(_RAW_TXN_COLS, 'raw_').split(', '))}) "
    f"END AS rk "
    f"FROM ({_norm_txn('bronze_hist_transactional', _raw(_RAW_TXN_COLS))})) n "
    f"WHERE tran_id IS NULL OR rk > 1 OR tran_date IS NULL OR tran_amount < 0 "
    f"OR account_id IS NULL OR account_id NOT IN (SELECT account_id FROM stg_account)")

# --- sources, operators on whole tables and cleansing audits -------------------------

SOURCE_SCAN_SQL = "SELECT * FROM bronze_hist_transactional"
SEED_FX_RATES_SQL = "SELECT * FROM fx_rates"
ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT {_q(t)} AS table_name, count(*) AS row_count FROM {t}"
    for t in ("bronze_customer", "bronze_branch", "bronze_product", "bronze_account", "bronze_card",
              "bronze_hist_transactional", "fx_rates"))
TRANSACTION_LOOKUP_SQL = _full("SELECT * FROM fct_transactions WHERE tran_id = 'TXN000000000001'")
SCHEME_CONSISTENCY_SQL = _full(
    "SELECT account_id, product_id, schm_type, product_schm_type, is_schm_type_consistent FROM stg_account")
DROP_ORPHANS_SQL = _full(
    "SELECT k.tran_id, k.account_id, a.cust_id FROM (SELECT *, row_number() OVER (PARTITION BY tran_id ORDER BY "
    f"{_TXN_ORDER}) AS rn FROM norm_transactions WHERE tran_id IS NOT NULL) k "
    "JOIN stg_account a ON k.account_id = a.account_id "
    "WHERE k.rn = 1 AND k.tran_date IS NOT NULL AND k.tran_amount >= 0")
FX_CONVERT_SQL = (
    f"SELECT t.tran_id, t.tran_amount, t.tran_crncy, r.rate_to_npr, {_npr('t.tran_amount', 'r.rate_to_npr')} "
    "AS amount_npr FROM bronze_hist_transactional t LEFT JOIN fx_rates r ON t.tran_crncy = r.currency_code")
MISSING_KEYS_SQL = _full(
    "SELECT tran_id, account_id FROM norm_transactions "
    "WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM stg_account)")
DEDUP_LATEST_SQL = _full(
    "SELECT account_id, cust_id, branch_id, product_id, schm_type, schm_code, acct_crncy_code, account_balance, "
    f"lien_amt, acct_cls_flg, lchg_time FROM ({_LATEST_ACCOUNT})")
STACK_KPIS_SQL = _full("SELECT * FROM kpi_account UNION ALL SELECT * FROM kpi_transactions")
USED_CURRENCIES_SQL = _full(
    "SELECT acct_crncy_code AS currency_code FROM stg_account UNION SELECT tran_crncy FROM stg_transactions")


def _audit(table: str, key: str, raw: str, result: str) -> str:
    return f"SELECT {key} AS key_value, {raw} AS raw_value, {result} AS result FROM {table}"


_DIGITS = "regexp_replace(phone_number, '[^0-9]', '', 'g')"
FN_NORMALIZE_ID_SQL = (
    f"SELECT tran_id AS raw_tran_id, {_id('tran_id')} AS tran_id, account_id AS raw_account_id, "
    f"{_id('account_id')} AS account_id, branch_id AS raw_branch_id, {_id('branch_id')} AS branch_id "
    "FROM bronze_hist_transactional")
FN_NORMALIZE_CODE_SQL = _audit("bronze_hist_transactional", "tran_id", "tran_crncy", _code("tran_crncy", "NPR"))
FN_TITLE_CASE_SQL = _audit("bronze_customer", "cust_id", "name", _tc("name"))
FN_DIGITS_ONLY_SQL = _audit("bronze_customer", "cust_id", "phone_number", _DIGITS)
FN_VALID_PHONE_SQL = _audit("bronze_customer", "cust_id", "phone_number", f"length({_DIGITS}) = 10")
FN_VALID_EMAIL_SQL = _audit("bronze_customer", "cust_id", "email",
                            "regexp_full_match(lower(trim(email, ' ')), '[^@\\s]+@[^@\\s]+\\.[^@\\s]+')")
FN_MAIN_BRANCH_SQL = _audit("bronze_branch", "branch_id", "branch_name", f"{_tc('branch_name')} ILIKE '%main%'")
FN_MASK_CARD_SQL = (
    "SELECT account_id AS key_value, card_number AS raw_value, substr(trim(card_number, ' '), 1, 4) || "
    "'-****-****-' || right(trim(card_number, ' '), 4) AS result FROM bronze_card "
    "WHERE nullif(trim(card_number, ' '), '') IS NOT NULL")
FN_TRAN_DIRECTION_SQL = _audit(
    "bronze_hist_transactional", "tran_id", "tran_particular",
    _DIRECTION.replace("tran_particular", "trim(tran_particular, ' ')"))
FN_MONEY_SQL = _audit("bronze_account", "account_id", "account_balance",
                      "CAST(coalesce(account_balance, 0) AS DECIMAL(15,2))")
FN_SIGNED_AMOUNT_SQL = _full("SELECT tran_id, tran_direction, tran_amount_npr, signed_amount_npr FROM fct_transactions")
FN_EXPIRED_SQL = _audit("bronze_card", "card_number", "card_expiry_date", f"card_expiry_date < {_AS_OF}")
FN_MONTH_LABEL_SQL = _audit("bronze_hist_transactional", "tran_id", "tran_date", "strftime(tran_date, '%Y-%m')")
_CREDIT_COUNT = "count(*) FILTER (WHERE tran_direction = 'CREDIT')"
FN_SAFE_RATIO_SQL = _full(
    "SELECT branch_id, count(*) FILTER (WHERE tran_direction = 'CREDIT') AS credits, count(*) AS transactions, "
    f"{_ratio(_CREDIT_COUNT, 'count(*)')} "
    "AS credit_share FROM stg_transactions GROUP BY branch_id")
