"""Data-quality checks.  Each returns the offending rows, so an empty result passes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerloom.constants import ACCOUNT_CURRENCIES, CARD_TYPES, CLOSURE_FLAGS
from ledgerloom.operators.relational import distinct_values, missing_from
from ledgerloom.schemas import KPI_VALUE


# --- generic column tests ------------------------------------------------------

def unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with ``occurrences``."""
    return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def accepted_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Values outside ``values`` (exact comparison), with ``occurrences``; NULL passes."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("occurrences")))


def relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child values with no equal parent value, with ``occurrences``."""
    # Counting before the join sends one row per value and task, however frequent a value is.
    counts = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
    return missing_from(counts, parent, col, field).select(F.col(col).cast("string").alias("value"), "occurrences")


# --- warehouse-specific tests --------------------------------------------------

def scheme_mismatches(accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Staged accounts whose product is unknown or whose scheme type differs from the
    product's, compared NULL-safely."""
    p = products.select(F.col("product_id").alias("__pid"), F.col("schm_type").alias("product_scheme_type"))
    j = accounts.join(p, accounts["product_id"] == p["__pid"], "left")
    bad = F.col("__pid").isNull() | ~F.col("schm_type").eqNullSafe(F.col("product_scheme_type"))
    return j.where(bad).select("account_id", "product_id", F.col("schm_type").alias("account_scheme_type"),
                               "product_scheme_type")


def negative_non_loans(accounts: DataFrame) -> DataFrame:
    """Account rows with a negative balance whose scheme type is not LD (NULL is not LD)."""
    return accounts.where((~F.coalesce(F.col("schm_type") == "LD", F.lit(False))) & (F.col("account_balance") < 0))


def non_positive_rates(rates: DataFrame) -> DataFrame:
    """Exchange rates that are zero or negative."""
    return rates.where(F.col("rate_to_npr") <= 0).select("currency_code", "rate_to_npr")


def uncovered_currencies(accounts: DataFrame, transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Currencies used by staged accounts or transactions with no exchange rate."""
    used = distinct_values((accounts, "acct_crncy_code"), (transactions, "tran_crncy"), name="currency_code")
    return missing_from(used.where(F.col("currency_code").isNotNull()), rates, "currency_code")


def unconverted(balances: DataFrame, transactions: DataFrame) -> DataFrame:
    """``(model_name, record_id)`` of fact rows whose NPR amount is missing."""
    b = balances.where(F.col("balance_npr").isNull()).select(
        F.lit("fct_account_balance").alias("model_name"), F.col("account_id").cast("string").alias("record_id"))
    t = transactions.where(F.col("tran_amount_npr").isNull() | F.col("signed_amount_npr").isNull()).select(
        F.lit("fct_transactions").alias("model_name"), F.col("tran_id").cast("string").alias("record_id"))
    return b.unionByName(t)


def deposits_reconcile(kpis: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """One diagnostic row when branch deposit totals do not reconcile to exactly one
    OVERALL total; no row when they do."""
    d = kpis.where(F.col("kpi_code") == "TOTAL_DEPOSITS")
    g, v = F.col("grain"), F.col("kpi_value")
    agg = d.agg(
        F.count(F.when(g == "OVERALL", 1)).alias("overall_row_count"),
        F.count(F.when(g == "BRANCH", 1)).alias("branch_row_count"),
        F.count(F.when(g.isin("BRANCH", "OVERALL") & v.isNull(), 1)).alias("null_value_count"),
        F.sum(F.when(g == "BRANCH", v)).cast(KPI_VALUE).alias("branch_total"),
        F.max(F.when(g == "OVERALL", v)).cast(KPI_VALUE).alias("overall_total"),
    ).withColumn("difference", (F.col("branch_total") - F.col("overall_total")).cast(KPI_VALUE))
    tol = F.lit(tolerance).cast("decimal(10,4)")
    off = F.abs(F.coalesce(F.col("branch_total"), F.lit(0)) - F.col("overall_total")) > tol
    fail = ((F.col("overall_row_count") != 1) | (F.col("null_value_count") > 0)
            | ((F.col("branch_row_count") == 0) & ~F.coalesce(F.col("overall_total") == 0, F.lit(False)))
            | F.coalesce(off, F.lit(False)))
    return agg.where(fail).select(
        F.col("overall_row_count").cast("bigint"), F.col("branch_row_count").cast("bigint"),
        F.col("null_value_count").cast("bigint"), "branch_total", "overall_total", "difference")


def out_of_bounds(summary: DataFrame, name: str, lo: float = 0, hi: float = 1) -> DataFrame:
    """Summary rows of KPI ``name`` whose value lies outside ``[lo, hi]``; NULL passes."""
    v = F.col("kpi_value")
    return summary.where((F.col("kpi_name") == name) & ((v < lo) | (v > hi)))


def missing_kpis(kpis: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Expected KPI codes that produced no row (a row with a NULL value counts)."""
    spark = kpis.sparkSession
    exp = spark.createDataFrame([(c,) for c in expected],
                                StructType([StructField("missing_kpi_code", StringType(), False)]))
    return exp.join(kpis.select("kpi_code").distinct(), exp["missing_kpi_code"] == F.col("kpi_code"), "left_anti")


# --- source-schema constraints -------------------------------------------------

def _rule_rows(df: DataFrame, table: str, key: str, rules: Mapping[str, Column]) -> DataFrame:
    """One ``(table_name, rule, key_value)`` row per raw row and failing rule."""
    fails = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
        lambda x: x.isNotNull(),
    )
    return df.select(F.lit(table).alias("table_name"), F.explode(fails).alias("rule"),
                     F.col(key).cast("string").alias("key_value"))


def bronze_check_violations(accounts: DataFrame, cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Raw rows breaking the source schema's six value checks; a check that evaluates
    to NULL passes.  Values are compared as they landed."""
    a = _rule_rows(accounts, "bronze_account", "account_id", {
        "balance_sign": ~((F.col("schm_type") == "LD") | (F.col("account_balance") >= 0)),
        "lien_non_negative": F.col("lien_amt") < 0,
        "flag_values": ~F.col("acct_cls_flg").isin(list(CLOSURE_FLAGS)),
        "currency_values": ~F.col("acct_crncy_code").isin(list(ACCOUNT_CURRENCIES)),
    })
    c = _rule_rows(cards, "bronze_card", "card_number", {
        "card_type_values": ~F.col("card_type").isin(list(CARD_TYPES)),
    })
    t = _rule_rows(transactions, "bronze_hist_transactional", "tran_id", {
        "amount_non_negative": F.col("tran_amount") < 0,
    })
    return a.unionByName(c).unionByName(t)


# Declared maximum text lengths of the source schema, per table and column.
SOURCE_LENGTHS = {
    "bronze_customer": {"cust_id": 10, "name": 100, "phone_number": 20, "postal_code": 10, "country": 50,
                        "email": 100, "father_name": 100, "mother_name": 100, "occupation": 80,
                        "education": 50, "nationality": 50},
    "bronze_branch": {"branch_id": 10, "province": 50, "cluster_name": 50, "city_name": 50, "branch_name": 100},
    "bronze_product": {"product_id": 10, "schm_type": 5, "schm_code": 10, "product_desc": 100},
    "bronze_account": {"account_id": 10, "customer_id": 10, "branch_id": 10, "acct_cls_flg": 1,
                       "product_id": 10, "schm_type": 5, "schm_code": 10, "acct_crncy_code": 5},
    "bronze_card": {"card_number": 25, "account_id": 10, "card_type": 10},
    "bronze_hist_transactional": {"tran_id": 15, "account_id": 10, "branch_id": 10, "tran_crncy": 5,
                                  "tran_particular": 100, "tran_remarks": 200},
}

# Mandatory columns of the source schema (primary keys included).
SOURCE_NOT_NULL = {
    "bronze_customer": ("cust_id", "name"),
    "bronze_branch": ("branch_id",),
    "bronze_product": ("product_id",),
    "bronze_account": ("account_id", "customer_id", "branch_id", "lchg_time"),
    "bronze_card": ("card_number", "account_id"),
    "bronze_hist_transactional": ("tran_id", "account_id", "branch_id", "tran_amount", "tran_date",
                                  "created_date", "modified_date"),
}

# Foreign keys of the source schema: (child table, column, parent table, parent column).
SOURCE_REFERENCES = (
    ("bronze_account", "customer_id", "bronze_customer", "cust_id"),
    ("bronze_account", "branch_id", "bronze_branch", "branch_id"),
    ("bronze_account", "product_id", "bronze_product", "product_id"),
    ("bronze_card", "account_id", "bronze_account", "account_id"),
    ("bronze_hist_transactional", "account_id", "bronze_account", "account_id"),
    ("bronze_hist_transactional", "branch_id", "bronze_branch", "branch_id"),
)

# Keys whose raw values must be unique: primary keys and the customer email.
SOURCE_UNIQUE = (
    ("bronze_customer", "cust_id"), ("bronze_branch", "branch_id"), ("bronze_product", "product_id"),
    ("bronze_account", "account_id"), ("bronze_card", "card_number"),
    ("bronze_hist_transactional", "tran_id"), ("bronze_customer", "email"),
)


def null_counts(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] = SOURCE_NOT_NULL) -> DataFrame:
    """Per checked table and column, the number of rows where it is NULL; only columns
    with at least one NULL are listed.  One pass per table."""
    parts = []
    for table, cols in columns.items():
        df = tables[table]
        agg = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows")) for c in cols]))
        parts.append(agg.select(F.lit(table).alias("table_name"), stack.alias("s"))
                     .select("table_name", "s.column_name", "s.null_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("null_rows") > 0)


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every violation of the source schema as ``(table_name, rule, key_value)``.

    Rules: ``not_null:<col>``, ``max_length:<col>``, the six value checks, and per key
    value ``unique:<col>`` and ``references:<col>``.  Row rules are evaluated in one
    pass per table.
    """
    parts = []
    for table, df in tables.items():
        if table not in SOURCE_LENGTHS:
            continue
        key = {"bronze_customer": "cust_id", "bronze_branch": "branch_id", "bronze_product": "product_id",
               "bronze_account": "account_id", "bronze_card": "card_number",
               "bronze_hist_transactional": "tran_id"}[table]
        rules: dict[str, Column] = {}
        for c in SOURCE_NOT_NULL[table]:
            rules[f"not_null:{c}"] = F.col(c).isNull()
        for c, n in SOURCE_LENGTHS[table].items():
            rules[f"max_length:{c}"] = F.length(c) > n
        parts.append(_rule_rows(df, table, key, rules))
    parts.append(bronze_check_violations(tables["bronze_account"], tables["bronze_card"],
                                         tables["bronze_hist_transactional"]))
    for table, col in SOURCE_UNIQUE:
        parts.append(unique(tables[table], col).select(
            F.lit(table).alias("table_name"), F.lit(f"unique:{col}").alias("rule"),
            F.col("value").cast("string").alias("key_value")))
    for child, col, parent, field in SOURCE_REFERENCES:
        parts.append(relationships(tables[child], col, tables[parent], field).select(
            F.lit(child).alias("table_name"), F.lit(f"references:{col}").alias("rule"),
            F.col("value").alias("key_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- report --------------------------------------------------------------------

def quality_report(spark: SparkSession, checks: Mapping[str, DataFrame]) -> DataFrame:
    """``(test_name, failures, status)`` per check: the number of offending rows and
    PASS or FAIL.  All checks are counted in a single job."""
    parts = [df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test_name"), "failures")
             for name, df in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("test_name", F.col("failures").cast("bigint"),
                      F.when(F.col("failures") == 0, "PASS").otherwise("FAIL").alias("status"))
