"""Banking KPIs in the long ``(kpi_code, grain, grain_value, kpi_value)`` shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerloom.constants import KPI_DEFINITIONS
from ledgerloom.functions import month_label, safe_ratio
from ledgerloom.operators.relational import stack_kpis
from ledgerloom.schemas import KPI_VALUE, SUMMARY_COLUMNS, SUMMARY_VALUE

_DEPOSIT_GROUPS = ["CASA", "TERM_DEPOSIT"]
_AMOUNT = "decimal(38,2)"


def star_totals(star: DataFrame) -> DataFrame:
    """Balance-star totals per province, branch name, product category, product group
    and closure state: the one pass over the balance star that the geographic rollup
    and the product statistics both read.  Its size is bounded by branches x
    products, whatever the number of accounts."""
    bal = F.col("balance_npr")
    return star.groupBy("province", "branch_name", "product_category", "product_group", "is_closed").agg(
        F.sum(bal).alias("bal_sum"),
        F.sum(F.abs(bal)).alias("abs_sum"),
        F.count(bal).alias("bal_n"),
        F.count(F.lit(1)).alias("rows"),
    )


def geo_rollup(star: DataFrame) -> DataFrame:
    """Open-account CASA, term-deposit and loan totals and counts by branch, province
    and overall.

    Labels come from NULL tests, so a NULL branch name gives a second PROVINCE row and
    a NULL province a second OVERALL row.  With no open accounts a single OVERALL row
    remains, with a count of 0 and NULL sums.
    """
    return geo_rollup_of_totals(star_totals(star))


def geo_rollup_of_totals(totals: DataFrame) -> DataFrame:
    """``geo_rollup`` from ``star_totals``.

    A sum over a group is NULL only when every account in it contributes NULL, which
    holds for sums of the per-total sums as well: non-matching groups add 0 and a total
    is NULL only when all its balances are.
    """
    open_rows = totals.where(~F.col("is_closed"))
    grp = F.col("product_group")
    rolled = open_rows.rollup("province", "branch_name").agg(
        F.sum(F.when(grp == "CASA", F.col("bal_sum")).otherwise(0)).alias("casa_amt"),
        F.sum(F.when(grp == "TERM_DEPOSIT", F.col("bal_sum")).otherwise(0)).alias("td_amt"),
        F.sum(F.when(grp == "LOAN", F.col("abs_sum")).otherwise(0)).alias("loan_amt"),
        F.sum("rows").alias("active_accounts"),
        F.grouping_id().alias("gid"),
    )
    # The grand total exists even over no rows: anchor it with a one-row frame.
    anchor = totals.sparkSession.range(1).select(F.lit(3).cast("long").alias("anchor_gid"))
    rolled = rolled.join(anchor, rolled["gid"] == anchor["anchor_gid"], "full_outer")
    return rolled.select(
        F.when(F.col("branch_name").isNotNull(), F.lit("BRANCH"))
        .when(F.col("province").isNotNull(), F.lit("PROVINCE"))
        .otherwise(F.lit("OVERALL")).alias("grain"),
        F.coalesce("branch_name", "province", F.lit("ALL")).alias("grain_value"),
        F.col("casa_amt").cast(_AMOUNT).alias("casa_amt"),
        F.col("td_amt").cast(_AMOUNT).alias("td_amt"),
        F.col("loan_amt").cast(_AMOUNT).alias("loan_amt"),
        F.coalesce(F.col("active_accounts"), F.lit(0)).cast("bigint").alias("active_accounts"),
    )


def product_stats(star: DataFrame) -> DataFrame:
    """Per product category: mean NPR balance of open deposit accounts (NULL balances
    ignored) and the share of closed accounts."""
    return product_stats_of_totals(star_totals(star))


def product_stats_of_totals(totals: DataFrame) -> DataFrame:
    """``product_stats`` from ``star_totals``."""
    open_deposit = (~F.col("is_closed")) & F.col("product_group").isin(_DEPOSIT_GROUPS)
    agg = totals.groupBy("product_category").agg(
        F.sum(F.when(open_deposit, F.col("bal_sum"))).alias("dep_sum"),
        F.sum(F.when(open_deposit, F.col("bal_n")).otherwise(0)).alias("dep_n"),
        F.sum(F.when(F.col("is_closed"), F.col("rows")).otherwise(0)).alias("closed_n"),
        F.sum("rows").alias("all_n"),
    )
    return agg.select(
        "product_category",
        safe_ratio("dep_sum", "dep_n").alias("avg_deposit_balance"),
        safe_ratio("closed_n", "all_n").alias("closure_rate"),
    )


def _geo_kpi(geo: DataFrame, code: str, value) -> DataFrame:
    return geo.select(F.lit(code).alias("kpi_code"), "grain", "grain_value", value.cast(KPI_VALUE).alias("kpi_value"))


def casa_ratio(geo: DataFrame) -> DataFrame:
    return _geo_kpi(geo, "CASA_RATIO", safe_ratio("casa_amt", F.col("casa_amt") + F.col("td_amt")))


def total_deposits(geo: DataFrame) -> DataFrame:
    return _geo_kpi(geo, "TOTAL_DEPOSITS", F.col("casa_amt") + F.col("td_amt"))


def loan_portfolio(geo: DataFrame) -> DataFrame:
    return _geo_kpi(geo, "LOAN_PORTFOLIO", F.col("loan_amt"))


def loan_to_deposit(geo: DataFrame) -> DataFrame:
    return _geo_kpi(geo, "LOAN_TO_DEPOSIT_RATIO", safe_ratio("loan_amt", F.col("casa_amt") + F.col("td_amt")))


def active_accounts(geo: DataFrame) -> DataFrame:
    return _geo_kpi(geo, "ACTIVE_ACCOUNTS", F.col("active_accounts"))


def avg_deposit_balance(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("avg_deposit_balance").isNotNull()).select(
        F.lit("AVG_DEPOSIT_BALANCE").alias("kpi_code"), F.lit("PRODUCT_CATEGORY").alias("grain"),
        F.col("product_category").alias("grain_value"), F.col("avg_deposit_balance").alias("kpi_value"),
    )


def closure_rate(stats: DataFrame) -> DataFrame:
    return stats.select(
        F.lit("ACCOUNT_CLOSURE_RATE").alias("kpi_code"), F.lit("PRODUCT_CATEGORY").alias("grain"),
        F.col("product_category").alias("grain_value"), F.col("closure_rate").alias("kpi_value"),
    )


def _overall(code: str, value) -> list:
    return [F.lit(code).alias("kpi_code"), F.lit("OVERALL").alias("grain"), F.lit("ALL").alias("grain_value"),
            value.cast(KPI_VALUE).alias("kpi_value")]


def accounts_per_customer(star: DataFrame) -> DataFrame:
    """Open accounts divided by the exact number of distinct customers holding one."""
    open_rows = star.where(~F.col("is_closed"))
    per_customer = open_rows.groupBy("cust_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_customer.agg(F.sum("n").alias("accounts"), F.count("cust_id").alias("customers"))
    return agg.select(*_overall("ACCOUNTS_PER_CUSTOMER", safe_ratio("accounts", "customers")))


def card_penetration(fct: DataFrame, cards: DataFrame) -> DataFrame:
    """Open accounts holding at least one staged card, over all open accounts.

    The population is the whole balance fact, whatever the branch or product.
    """
    card_accounts = cards.select("account_id").where(F.col("account_id").isNotNull()).distinct() \
        .withColumn("has_card", F.lit(1))
    open_acc = fct.where(~F.col("is_closed")).select("account_id").distinct()
    joined = open_acc.join(card_accounts, "account_id", "left")
    agg = joined.agg(F.count("has_card").alias("with_card"), F.count(F.lit(1)).alias("accounts"))
    return agg.select(*_overall("CARD_PENETRATION", safe_ratio("with_card", "accounts")))


def kpi_account(fct: DataFrame, star: DataFrame, cards: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """The nine account KPIs as one long table.  The star is aggregated once
    (``star_totals``); the rollup is computed once and read by the five geographic
    KPIs."""
    totals = totals if totals is not None else star_totals(star)
    geo = geo_rollup_of_totals(totals)
    stats = product_stats_of_totals(totals)
    return stack_kpis(
        casa_ratio(geo), total_deposits(geo), loan_portfolio(geo), loan_to_deposit(geo),
        active_accounts(geo), avg_deposit_balance(stats), closure_rate(stats),
        accounts_per_customer(star), card_penetration(fct, cards),
    )


def monthly_transaction_totals(fct: DataFrame) -> DataFrame:
    """Count, NPR value and net NPR flow per calendar month of value date, in one pass."""
    return fct.groupBy(month_label("tran_date").alias("grain_value")).agg(
        F.count(F.lit(1)).alias("TXN_COUNT"),
        F.sum("tran_amount_npr").alias("TXN_VALUE"),
        F.sum("signed_amount_npr").alias("NET_CASH_FLOW"),
    )


def monthly_totals_to_kpis(totals: DataFrame) -> DataFrame:
    """Unpivot monthly totals into the long KPI shape, NULL values kept."""
    wide = totals.select(
        "grain_value",
        *[F.col(c).cast(KPI_VALUE).alias(c) for c in ("TXN_COUNT", "TXN_VALUE", "NET_CASH_FLOW")],
    )
    long = wide.unpivot("grain_value", ["TXN_COUNT", "TXN_VALUE", "NET_CASH_FLOW"], "kpi_code", "kpi_value")
    return long.select("kpi_code", F.lit("MONTH").alias("grain"), "grain_value", "kpi_value")


def kpi_transactions(fct: DataFrame) -> DataFrame:
    """The three monthly transaction KPIs as one long table; empty months have no rows."""
    return stack_kpis(monthly_totals_to_kpis(monthly_transaction_totals(fct)))


def kpi_single(kpis: DataFrame, code: str) -> DataFrame:
    return kpis.where(F.col("kpi_code") == code)


DEFINITION_SCHEMA = StructType([
    StructField(n, StringType(), False)
    for n in ("kpi_code", "kpi_name", "business_definition", "formula", "aggregation_grouping")
])


def kpi_definitions(spark: SparkSession) -> DataFrame:
    """The twelve KPI definitions as a table."""
    return spark.createDataFrame([tuple(r) for r in KPI_DEFINITIONS], DEFINITION_SCHEMA)


def kpi_summary(account_kpis: DataFrame, txn_kpis: DataFrame, definitions: DataFrame) -> DataFrame:
    """All KPI values with their names and definitions, rounded half away from zero to
    four places.  ``kpi_code`` itself is not published."""
    values = account_kpis.unionByName(txn_kpis)
    # Twelve definition rows: a fixed, proven bound.
    joined = values.join(F.broadcast(definitions), "kpi_code", "inner")
    return joined.select(
        *SUMMARY_COLUMNS[:6],
        F.round(F.col("kpi_value"), 4).cast(SUMMARY_VALUE).alias("kpi_value"),
    )
