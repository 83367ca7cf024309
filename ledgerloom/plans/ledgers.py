"""Reports that follow accounts through time: statements, settlement between branches, and month-end balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import month_label
from ledgerloom.operators.relational import convert_currency
from ledgerloom.operators.timeline import as_of, running_totals
from ledgerloom.plans import silver

_AMOUNT = "decimal(38,2)"


def account_statements(fct: DataFrame) -> DataFrame:
    """Every account's transactions as monthly statements: numbered per month, with a running NPR total.

    Transactions stand by value date, creation time and id.  The total runs on from month to month; an
    amount without an exchange rate counts as 0 in it.
    """
    rows = fct.select("account_id", "tran_id", "tran_date", "tran_particular", "signed_amount_npr", "created_date")
    month = month_label("tran_date")
    out = running_totals(rows, "account_id", "tran_date", ["created_date", "tran_id"], "signed_amount_npr",
                         "running_npr", restart=month, line="line_no")
    return out.select("account_id", month.alias("statement_month"), "line_no", "tran_id", "tran_date",
                      "tran_particular", "signed_amount_npr", "running_npr")


def account_versions(raw_accounts: DataFrame, *period: str) -> DataFrame:
    """Normalised, dated account versions: one per account and change time, or per account and ``period`` column.

    The latest counts, by the same ranking that staging uses.
    """
    dated = silver.normalized_accounts(raw_accounts).where(F.col("account_id").isNotNull() & F.col("lchg_time").isNotNull())
    if period:
        dated = dated.withColumn("month", F.date_trunc("month", "lchg_time").cast("date"))
    rank = Window.partitionBy("account_id", *(period or ("lchg_time",))).orderBy(*silver.account_order())
    return dated.withColumn("__rank", F.row_number().over(rank)).where(F.col("__rank") == 1).drop("__rank")


def interbranch_settlement(fct: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    """What branches owe one another per month for transactions served away from the account's home branch.

    The home branch is that of the account version in force when the transaction was created; one
    created before the account's first version counts for that version's branch.  ``net_npr`` is
    positive when the serving branch took in money for the home branch.
    """
    versions = account_versions(raw_accounts).select("account_id", "lchg_time", F.col("branch_id").alias("home_branch_id"))
    rows = fct.where(F.col("branch_id").isNotNull()).select(
        "account_id", "created_date", month_label("tran_date").alias("month"),
        F.col("branch_id").alias("serving_branch_id"), "tran_amount_npr", "signed_amount_npr")
    served = as_of(rows, versions, "account_id", "created_date", "lchg_time", ["home_branch_id"])
    away = served.where(F.col("home_branch_id") != F.col("serving_branch_id"))
    return away.groupBy("month", "home_branch_id", "serving_branch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("txn_count"),
        F.sum("tran_amount_npr").cast(_AMOUNT).alias("value_npr"),
        F.sum("signed_amount_npr").cast(_AMOUNT).alias("net_npr"))


def balance_trend(raw_accounts: DataFrame, products: DataFrame, rates: DataFrame, first: str, last: str) -> DataFrame:
    """Open accounts, deposits and loans per branch at the end of every month from ``first`` to ``last`` ('yyyy-MM').

    Only an account's last version in a month shows at a month end.  It adds its balance to its branch
    from that month on and takes it away in the month of the next such version; running sums of these
    changes give every month, without a row per account and month.  ``products`` needs the KPI product
    group.  Versions that fail the staging rule hide the account until the next one.
    """
    begin, end = (F.lit(f"{m}-01").cast("date") for m in (first, last))
    monthly = account_versions(raw_accounts, "month").where(F.col("month") <= end)
    ends = F.lead("month").over(Window.partitionBy("account_id").orderBy("month"))
    in_force = monthly.withColumn("until", ends).withColumn("month", F.greatest("month", begin)) \
        .where(F.coalesce(F.col("until") > F.col("month"), F.lit(True)))
    shown = in_force.where(silver.account_is_eligible() & (F.col("acct_cls_flg") != "Y"))
    shown = shown.join(products.select("product_id", "product_group"), "product_id", "left")
    shown = convert_currency(shown, rates, "account_balance", "acct_crncy_code", "balance_npr")
    group, balance = F.col("product_group"), F.coalesce(F.col("balance_npr"), F.lit(0).cast("decimal(22,2)"))

    def part(condition, value):
        return F.when(condition, value).otherwise(F.lit(0).cast("decimal(22,2)"))

    sums = ("open_accounts", "casa_npr", "term_deposit_npr", "loans_npr")
    values = shown.select("branch_id", "month", "until", F.lit(1).cast("bigint").alias("open_accounts"),
                          part(group == "CASA", balance).alias("casa_npr"),
                          part(group == "TERM_DEPOSIT", balance).alias("term_deposit_npr"),
                          part(group == "LOAN", F.abs(balance)).alias("loans_npr"))
    changes = values.select("branch_id", F.explode(F.array(
        F.struct("month", *sums),
        F.struct(F.col("until").alias("month"), *[(-F.col(c)).cast(values.schema[c].dataType).alias(c) for c in sums]),
    )).alias("c")).select("branch_id", "c.*").where(F.col("month").isNotNull())
    changes = changes.groupBy("branch_id", "month").agg(*[F.sum(c).alias(c) for c in sums])
    # A month without changes still has a row: every branch gets one of zeros for each month.
    months = F.explode(F.sequence(begin, end, F.expr("INTERVAL 1 MONTH"))).alias("month")
    empty = changes.select("branch_id").distinct().select(
        "branch_id", months, *[F.lit(0).cast(changes.schema[c].dataType).alias(c) for c in sums])
    per_month = changes.unionByName(empty).groupBy("branch_id", "month").agg(*[F.sum(c).alias(c) for c in sums])
    so_far = Window.partitionBy("branch_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_month.select(month_label("month").alias("month"), "branch_id",
                              F.sum("open_accounts").over(so_far).cast("bigint").alias("open_accounts"),
                              *[F.sum(c).over(so_far).cast(_AMOUNT).alias(c) for c in sums[1:]])
    return totals.where(F.col("open_accounts") > 0)


def split_cash_deposits(fct: DataFrame, limit: int = 1_000_000, days: int = 7) -> DataFrame:
    """Groups of a customer's cash deposits that stay below ``limit`` one by one but reach it within ``days`` days.

    Deposits are linked when any ``days`` consecutive dates that hold both add up to ``limit`` NPR or
    more, over all accounts of the customer; a group holds all that are linked, also through others.
    Deposits are summed per customer and date first, so the busiest customer is one row per date.
    """
    cash = fct.where((F.col("tran_particular") == "Cash Deposit") & (F.col("tran_amount_npr") < limit) & F.col("cust_id").isNotNull())
    daily = cash.groupBy("cust_id", "tran_date").agg(F.count(F.lit(1)).alias("deposits"), F.sum("tran_amount_npr").cast(_AMOUNT).alias("npr"))
    daily = daily.withColumn("day", F.unix_date("tran_date"))
    in_time = Window.partitionBy("cust_id").orderBy("day")
    reached = F.sum("npr").over(in_time.rangeBetween(1 - days, 0)) >= limit
    # The first day from here on that ends a week with enough deposits: this day's deposits are in that
    # week if it begins in time, and so are those of the deposit day before.
    ends = F.min(F.when(F.col("reached"), F.col("day"))).over(in_time.rowsBetween(0, Window.unboundedFollowing))
    found = daily.withColumn("reached", reached).withColumn("ends", ends).withColumn("before", F.lag("day").over(in_time))
    found = found.where(F.col("ends") < F.col("day") + days)
    begins = F.when(F.col("ends") < F.col("before") + days, 0).otherwise(1)
    grouped = found.withColumn("group", F.sum(begins).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return grouped.groupBy("cust_id", "group").agg(
        F.min("tran_date").alias("first_date"), F.max("tran_date").alias("last_date"),
        F.sum("deposits").cast("bigint").alias("deposits"), F.sum("npr").cast(_AMOUNT).alias("total_npr")).drop("group")
