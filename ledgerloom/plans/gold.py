"""Reporting (Gold) tables: five dimensions, two facts and the balance star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.constants import OTHER_CATEGORY, OTHER_GROUP, PRODUCT_CATEGORIES, PRODUCT_GROUPS
from ledgerloom.functions import mask_card, signed_amount
from ledgerloom.operators.relational import convert_currency


def _lookup_code(col: str, mapping: dict[str, str], other: str):
    expr = None
    for code, label in mapping.items():
        expr = F.when(F.col(col) == code, F.lit(label)) if expr is None else expr.when(F.col(col) == code, F.lit(label))
    return expr.otherwise(F.lit(other))


def dim_customer(stg: DataFrame) -> DataFrame:
    """Staged customers without the parents' names."""
    return stg.select(
        "cust_id", "name", "address", "phone_number", "postal_code", "country", "email",
        "occupation", "education", "nationality", "is_valid_phone", "is_valid_email",
    )


def dim_branch(stg: DataFrame) -> DataFrame:
    """The staged branches, unchanged."""
    return stg.select("branch_id", "province", "cluster_name", "city_name", "branch_name", "is_main_branch")


def dim_product(stg: DataFrame) -> DataFrame:
    """Staged products with a readable category and the KPI product group."""
    return stg.select(
        "product_id", "schm_type", "schm_code", "product_desc",
        _lookup_code("schm_type", PRODUCT_CATEGORIES, OTHER_CATEGORY).alias("product_category"),
        _lookup_code("schm_type", PRODUCT_GROUPS, OTHER_GROUP).alias("product_group"),
    )


def dim_account(stg: DataFrame) -> DataFrame:
    """Descriptive account columns with an open (ACTIVE) or CLOSED status."""
    return stg.select(
        "account_id", "cust_id", "branch_id", "product_id", "schm_type", "schm_code",
        "acct_crncy_code", "acct_cls_flg",
        F.when(F.col("acct_cls_flg") == "Y", F.lit("CLOSED")).otherwise(F.lit("ACTIVE")).alias("account_status"),
    )


def dim_card(stg: DataFrame) -> DataFrame:
    """Staged cards without balances, with a masked number beside the full one and a
    validity status (a card without expiry is VALID)."""
    return stg.select(
        "card_number",
        mask_card("card_number").alias("masked_card_number"),
        "account_id", "cust_id", "card_type", "card_expiry_date", "is_expired",
        F.when(F.col("is_expired"), F.lit("EXPIRED")).otherwise(F.lit("VALID")).alias("card_status"),
    )


def fct_account_balance(accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per staged account, open or closed, with its balance in NPR."""
    out = convert_currency(accounts, rates, "account_balance", "acct_crncy_code", "balance_npr")
    return out.select(
        "account_id", "cust_id", "branch_id", "product_id", "schm_type", "acct_crncy_code",
        "account_balance", "lien_amt", "balance_npr", "is_closed", "lchg_time",
    )


def fct_transactions(transactions: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Staged transactions with the account's customer and product, the NPR amount and
    the NPR amount signed by direction.

    The join is on ``account_id``.  A settlement account can carry a large share of all
    transactions; adaptive execution splits such a skewed partition on the
    transaction side and replicates the single matching account row.
    """
    acc = accounts.select("account_id", "cust_id", "product_id")
    joined = transactions.join(acc, "account_id", "inner")
    joined = convert_currency(joined, rates, "tran_amount", "tran_crncy", "tran_amount_npr")
    return joined.select(
        "tran_id", "account_id", "cust_id", "branch_id", "product_id", "tran_date", "tran_amount",
        "tran_crncy", "tran_amount_npr", "tran_particular", "tran_direction",
        signed_amount("tran_direction", "tran_amount_npr").alias("signed_amount_npr"),
        "created_date", "modified_date",
    )


def balance_star(fct: DataFrame, branches: DataFrame, products: DataFrame) -> DataFrame:
    """Balances of accounts whose branch and product are both known: the population of
    the balance KPIs.  Closed accounts are included."""
    b = branches.select("branch_id", "province", "branch_name")
    p = products.select("product_id", "product_category", "product_group")
    return (
        fct.join(b, "branch_id", "inner")
        .join(p, "product_id", "inner")
        .select("account_id", "cust_id", "province", "branch_name", "product_category",
                "product_group", "is_closed", "balance_npr")
    )
