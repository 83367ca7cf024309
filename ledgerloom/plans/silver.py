"""Staged (Silver) tables: normalise, deduplicate, then filter each raw table.

The order matters.  Each key keeps its top-ranked normalised row first; when that
row fails a later filter the key disappears and no runner-up replaces it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.constants import CARD_TYPES, SCHEME_TYPES
from ledgerloom.functions import (
    digits_only,
    is_expired,
    is_main_branch,
    is_valid_email,
    is_valid_phone,
    money,
    normalize_code,
    normalize_id,
    title_case,
    tran_direction,
)
from ledgerloom.operators.relational import keep_first, orphan_keys, require_parent, without_orphans
from ledgerloom.schemas import STG_ACCOUNT_COLUMNS, STG_TRANSACTION_COLUMNS


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


# --- customers ---------------------------------------------------------------

def customer_order() -> list[Column]:
    return _asc(
        "name", "email", "phone_number", "address", "postal_code", "country",
        "father_name", "mother_name", "occupation", "education", "nationality",
    )


def normalized_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        normalize_id("cust_id").alias("cust_id"),
        title_case("name").alias("name"),
        F.trim("address").alias("address"),
        digits_only("phone_number").alias("phone_number"),
        F.trim("postal_code").alias("postal_code"),
        title_case(F.coalesce("country", F.lit("Unknown"))).alias("country"),
        normalize_code("email", case="lower").alias("email"),
        title_case("father_name").alias("father_name"),
        title_case("mother_name").alias("mother_name"),
        title_case(F.coalesce("occupation", F.lit("Unknown"))).alias("occupation"),
        normalize_code("education", default="Unknown", case="keep").alias("education"),
        title_case(F.coalesce("nationality", F.lit("Unknown"))).alias("nationality"),
    )


def stg_customer(raw: DataFrame) -> DataFrame:
    """One row per customer id: the first normalised record in column order, with
    phone and email validity flags.  Ids whose kept record has no name are dropped."""
    kept = keep_first(normalized_customers(raw), "cust_id", customer_order()).where(F.col("name").isNotNull())
    return kept.select(
        "*",
        is_valid_phone("phone_number").alias("is_valid_phone"),
        is_valid_email("email").alias("is_valid_email"),
    )


# --- branches ----------------------------------------------------------------

def branch_order() -> list[Column]:
    return _asc("branch_name", "province", "cluster_name", "city_name")


def stg_branch(raw: DataFrame) -> DataFrame:
    """One row per branch id with title-cased names and a main-branch flag."""
    norm = raw.select(
        normalize_id("branch_id").alias("branch_id"),
        title_case("province").alias("province"),
        title_case("cluster_name").alias("cluster_name"),
        title_case("city_name").alias("city_name"),
        title_case("branch_name").alias("branch_name"),
    )
    return keep_first(norm, "branch_id", branch_order()).select(
        "*", is_main_branch("branch_name").alias("is_main_branch")
    )


# --- products ----------------------------------------------------------------

def product_order() -> list[Column]:
    return _asc("schm_type", "schm_code", "product_desc")


def stg_product(raw: DataFrame) -> DataFrame:
    """One row per product id whose kept record has a known scheme type."""
    norm = raw.select(
        normalize_id("product_id").alias("product_id"),
        normalize_code("schm_type").alias("schm_type"),
        normalize_code("schm_code").alias("schm_code"),
        title_case("product_desc").alias("product_desc"),
    )
    return keep_first(norm, "product_id", product_order()).where(F.col("schm_type").isin(list(SCHEME_TYPES)))


# --- accounts ----------------------------------------------------------------

# Latest change first.  Versions tied on the change time are settled by the later
# landing, then by value, so reruns always keep the same row.
def account_order() -> list[Column]:
    return [
        F.col("lchg_time").desc_nulls_last(),
        F.col("ingested_at").desc_nulls_last(),
        *_asc("cust_id", "branch_id", "product_id", "schm_type", "schm_code", "acct_crncy_code",
              "account_balance", "lien_amt", "acct_cls_flg"),
    ]


def normalized_accounts(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Normalised account versions; ``keep_raw`` also keeps the raw columns under a
    ``raw_`` prefix."""
    cols = [
        normalize_id("account_id").alias("account_id"),
        normalize_id("customer_id").alias("cust_id"),
        normalize_id("branch_id").alias("branch_id"),
        normalize_id("product_id").alias("product_id"),
        normalize_code("schm_type").alias("schm_type"),
        normalize_code("schm_code").alias("schm_code"),
        normalize_code("acct_crncy_code", default="NPR").alias("acct_crncy_code"),
        money("account_balance", 0).alias("account_balance"),
        money("lien_amt", 0).alias("lien_amt"),
        normalize_code("acct_cls_flg", default="N").alias("acct_cls_flg"),
        F.col("lchg_time"),
        F.col("ingested_at"),
    ]
    if keep_raw:
        cols += [F.col(c).alias(f"raw_{c}") for c in raw.columns]
    return raw.select(*cols)


def account_is_eligible() -> Column:
    """A staged account is a loan or has a non-negative balance."""
    return (F.col("schm_type") == "LD") | (F.col("account_balance") >= 0)


def with_product_scheme(accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Add the staged product's scheme type and whether the account agrees with it.

    Both are NULL for an unknown product; a mismatch is flagged, not dropped.
    """
    p = products.select("product_id", F.col("schm_type").alias("product_schm_type"))
    return accounts.join(p, "product_id", "left").withColumn(
        "is_schm_type_consistent", F.col("schm_type") == F.col("product_schm_type")
    )


def stage_accounts(normalized: DataFrame, products: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Latest eligible version per account, enriched with the product's scheme type.

    ``extra`` names further columns of the kept version to carry after the staged ones.
    """
    kept = keep_first(normalized, "account_id", account_order()).where(account_is_eligible())
    kept = kept.withColumn("is_closed", F.col("acct_cls_flg") == "Y")
    return with_product_scheme(kept, products).select(*STG_ACCOUNT_COLUMNS, *extra)


def stg_account(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Full build of staged accounts from every raw version."""
    return stage_accounts(normalized_accounts(raw), products)


# --- cards -------------------------------------------------------------------

def card_order() -> list[Column]:
    return [
        F.col("card_expiry_date").desc_nulls_last(),
        *_asc("account_id", "card_type", "card_balance", "closing_balance"),
    ]


def stg_card(raw: DataFrame, accounts: DataFrame, as_of: str) -> DataFrame:
    """One row per card number: the latest-expiring record, kept when it is a debit or
    credit card of a staged account, with the account's customer and an expiry flag."""
    norm = raw.select(
        normalize_id("card_number", upper=False).alias("card_number"),
        normalize_id("account_id").alias("account_id"),
        money("balance", 0).alias("card_balance"),
        normalize_code("card_type").alias("card_type"),
        F.col("closing_balance"),
        F.col("card_expiry_date"),
    )
    kept = keep_first(norm, "card_number", card_order()).where(F.col("card_type").isin(list(CARD_TYPES)))
    kept = require_parent(kept, accounts, "account_id", carry=["cust_id"])
    return kept.select(
        "card_number", "account_id", "card_balance", "card_type", "closing_balance",
        "card_expiry_date", "cust_id", is_expired("card_expiry_date", as_of).alias("is_expired"),
    )


# --- transactions ------------------------------------------------------------

def transaction_order() -> list[Column]:
    return [
        F.col("modified_date").desc_nulls_last(),
        F.col("created_date").desc_nulls_last(),
        F.col("ingested_at").desc_nulls_last(),
        *_asc("account_id", "branch_id", "tran_amount", "tran_crncy", "tran_date",
              "tran_particular", "tran_remarks"),
    ]


def normalized_transactions(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Normalised transaction versions; ``keep_raw`` also keeps the raw columns under a
    ``raw_`` prefix."""
    cols = [
        normalize_id("tran_id").alias("tran_id"),
        normalize_id("account_id").alias("account_id"),
        normalize_id("branch_id").alias("branch_id"),
        money("tran_amount", 0).alias("tran_amount"),
        normalize_code("tran_crncy", default="NPR").alias("tran_crncy"),
        F.col("tran_date"),
        F.trim("tran_particular").alias("tran_particular"),
        F.trim("tran_remarks").alias("tran_remarks"),
        F.col("created_date"),
        F.col("modified_date"),
        F.col("ingested_at"),
    ]
    if keep_raw:
        cols += [F.col(c).alias(f"raw_{c}") for c in raw.columns]
    return raw.select(*cols)


def transaction_is_eligible() -> Column:
    """A staged transaction has a value date and a non-negative amount."""
    return F.col("tran_date").isNotNull() & (F.col("tran_amount") >= 0)


def classify_transactions(kept: DataFrame) -> DataFrame:
    """Add the direction and the modified flag, in the staged column order."""
    return kept.select(
        *STG_TRANSACTION_COLUMNS[:10],
        tran_direction("tran_particular").alias("tran_direction"),
        (F.col("modified_date") > F.col("created_date")).alias("is_modified"),
    )


def latest_transactions(normalized: DataFrame) -> DataFrame:
    """Latest version per transaction id, kept when dated and non-negative; the
    staged-account check is left to the caller."""
    return keep_first(normalized, "tran_id", transaction_order()).where(transaction_is_eligible())


def stage_transactions(normalized: DataFrame, accounts: DataFrame) -> DataFrame:
    """Latest version per transaction id, kept when dated, non-negative and on a
    staged account."""
    orphans = orphan_keys(normalized, accounts, "account_id")
    return classify_transactions(without_orphans(latest_transactions(normalized), orphans, "account_id"))


def stg_transactions(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Full build of staged transactions from every raw version."""
    return stage_transactions(normalized_transactions(raw), accounts)
