"""Cleansing audits: each applies one normalisation or derivation rule to a whole raw
column and shows the raw value beside the result, so a data team can review what a
rule does to every value it meets before (and after) changing it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import functions as fn
from ledgerloom.functions import month_label, safe_ratio


def _pair(df: DataFrame, key: str, raw: str, result) -> DataFrame:
    return df.select(F.col(key).alias("key_value"), F.col(raw).alias("raw_value"), result.alias("result"))


def normalized_ids(transactions: DataFrame) -> DataFrame:
    """Transaction, account and branch ids of every raw transaction row, normalised."""
    return transactions.select(
        F.col("tran_id").alias("raw_tran_id"), fn.normalize_id("tran_id").alias("tran_id"),
        F.col("account_id").alias("raw_account_id"), fn.normalize_id("account_id").alias("account_id"),
        F.col("branch_id").alias("raw_branch_id"), fn.normalize_id("branch_id").alias("branch_id"))


def normalized_codes(transactions: DataFrame) -> DataFrame:
    """Transaction currencies, NULL defaulting to NPR, trimmed and upper-cased."""
    return _pair(transactions, "tran_id", "tran_crncy", fn.normalize_code("tran_crncy", default="NPR"))


def title_cased_names(customers: DataFrame) -> DataFrame:
    """Customer names title-cased run by run."""
    return _pair(customers, "cust_id", "name", fn.title_case("name"))


def phone_digits(customers: DataFrame) -> DataFrame:
    """Customer phone numbers reduced to their digits."""
    return _pair(customers, "cust_id", "phone_number", fn.digits_only("phone_number"))


def phone_validity(customers: DataFrame) -> DataFrame:
    """Whether each customer phone number has exactly ten digits once cleaned."""
    return _pair(customers, "cust_id", "phone_number", fn.is_valid_phone(fn.digits_only("phone_number")))


def email_validity(customers: DataFrame) -> DataFrame:
    """Whether each customer e-mail, trimmed and lower-cased, is a valid address."""
    return _pair(customers, "cust_id", "email", fn.is_valid_email(fn.normalize_code("email", case="lower")))


def main_branch_flags(branches: DataFrame) -> DataFrame:
    """Whether each raw branch name marks a main branch."""
    return _pair(branches, "branch_id", "branch_name", fn.is_main_branch(fn.title_case("branch_name")))


def masked_cards(cards: DataFrame) -> DataFrame:
    """Every non-blank raw card number masked."""
    c = fn.normalize_id("card_number", upper=False)
    return _pair(cards.where(c.isNotNull()), "account_id", "card_number", fn.mask_card(c))


def directions(transactions: DataFrame) -> DataFrame:
    """The direction each trimmed transaction description gives."""
    return _pair(transactions, "tran_id", "tran_particular", fn.tran_direction(F.trim("tran_particular")))


def money_amounts(accounts: DataFrame) -> DataFrame:
    """Account balances as money, NULL defaulting to 0."""
    return _pair(accounts, "account_id", "account_balance", fn.money("account_balance", 0))


def signed_amounts(fct: DataFrame) -> DataFrame:
    """NPR amounts of the transaction fact signed by direction."""
    return fct.select("tran_id", "tran_direction", "tran_amount_npr",
                      fn.signed_amount("tran_direction", "tran_amount_npr").alias("signed_amount_npr"))


def card_expiry(cards: DataFrame, as_of: str) -> DataFrame:
    """Whether each raw card had expired before ``as_of``."""
    return _pair(cards, "card_number", "card_expiry_date", fn.is_expired("card_expiry_date", as_of))


def month_labels(transactions: DataFrame) -> DataFrame:
    """The calendar month label of each raw value date."""
    return _pair(transactions, "tran_id", "tran_date", month_label("tran_date"))


def credit_share_by_branch(staged_transactions: DataFrame) -> DataFrame:
    """Per transaction branch, the exact share of staged transactions that are credits."""
    agg = staged_transactions.groupBy("branch_id").agg(
        F.count(F.when(F.col("tran_direction") == "CREDIT", 1)).alias("credits"),
        F.count(F.lit(1)).alias("transactions"))
    return agg.select("branch_id", "credits", "transactions",
                      safe_ratio("credits", "transactions").alias("credit_share"))
