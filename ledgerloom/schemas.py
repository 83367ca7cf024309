"""Declared schemas of the Bronze tables and column lists of the staged tables.

Every Bronze field is nullable so that dirty rows load; the source schema's
constraints are reported by the data-quality jobs instead of enforced on write.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(15, 2)
RATE = DecimalType(12, 6)
NPR_AMOUNT = DecimalType(22, 2)
KPI_VALUE = DecimalType(38, 12)
SUMMARY_VALUE = DecimalType(38, 4)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


BRONZE_SCHEMAS: dict[str, StructType] = {
    "bronze_customer": StructType(_strings(
        "cust_id", "name", "address", "phone_number", "postal_code", "country", "email",
        "father_name", "mother_name", "occupation", "education", "nationality")),
    "bronze_branch": StructType(_strings(
        "branch_id", "province", "cluster_name", "city_name", "branch_name")),
    "bronze_product": StructType(_strings("product_id", "schm_type", "schm_code", "product_desc")),
    "fx_rates": StructType([
        StructField("currency_code", StringType(), True),
        StructField("rate_to_npr", RATE, True),
    ]),
    "bronze_account": StructType(
        _strings("account_id", "customer_id", "branch_id")
        + [StructField("account_balance", MONEY, True), StructField("lien_amt", MONEY, True)]
        + _strings("acct_cls_flg", "product_id", "schm_type", "schm_code", "acct_crncy_code")
        + [StructField("lchg_time", TimestampNTZType(), True),
           StructField("ingested_at", TimestampNTZType(), True)]),
    "bronze_card": StructType([
        StructField("card_number", StringType(), True),
        StructField("account_id", StringType(), True),
        StructField("balance", MONEY, True),
        StructField("card_type", StringType(), True),
        StructField("closing_balance", MONEY, True),
        StructField("card_expiry_date", DateType(), True),
    ]),
    "bronze_hist_transactional": StructType(
        _strings("tran_id", "account_id", "branch_id")
        + [StructField("tran_amount", MONEY, True)]
        + _strings("tran_crncy")
        + [StructField("tran_date", DateType(), True)]
        + _strings("tran_particular", "tran_remarks")
        + [StructField("created_date", TimestampNTZType(), True),
           StructField("modified_date", TimestampNTZType(), True),
           StructField("ingested_at", TimestampNTZType(), True)]),
}

BRONZE_TABLES = tuple(BRONZE_SCHEMAS)

# Raw key column of each Bronze table.
BRONZE_KEYS = {
    "bronze_customer": "cust_id",
    "bronze_branch": "branch_id",
    "bronze_product": "product_id",
    "bronze_account": "account_id",
    "bronze_card": "card_number",
    "bronze_hist_transactional": "tran_id",
}

STG_ACCOUNT_COLUMNS = (
    "account_id", "cust_id", "branch_id", "product_id", "schm_type", "schm_code",
    "acct_crncy_code", "account_balance", "lien_amt", "acct_cls_flg", "lchg_time",
    "is_closed", "product_schm_type", "is_schm_type_consistent",
)

STG_TRANSACTION_COLUMNS = (
    "tran_id", "account_id", "branch_id", "tran_amount", "tran_crncy", "tran_date",
    "tran_particular", "tran_remarks", "created_date", "modified_date",
    "tran_direction", "is_modified",
)

# Columns copied into the account history, then its four version columns.
HISTORY_COLUMNS = (
    "account_id", "cust_id", "branch_id", "product_id", "schm_type",
    "account_balance", "lien_amt", "acct_cls_flg", "acct_crncy_code", "lchg_time",
)
HISTORY_CHECK_COLUMNS = ("account_balance", "acct_cls_flg", "branch_id", "product_id")
HISTORY_META_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")

SUMMARY_COLUMNS = (
    "kpi_name", "business_definition", "formula", "aggregation_grouping",
    "grain", "grain_value", "kpi_value",
)
KPI_COLUMNS = ("kpi_code", "grain", "grain_value", "kpi_value")
