"""Shared test helpers: DuckDB views over the raw tables, multiset comparison, and small
Bronze tables built from dicts (the rows the tests build are made up)."""

from __future__ import annotations

import decimal
from collections import Counter

import duckdb

RAW_TABLES = ("bronze_customer", "bronze_branch", "bronze_product", "bronze_account", "bronze_card",
              "bronze_hist_transactional", "fx_rates")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def rows(records) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in records)


def assert_same_rows(spark_rows, duck_rows) -> None:
    a, b = rows(spark_rows), rows(duck_rows)
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    assert a == b, f"only in Spark: {only_spark}\nonly in DuckDB: {only_duck}"


def table(spark, name, records):
    """A Bronze table of ``name`` from dicts; missing columns are NULL."""
    from ledgerloom.schemas import BRONZE_SCHEMAS

    schema = BRONZE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in records], schema)


def bronze(spark, **tables):
    """A ``Bronze`` set; tables not given are empty, rates default to NPR 1 and USD 133."""
    from decimal import Decimal

    from ledgerloom.plans.model import Bronze

    rates = tables.pop("rates", [{"currency_code": "NPR", "rate_to_npr": Decimal("1")},
                                 {"currency_code": "USD", "rate_to_npr": Decimal("133")}])
    names = {"customer": "bronze_customer", "branch": "bronze_branch", "product": "bronze_product",
             "account": "bronze_account", "card": "bronze_card", "transactions": "bronze_hist_transactional"}
    frames = {k: table(spark, v, tables.get(k, [])) for k, v in names.items()}
    return Bronze(rates=table(spark, "fx_rates", rates), **frames)
