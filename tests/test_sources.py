"""Reading the raw tables and the rate seed."""

import os
from decimal import Decimal

import pytest

from ledgerloom import jobs
from ledgerloom.schemas import BRONZE_SCHEMAS
from ledgerloom.sources.bronze import conform, read_seed, read_source


def test_seed_reads_declared_types_and_fails_on_a_malformed_row(spark, scratch):
    # A made-up rate seed; the second file has a rate that is not a number.
    good = os.path.join(scratch, "good.csv")
    with open(good, "w") as f:
        f.write("currency_code,rate_to_npr\nNPR,1\nUSD,133\nINR,1.6\n")
    rows = {r.currency_code: r.rate_to_npr for r in read_seed(spark, good).collect()}
    assert rows == {"NPR": Decimal("1.000000"), "USD": Decimal("133.000000"), "INR": Decimal("1.600000")}
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w") as f:
        f.write("currency_code,rate_to_npr\nNPR,1\nUSD,lots\n")
    with pytest.raises(Exception):
        read_seed(spark, bad).collect()


def test_seed_job_prefers_a_csv_seed(spark, data_dir, scratch):
    folder = os.path.join(scratch, "bronze")
    os.makedirs(folder)
    with open(os.path.join(folder, "fx_rates.csv"), "w") as f:
        f.write("currency_code,rate_to_npr\nNPR,1\n")
    assert [tuple(r) for r in jobs.seed_fx_rates(spark, folder).collect()] == [("NPR", Decimal("1.000000"))]
    parquet = jobs.seed_fx_rates(spark, os.path.join(data_dir, "sf0.001"))
    assert parquet.schema == BRONZE_SCHEMAS["fx_rates"]


def test_source_scan_uses_the_declared_schema(spark, data_dir):
    df = read_source(spark, "bronze_account", os.path.join(data_dir, "sf0.001"))
    assert df.schema == BRONZE_SCHEMAS["bronze_account"]


def test_conform_fills_missing_columns_with_defaults(spark):
    df = spark.createDataFrame([("AC1",)], "account_id string")
    out = conform(df, BRONZE_SCHEMAS["bronze_account"], {"acct_crncy_code": "NPR"}).first()
    assert out.account_id == "AC1" and out.acct_crncy_code == "NPR" and out.account_balance is None
