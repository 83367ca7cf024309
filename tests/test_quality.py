"""Each data-quality check reports planted faults, and the jobs around it behave."""

import datetime as dt
import os
from decimal import Decimal

from ledgerloom import jobs
from ledgerloom.constants import KPI_CODES
from ledgerloom.operators import quality as q
from ledgerloom.plans import checks
from ledgerloom.plans.model import Model

from .helpers import bronze

T1 = dt.datetime(2025, 1, 1)


def kpi_rows(spark, rows):
    return spark.createDataFrame(rows, "kpi_code string, grain string, grain_value string, kpi_value decimal(38,12)")


def test_generic_checks_report_planted_faults(spark):
    df = spark.createDataFrame([("a", "X"), ("a", "Y"), (None, "Z"), ("b", None)], "k string, v string")
    assert [(r.value, r.occurrences) for r in q.unique(df, "k").collect()] == [("a", 2)]
    assert q.not_null(df, "k").count() == 1
    assert sorted((r.value, r.occurrences) for r in q.accepted_values(df, "v", ["X"]).collect()) == [
        ("Y", 1), ("Z", 1)]
    parent = spark.createDataFrame([("a",)], "k string")
    assert [(r.value, r.occurrences) for r in q.relationships(df, "k", parent, "k").collect()] == [("b", 1)]


def test_deposit_reconciliation_flags_a_second_overall_row(spark):
    ok = kpi_rows(spark, [("TOTAL_DEPOSITS", "BRANCH", "a", Decimal(1)), ("TOTAL_DEPOSITS", "BRANCH", "b",
                                                                         Decimal(2)),
                          ("TOTAL_DEPOSITS", "OVERALL", "ALL", Decimal(3))])
    assert q.deposits_reconcile(ok).count() == 0
    bad = ok.unionByName(kpi_rows(spark, [("TOTAL_DEPOSITS", "OVERALL", "ALL", Decimal(5))]))
    row = q.deposits_reconcile(bad).collect()[0]
    assert (row.overall_row_count, row.branch_row_count, row.branch_total) == (2, 2, Decimal(3))
    off = kpi_rows(spark, [("TOTAL_DEPOSITS", "BRANCH", "a", Decimal("1.02")),
                           ("TOTAL_DEPOSITS", "OVERALL", "ALL", Decimal(1))])
    assert q.deposits_reconcile(off).count() == 1
    none = kpi_rows(spark, [("TOTAL_DEPOSITS", "OVERALL", "ALL", None)])
    assert q.deposits_reconcile(none).count() == 1


def test_missing_kpis_and_bounds(spark):
    present = kpi_rows(spark, [(c, "OVERALL", "ALL", None) for c in KPI_CODES[1:]])
    assert [r.missing_kpi_code for r in q.missing_kpis(present, KPI_CODES).collect()] == ["CASA_RATIO"]
    summary = spark.createDataFrame([("CASA Ratio", Decimal("1.2")), ("CASA Ratio", None), ("Other", Decimal(5))],
                                    "kpi_name string, kpi_value decimal(38,4)")
    assert q.out_of_bounds(summary, "CASA Ratio").count() == 1


def test_rate_and_currency_checks(spark):
    b = bronze(spark, rates=[{"currency_code": "NPR", "rate_to_npr": Decimal(1)},
                             {"currency_code": "QAR", "rate_to_npr": Decimal(0)}],
               product=[{"product_id": "P1", "schm_type": "SA"}],
               account=[{"account_id": "A1", "product_id": "P1", "schm_type": "sa", "account_balance": Decimal(5),
                         "acct_crncy_code": "chf ", "lchg_time": T1, "ingested_at": T1},
                        {"account_id": "A2", "product_id": "P9", "schm_type": "CA", "account_balance": Decimal(5),
                         "acct_crncy_code": " ", "lchg_time": T1, "ingested_at": T1}])
    m = Model(b)
    assert [r.currency_code for r in q.non_positive_rates(b.rates).collect()] == ["QAR"]
    assert sorted(r.currency_code for r in q.uncovered_currencies(m.stg_account, m.stg_transactions, b.rates)
                  .collect()) == ["", "CHF"]
    assert [r.account_id for r in q.scheme_mismatches(m.stg_account, m.stg_product).collect()] == ["A2"]
    assert sorted(r.record_id for r in q.unconverted(m.fct_account_balance, m.fct_transactions).collect()) == [
        "A1", "A2"]


def test_reconciliation_reports_missed_versions(spark):
    raw = bronze(spark, account=[{"account_id": "A1", "schm_type": "SA", "account_balance": Decimal(1),
                                  "lchg_time": T1, "ingested_at": T1}]).account
    staged_empty = spark.createDataFrame([], "account_id string")
    assert [r.account_id for r in checks.missing_accounts(raw, staged_empty).collect()] == ["A1"]


def test_bronze_checks_and_constraints_on_raw_values(spark):
    b = bronze(spark, account=[{"account_id": "A1", "schm_type": "SA", "account_balance": Decimal(-1),
                                "lien_amt": Decimal(-1), "acct_cls_flg": "y", "acct_crncy_code": "NPR",
                                "lchg_time": T1, "ingested_at": T1}],
               card=[{"card_number": "4000", "account_id": "A9", "card_type": "debit"}])
    rules = sorted(r.rule for r in q.bronze_check_violations(b.account, b.card, b.transactions).collect())
    assert rules == ["balance_sign", "card_type_values", "flag_values", "lien_non_negative"]
    found = {(r.table_name, r.rule) for r in q.constraint_violations(b.named()).collect()}
    assert ("bronze_account", "not_null:customer_id") in found
    assert ("bronze_card", "references:account_id") in found


def test_quality_report_counts_failures(spark):
    report = q.quality_report(spark, {"empty": spark.range(0), "two": spark.range(2)})
    assert sorted(tuple(r) for r in report.collect()) == [("empty", 0, "PASS"), ("two", 2, "FAIL")]


def test_warehouse_has_49_checks(spark, data_dir):
    m = Model(jobs.Bronze.read(spark, os.path.join(data_dir, "sf0.001")))
    assert len(checks.warehouse_checks(m)) == 49


def test_bronze_ingest_skips_existing_tables_unless_replaced(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    first = {r.table_name: r.row_count for r in jobs.bronze_ingest(spark, source, replace_existing=True).collect()}
    assert first["bronze_branch"] == spark.read.parquet(f"{source}/bronze_branch.parquet").count()
    again = {r.table_name: r.row_count for r in jobs.bronze_ingest(spark, source).collect()}
    assert again == first


def test_fused_report_equals_check_by_check_counts(spark, data_dir):
    from ledgerloom.plans.model import Bronze

    m = Model(Bronze.read(spark, os.path.join(data_dir, "odd")))
    fused = {r.test_name: (r.failures, r.status) for r in checks.warehouse_report(m).collect()}
    one_by_one = {r.test_name: (r.failures, r.status)
                  for r in q.quality_report(spark, checks.warehouse_checks(m)).collect()}
    assert len(fused) == 49
    assert fused == one_by_one
