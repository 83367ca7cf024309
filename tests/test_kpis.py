"""KPI edge cases on small hand-made warehouses."""

import datetime as dt
from decimal import Decimal

from ledgerloom.plans.model import Model

from .helpers import bronze

T0 = dt.datetime(2024, 1, 1, 10, 0)
BRANCHES = [
    {"branch_id": "BR1", "province": "east", "cluster_name": "c", "city_name": "x", "branch_name": "x main"},
    {"branch_id": "BR2", "province": "east", "cluster_name": "c", "city_name": "y", "branch_name": "y ext"},
    {"branch_id": "BR3", "province": "west", "cluster_name": "c", "city_name": "z", "branch_name": None},
]
PRODUCTS = [
    {"product_id": "P1", "schm_type": "SA", "product_desc": "savings"},
    {"product_id": "P2", "schm_type": "FD", "product_desc": "fixed"},
    {"product_id": "P3", "schm_type": "LD", "product_desc": "loan"},
]


def account(i, branch, product, balance, flag="N", currency="NPR", cust=None):
    return {"account_id": f"AC{i}", "customer_id": cust or f"C{i}", "branch_id": branch, "product_id": product,
            "account_balance": Decimal(balance), "acct_cls_flg": flag, "schm_type": None, "acct_crncy_code": currency,
            "lchg_time": T0, "ingested_at": T0}


def kpis(spark, accounts, cards=(), transactions=()):
    b = bronze(spark, branch=BRANCHES, product=PRODUCTS, account=accounts, card=list(cards),
               transactions=list(transactions))
    m = Model(b, "2026-12-31")
    return {(r.kpi_code, r.grain, r.grain_value): r.kpi_value for r in m.kpi_account.collect()}, m


def test_branch_with_only_loans_keeps_null_ratios(spark):
    accs = [dict(account(1, "BR1", "P3", "-500"), schm_type="LD"), account(2, "BR2", "P1", "100"),
            account(3, "BR2", "P2", "300")]
    k, _ = kpis(spark, accs)
    assert k[("TOTAL_DEPOSITS", "BRANCH", "X Main")] == Decimal(0)
    assert k[("CASA_RATIO", "BRANCH", "X Main")] is None
    assert k[("LOAN_TO_DEPOSIT_RATIO", "BRANCH", "X Main")] is None
    assert k[("LOAN_PORTFOLIO", "BRANCH", "X Main")] == Decimal(500)
    assert k[("CASA_RATIO", "BRANCH", "Y Ext")] == Decimal("0.25")
    assert k[("CASA_RATIO", "OVERALL", "ALL")] == Decimal("0.25")
    assert k[("LOAN_TO_DEPOSIT_RATIO", "OVERALL", "ALL")] == Decimal("1.25")


def test_null_branch_name_gives_a_second_province_row(spark):
    accs = [account(1, "BR3", "P1", "10"), account(2, "BR1", "P1", "20")]
    _, m = kpis(spark, accs)
    grains = sorted((r.grain, r.grain_value) for r in m.geo_rollup.collect())
    assert grains == [("BRANCH", "X Main"), ("OVERALL", "ALL"), ("PROVINCE", "East"), ("PROVINCE", "West"),
                      ("PROVINCE", "West")]


def test_no_open_accounts_leaves_one_overall_row(spark):
    accs = [account(1, "BR1", "P1", "10", flag="Y")]
    _, m = kpis(spark, accs)
    rows = m.geo_rollup.collect()
    assert [(r.grain, r.grain_value, r.active_accounts, r.casa_amt) for r in rows] == [("OVERALL", "ALL", 0, None)]
    k = {(r.kpi_code, r.grain): r.kpi_value for r in m.kpi_account.collect()}
    assert k[("ACTIVE_ACCOUNTS", "OVERALL")] == 0
    assert k[("CARD_PENETRATION", "OVERALL")] is None
    assert k[("ACCOUNTS_PER_CUSTOMER", "OVERALL")] is None


def test_closure_rate_five_of_eleven(spark):
    accs = [account(i, "BR1", "P1", "10", flag="Y" if i < 5 else "N") for i in range(11)]
    k, _ = kpis(spark, accs)
    assert k[("ACCOUNT_CLOSURE_RATE", "PRODUCT_CATEGORY", "Savings")] == Decimal("0.454545454545")


def test_card_penetration_counts_an_account_once_and_expired_cards(spark):
    accs = [account(1, "BR1", "P1", "10"), account(2, "BR1", "P1", "10"), account(3, "BR1", "P1", "10")]
    cards = [{"card_number": "4000-0000-0000-0001", "account_id": "ac1", "card_type": "DEBIT",
              "card_expiry_date": dt.date(2020, 1, 1)},
             {"card_number": "4000-0000-0000-0002", "account_id": "AC1", "card_type": "credit"},
             {"card_number": "4000-0000-0000-0003", "account_id": "AC2", "card_type": "PREPAID"}]
    k, _ = kpis(spark, accs, cards)
    assert k[("CARD_PENETRATION", "OVERALL", "ALL")] == Decimal("0.333333333333")


def test_accounts_per_customer_and_unknown_currency(spark):
    accs = [account(1, "BR1", "P1", "10", cust="C1"), account(2, "BR1", "P2", "10", cust="C1"),
            account(3, "BR2", "P1", "10", cust="C2", currency="CHF")]
    k, m = kpis(spark, accs)
    assert k[("ACCOUNTS_PER_CUSTOMER", "OVERALL", "ALL")] == Decimal("1.5")
    assert k[("TOTAL_DEPOSITS", "BRANCH", "Y Ext")] is None
    assert [r.balance_npr for r in m.fct_account_balance.where("account_id = 'AC3'").collect()] == [None]


def test_monthly_kpis_skip_unconverted_amounts(spark):
    accs = [account(1, "BR1", "P1", "10")]
    day = dt.date(2024, 2, 10)
    txns = [{"tran_id": "T1", "account_id": "AC1", "tran_amount": Decimal("5"), "tran_crncy": "usd",
             "tran_date": day, "tran_particular": "Cash Deposit", "created_date": T0, "modified_date": T0,
             "ingested_at": T0},
            {"tran_id": "T2", "account_id": "AC1", "tran_amount": Decimal("0.05"), "tran_crncy": "NPR",
             "tran_date": day, "tran_particular": "ATM Withdrawal", "created_date": T0, "modified_date": T0,
             "ingested_at": T0},
            {"tran_id": "T3", "account_id": "AC1", "tran_amount": Decimal("9"), "tran_crncy": "KRW",
             "tran_date": day, "tran_particular": "cash deposit", "created_date": T0, "modified_date": T0,
             "ingested_at": T0}]
    _, m = kpis(spark, accs, transactions=txns)
    got = {r.kpi_code: r.kpi_value for r in m.kpi_transactions.collect()}
    assert got == {"TXN_COUNT": Decimal(3), "TXN_VALUE": Decimal("665.05"), "NET_CASH_FLOW": Decimal("664.95")}
