"""Business constants of the banking warehouse.

These values are part of the warehouse's published meaning: code lists, the
transaction descriptions that decide a direction, KPI codes and their display
definitions.  They are plain data, kept together here.
"""

from __future__ import annotations

# Deposit and loan scheme types a product may carry (savings, current, fixed
# deposit, recurring deposit, loan).
SCHEME_TYPES = ("SA", "CA", "FD", "RD", "LD")

# Readable product category per scheme type; anything else is "Other".
PRODUCT_CATEGORIES = {
    "SA": "Savings",
    "CA": "Current",
    "FD": "Fixed Deposit",
    "RD": "Recurring Deposit",
    "LD": "Loan",
}
OTHER_CATEGORY = "Other"

# KPI product group per scheme type; anything else is "OTHER".
PRODUCT_GROUPS = {
    "CA": "CASA",
    "SA": "CASA",
    "FD": "TERM_DEPOSIT",
    "RD": "TERM_DEPOSIT",
    "LD": "LOAN",
}
OTHER_GROUP = "OTHER"

# Transaction descriptions that move money into the account (exact, case-sensitive).
CREDIT_PARTICULARS = (
    "Cash Deposit",
    "Cheque Deposit",
    "Fund Transfer - Inward",
    "Remittance Credit",
    "Interest Credit",
    "Salary Credit",
)

# Transaction descriptions that move money out of the account (exact, case-sensitive).
DEBIT_PARTICULARS = (
    "Cash Withdrawal",
    "ATM Withdrawal",
    "Cheque Withdrawal",
    "Fund Transfer - Outward",
    "Mobile Banking Transfer",
    "Standing Instruction Debit",
    "Utility Bill Payment",
    "Loan EMI Payment",
    "Service Charge Debit",
    "POS Purchase",
)

# Allowed values checked on staged tables.
CLOSURE_FLAGS = ("Y", "N")
CARD_TYPES = ("DEBIT", "CREDIT")
DIRECTIONS = ("CREDIT", "DEBIT")

# Account currencies the source schema accepts.
ACCOUNT_CURRENCIES = ("NPR", "USD", "AUD", "EUR", "GBP", "INR", "SGD", "AED", "JPY", "CAD")

# The currency every amount is converted to.
HOME_CURRENCY = "NPR"

# The twelve KPIs: code, name, business definition, display formula (never
# evaluated) and aggregation grouping, in publication order.
KPI_DEFINITIONS = (
    ("CASA_RATIO", "CASA Ratio",
     "Share of deposit balances held in low-cost current and savings accounts",
     "(CA + SA) / (CA + SA + TD)",
     "Open accounts, NPR balance; by branch, province, overall"),
    ("TOTAL_DEPOSITS", "Total Deposits",
     "Total balance of all open deposit accounts (CA, SA, FD, RD)",
     "SUM(balance) where product_group in (CASA, TERM_DEPOSIT)",
     "By branch, province, overall"),
    ("LOAN_PORTFOLIO", "Loan Portfolio",
     "Total outstanding amount owed by borrowers on open loan accounts",
     "SUM(ABS(balance)) where schm_type = LD",
     "By branch, province, overall"),
    ("LOAN_TO_DEPOSIT_RATIO", "Loan to Deposit Ratio",
     "How much of the deposit base has been lent out",
     "Loan Portfolio / Total Deposits",
     "By branch, province, overall"),
    ("ACTIVE_ACCOUNTS", "Active Accounts",
     "Number of open accounts",
     "COUNT(accounts) where acct_cls_flg = N",
     "By branch, province, overall"),
    ("AVG_DEPOSIT_BALANCE", "Average Deposit Balance",
     "Average balance per open deposit account",
     "AVG(balance) where product_group in (CASA, TERM_DEPOSIT)",
     "By product category"),
    ("ACCOUNT_CLOSURE_RATE", "Account Closure Rate",
     "Share of accounts that have been closed",
     "Closed accounts / All accounts",
     "By product category"),
    ("ACCOUNTS_PER_CUSTOMER", "Accounts per Customer",
     "Average number of open accounts held by each customer",
     "Open accounts / Distinct customers",
     "Overall"),
    ("CARD_PENETRATION", "Card Penetration",
     "Share of open accounts that have at least one card",
     "Open accounts with a card / Open accounts",
     "Overall"),
    ("TXN_COUNT", "Transaction Count",
     "Number of transactions",
     "COUNT(tran_id)",
     "By month"),
    ("TXN_VALUE", "Transaction Value",
     "Total value of transactions in NPR",
     "SUM(tran_amount_npr)",
     "By month"),
    ("NET_CASH_FLOW", "Net Cash Flow",
     "Inflows minus outflows across all transactions in NPR",
     "SUM(credits) - SUM(debits)",
     "By month"),
)

KPI_CODES = tuple(row[0] for row in KPI_DEFINITIONS)
ACCOUNT_KPI_CODES = KPI_CODES[:9]
TRANSACTION_KPI_CODES = KPI_CODES[9:]

# Floor used by the watermarks when the target table holds no timestamp.
WATERMARK_FLOOR = "1900-01-01 00:00:00"

# Days a transaction may land after newer ones and still be appended.
LOOKBACK_DAYS = 3
