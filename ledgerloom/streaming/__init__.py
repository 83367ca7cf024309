"""Structured Streaming jobs that keep staged accounts, transactions, account history
and monthly transaction KPIs current from the landing feeds."""
