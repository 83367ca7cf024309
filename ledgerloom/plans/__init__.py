"""Warehouse plans: staged, reporting and KPI tables, and the jobs that build them."""
