"""Reusable DataFrame operators: deduplication, joins, currency conversion,
incremental state handling and data-quality checks."""
