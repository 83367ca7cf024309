"""ledgerloom: a retail-banking warehouse built from Spark DataFrame operators.

Raw (Bronze) customer, branch, product, account, card and transaction tables are
cleaned and deduplicated into staged (Silver) tables, kept current by watermarked
merges and appends, versioned as type-2 history, and published as a
currency-normalised star schema with twelve banking KPIs and data-quality checks.
"""

__version__ = "0.1.0"
