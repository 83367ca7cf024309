"""The warehouse model: Bronze inputs and the tables derived from them.

``Bronze`` holds the seven raw tables.  ``Model`` derives every staged, reporting and
KPI table from them lazily, each at most once, so one job can ask for several tables
and share their plans.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import gold, kpis, silver
from ledgerloom.session import shared_dir
from ledgerloom.sources.bronze import read_rates, read_source

DEFAULT_AS_OF = "2026-12-31"


@dataclass(frozen=True)
class Bronze:
    customer: DataFrame
    branch: DataFrame
    product: DataFrame
    account: DataFrame
    card: DataFrame
    transactions: DataFrame
    rates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> Bronze:
        """Read the seven raw tables from a folder (or JDBC URL) with declared schemas.

        Exchange rates come from ``fx_rates.csv`` where the folder has one."""
        def r(name: str) -> DataFrame:
            return read_source(spark, name, location)

        return cls(
            customer=r("bronze_customer"), branch=r("bronze_branch"), product=r("bronze_product"),
            account=r("bronze_account"), card=r("bronze_card"),
            transactions=r("bronze_hist_transactional"), rates=read_rates(spark, location),
        )

    def landed_before(self, cutoff: str) -> Bronze:
        """The account and transaction feeds as they stood before ``cutoff``."""
        ts = F.to_timestamp_ntz(F.lit(cutoff))
        return replace(
            self,
            account=self.account.where(F.col("ingested_at") < ts),
            transactions=self.transactions.where(F.col("ingested_at") < ts),
        )

    def named(self) -> dict[str, DataFrame]:
        return {
            "bronze_customer": self.customer, "bronze_branch": self.branch, "bronze_product": self.product,
            "bronze_account": self.account, "bronze_card": self.card,
            "bronze_hist_transactional": self.transactions, "fx_rates": self.rates,
        }


class Model:
    """Every table of a full build, derived lazily from ``bronze``.

    ``tables`` may supply any table by name (for example staged tables maintained
    incrementally, or tables already written to the store); the tables derived from
    it then read the supplied version.
    """

    def __init__(self, bronze: Bronze, as_of: str = DEFAULT_AS_OF, tables: dict[str, DataFrame] | None = None):
        self.bronze = bronze
        self.as_of = as_of
        self._tables: dict[str, DataFrame] = dict(tables or {})

    @property
    def spark(self) -> SparkSession:
        return self.bronze.account.sparkSession

    def with_tables(self, **tables: DataFrame) -> Model:
        """A model that reads the given tables instead of deriving them."""
        if "stg_account" in tables:
            tables.setdefault("stored_accounts", tables["stg_account"])
        return Model(self.bronze, self.as_of, {**self._tables, **tables})

    def without(self, *names: str) -> Model:
        """A model that derives the named tables anew instead of reading given ones."""
        return Model(self.bronze, self.as_of, {k: v for k, v in self._tables.items() if k not in names})

    def with_staged_accounts_materialised(self) -> Model:
        """A model whose staged accounts are computed once and checkpointed.

        Staging accounts shuffles every account version.  Jobs that read the staged
        accounts several times (facts, cards, KPIs) would otherwise repeat that
        shuffle for each use; the checkpoint in the shared checkpoint folder also
        cuts the lineage, so a lost executor does not send the recovery back to the
        raw tables.
        """
        return self.with_tables(stg_account=self.stored_accounts)

    @property
    def stored_accounts(self) -> DataFrame:
        """The staged accounts, computed once.

        One account may hold a large share of all transactions.  Adaptive execution
        splits its join partition only when both sides come straight from a shuffle,
        which accounts fresh from their deduplication do not.
        """
        def store() -> DataFrame:
            shared_dir(self.spark)
            return self.stg_account.checkpoint(eager=True)

        return self._get("stored_accounts", store)

    def _get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = build()
        return self._tables[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    # staged
    @property
    def stg_customer(self) -> DataFrame:
        return self._get("stg_customer", lambda: silver.stg_customer(self.bronze.customer))

    @property
    def stg_branch(self) -> DataFrame:
        return self._get("stg_branch", lambda: silver.stg_branch(self.bronze.branch))

    @property
    def stg_product(self) -> DataFrame:
        return self._get("stg_product", lambda: silver.stg_product(self.bronze.product))

    @property
    def stg_account(self) -> DataFrame:
        return self._get("stg_account", lambda: silver.stg_account(self.bronze.account, self.stg_product))

    @property
    def stg_card(self) -> DataFrame:
        return self._get("stg_card", lambda: silver.stg_card(self.bronze.card, self.stg_account, self.as_of))

    @property
    def stg_transactions(self) -> DataFrame:
        return self._get("stg_transactions",
                         lambda: silver.stg_transactions(self.bronze.transactions, self.stored_accounts))

    # reporting
    @property
    def dim_customer(self) -> DataFrame:
        return self._get("dim_customer", lambda: gold.dim_customer(self.stg_customer))

    @property
    def dim_branch(self) -> DataFrame:
        return self._get("dim_branch", lambda: gold.dim_branch(self.stg_branch))

    @property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: gold.dim_product(self.stg_product))

    @property
    def dim_account(self) -> DataFrame:
        return self._get("dim_account", lambda: gold.dim_account(self.stg_account))

    @property
    def dim_card(self) -> DataFrame:
        return self._get("dim_card", lambda: gold.dim_card(self.stg_card))

    @property
    def fct_account_balance(self) -> DataFrame:
        return self._get("fct_account_balance", lambda: gold.fct_account_balance(self.stg_account, self.bronze.rates))

    @property
    def fct_transactions(self) -> DataFrame:
        return self._get("fct_transactions", self._build_fct_transactions)

    def _build_fct_transactions(self) -> DataFrame:
        # The fact's inner join with the staged accounts already drops transactions of
        # unstaged accounts; unless the staged transactions are given, skip their own
        # account check so the account staging is computed (and shuffled) once.
        txns = self._tables.get("stg_transactions")
        if txns is None:
            txns = silver.classify_transactions(silver.latest_transactions(
                silver.normalized_transactions(self.bronze.transactions)))
        return gold.fct_transactions(txns, self.stored_accounts, self.bronze.rates)

    @property
    def balance_star(self) -> DataFrame:
        return self._get("balance_star", lambda: gold.balance_star(
            self.fct_account_balance, self.dim_branch, self.dim_product))

    # KPIs
    @property
    def star_totals(self) -> DataFrame:
        return self._get("star_totals", lambda: kpis.star_totals(self.balance_star))

    @property
    def geo_rollup(self) -> DataFrame:
        return self._get("geo_rollup", lambda: kpis.geo_rollup_of_totals(self.star_totals))

    @property
    def product_stats(self) -> DataFrame:
        return self._get("product_stats", lambda: kpis.product_stats_of_totals(self.star_totals))

    @property
    def kpi_account(self) -> DataFrame:
        return self._get("kpi_account", lambda: kpis.kpi_account(
            self.fct_account_balance, self.balance_star, self.dim_card, self.star_totals))

    @property
    def kpi_transactions(self) -> DataFrame:
        return self._get("kpi_transactions", lambda: kpis.kpi_transactions(self.fct_transactions))

    @property
    def kpi_definitions(self) -> DataFrame:
        return self._get("kpi_definitions", lambda: kpis.kpi_definitions(self.spark))

    @property
    def kpi_summary(self) -> DataFrame:
        return self._get("kpi_summary", lambda: kpis.kpi_summary(
            self.kpi_account, self.kpi_transactions, self.kpi_definitions))


STAGED_TABLES = ("stg_product", "stg_branch", "stg_customer", "stg_account", "stg_card", "stg_transactions")
DIMENSIONS = ("dim_customer", "dim_branch", "dim_product", "dim_account", "dim_card")
FACTS = ("fct_account_balance", "fct_transactions")
KPI_TABLES = ("kpi_definitions", "kpi_account", "kpi_transactions", "kpi_summary")
