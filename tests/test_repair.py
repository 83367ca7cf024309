"""Repairing staged tables and restating exchange rates in a stored warehouse; the rate files are made up."""

import os
from decimal import Decimal

import pytest

from ledgerloom.jobs import AS_OF, FIRST_RUN_CUTOFF, FIRST_RUN_TS, SECOND_RUN_TS
from ledgerloom.plans import warehouse
from ledgerloom.plans.model import STAGED_TABLES, Bronze, Model
from ledgerloom.sources.store import TableStore

from .helpers import assert_same_rows


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    """A warehouse after a full build and one incremental run."""
    bronze = Bronze.read(spark, os.path.join(data_dir, "sf0.001"))
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    warehouse.full_build(store, bronze.landed_before(FIRST_RUN_CUTOFF), AS_OF, FIRST_RUN_TS)
    warehouse.incremental_run(store, bronze, AS_OF, SECOND_RUN_TS)
    return store, bronze


def versions(store, *layers):
    names = {c["table"] for c in store._load_commits()}
    return {n: store.version(n) for n in names if n.startswith(layers)}


def test_changes_lead_from_the_first_tables_to_the_second(spark, built):
    store, _ = built
    first = {name: (1, 0) for name in warehouse.PUBLISHED_KEYS}
    reported = {(r.table_name, r.key_value): r.change for r in warehouse.published_changes(store, first).collect()}
    for name, key in warehouse.PUBLISHED_KEYS.items():
        old, new = ({r[key]: r for r in store.read(f"gold/{name}", at).collect()} for at in ((1, 0), None))
        expected = {k: "added" if k not in old else "removed" if k not in new else "changed"
                    for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
        assert {k: c for (table, k), c in reported.items() if table == name} == expected
        for r in store.read(f"changes/{name}").collect():
            assert r.new == new.get(r.key_value)
    assert {"added", "changed"} <= set(reported.values())
    assert warehouse.published_changes(store, warehouse.published_positions(store)).collect() == []


def test_repair_leaves_a_full_build_and_then_nothing_to_do(spark, built):
    store, bronze = built
    found = warehouse.repair_staging(store, bronze, AS_OF).collect()
    assert {r.drift for r in found} <= {"missing", "extra", "stale"} and found
    for name in ("stg_account", "stg_transactions"):  # published as they were written for the comparison
        assert store.segments(f"silver/{name}") == store.segments(f"repair/{name}")
    correct = Model(bronze, AS_OF)
    for name in ("stg_account", "stg_transactions", "stg_card"):
        assert_same_rows(store.read(f"silver/{name}").collect(), correct.table(name).collect())
    for name in ("dim_account", "fct_transactions", "kpi_summary"):
        assert_same_rows(store.read(f"gold/{name}").collect(), correct.table(name).collect())
    before = versions(store, "gold/", "silver/stg_account", "silver/stg_transactions")
    assert warehouse.repair_staging(store, bronze, AS_OF).collect() == []
    assert versions(store, "gold/", "silver/stg_account", "silver/stg_transactions") == before


def test_restatement_changes_amounts_and_nothing_else(spark, built, scratch):
    store, bronze = built
    seed = os.path.join(scratch, "rates.csv")
    with open(seed, "w") as f:
        f.write("currency_code,rate_to_npr\nNPR,1\nUSD,100.123456\n")
    staged, old = versions(store, "silver/", "gold/dim_"), store.read("gold/fct_transactions").collect()
    restated = warehouse.restate_rates(store, bronze, seed, AS_OF)
    assert versions(store, "silver/", "gold/dim_") == staged
    rate = {"NPR": Decimal(1), "USD": Decimal("100.123456")}
    new = {r.tran_id: r for r in restated.fct_transactions.collect()}
    assert new.keys() == {r.tran_id for r in old}
    for r in new.values():
        exact = r.tran_amount * rate[r.tran_crncy] if r.tran_crncy in rate else None
        assert (r.tran_amount_npr is None) == (exact is None) and (exact is None or abs(r.tran_amount_npr - exact) <= Decimal("0.005"))
    assert {tuple(r) for r in store.read(warehouse.RATES).collect()} == set(rate.items())
    full = Model(Bronze(**{**bronze.__dict__, "rates": store.read(warehouse.RATES)}), AS_OF, {n: store.read(f"silver/{n}") for n in STAGED_TABLES})
    assert_same_rows(store.read("gold/kpi_summary").collect(), full.kpi_summary.collect())


@pytest.mark.parametrize("row", ["USD,lots", "USD,1,2", "USD,", ",5", "NPR,2", "USD,1.1234567", "USD,1234567.5"])
def test_faulty_rate_file_changes_no_table(spark, built, scratch, row):
    store, bronze = built
    seed = os.path.join(scratch, "rates.csv")
    with open(seed, "w") as f:
        f.write(f"currency_code,rate_to_npr\nNPR,1\nEUR,140\n{row}\n")
    before = versions(store, "")
    with pytest.raises(Exception):
        warehouse.restate_rates(store, bronze, seed, AS_OF)
    assert versions(store, "") == before
