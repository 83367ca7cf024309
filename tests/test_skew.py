"""The settlement account's transactions are split over tasks."""

from contextlib import contextmanager

import pytest

from ledgerloom.plans.model import Bronze, Model

LOW_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "40",
}


@contextmanager
def settings(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("table", ["stg_transactions", "fct_transactions", "kpi_transactions"])
def test_join_of_transactions_to_accounts_is_split(spark, data_dir, table):
    with settings(spark, LOW_LIMITS):
        result = Model(Bronze.read(spark, f"{data_dir}/sf0.1")).table(table)
        result.collect()
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
