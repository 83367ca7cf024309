"""Session sizing and the warehouse location."""

from ledgerloom.session import shared_dir, sizing_conf, warehouse_root


def test_sizing_scales_shuffle_partitions_with_input():
    small = sizing_conf(10 << 20)
    large = sizing_conf(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_warehouse_folder_is_under_the_shared_checkpoint_folder(spark):
    root = warehouse_root(spark, "/data/bronze", "jobs")
    assert root.startswith(shared_dir(spark) + "/ledgerloom/bronze-")
    assert root.endswith("/jobs")
    assert warehouse_root(spark, "/other/bronze", "jobs") != root
