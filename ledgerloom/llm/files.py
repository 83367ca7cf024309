"""Files that tasks write to shared storage and read back.

Every attempt of a task writes a file of its own name and reports it when it is complete.  Only
reported files count, so a lost executor or a repeated task leaves at most an unused file."""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import shared_dir


def new_folder(spark: SparkSession, kind: str) -> str:
    """The address of a fresh folder in the cluster's shared checkpoint folder."""
    return f"{shared_dir(spark)}/{kind}-{uuid.uuid4().hex}"


def open_file(address: str, mode: str):
    """A binary stream on a path or an address such as file:, hdfs: or s3:; ``w`` makes its folder."""
    if address.startswith("file:"):
        address = "/" + address[5:].lstrip("/")
    system, path = pafs.FileSystem.from_uri(address)
    if mode == "r":
        return system.open_input_stream(path)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path)


def one_task_each(files: DataFrame, most: int = 10_000) -> DataFrame:
    """``files`` (path, ...) dealt out evenly to one task per file, ``most`` tasks at most.

    A list of paths is tiny, so without a given number Spark would merge it all into one task."""
    return files.repartitionByRange(max(1, min(files.count(), most)), "path")


def written(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back: later steps start from its files."""
    folder = new_folder(df.sparkSession, kind)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
