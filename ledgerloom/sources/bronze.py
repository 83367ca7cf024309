"""Reading and landing the raw (Bronze) tables and the exchange-rate seed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from ledgerloom.schemas import BRONZE_SCHEMAS


def read_source(spark: SparkSession, name: str, location: str, schema: StructType | None = None,
                jdbc_properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read the raw table ``name`` with its declared schema.

    ``location`` is a folder holding ``<name>.parquet``, or a JDBC URL, in which case
    ``jdbc_properties`` may carry credentials and the partitioning options
    (``partitionColumn``, ``lowerBound``, ``upperBound``, ``numPartitions``) that let
    the read run as parallel range scans.
    """
    schema = schema or BRONZE_SCHEMAS[name]
    if location.startswith("jdbc:"):
        reader = spark.read.format("jdbc").option("url", location).option("dbtable", name)
        for k, v in (jdbc_properties or {}).items():
            reader = reader.option(k, v)
        df = reader.load()
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(f"{location.rstrip('/')}/{name}.parquet")


def read_seed(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a headed CSV lookup table with declared types, failing on a malformed row."""
    schema = schema or BRONZE_SCHEMAS["fx_rates"]
    return spark.read.csv(path, header=True, schema=schema, mode="FAILFAST", enforceSchema=False)


def read_rates(spark: SparkSession, location: str) -> DataFrame:
    """The exchange rates of ``location``: its headed ``fx_rates.csv`` if there is one, else the raw table."""
    seed = f"{location.rstrip('/')}/fx_rates.csv"
    if not location.startswith("jdbc:") and file_exists(spark, seed):
        return read_seed(spark, seed)
    return read_source(spark, "fx_rates", location)


def checked_rates(spark: SparkSession, path: str) -> DataFrame:
    """The exchange rates of a headed CSV file, after all of it was read and checked.

    Codes and rates come back as written.  A malformed row, a missing or repeated code, a missing
    rate and one that does not fit the stored type each raise an error."""
    schema = BRONZE_SCHEMAS["fx_rates"]
    code, rate = schema.names
    wide = StructType([schema[code], StructField(rate, DecimalType(38, 18))])
    written = read_seed(spark, path, wide)
    exact = F.col(rate).try_cast(schema[rate].dataType)
    wrong = written.groupBy(code).agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(exact == F.col(rate), 1)).alias("good"))
    wrong = wrong.where(F.col(code).isNull() | (F.col("rows") > 1) | (F.col("good") < F.col("rows"))).take(5)
    if wrong:
        raise ValueError(f"{path}: missing, repeated or inexact rates for {[r[code] for r in wrong]}")
    return written.select(code, exact.alias(rate))


def conform(df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Cast ``df`` to ``schema``; columns it lacks take their default, else NULL."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def load_bronze(df: DataFrame, schema: StructType, store, name: str,
                defaults: Mapping[str, object] | None = None, replace: bool = False) -> DataFrame:
    """Land ``df`` as the Bronze table ``name`` of ``store`` with the declared types,
    and return the landed rows.

    An existing table is left as it is unless ``replace`` is set; a replaced table
    holds exactly the input rows (as a new version; the earlier one is kept).
    """
    if not replace and store.exists(f"bronze/{name}"):
        return store.read(f"bronze/{name}")
    return store.replace(conform(df, schema, defaults), f"bronze/{name}")


def file_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))



def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and its ``row_count``, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
