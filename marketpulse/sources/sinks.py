"""Table sinks.

Writers never delete or overwrite an existing folder.  A rewrite goes to a new
version folder and becomes visible when Spark's commit marker (``_SUCCESS``)
appears, so readers switch from the old version to the new one at once.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def cluster_by_day(df: DataFrame, key: list[str], buckets: int = 1024, day: str = "day") -> DataFrame:
    """Range-partition rows on ``(day, hash bucket of key)`` before a day-partitioned write.

    Writing straight from a shuffle on another key makes one file per task and
    day.  After this one shuffle each task holds a contiguous stretch of days,
    while a busy day still spreads over many buckets and tasks.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets))
    return df.withColumn("_bucket", bucket).repartitionByRange(day, "_bucket").drop("_bucket")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a folder that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to a Parquet table (files appear on job commit)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """Version folders of ``table`` whose write committed, oldest first."""
    fs, hpath = _fs(spark, table)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


def version_names(spark: SparkSession, table: str) -> list[str]:
    """Names of all version folders of ``table``, committed or not, sorted (one listing, no marker checks)."""
    fs, hpath = _fs(spark, table)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath)
                  if st.isDirectory() and st.getPath().getName().startswith(VERSION_PREFIX))


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write a new complete version of ``table``; readers see it once it commits."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    path = f"{table.rstrip('/')}/{VERSION_PREFIX}{stamp}-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"
    return write_table(df, path, partition_by)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The newest committed version of a versioned table."""
    versions = committed_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table}")
    return spark.read.parquet(f"{table.rstrip('/')}/{versions[-1]}")


def batch_folder(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch={batch_id:012d}"


def write_batch_once(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder unless that batch already committed.

    A replayed batch (after a restart) finds the commit marker and writes
    nothing; a write that failed half-way never committed, so it is redone.
    """
    spark = df.sparkSession
    path = batch_folder(out, batch_id)
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    df.write.mode("append").parquet(path)


def write_named_version(df: DataFrame, table: str, name: str) -> str:
    """Write version ``name`` of a table unless it already committed."""
    spark = df.sparkSession
    path = f"{table.rstrip('/')}/{VERSION_PREFIX}{name}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        df.write.mode("append").parquet(path)
    return path


def read_version_before(spark: SparkSession, table: str, name: str, schema: str) -> DataFrame:
    """The newest committed version whose name sorts before ``name``; empty when none."""
    older = [v for v in committed_versions(spark, table) if v < f"{VERSION_PREFIX}{name}"]
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table.rstrip('/')}/{older[-1]}")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table's columns of a known schema, or an empty frame when it does not exist yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*StructType.fromDDL(schema).names)
    return spark.createDataFrame([], schema)


def unseen(rows: DataFrame, table: str, keys: list[str], schema: str) -> DataFrame:
    """The ``rows`` whose keys a day-partitioned ``table`` doesn't hold yet.

    Only the folders of the days that ``rows`` has are read, so the cost doesn't grow with the history.
    """
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    stored = read_or_empty(rows.sparkSession, table, schema).where(F.col("day").isin(days)).select("day", *keys)
    return rows.join(stored, ["day", *keys], "left_anti")


def append_unseen(rows: DataFrame, table: str, keys: list[str], schema: str) -> None:
    """Append the :func:`unseen` rows to their days, so that rows given again after a restart add nothing."""
    append_table(unseen(rows, table, keys, schema), table, partition_by=["day"])
