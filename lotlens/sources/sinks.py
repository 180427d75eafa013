"""Writing report tables.

Tables are parquet datasets partitioned by department.  Every run writes a whole new version of a
table into a folder of its own, ``v000001`` and so on, and readers take the newest version that is
complete.  So a rerun replaces the whole table, departments that no longer exist included, and a
run stopped half-way leaves the last complete version in place.  Old versions stay until whoever
owns the storage removes them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Numbers of the versions under ``path``, and whether each is complete."""
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    found = {}
    for status in fs.listStatus(folder):
        if match := re.fullmatch(r"v(\d{6,})", status.getPath().getName()):
            found[int(match[1])] = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    return found


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ("department",)) -> str:
    """Write ``df`` as the new version of the table at ``path``; returns the version's folder."""
    number = max(_versions(df.sparkSession, path), default=0) + 1
    version = f"{path}/v{number:06d}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(version)
    return version


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest complete version of the table at ``path``."""
    complete = [number for number, whole in _versions(spark, path).items() if whole]
    if not complete:
        raise FileNotFoundError(f"no complete table at {path}")
    return f"{path}/v{max(complete):06d}"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the current version of a table written by ``write_table``.

    With ``schema`` (the written frame's schema) partition values keep their declared type instead
    of an inferred one, and columns come back in their original order.
    """
    version = current_version(spark, path)
    if schema is None:
        return spark.read.parquet(version)
    return spark.read.schema(schema).parquet(version).select(*schema.fieldNames())


def write_and_reload(df: DataFrame, path: str, partition_by: Sequence[str] = ("department",)) -> DataFrame:
    """Write ``df`` with ``write_table`` and continue from the written table."""
    write_table(df, path, partition_by)
    return read_table(df.sparkSession, path, df.schema)


def rows_per_partition(spark: SparkSession, path: str, name: str, partition_col: str = "department") -> DataFrame:
    """Manifest of a written table: (report, partition value, rows), read back from the files."""
    return (
        read_table(spark, path)
        .groupBy(partition_col)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report"), partition_col, "rows")
    )
