"""Table sources: where each plant table is read from.

Production history, masters and defects usually live in one store and the machine and
maintenance tables in another (a maintenance system of its own).  A report therefore receives one
``TableSource`` per store and reads each table through it, always with the declared schema, so a
drifting file or database type fails loudly instead of changing results.

* ``ParquetSource``: one parquet dataset per table under a base path (local, HDFS or object store).
* ``CatalogSource``: tables registered in the Spark catalog, e.g. ``plant.lot_history``.
* ``JdbcSource``: a relational database, read in parallel ranges of a numeric column.

Each source can rename stored columns to ours (``column_map``) and add literal columns, which is
how department-specific tables are conformed before they are unioned (``DepartmentTables``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotlens.sources.schemas import TABLE_SCHEMAS


def conform_columns(
    df: DataFrame,
    schema: T.StructType,
    column_map: Mapping[str, str] | None = None,
    literals: Mapping[str, object] | None = None,
) -> DataFrame:
    """Project ``df`` onto ``schema``: rename stored columns, add literals, cast to declared types.

    ``column_map`` maps our column name to the stored one.  Columns of ``schema`` that are neither
    stored nor given as a literal raise an error instead of silently becoming NULL.
    """
    column_map = dict(column_map or {})
    literals = dict(literals or {})
    stored = {c.lower(): c for c in df.columns}
    cols = []
    for fld in schema.fields:
        if fld.name in literals:
            cols.append(F.lit(literals[fld.name]).cast(fld.dataType).alias(fld.name))
            continue
        src = column_map.get(fld.name, fld.name)
        if src.lower() not in stored:
            raise ValueError(f"column {src!r} for {fld.name!r} not found in {df.columns}")
        cols.append(F.col(stored[src.lower()]).cast(fld.dataType).alias(fld.name))
    return df.select(*cols)


@dataclass(frozen=True)
class TableSource:
    """Base class: ``read(spark, table)`` returns the table with its declared schema."""

    column_maps: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def _raw(self, spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
        raise NotImplementedError

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        schema = TABLE_SCHEMAS[table]
        raw = self._raw(spark, table, schema)
        column_map = self.column_maps.get(table)
        if column_map is None and [f.name for f in raw.schema.fields] == schema.fieldNames():
            return raw
        return conform_columns(raw, schema, column_map)


@dataclass(frozen=True)
class ParquetSource(TableSource):
    """One parquet dataset per table at ``{base_path}/{table}.parquet`` (file or directory)."""

    base_path: str = ""
    suffix: str = ".parquet"

    def path(self, table: str) -> str:
        return f"{self.base_path.rstrip('/')}/{table}{self.suffix}"

    def _raw(self, spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
        if table in self.column_maps or table not in TABLE_SCHEMAS:
            return spark.read.parquet(self.path(table))
        # Declared schema: no inference pass over the files, and type drift fails the scan.
        return spark.read.schema(schema).parquet(self.path(table))


@dataclass(frozen=True)
class CatalogSource(TableSource):
    """Tables of the Spark catalog, named ``{database}.{table}`` unless renamed in ``names``."""

    database: str = "default"
    names: Mapping[str, str] = field(default_factory=dict)

    def _raw(self, spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
        return spark.table(self.names.get(table, f"{self.database}.{table}"))


@dataclass(frozen=True)
class JdbcSource(TableSource):
    """A relational database read over JDBC.

    ``partitioning`` maps a table to ``(column, lower, upper, num_partitions)``; Spark then issues
    one range query per partition, so a large table is read by many executors in parallel.
    Filters on the resulting frame are pushed into the WHERE clause of those queries.
    """

    url: str = ""
    properties: Mapping[str, str] = field(default_factory=dict)
    names: Mapping[str, str] = field(default_factory=dict)
    partitioning: Mapping[str, tuple[str, int, int, int]] = field(default_factory=dict)

    def _raw(self, spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
        name = self.names.get(table, table)
        props = dict(self.properties)
        if table in self.partitioning:
            column, lower, upper, parts = self.partitioning[table]
            return spark.read.jdbc(
                self.url,
                name,
                column=column,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=parts,
                properties=props,
            )
        return spark.read.jdbc(self.url, name, properties=props)


def plant_sources(source_dir: str, maintenance_dir: str | None = None) -> tuple[ParquetSource, ParquetSource]:
    """The production store and the maintenance store.

    In a plant they are two systems: ``maintenance_dir`` is where the second keeps its tables, by default beside the
    production tables.
    """
    return ParquetSource(base_path=source_dir), ParquetSource(base_path=maintenance_dir or source_dir)


# Departments whose history tables carry an ``A`` suffix in a per-department layout.
SUFFIXED_HISTORY_DEPARTMENTS = ("MT600", "MT700")


def history_prefix(department: str) -> str:
    """Table prefix of a department's history tables: upper-cased, ``A`` appended for the
    departments whose tables carry that suffix."""
    key = department.upper()
    return f"{key}A" if key in SUFFIXED_HISTORY_DEPARTMENTS else key


@dataclass(frozen=True)
class DepartmentTables(TableSource):
    """One stored table per department, read as one table with a ``department`` column.

    ``names`` maps (table, department) to the stored name, e.g.
    ``("lot_history", "MT600") -> "MT600A_visits"``; ``inner`` reads each stored table (its
    column maps rename stored columns) and ``department`` is added as a literal.  The union is a
    plain ``unionByName``: each department's scan keeps its own filter and column pruning.
    """

    inner: TableSource | None = None
    names: Mapping[tuple[str, str], str] = field(default_factory=dict)
    departments: tuple[str, ...] = ()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        schema = TABLE_SCHEMAS[table]
        parts = []
        for dept in self.departments:
            stored = self.names.get((table, dept.upper()), self.names.get((table, dept)))
            if stored is None:
                continue
            raw = self.inner._raw(spark, stored, schema) if self.inner else spark.table(stored)
            column_map = (self.inner.column_maps if self.inner else self.column_maps).get(table)
            parts.append(conform_columns(raw, schema, column_map, literals={"department": dept.upper()}))
        if not parts:
            return spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def department_tables(store: TableSource, departments: Iterable[str], defect_tables: Mapping[str, str]) -> DepartmentTables:
    """History and defects of departments that each keep tables of their own in ``store``.

    The history of ``MT300`` is stored as ``MT300_history`` and that of ``MT600`` as ``MT600A_history`` (see ``history_prefix``); defects as
    ``MT300_defects``, unless ``defect_tables`` names the department's defect table.
    """
    departments = tuple(departments)
    names = {("lot_history", d): f"{history_prefix(d)}_history" for d in departments}
    names |= {("defect_log", d): defect_tables.get(d, f"{d}_defects") for d in departments}
    return DepartmentTables(inner=store, names=names, departments=departments)
