"""Table storage of the jobs: Parquet folders below one workspace.

Replaced tables are written to a new version folder and become visible only when
a row for that version is appended to the commit log, so a failed write leaves
the previous version readable and no job overwrites a folder it is reading. The
log is partitioned by table name, so finding a table's version reads only that
table's commits.
Per-date history tables are partitioned by date and overwritten one partition
at a time, so a rerun of a date replaces its rows instead of adding copies.
Tables that belong together are written as a group below one version and
committed by one row. A catalog database per workspace gives tables their names.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

_COMMITS = "_commits"
_COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("through", T.DateType()),
])


class Warehouse:
    """The tables of one workspace folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read(self, path: str, schema: T.StructType | None = None) -> DataFrame | None:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            df = reader.parquet(path)
            df.schema
            return df
        except AnalysisException:
            return None

    # Versioned tables -------------------------------------------------------------

    def publish(self, df: DataFrame, table: str, through: dt.date | None = None) -> str:
        """Write ``df`` as the next version of ``table`` and commit it.

        ``through`` is the last date the version holds; it becomes visible with
        the version, so neither can be there without the other.
        """
        version = self.next_version()
        df.write.mode("errorifexists").parquet(self.path(table, f"v={version}"))
        self.commit(table, version, through)
        return version

    @staticmethod
    def next_version() -> str:
        return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]

    def stage(self, df: DataFrame, group: str, version: str, name: str) -> DataFrame:
        """Write one of several tables that a later ``commit`` of the group makes visible together, and read it back."""
        path = self.path(group, f"v={version}", name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, table: str, version: str, through: dt.date | None = None) -> None:
        """Make a written version the current one. The log gets one row, so all of it shows or nothing."""
        row = self.spark.createDataFrame(
            [(table, version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), through)], _COMMIT_SCHEMA
        )
        row.coalesce(1).write.mode("append").partitionBy("table_name").parquet(self.path(_COMMITS))

    def version(self, table: str) -> str | None:
        commits = self._read(self.path(_COMMITS), _COMMIT_SCHEMA)
        if commits is None:
            return None
        return commits.where(F.col("table_name") == table).agg(F.max("version")).first()[0]

    def through(self, table: str) -> dt.date | None:
        """The latest date that a committed version of ``table`` holds."""
        commits = self._read(self.path(_COMMITS), _COMMIT_SCHEMA)
        if commits is None:
            return None
        return commits.where(F.col("table_name") == table).agg(F.max("through")).first()[0]

    def locations(self) -> dict[str, str]:
        """The folder of the committed version of every table and group (one small row each)."""
        commits = self._read(self.path(_COMMITS), _COMMIT_SCHEMA)
        rows = [] if commits is None else commits.groupBy("table_name").agg(F.max("version")).collect()
        return {table: self.path(table, f"v={v}") for table, v in rows}

    def current(self, table: str) -> DataFrame | None:
        """The committed version of ``table``, or None before the first commit."""
        v = self.version(table)
        return None if v is None else self.spark.read.parquet(self.path(table, f"v={v}"))

    def members(self, group: str, names: Sequence[str]) -> dict[str, DataFrame]:
        """The tables of a group, all of the same committed version; none before the first commit."""
        v = self.version(group)
        return {} if v is None else {n: self.spark.read.parquet(self.path(group, f"v={v}", n)) for n in names}

    # Partitioned history tables ------------------------------------------------------

    def put_partitions(self, df: DataFrame, table: str, by: tuple[str, ...] = ("ingestion_date",)) -> None:
        """Replace the partitions of ``table`` that ``df`` holds rows for."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by)
            .parquet(self.path(table))
        )

    def append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(self.path(table))

    def read(self, table: str) -> DataFrame | None:
        return self._read(self.path(table))

    # Catalog --------------------------------------------------------------------------

    @property
    def database(self) -> str:
        """The catalog database that holds this workspace's tables by name."""
        return "benchlake_" + re.sub(r"[^a-z0-9]+", "_", self.root.rsplit("/", 1)[-1].lower())

    def register(self, tables: dict[str, str]) -> None:
        """Let catalog names follow the committed versions: name -> folder of a table.

        A name is pointed to a new folder in one catalog change when the table's
        columns stay the same. Tables without any data file yet are left out.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.path('_catalog')}'")
        with ThreadPoolExecutor(8) as pool:  # each name waits for a few small catalog calls
            list(pool.map(self._point, tables, tables.values()))

    def _point(self, name: str, path: str) -> None:
        df, full = self._read(path), f"{self.database}.{name}"
        if df is None:
            return
        if self.spark.catalog.tableExists(full) and self.spark.table(full).schema == df.schema:
            self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {full}")
            self.spark.catalog.createTable(full, path=path, source="parquet")
        if any(column.isPartition for column in self.spark.catalog.listColumns(full)):
            self.spark.catalog.recoverPartitions(full)
        self.spark.catalog.refreshTable(full)

    def table(self, name: str) -> DataFrame:
        """A registered table by its name."""
        return self.spark.table(f"{self.database}.{name}")

    def table_counts(self, pattern: str) -> DataFrame:
        """table_name and row_count of every registered table whose whole name matches ``pattern``.

        ``*`` stands for any characters, ``|`` separates alternatives, and case
        does not matter. Views are left out.
        """
        found = self.spark.catalog.listTables(self.database, pattern)
        names = [t.name for t in found if not t.isTemporary and t.tableType != "VIEW"]
        out = self.spark.createDataFrame([], "table_name string, row_count bigint")
        for name in names:
            rows = self.table(name).agg(F.count(F.lit(1)).alias("row_count"))
            out = out.unionByName(rows.select(F.lit(name).alias("table_name"), "row_count"))
        return out
