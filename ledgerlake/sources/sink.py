"""Publish-last output tables for batch jobs.

Parquet has no transactions or upserts. A job run writes each output into a
fresh folder ``<table>/run=r<run_id>/attempt=<id>`` and, once every output is
written, records the attempt for all its tables in one file of the
warehouse's commit log, so a run's tables become visible together. Readers see only
committed attempts, one per run: the newest run for tables that are replaced
(holdings, latest values, the catalogue) and every run for tables that grow
(price history, value history, snapshots, audit rows). Nothing is overwritten
or deleted, so a failed run leaves no visible trace and a retried run with the
same id replaces its own earlier attempt for readers. Users listed in
``purged_users`` are left out of every table but the audit log.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

COMMITS = T.StructType([T.StructField("run", T.StringType()), T.StructField("attempt", T.StringType()),
                        T.StructField("table_name", T.StringType()), T.StructField("committed_at", T.TimestampType())])
PURGED = T.StructType([T.StructField("user_id", T.StringType())])


# Tables whose rows outlive their users.
LASTING = ("audit_logs", "purged_users")


class Warehouse:
    """Output tables of job runs under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def start(self, run_id: str) -> Run:
        return Run(self, run_id)

    def has_run(self, run_id: str) -> bool:
        """Whether a run of this id was published."""
        try:
            log = self.spark.read.parquet(f"{self.root}/_commits")
        except AnalysisException:
            return False
        return not log.filter(F.col("run") == f"r{run_id}").isEmpty()

    def _attempts(self, table: str) -> DataFrame | None:
        """Every committed attempt of ``table``, also those that a retried run replaced."""
        try:
            log = self.spark.read.parquet(f"{self.root}/_commits")
        except AnalysisException:
            return None
        return log.filter(F.col("table_name") == table)

    def _commits(self, table: str) -> DataFrame | None:
        """One committed attempt per run of ``table``: the last one committed."""
        log = self._attempts(table)
        if log is None:
            return None
        return (log.groupBy("run").agg(F.max_by("attempt", "committed_at").alias("attempt"),
                                    F.max("committed_at").alias("committed_at")))

    def without_purged(self, table: str, rows: DataFrame) -> DataFrame:
        """``rows`` of ``table`` without those that a purged user owns; rows without an owner stay."""
        owner = "id" if table == "users" else "user_id"
        if table in LASTING or owner not in rows.columns:
            return rows
        purged = self.read_all("purged_users", PURGED)
        return rows.join(purged.select(F.col("user_id").alias("_purged")).distinct(), F.col(owner) == F.col("_purged"), "left_anti")

    def read_all(self, table: str, schema: T.StructType) -> DataFrame:
        """Rows of every committed run of a growing table."""
        return self._read(table, schema, self._commits(table))

    def read_since(self, table: str, schema: T.StructType, other: str) -> DataFrame:
        """Rows with an ``id`` that a growing table got after the newest run of the replaced table ``other``.

        A run repeated since then adds only the rows that its earlier attempts lack.
        """
        log = self._attempts(other)
        if log is None:
            return self.read_all(table, schema)
        last = log.agg(F.max("committed_at").alias("last"))
        is_new = F.col("last").isNull() | (F.col("committed_at") > F.col("last"))
        run = T.StructField("run", T.StringType())
        new = self._read(table, T.StructType([*schema.fields, run]), self._commits(table).crossJoin(last).filter(is_new))
        old = self._read(table, T.StructType([schema["id"], run]), self._attempts(table).crossJoin(last).filter(~is_new))
        return new.join(old, ["run", "id"], "left_anti").select(*schema.names)

    def _read(self, table: str, schema: T.StructType, log: DataFrame | None) -> DataFrame:
        """Rows of the attempts in ``log``."""
        if log is None or log.isEmpty():
            return self.spark.createDataFrame([], schema)
        names = T.StructType([*schema.fields, *(T.StructField(n, T.StringType()) for n in ("run", "attempt", "user_id") if n not in schema.names)])
        rows = self.spark.read.schema(names).option("basePath", f"{self.root}/{table}").parquet(f"{self.root}/{table}/run=*")
        committed = rows.join(F.broadcast(log.select("run", "attempt")), ["run", "attempt"], "left_semi")
        return (self.without_purged(table, committed)
                .select(*[f.name for f in schema.fields]))

    def read_latest(self, table: str, schema: T.StructType) -> DataFrame | None:
        """Rows of the newest committed run of a replaced table, or None when there is none."""
        log = self._commits(table)
        row = None if log is None else log.orderBy(F.col("committed_at").desc()).first()
        if row is None:
            return None
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{table}/run={row['run']}/attempt={row['attempt']}")
        return (self.without_purged(table, rows)
                .select(*[f.name for f in schema.fields]))


class Run:
    """One attempt of one job run: write outputs, then publish them together."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self.warehouse = warehouse
        self.run = "r" + run_id
        self.attempt = "a" + uuid.uuid4().hex
        self.tables: list[str] = []

    def path(self, table: str) -> str:
        """Folder of this attempt's output ``table``; readable before the run is published."""
        return f"{self.warehouse.root}/{table}/run={self.run}/attempt={self.attempt}"

    def write(self, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(self.path(table))
        self.tables.append(table)

    def write_text(self, table: str, df: DataFrame, partition_by: str) -> None:
        """Write the ``value`` column as text, one folder per value of ``partition_by``."""
        df.write.mode("errorifexists").partitionBy(partition_by).text(self.path(table))
        self.tables.append(table)

    def publish(self) -> None:
        """Commit every output of this attempt in one file, written last."""
        now = datetime.now(timezone.utc)
        rows = [(self.run, self.attempt, t, now) for t in self.tables]
        self.warehouse.spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("errorifexists") \
            .parquet(f"{self.warehouse.root}/_commits/commit={self.attempt}")
