"""Batch-versioned Parquet state for ``foreachBatch`` streaming jobs.

Parquet has no upsert, so every execution of batch ``k`` writes its outputs
into fresh folders ``<name>/batch=k/attempt=<id>`` and, only after all of them
are written, records ``(k, attempt)`` in a commit log. Nothing is overwritten
or deleted: a retried batch writes a new attempt, readers take one committed
attempt per batch, and a batch rebuilt from the state committed before it
gives the same result, so each batch takes effect exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


class BatchStore:
    """Versioned outputs of one streaming job under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attempt: str | None = None

    def begin(self) -> None:
        """Start a new attempt; call once at the top of every batch handler."""
        self.attempt = "a" + uuid.uuid4().hex

    def _commits(self) -> DataFrame | None:
        try:
            log = self.spark.read.schema("batch long, attempt string").parquet(f"{self.root}/_commits")
        except AnalysisException:
            return None
        return log.groupBy("batch").agg(F.max("attempt").alias("attempt"))

    def committed(self, before: int | None = None) -> int | None:
        """The newest committed batch id (below ``before`` when given), or None."""
        log = self._commits()
        if log is None:
            return None
        if before is not None:
            log = log.filter(F.col("batch") < before)
        row = log.agg(F.max("batch")).first()
        return None if row is None else row[0]

    def commit(self, batch_id: int) -> None:
        """Record the current attempt of ``batch_id`` as its result."""
        self.spark.createDataFrame([(batch_id, self.attempt)], "batch long, attempt string") \
            .write.mode("errorifexists").parquet(f"{self.root}/_commits/commit={self.attempt}")

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write the output ``name`` of the current attempt of ``batch_id`` into a new folder."""
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/batch={batch_id}/attempt={self.attempt}")

    def current(self, name: str, batch_id: int) -> DataFrame:
        """The output ``name`` written by the current, not yet committed, attempt of ``batch_id``."""
        return self.spark.read.parquet(f"{self.root}/{name}/batch={batch_id}/attempt={self.attempt}")

    def version(self, name: str, batch_id: int) -> DataFrame:
        """The output ``name`` of the committed attempt of one batch."""
        row = self._commits().filter(F.col("batch") == batch_id).first()
        return self.spark.read.parquet(f"{self.root}/{name}/batch={batch_id}/attempt={row['attempt']}")

    def appended(self, name: str, before: int, schema, after: int = -1) -> DataFrame:
        """Union of the output ``name`` of every committed batch above ``after`` and below ``before``."""
        log = self._commits()
        empty = self.spark.createDataFrame([], schema)
        if log is None:
            return empty
        try:
            places = T.StructType([T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
            parts = self.spark.read.schema(T.StructType([*(f for f in schema.fields if f.name not in places.names), *places.fields])) \
                .option("basePath", f"{self.root}/{name}").parquet(f"{self.root}/{name}")
        except AnalysisException:
            return empty
        keep = log.filter((F.col("batch") < before) & (F.col("batch") > after))
        return (parts.filter((F.col("batch") < before) & (F.col("batch") > after)).join(F.broadcast(keep), ["batch", "attempt"], "left_semi")
                .select(*[f.name for f in schema.fields]))

    def newest(self, name: str, schema, before: int | None = None) -> DataFrame:
        """The output ``name`` of the newest committed batch (below ``before``) that wrote one."""
        with_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        rows = self.appended_all(name, with_batch) if before is None else self.appended(name, before, with_batch)
        last = rows.agg(F.max("batch").alias("batch"))
        return rows.join(F.broadcast(last), "batch", "left_semi").drop("batch")

    def has(self, name: str, before: int) -> bool:
        """Whether a committed batch below ``before`` wrote the output ``name``."""
        return self.committed(before) is not None and not self.newest(name, T.StructType([]), before).isEmpty()

    def appended_all(self, name: str, schema) -> DataFrame:
        """Union of the output ``name`` of every committed batch."""
        last = self.committed()
        return self.spark.createDataFrame([], schema) if last is None else self.appended(name, last + 1, schema)
