"""Read the landed tables of a warehouse folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import SCHEMAS
from ledgerlake.session import apply_settings


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, read with its explicit schema so nothing is inferred.

    Parquet scans prune columns and push filters, so callers select and filter
    freely on the result.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one warehouse folder: ``Tables(spark, root).transactions``.

    Days and hours in every job are UTC, so opening a warehouse pins the
    session time zone to UTC, with the other settings that results depend on.
    """

    def __init__(self, spark: SparkSession, root: str):
        apply_settings(spark)
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
