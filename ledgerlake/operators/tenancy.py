"""Tenant scoping and bulk removal of users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import checked_broadcast


def scope(df: DataFrame, users: DataFrame | str, owner: str = "user_id") -> DataFrame:
    """Rows owned by one user id or by any user of a one-column DataFrame; null owners never match."""
    if isinstance(users, str):
        return df.filter(F.col(owner) == F.lit(users))
    ids = users.select(F.col(users.columns[0]).alias(owner)).distinct()
    return df.join(checked_broadcast(ids), owner, "left_semi")


def purge(df: DataFrame, purged: DataFrame, owner: str = "user_id") -> DataFrame:
    """``df`` without rows owned by a purged user; rows with a null owner stay."""
    ids = purged.select(F.col(purged.columns[0]).alias("_purged")).distinct()
    return df.join(checked_broadcast(ids), F.col(owner) == F.col("_purged"), "left_anti")


def purge_counts(df: DataFrame, purged: DataFrame, table_name: str, owner: str = "user_id") -> DataFrame:
    """Rows removed and kept when purging ``df``, counting repeated rows each time."""
    ids = purged.select(F.col(purged.columns[0]).alias("_purged"), F.lit(True).alias("_hit")).distinct()
    flagged = df.select(owner).join(checked_broadcast(ids), F.col(owner) == F.col("_purged"), "left")
    return flagged.agg(F.count_if(F.col("_hit").isNotNull()).alias("rows_removed"),
                       F.count_if(F.col("_hit").isNull()).alias("rows_kept")) \
        .select(F.lit(table_name).alias("table_name"), "rows_removed", "rows_kept")
