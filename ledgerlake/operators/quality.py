"""Data-quality reports: orphaned references, duplicate keys and ownership checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import times


def orphans(child: DataFrame, child_table: str, child_column: str, parent_keys: DataFrame) -> DataFrame:
    """Values of ``child_column`` with no parent key, and how many child rows hold each.

    The child side is counted per value before the anti join, so a hot value
    costs one row in the shuffle.
    """
    counts = (child.filter(F.col(child_column).isNotNull())
              .groupBy(F.col(child_column).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("value")).distinct()
    return (counts.join(keys, "value", "left_anti")
            .select(F.lit(child_table).alias("child_table"), F.lit(child_column).alias("child_column"),
                    "value", "rows"))


def key_text(parts: list[Column]) -> Column:
    """Key parts joined with '|'; timestamps as 'YYYY-MM-DD HH:MM:SS.ffffff' in the session zone (UTC)."""
    return F.concat_ws("|", *parts)


def duplicate_keys(df: DataFrame, table_name: str, key_name: str, parts: list[Column]) -> DataFrame:
    """Key values counted at least twice; a key with any null part never collides."""
    present = reduce(lambda a, b: a & b, [p.isNotNull() for p in parts])
    return (df.filter(present)
            .groupBy(key_text(parts).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") >= 2)
            .select(F.lit(table_name).alias("table_name"), F.lit(key_name).alias("key_name"),
                    "key_value", "row_count"))


def ts_text(column: str) -> Column:
    return F.date_format(F.col(column), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def write_allowed() -> Column:
    """An actor may only change rows it owns before and after; null actors and owners are denied."""
    actor = F.col("actor_id")
    old_ok = F.col("old").isNull() | F.coalesce(F.col("old.user_id") == actor, F.lit(False))
    new_ok = F.col("new").isNull() | F.coalesce(F.col("new.user_id") == actor, F.lit(False))
    return actor.isNotNull() & old_ok & new_ok


def rule_violations(df: DataFrame, table_name: str, key: list[Column], rules: list[tuple[str, Column]]) -> DataFrame:
    """Per key value and broken rule of one table, how many rows break it.

    ``rules`` pairs a rule name with a condition that is true when a row
    breaks it. Rows are counted as stored, repeated rows each time.
    """
    broken = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))
    return (df.select(key_text(key).alias("key_value"), F.explode(broken).alias("rule"))
            .groupBy("key_value", "rule").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "key_value", "rule", "rows"))


def not_null(*columns: str) -> list[tuple[str, Column]]:
    return [(f"{c} missing", F.col(c).isNull()) for c in columns]


def one_of(column: str, values: tuple[str, ...]) -> tuple[str, Column]:
    return (f"{column} invalid", F.col(column).isNull() | ~F.col(column).isin(*values))


def likely_repeats(rows: DataFrame) -> DataFrame:
    """Groups of alike ledger rows of which some are probably repeats, and what the holding would lose without those.

    Rows are alike when owner, token, type, amount and time agree. Different
    external ids prove different transactions; a row without one proves nothing.
    """
    alike = ("user_id", "token_symbol", "tx_type", "amount", "occurred_at")
    return (rows.groupBy(*alike, "signed_amount", "external_tx_id").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(*alike, "signed_amount").agg(F.sum("_n").alias("entries"), F.count("external_tx_id").alias("external_ids"))
            .withColumn("repeats", F.col("entries") - F.greatest("external_ids", F.lit(1)))
            .filter("repeats > 0")
            .select(*alike, "entries", "external_ids", "repeats", times("signed_amount", "repeats").alias("excess_amount")))
