"""Change-feed jobs: maintained holdings, the ledger mirror, audit rows and direct inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import changes as C
from ledgerlake.operators import ledger as L
from ledgerlake.plans.ledger import holdings_from
from ledgerlake.sources.tables import Tables


def _apply(spark: SparkSession, root: str, ops: tuple[str, ...]) -> DataFrame:
    return C.apply_to_holdings(holdings_from(spark, root), Tables(spark, root).ledger_changes, ops)


def apply_holding_changes(spark: SparkSession, root: str) -> DataFrame:
    """Holdings after a mixed batch of inserts, updates and deletes."""
    return _apply(spark, root, ("INSERT", "UPDATE", "DELETE"))


def apply_inserts(spark: SparkSession, root: str) -> DataFrame:
    """Holdings after the feed's inserts only."""
    return _apply(spark, root, ("INSERT",))


def apply_updates(spark: SparkSession, root: str) -> DataFrame:
    """Holdings after the feed's updates only."""
    return _apply(spark, root, ("UPDATE",))


def apply_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Holdings after the feed's deletes only."""
    return _apply(spark, root, ("DELETE",))


def apply_ledger_changes(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after the change feed, with recomputed signed amounts."""
    t = Tables(spark, root)
    return C.apply_to_ledger(t.transactions, t.ledger_changes)


def transaction_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version each transaction ever had and the changes that began and ended it."""
    t = Tables(spark, root)
    return C.ledger_versions(t.transactions, t.ledger_changes)


def reconcile_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Differences between incrementally maintained holdings and a recompute from the changed ledger."""
    recomputed = L.compute_holdings(L.valid_ledger(apply_ledger_changes(spark, root)))
    return C.reconcile(apply_holding_changes(spark, root), recomputed)


def audit_changes(spark: SparkSession, root: str) -> DataFrame:
    """One audit record per ledger change."""
    return C.audit_records(Tables(spark, root).ledger_changes)


def inserted_images(spark: SparkSession, root: str) -> DataFrame:
    """New images of the feed's insert events, one per seq: a batch of directly inserted rows."""
    changes = C.distinct_changes(Tables(spark, root).ledger_changes)
    return changes.filter(F.col("op") == "INSERT").select("new.*")


def append_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Rows a direct insert of the batch would append; none when any external id collides."""
    batch = C.direct_batch(inserted_images(spark, root))
    conflicts = C.key_conflicts(batch, Tables(spark, root).transactions)
    return C.unless_conflicting(batch, conflicts)
