"""Change-feed operators: keep holdings and the ledger itself in step with ledger changes.

A change is ``(seq, op, old, new, changed_at, actor_id)`` where ``old`` and
``new`` are full row images with ``signed_amount``. Redelivered events repeat a
``seq`` identically, so every operator counts a ``seq`` once.

Holdings follow the maintained-aggregate rules: an insert adds the new signed
amount, an update moves the old amount out of the old key and the new amount
into the new key, and a delete subtracts the old amount and removes the row
when it reaches exactly zero. Because removal only happens at zero, a key's
final amount is the plain sum of all its deltas, and it is absent at the end
only when its last event is a delete. Both are ordinary aggregates, so a hot
key costs one partial row per task instead of a window over its events.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.ledger import signed_amount
from ledgerlake.schemas import TX_IMAGE

OPS = ("INSERT", "UPDATE", "DELETE")

LEDGER_COLUMNS = ("id", "user_id", "external_tx_id", "token_symbol", "tx_type", "amount", "occurred_at",
                  "updated_at")


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each change once per ``seq``; redelivered events are exact copies, so a hash ``distinct`` suffices."""
    return changes.distinct()


def _delta(image: str, sign: int, kind: str, step: int) -> Column:
    amount = F.col(f"{image}.signed_amount")
    return F.struct(F.col(f"{image}.user_id").alias("user_id"),
                    F.col(f"{image}.token_symbol").alias("token_symbol"),
                    (amount if sign > 0 else -amount).cast("decimal(38,18)").alias("delta"),
                    F.lit(kind).alias("kind"), F.lit(step).alias("step"))


def holding_deltas(changes: DataFrame, ops: tuple[str, ...] = OPS, deduplicate: bool = True) -> DataFrame:
    """Signed deltas per holding key, one per image an event touches; images missing a key are skipped.

    With ``deduplicate`` false the caller has already kept each ``seq`` once.
    """
    op = F.col("op")
    deltas = (F.when(op == "INSERT", F.array(_delta("new", 1, "add", 0)))
              .when(op == "UPDATE", F.array(_delta("old", -1, "sub", 0), _delta("new", 1, "add", 1)))
              .when(op == "DELETE", F.array(_delta("old", -1, "del", 0))))
    events = distinct_changes(changes) if deduplicate else changes
    return (events.filter(op.isin(*ops))
            .select("seq", "changed_at", F.explode(deltas).alias("d"))
            .select("seq", "changed_at", "d.*")
            .filter(F.col("user_id").isNotNull() & F.col("token_symbol").isNotNull()))


def event_position() -> Column:
    """Order of a delta among all events: its ``seq``, then its step within the event, as one long.

    A numeric key keeps ``max_by`` in a hash aggregate instead of a sort.
    """
    return F.col("seq") * 2 + F.col("step")


def apply_to_holdings(holdings: DataFrame, changes: DataFrame, ops: tuple[str, ...] = OPS,
                      as_of: datetime | None = None) -> DataFrame:
    """Holdings after applying the changes of types ``ops`` in ``seq`` order.

    ``holdings`` has ``user_id, token_symbol, total_amount``. With ``as_of``
    the result also carries ``updated_at``: ``as_of`` for keys a change touched,
    else null for the caller to keep.
    """
    base = holdings.select("user_id", "token_symbol", F.col("total_amount").alias("delta"),
                           F.lit("base").alias("kind"), F.lit(-1).cast("long").alias("seq"),
                           F.lit(0).alias("step"))
    deltas = holding_deltas(changes, ops).select("user_id", "token_symbol", "delta", "kind", "seq", "step")
    merged = (base.unionByName(deltas)
              .groupBy("user_id", "token_symbol")
              .agg(F.sum("delta").cast("decimal(38,18)").alias("total_amount"),
                   F.max_by(F.col("kind") == "del", event_position()).alias("_deleted"),
                   F.max(event_position()).alias("_pos")))
    merged = merged.withColumn("_last", F.when(F.col("_pos") < 0, F.lit("base"))
                               .when(F.col("_deleted"), F.lit("del")).otherwise(F.lit("change")))
    kept = merged.filter(~((F.col("_last") == "del") & (F.col("total_amount") == 0)))
    if as_of is not None:
        kept = kept.withColumn("updated_at", F.when(F.col("_last") != "base", F.lit(as_of)))
    return kept.drop("_last", "_deleted", "_pos")


def applicable_changes(changes: DataFrame) -> DataFrame:
    """``(_id, seq, op, new)`` of each event that can be applied, once per ``seq``.

    An event names the id of its new image, or else of its old one. An insert or
    update without a new image, or an event naming no id, cannot be applied.
    """
    named = F.coalesce(F.col("new.id"), F.col("old.id"))
    return (changes.select(named.alias("_id"), "seq", "op", "new")
            .filter(F.col("_id").isNotNull() & ((F.col("op") == "DELETE") | (F.col("op").isin("INSERT", "UPDATE") & F.col("new").isNotNull())))
            .distinct())


def ledger_versions(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version each transaction had, with the ``seq`` that began and the event that ended it.

    The stored row is an id's first version; each insert or update begins the
    next one, and a delete only ends one.
    """
    columns = [c for c in LEDGER_COLUMNS if c not in ("id", "updated_at")]
    stored = transactions.select("id", *columns).distinct().select(
        F.col("id").alias("_id"), F.lit(None).cast("long").alias("seq"), F.lit("STORED").alias("op"), *columns)
    events = applicable_changes(changes).select("_id", "seq", "op", *[F.col(f"new.{c}").alias(c) for c in columns])
    w = Window.partitionBy("_id").orderBy(F.col("seq").asc_nulls_first())
    begins = F.col("op") != "DELETE"
    return (stored.unionByName(events)
            .select(F.col("_id").alias("id"),
                    F.count_if(begins).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("version"),
                    F.col("seq").alias("from_seq"), F.lead("seq").over(w).alias("to_seq"), F.lead("op").over(w).alias("ended_by"),
                    *columns, begins.alias("_begins"))
            .filter("_begins").drop("_begins"))


def apply_to_ledger(transactions: DataFrame, changes: DataFrame,
                    columns: tuple[str, ...] = LEDGER_COLUMNS) -> DataFrame:
    """The ledger after the changes: per id the greatest ``seq`` decides, deletes remove the row.

    Ids without an event keep their stored row; ``updated_at`` is taken as is.
    """
    decided = (applicable_changes(changes)
               .groupBy("_id").agg(F.max_by(F.struct("op", "new"), "seq").alias("_e")))
    kept = (transactions.select(*columns).distinct()
            .join(decided, F.col("id") == F.col("_id"), "left_anti"))
    changed = (decided.filter(F.col("_e.op") != "DELETE")
               .select(*[F.col("_id" if c == "id" else f"_e.new.{c}").alias(c) for c in columns]))
    return kept.unionByName(changed).withColumn("signed_amount", signed_amount())


def reconcile(incremental: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Keys present on one side only, or on both with different amounts."""
    a = incremental.select("user_id", "token_symbol", F.col("total_amount").alias("incremental_amount"))
    b = recomputed.select("user_id", "token_symbol", F.col("total_amount").alias("recomputed_amount"))
    return (a.join(b, ["user_id", "token_symbol"], "full_outer")
            .filter(~F.col("incremental_amount").eqNullSafe(F.col("recomputed_amount"))))


IMAGE_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def audit_records(changes: DataFrame) -> DataFrame:
    """One audit row per change: action, owner, entity and the before/after images as JSON."""
    op = F.col("op")
    action = F.when(op == "INSERT", "CREATE").when(op == "UPDATE", "UPDATE").when(op == "DELETE", "DELETE")
    metadata = (F.when(op == "INSERT", F.to_json(F.struct(F.col("new").alias("new")), IMAGE_JSON))
                .when(op == "UPDATE", F.to_json(F.struct(F.col("old").alias("old"), F.col("new").alias("new")),
                                                IMAGE_JSON))
                .when(op == "DELETE", F.to_json(F.struct(F.col("old").alias("old")), IMAGE_JSON)))
    return distinct_changes(changes).select(
        "seq",
        F.coalesce(F.col("new.user_id"), F.col("old.user_id")).alias("user_id"),
        F.lit("transaction").alias("entity_type"),
        F.coalesce(F.col("new.id"), F.col("old.id")).alias("entity_id"),
        action.alias("action"),
        metadata.alias("metadata"),
        F.col("changed_at").alias("created_at"))


def _row_records(rows: DataFrame, as_of: datetime, action: str, image: str) -> DataFrame:
    row = F.struct(*[F.col(c) for c in TX_IMAGE.fieldNames()])
    return rows.select(
        F.lit(None).cast("long").alias("seq"), "user_id", F.lit("transaction").alias("entity_type"),
        F.col("id").alias("entity_id"), F.lit(action).alias("action"),
        F.to_json(F.struct(row.alias(image)), IMAGE_JSON).alias("metadata"), F.lit(as_of).alias("created_at"),
        *[c for c in ("source_file_id", "record_no") if c in rows.columns])


def creation_records(rows: DataFrame, as_of: datetime) -> DataFrame:
    """One CREATE audit row per inserted ledger row, with the row as its new image."""
    return _row_records(rows, as_of, "CREATE", "new")


def withdrawal_records(rows: DataFrame, as_of: datetime) -> DataFrame:
    """One DELETE audit row per ledger row taken back, with the row as its old image."""
    return _row_records(rows, as_of, "DELETE", "old")


def direct_batch(rows: DataFrame) -> DataFrame:
    """Rows for a direct ledger insert: fee defaulted to 0 and the signed amount filled."""
    return rows.select("id", "user_id", "external_tx_id", "token_symbol", "tx_type", "amount",
                       F.coalesce("fee", F.lit(0).cast("decimal(38,18)")).cast("decimal(38,18)").alias("fee"),
                       "occurred_at", signed_amount().alias("signed_amount"))


def key_conflicts(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """Non-null ``(user_id, external_tx_id)`` pairs repeated in the batch or already in the ledger."""
    keyed = (F.col("user_id").isNotNull() & F.col("external_tx_id").isNotNull())
    pairs = batch.filter(keyed).groupBy("user_id", "external_tx_id").agg(F.count(F.lit(1)).alias("_n"))
    existing = ledger.filter(keyed).select("user_id", "external_tx_id").distinct()
    repeated = pairs.filter(F.col("_n") > 1).select("user_id", "external_tx_id")
    known = pairs.select("user_id", "external_tx_id").join(existing, ["user_id", "external_tx_id"], "left_semi")
    return repeated.unionByName(known)


def unless_conflicting(batch: DataFrame, conflicts: DataFrame) -> DataFrame:
    """All of ``batch`` when there is no conflict, otherwise nothing.

    The one-row marker is broadcast into an anti join on a constant, so the
    batch itself is never shuffled.
    """
    marker = conflicts.select(F.lit(1).alias("_k")).limit(1)
    return (batch.withColumn("_k", F.lit(1))
            .join(F.broadcast(marker), "_k", "left_anti")
            .drop("_k"))
