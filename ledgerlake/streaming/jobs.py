"""Structured Streaming jobs over landed change and price files.

Each job takes a streaming DataFrame (a file stream over the landing folder).
Change, audit and price streams keep per-key state in Spark's state store
(streaming de-duplication on the event key and update-mode aggregates), so a
micro-batch touches only the keys it changes; ``foreachBatch`` appends each
batch's output to a :class:`BatchStore` under the shared checkpoint folder,
which publishes a batch only after all its outputs are written. Results are
the same whatever the micro-batch split: redelivered events are recognised by
key, and order-sensitive rules compare the events' own sequence numbers or
creation order, never arrival order. No watermark is used, because a late or
back-dated event must still count; the de-duplication state therefore grows
with the number of distinct event keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.ledger import signed_amount
from ledgerlake.operators import changes as C
from ledgerlake.plans.prices import new_price_rows
from ledgerlake.schemas import SCHEMAS, USD
from ledgerlake.streaming.store import BatchStore


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               trigger: dict | None = None, output_mode: str = "append"):
    """Start ``stream`` with ``handler`` per micro-batch; with the default trigger, wait until all input is done."""
    trigger = trigger or {"availableNow": True}
    query = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .trigger(**trigger).start())
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


class LedgerMirrorStream:
    """A current copy of the ledger maintained from the change stream.

    Spark's state store keeps, per transaction id, the change with the greatest
    seq seen so far (each seq once). Each micro-batch emits only the ids it
    changed, appended per batch; the mirror is the stored ledger with those
    ids replaced by their newest change, deletes removing them.
    """

    COLUMNS = C.LEDGER_COLUMNS

    def __init__(self, spark: SparkSession, state_dir: str, transactions: DataFrame):
        self.spark = spark
        self.store = BatchStore(spark, state_dir)
        self.base = transactions

    def aggregate(self, changes: DataFrame) -> DataFrame:
        """The streaming per-id newest applicable change, to run in update mode."""
        named = F.coalesce(F.col("new.id"), F.col("old.id"))
        applicable = ((F.col("op").isin("INSERT", "UPDATE") & F.col("new.id").isNotNull())
                      | ((F.col("op") == "DELETE") & named.isNotNull()))
        return (changes.dropDuplicates(["seq"]).filter(applicable)
                .groupBy(named.alias("id"))
                .agg(F.max_by(F.struct("op", "new"), "seq").alias("_e"), F.max("seq").alias("last_seq")))

    def handle(self, changed: DataFrame, batch_id: int) -> None:
        self.store.begin()
        self.store.write("decided", changed.select(
            "id", "last_seq", (F.col("_e.op") == "DELETE").alias("deleted"),
            *[F.col(f"_e.new.{c}").alias(c) for c in self.COLUMNS if c != "id"]), batch_id)
        self.store.commit(batch_id)

    def run(self, changes: DataFrame, checkpoint: str, trigger: dict | None = None):
        return run_stream(self.aggregate(changes), self.handle, checkpoint, trigger, output_mode="update")

    def current(self) -> DataFrame:
        schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("last_seq", T.LongType()),
                               T.StructField("deleted", T.BooleanType()),
                               *[f for f in SCHEMAS["transactions"].fields if f.name in self.COLUMNS and f.name != "id"]])
        decided = (self.store.appended_all("decided", schema)
                   .groupBy("id").agg(F.max_by(F.struct(*[c for c in schema.fieldNames() if c != "id"]),
                                               "last_seq").alias("_r"))
                   .select("id", "_r.*"))
        kept = self.base.select(*self.COLUMNS).distinct().join(decided.select("id"), "id", "left_anti")
        return (kept.unionByName(decided.filter(~F.col("deleted")).select(*self.COLUMNS))
                .withColumn("signed_amount", signed_amount()))


AUDIT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("entity_type", T.StringType()), T.StructField("entity_id", T.StringType()),
    T.StructField("action", T.StringType()), T.StructField("metadata", T.StringType()),
    T.StructField("created_at", T.TimestampType())])


class AuditStream:
    """Audit records appended as ledger changes stream in, one per seq.

    Redelivered events are dropped by the stream's own de-duplication on
    ``seq``, so each micro-batch appends only its new records.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.store = BatchStore(spark, state_dir)

    def records(self, changes: DataFrame) -> DataFrame:
        return C.audit_records(changes.dropDuplicates(["seq"]))

    def handle(self, rows: DataFrame, batch_id: int) -> None:
        self.store.begin()
        self.store.write("audit", rows, batch_id)
        self.store.commit(batch_id)

    def run(self, changes: DataFrame, checkpoint: str, trigger: dict | None = None):
        return run_stream(self.records(changes), self.handle, checkpoint, trigger)

    def current(self) -> DataFrame:
        return self.store.appended_all("audit", AUDIT)


PRICE_ROWS = T.StructType([
    T.StructField("token_symbol", T.StringType()), T.StructField("price_usd", USD),
    T.StructField("source", T.StringType()), T.StructField("fetched_at", T.TimestampType())])


class PriceHistoryStream:
    """Price-history rows appended as provider responses land; a repeated response adds nothing.

    The stream removes repeated rows by ``(token_symbol, fetched_at,
    price_usd)`` in its state store, so each micro-batch appends only new rows.
    """

    def __init__(self, spark: SparkSession, state_dir: str, tokens: DataFrame):
        self.store = BatchStore(spark, state_dir)
        self.tokens = tokens

    def rows(self, payloads: DataFrame) -> DataFrame:
        return (new_price_rows(payloads, self.tokens, distinct=False)
                .dropDuplicates(["token_symbol", "fetched_at", "price_usd"]))

    def handle(self, rows: DataFrame, batch_id: int) -> None:
        self.store.begin()
        self.store.write("prices", rows, batch_id)
        self.store.commit(batch_id)

    def run(self, payloads: DataFrame, checkpoint: str, trigger: dict | None = None):
        return run_stream(self.rows(payloads), self.handle, checkpoint, trigger)

    def current(self) -> DataFrame:
        return self.store.appended_all("prices", PRICE_ROWS)
