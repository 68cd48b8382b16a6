"""CSV uploads imported as they land, in whatever order that is.

Two streams follow each other. The first reads files: each is parsed and judged
by itself, and its outcome and accepted rows are stored. The second settles who
owns an external id. It keeps the first row per user and external id in the
state store, where a file's place is set by when it was created, never by when
it arrived. When an older file arrives late, its row takes the id over, and the
newer file's row is withdrawn from the ledger and the holdings. Only ids that
come a second time are looked up among the rows published before.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import changes as C
from ledgerlake.operators import imports as I
from ledgerlake.operators.joins import checked_broadcast
from ledgerlake.operators.ledger import valid_ledger
from ledgerlake.plans import DEFAULT_AS_OF
from ledgerlake.schemas import FILE_OUTCOMES, IMPORT_AUDIT, TX_IMAGE
from ledgerlake.sources import uploads as U
from ledgerlake.streaming.folded import FOLD_EVERY, FoldedTable
from ledgerlake.streaming.jobs import run_stream
from ledgerlake.streaming.store import BatchStore

# An accepted row, beginning with its place among all rows.
RECORD = T.StructType([T.StructField("created_at", T.TimestampType()), T.StructField("source_file_id", T.StringType()),
                       T.StructField("record_no", T.IntegerType()),
                       *(TX_IMAGE[n] for n in ("external_tx_id", "token_symbol", "tx_type", "amount", "occurred_at"))])
KEYED = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("key", T.StringType()), *RECORD.fields])
CHANGES = T.StructType([T.StructField("change", T.IntegerType()), *TX_IMAGE.fields, T.StructField("record_no", T.IntegerType())])
BALANCES = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("token_symbol", T.StringType()),
                         T.StructField("total_amount", T.DecimalType(38, 18)), T.StructField("n_rows", T.LongType())])

def _key() -> Column:
    """What a row is the only one of for its user: its external id, or the row itself, which is always new."""
    return F.coalesce("external_tx_id", F.concat_ws("\u001f", F.lit(""), "source_file_id", "record_no"))


def owners(rows: DataFrame) -> DataFrame:
    """The first row of every key that a micro-batch touches, and how often the key has come; to run in update mode."""
    return rows.groupBy("user_id", "key").agg(F.min(F.struct(*RECORD.names)).alias("owner"), F.count(F.lit(1)).alias("n"))


class UploadImportStream:
    """The batch import as a stream: once all files have come, ledger rows, holdings and outcomes are the same.

    The order of arrival, the split into batches, restarts and files delivered
    again make no difference. ``ledger`` holds the transactions from before the
    stream, whose external ids are taken.
    """

    def __init__(self, spark: SparkSession, state_dir: str, tokens: DataFrame, ledger: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                 fold_every: int = FOLD_EVERY):
        self.spark, self.root, self.tokens, self.ledger, self.as_of = spark, state_dir.rstrip("/"), tokens, ledger, as_of
        self.files, self.store = BatchStore(spark, f"{self.root}/files"), BatchStore(spark, f"{self.root}/ledger")
        stored = valid_ledger(ledger).select("user_id", "token_symbol", F.col("signed_amount").alias("total_amount"), F.lit(1).cast("long").alias("n_rows"))
        self.balances = FoldedTable(self.store, "holdings", BALANCES, self._summed, stored, fold_every)

    @staticmethod
    def _summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id", "token_symbol").agg(F.sum("total_amount").cast("decimal(38,18)").alias("total_amount"),
                                                           F.sum("n_rows").alias("n_rows"))

    def run(self, uploads: DataFrame, checkpoint: str, trigger: dict | None = None) -> list:
        """Start both streams; with the default trigger, wait until all input is done."""
        first = run_stream(uploads.dropDuplicates(["upload_id"]), self.check_files, f"{checkpoint}/files", trigger)
        rows = self.spark.readStream.schema(KEYED).option("recursiveFileLookup", "true").parquet(f"{self.root}/files/rows")
        return [first, run_stream(owners(rows), self.record, f"{checkpoint}/owners", trigger, output_mode="update")]

    def check_files(self, files: DataFrame, batch_id: int) -> None:
        """Store the outcome of each file, and the rows of accepted files whose external id the old ledger lacks."""
        self.files.begin()
        flagged = I.flag_poison(I.checked(U.records(files)), self.tokens).persist()
        self.files.write("outcomes", I.file_outcomes(files, flagged, self.as_of).select(*FILE_OUTCOMES.names), batch_id)
        rows = I.accepted(flagged)
        ids = ["user_id", "external_tx_id"]
        asked = checked_broadcast(rows.select(*ids).dropna().distinct())
        taken = self.ledger.select(*ids).dropna().join(asked, ids, "left_semi").distinct()
        self.files.write("rows", rows.join(taken, ids, "left_anti").withColumn("key", _key()).select(*KEYED.names), batch_id)
        flagged.unpersist()
        self.files.commit(batch_id)

    def record(self, owned: DataFrame, batch_id: int) -> None:
        """Store ledger changes, audit rows and balances of one batch."""
        self.store.begin()
        self.store.write("owners", owned.select("user_id", "key", "n", "owner.*"), batch_id)
        owned = self.store.current("owners", batch_id).withColumn("change", F.lit(1))
        new = I.ledger_rows(owned, self.as_of, "change", "key", "n")
        again = checked_broadcast(new.filter("n > 1").select("user_id", "key", F.col("id").alias("owner")))
        held = self._standing(self.store.appended("changes", batch_id, CHANGES)).withColumn("key", _key()).join(again, ["user_id", "key"])
        lost = held.filter("id <> owner").withColumn("change", F.lit(-1))
        self.store.write("changes", new.join(held.filter("id = owner").select("id"), "id", "left_anti").select(*CHANGES.names)
                         .unionByName(lost.select(*CHANGES.names)), batch_id)
        changes = self.store.current("changes", batch_id)
        self.store.write("audit_logs", C.creation_records(changes.filter("change = 1"), self.as_of)
                         .unionByName(C.withdrawal_records(changes.filter("change = -1"), self.as_of)), batch_id)
        signed = F.when(F.col("change") == 1, F.col("signed_amount")).otherwise(-F.col("signed_amount")).cast("decimal(38,18)")
        self.balances.add(self._summed(changes.select("user_id", "token_symbol", signed.alias("total_amount"),
                                                      F.col("change").cast("long").alias("n_rows"))), batch_id)
        self.store.commit(batch_id)

    @staticmethod
    def _standing(changes: DataFrame) -> DataFrame:
        """Added rows that were not withdrawn."""
        return changes.filter("change = 1").join(changes.filter("change = -1").select("id"), "id", "left_anti")

    def ledger_rows(self) -> DataFrame:
        """Rows that the stream added to the ledger and did not withdraw."""
        return self._standing(self.store.appended_all("changes", CHANGES)).drop("change")

    def audit_rows(self) -> DataFrame:
        """One CREATE row for each transaction ever added and one DELETE row for each one withdrawn."""
        return self.store.appended_all("audit_logs", IMPORT_AUDIT)

    def holdings(self) -> DataFrame:
        """Balances over the old ledger and the stream's rows; a pair whose rows were all withdrawn has none."""
        return self.balances.read().filter("n_rows > 0").select("user_id", "token_symbol", "total_amount")

    def outcomes(self) -> DataFrame:
        """One ``csv_uploads`` row per file, with the rows that it has in the ledger now."""
        inserted = self.store.appended_all("changes", CHANGES).groupBy(F.col("source_file_id").alias("upload_id")).agg(F.sum("change").alias("n"))
        return self.files.appended_all("outcomes", FILE_OUTCOMES).join(inserted, "upload_id", "left") \
            .withColumn("inserted_rows", F.coalesce("n", F.lit(0)).cast("int")).drop("n")
