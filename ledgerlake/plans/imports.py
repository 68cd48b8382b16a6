"""Upload jobs: read CSV bodies, validate, normalise, de-duplicate and import."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.ledger import signed_amount
from ledgerlake.functions.validation import MALFORMED
from ledgerlake.operators import changes as C
from ledgerlake.operators import imports as I
from ledgerlake.operators import ledger as L
from ledgerlake.operators.quality import likely_repeats
from ledgerlake.plans import DEFAULT_AS_OF
from ledgerlake.sources import uploads as U
from ledgerlake.sources.tables import Tables

RECORD_COLUMNS = ("upload_id", "record_no", "external_tx_id", "token_symbol", "tx_type", "amount", "occurred_at",
                  "malformed")
# Uploads created in this span (its end excluded) form the default list of faulty ones.
FAULTY_SPAN = (datetime(2025, 6, 1, tzinfo=timezone.utc), datetime(2025, 7, 1, tzinfo=timezone.utc))


def read_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Every data record of every uploaded body, bound by header name and numbered per file."""
    return U.records(Tables(spark, root).upload_files).select(*RECORD_COLUMNS)


def checked_records(spark: SparkSession, root: str) -> DataFrame:
    return I.checked(U.records(Tables(spark, root).upload_files))


def validate_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ordered validation failures of every well-formed record."""
    return checked_records(spark, root).filter(~F.col("malformed")).select("upload_id", "record_no", "errors")


def normalize_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid records as typed transaction rows of the uploading user."""
    return I.normalized(checked_records(spark, root)).drop("created_at")


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Normalised rows that would be new to the ledger, first occurrence of each user's external id kept."""
    rows = I.normalized(checked_records(spark, root))
    return I.first_occurrences(rows, Tables(spark, root).transactions).select("source_file_id", "record_no")


def upload_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records and files showing each kind of validation failure."""
    kinds = F.when(F.col("malformed"), F.array(F.lit(MALFORMED))).otherwise(F.col("errors"))
    return (checked_records(spark, root)
            .select("upload_id", F.explode(kinds).alias("error"))
            .groupBy("error")
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("upload_id").alias("files")))


def upload_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Full ``csv_uploads`` rows for every landed upload."""
    t = Tables(spark, root)
    flagged = I.flag_poison(I.checked(U.records(t.upload_files)), t.tokens)
    return I.outcomes(t.upload_files, flagged, t.transactions)


def new_ledger_rows(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The ledger rows that importing every landed upload at ``as_of`` adds."""
    t = Tables(spark, root)
    return I.inserted_rows(I.flag_poison(checked_records(spark, root), t.tokens), t.transactions, as_of)


def upload_audit_rows(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The CREATE audit row of each transaction that importing the landed uploads inserts."""
    return C.creation_records(new_ledger_rows(spark, root, as_of), as_of).select(
        "source_file_id", "record_no", "entity_id", "user_id", "entity_type", "action", "metadata", "created_at")


def import_uploads(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per upload: status and row counts of importing every landed file."""
    return upload_outcomes(spark, root).select(
        "upload_id", "status", "total_rows", "processed_rows", "invalid_rows", "inserted_rows")


def undo_uploads(spark: SparkSession, root: str, span: tuple[datetime, datetime] = FAULTY_SPAN) -> DataFrame:
    """Ledger rows that go and come when the uploads created in ``span`` are taken back after the import."""
    t = Tables(spark, root)
    faulty = (F.col("created_at") >= F.lit(span[0])) & (F.col("created_at") < F.lit(span[1]))
    rows = I.accepted(I.flag_poison(checked_records(spark, root), t.tokens))
    return I.undone_rows(rows, t.transactions, faulty).select(
        "source_file_id", "record_no", "action", "user_id", "token_symbol", signed_amount().alias("signed_amount"))


def double_counted_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Groups of alike transactions that holdings probably count more than once after the import."""
    columns = ("user_id", "token_symbol", "tx_type", "amount", "occurred_at", "external_tx_id", "signed_amount")
    stored = L.valid_ledger(Tables(spark, root).transactions, ("occurred_at", "external_tx_id"))
    return likely_repeats(stored.select(*columns).unionByName(new_ledger_rows(spark, root).select(*columns)))
