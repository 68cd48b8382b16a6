"""Import of uploaded CSV files: validation, normalisation, de-duplication and per-file outcomes.

Files are taken in order of ``created_at`` then ``upload_id``; within a file,
records in order. A repeated ``(user_id, external_tx_id)`` keeps its first
occurrence in that order, found with a grouped minimum rather than a window,
so the busiest account's keys are combined map-side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ledgerlake.functions.ids import uuid_from
from ledgerlake.functions.ledger import signed_amount
from ledgerlake.functions.validation import MALFORMED, parsed_amount, parsed_time, row_errors
from ledgerlake.operators.joins import checked_broadcast
from ledgerlake.schemas import TX_TYPES


def checked(records: DataFrame) -> DataFrame:
    """Records with ``errors``: the ordered validation failures, null for malformed records."""
    c = F.col
    return records.withColumn(
        "errors", F.when(~c("malformed"), row_errors(c("token_symbol"), c("tx_type"), c("amount"), c("occurred_at"))))


def is_clean() -> Column:
    return ~F.col("malformed") & (F.size("errors") == 0)


def normalized(checked_records: DataFrame) -> DataFrame:
    """Valid records as typed ledger rows owned by the uploading user."""
    c = F.col
    return checked_records.filter(is_clean()).select(
        c("upload_id").alias("source_file_id"), "record_no", "user_id",
        F.nullif(c("external_tx_id"), F.lit("")).alias("external_tx_id"),
        "token_symbol", "tx_type",
        parsed_amount(c("amount")).alias("amount"),
        parsed_time(c("occurred_at")).alias("occurred_at"),
        "created_at")


def first_occurrences(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows new to the ledger: keyed rows keep their first occurrence and skip keys the ledger has.

    Rows with a null external id are always kept. The order is the upload's
    ``created_at``, then ``source_file_id``, then ``record_no``. A window per
    ``(user_id, external_tx_id)`` finds first occurrences in one pass over the
    rows; a row without an external id is its own window, so those rows never
    gather per user.
    """
    firsts = (rows.withColumn("_key", _occurrence_key())
              .withColumn("_n", F.row_number().over(_occurrences()))
              .filter(F.col("_n") == 1)
              .drop("_key", "_n"))
    return _without_known(firsts, ledger)


def _occurrence_key() -> Column:
    unique = F.concat_ws("\u001f", F.lit(""), F.col("source_file_id"), F.col("record_no").cast("string"))
    return F.coalesce(F.col("external_tx_id"), unique)


def _occurrences() -> WindowSpec:
    return Window.partitionBy("user_id", "_key").orderBy("created_at", "source_file_id", "record_no")


def _without_known(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    known = (ledger.filter(F.col("user_id").isNotNull() & F.col("external_tx_id").isNotNull())
             .select("user_id", "external_tx_id").distinct())
    return rows.join(known, ["user_id", "external_tx_id"], "left_anti")


def undone_rows(rows: DataFrame, ledger: DataFrame, faulty: Column) -> DataFrame:
    """Rows that leave or enter the ledger when the files marked ``faulty`` are taken back, with their ``action``.

    ``rows`` are the accepted rows of all files. Those a faulty file brought are
    REMOVED. Where such a row had been first to bring an external id, the next
    row with that id from another file is ADDED. One window finds both.
    """
    sound_so_far = F.count_if(~faulty).over(_occurrences().rowsBetween(Window.unboundedPreceding, 0))
    before, after = F.col("_n") == 1, ~faulty & (F.col("_sound") == 1)
    moved = (rows.withColumn("_key", _occurrence_key())
             .withColumn("_n", F.row_number().over(_occurrences())).withColumn("_sound", sound_so_far)
             .withColumn("action", F.when(before & ~after, "REMOVED").when(after & ~before, "ADDED"))
             .filter("action is not null").drop("_key", "_n", "_sound"))
    return _without_known(moved, ledger)


def _poison(tokens: DataFrame) -> tuple[DataFrame, Column]:
    catalogue = checked_broadcast(tokens.select(F.col("symbol").alias("token_symbol")).distinct()
                                  .withColumn("_known", F.lit(True)))
    bad_type = ~F.coalesce(F.col("tx_type").isin(*TX_TYPES), F.lit(False))
    unknown = F.col("_known").isNull()
    fatal = (F.when(F.col("malformed"), F.lit(MALFORMED))
             .when(is_clean() & bad_type, F.concat(F.lit("invalid tx_type: "), F.col("tx_type")))
             .when(is_clean() & unknown, F.concat(F.lit("unknown token: "), F.col("token_symbol"))))
    return catalogue, fatal


def flag_poison(checked_records: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add ``fatal``: why a record rejects its whole file, or null."""
    catalogue, fatal = _poison(tokens)
    return (checked_records.join(catalogue, "token_symbol", "left")
            .withColumn("fatal", fatal).drop("_known"))


def file_outcomes(uploads: DataFrame, flagged: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """One ``csv_uploads`` row per upload with counts, status and the ordered error list, as each file alone decides them."""
    per_file = (flagged.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~F.col("malformed") & (F.size("errors") > 0)).alias("_with_errors"),
        F.count_if(is_clean()).alias("_clean"),
        F.min(F.when(F.col("fatal").isNotNull(), F.struct("record_no", "fatal"))).alias("_fatal"),
        F.array_sort(F.collect_list(F.when(~F.col("malformed") & (F.size("errors") > 0),
                                           F.struct(F.col("record_no").alias("row"), "errors",
                                                    F.lit(None).cast("string").alias("fatal"))))).alias("_errs")))
    is_rejected = F.col("_fatal").isNotNull()
    total = F.coalesce("total_rows", F.lit(0))
    with_errors = F.coalesce("_with_errors", F.lit(0))
    processed = F.when(is_rejected, F.lit(0)).otherwise(F.coalesce("_clean", F.lit(0)))
    invalid = F.when(is_rejected, with_errors + 1).otherwise(with_errors)
    status = (F.when(is_rejected, F.lit("FAILED"))
              .when(with_errors == 0, F.lit("COMPLETED"))
              .when(F.coalesce("_clean", F.lit(0)) > 0, F.lit("PARTIAL"))
              .otherwise(F.lit("FAILED")))
    fatal_entry = F.struct(F.col("_fatal.record_no").alias("row"), F.array().cast("array<string>").alias("errors"),
                           F.col("_fatal.fatal").alias("fatal"))
    errors = F.coalesce(F.col("_errs"), F.array().cast("array<struct<row:int,errors:array<string>,fatal:string>>"))
    return (uploads.select("upload_id", "user_id", "filename", "created_at")
            .join(per_file, "upload_id", "left")
            .select("upload_id", "user_id", "filename", status.alias("status"),
                    total.cast("int").alias("total_rows"), processed.cast("int").alias("processed_rows"),
                    invalid.cast("int").alias("invalid_rows"),
                    F.when(is_rejected, F.concat(errors, F.array(fatal_entry))).otherwise(errors).alias("errors"),
                    "created_at", F.lit(as_of).cast("timestamp").alias("completed_at")))


def accepted(flagged: DataFrame) -> DataFrame:
    """Normalised rows of the files without a fatal record."""
    rejected = flagged.filter(F.col("fatal").isNotNull()).select(F.col("upload_id").alias("source_file_id")).distinct()
    return normalized(flagged).join(rejected, "source_file_id", "left_anti")


def outcomes(uploads: DataFrame, flagged: DataFrame, ledger: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """``file_outcomes`` with ``inserted_rows``.

    Rejected files (any fatal record) insert nothing; the rest de-duplicate
    against the ledger and against earlier accepted files.
    """
    inserted = (first_occurrences(accepted(flagged), ledger)
                .groupBy(F.col("source_file_id").alias("upload_id")).agg(F.count(F.lit(1)).alias("_inserted")))
    return (file_outcomes(uploads, flagged, as_of).join(inserted, "upload_id", "left")
            .select("upload_id", "user_id", "filename", "status", "total_rows", "processed_rows", "invalid_rows",
                    F.coalesce("_inserted", F.lit(0)).cast("int").alias("inserted_rows"), "errors", "created_at", "completed_at"))


def inserted_rows(flagged: DataFrame, ledger: DataFrame, run_at: datetime) -> DataFrame:
    """The ledger rows that importing the files of ``flagged`` adds, with the ``record_no`` each came from."""
    return ledger_rows(first_occurrences(accepted(flagged), ledger), run_at)


def ledger_rows(new_rows: DataFrame, run_at: datetime, *others: str) -> DataFrame:
    """Inserted upload rows as ledger rows: deterministic ids, fee 0, the upload as source. ``others`` names columns to keep."""
    return new_rows.select(
        uuid_from(F.col("source_file_id"), F.col("record_no")).alias("id"), "user_id", "external_tx_id",
        "token_symbol", "tx_type", "amount", F.lit(0).cast("decimal(38,18)").alias("fee"), "occurred_at",
        "source_file_id", F.lit(run_at).alias("created_at"), F.lit(run_at).alias("updated_at"),
        signed_amount().alias("signed_amount"), "record_no", *others)
