"""Read uploaded CSV bodies into records, bound by header name.

Bodies are CSV: comma-separated, fields optionally in double quotes (``""``
is one quote; commas and line breaks inside quotes are literal), lines ending
in LF or CRLF. Each body is split into records by a quote-aware pattern and
each record into fields, all with built-in string functions, so parsing stays
inside the JVM and one file is one task's work. Records are numbered from 1
after the header, skipping blank lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.schemas import UPLOAD_COLUMNS

# One record: quoted runs (which may hold line breaks) or plain characters, up to a line end.
RECORD_PATTERN = r'((?:"[^"]*+"|[^"\n]++)*+)(?:\n|$)'
# One field after its leading comma (a comma is put before each record): an optionally padded
# quoted field, or plain text. Every match is at least the comma, so empty fields are kept.
FIELD_PATTERN = r',([ \t]*+"(?:[^"]|"")*+"[ \t]*+|[^,]*+)'
QUOTED = r'^[ \t]*"((?s).*)"[ \t]*$'


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def clean_value(raw: Column) -> Column:
    """Remove enclosing quotes (``""`` becomes ``"``), then trim spaces and tabs."""
    unquoted = F.when(raw.rlike(QUOTED),
                      F.replace(F.regexp_extract(raw, QUOTED, 1), F.lit('""'), F.lit('"'))).otherwise(raw)
    return F.regexp_replace(unquoted, r"^[ \t]+|[ \t]+$", "")


def split_fields(record: Column) -> Column:
    """The clean values of one record."""
    return F.transform(_fields(record), clean_value)


def bound_records(rows: DataFrame, broken: Column | None = None) -> DataFrame:
    """Records bound by header name, from rows with the header's names ``_header`` and the record's values ``_f``.

    ``broken`` marks records that are malformed whatever their field count.
    """
    def bind(name: str) -> Column:
        at = F.array_position(F.col("_header"), F.lit(name)).cast("int")
        return F.when(at > 0, F.try_element_at(F.col("_f"), at)).alias(name)

    miscounted = F.size("_f") != F.size("_header")
    return rows.select("upload_id", "user_id", "created_at", F.col("record_no").cast("int").alias("record_no"),
                       *[bind(name) for name in UPLOAD_COLUMNS],
                       (miscounted if broken is None else broken | miscounted).alias("malformed"))


def spread(uploads: DataFrame) -> DataFrame:
    """Spread upload bodies over the cluster's cores when the scan yields fewer partitions.

    Parsing is CPU-bound and a small landed table may arrive as a single
    partition; hashing on ``upload_id`` keeps every file whole in one task.
    """
    cores = uploads.sparkSession.sparkContext.defaultParallelism
    if uploads.rdd.getNumPartitions() < cores:
        return uploads.repartition(cores, "upload_id")
    return uploads


def records(uploads: DataFrame) -> DataFrame:
    """One row per data record of each body.

    Columns: ``upload_id, user_id, created_at, record_no`` and the five
    upload columns as trimmed strings, plus ``malformed`` when the record's
    field count differs from the header's. Empty and header-only bodies give
    no rows.

    Records are split into fields before they are exploded, so the split runs
    once per record: later filters cannot be pushed below the explode and
    re-evaluate it.
    """
    body = F.replace(F.coalesce(F.col("body"), F.lit("")), F.lit("\r\n"), F.lit("\n"))
    lines = F.filter(F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 1),
                     lambda r: F.regexp_replace(r, r"[ \t]", "") != "")
    split = (spread(uploads.select("upload_id", "user_id", "created_at", "body"))
             .select("upload_id", "user_id", "created_at",
                            F.transform(lines, split_fields).alias("_recs"))
             .filter(F.size("_recs") > 1))
    rows = split.select("upload_id", "user_id", "created_at", F.col("_recs")[0].alias("_header"),
                        F.posexplode(F.slice("_recs", 2, F.size("_recs") - 1)).alias("_pos", "_f"))
    return bound_records(rows.withColumn("record_no", F.col("_pos") + 1))


def from_files(spark, manifest: DataFrame) -> DataFrame:
    """Uploads read from CSV files named in a manifest of ``(user_id, path)``, one file or many.

    Optional manifest columns ``upload_id`` and ``created_at`` are kept; when
    absent, the id is derived from the user and path and the time is the
    file's modification time. Each file is read whole as one body, in the
    shape of the landed upload table, so the import runs on it unchanged.
    """
    from ledgerlake.functions.ids import uuid_from
    paths = [r[0] for r in manifest.select("path").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], "upload_id string, user_id string, filename string, "
                                         "created_at timestamp, body string")
    files = (spark.read.text(paths, wholetext=True)
             .select(F.col("_metadata.file_path").alias("_uri"), F.col("value").alias("body"),
                     F.col("_metadata.file_name").alias("filename"),
                     F.col("_metadata.file_modification_time").alias("_mtime")))
    listed = manifest.withColumn("_uri", F.col("path"))
    if "upload_id" not in manifest.columns:
        listed = listed.withColumn("upload_id", uuid_from(F.col("user_id"), F.col("path")))
    if "created_at" not in manifest.columns:
        listed = listed.withColumn("created_at", F.lit(None).cast("timestamp"))
    normalized = files.withColumn("_key", F.regexp_replace("_uri", "^file:(//)?", ""))
    listed = listed.withColumn("_key", F.regexp_replace("_uri", "^file:(//)?", ""))
    return (listed.join(normalized.drop("_uri"), "_key")
            .select("upload_id", "user_id", "filename", F.coalesce("created_at", "_mtime").alias("created_at"),
                    "body"))
