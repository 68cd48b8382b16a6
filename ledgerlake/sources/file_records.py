"""Read uploaded CSV files in parts, so that one large file is the work of many tasks.

Spark cuts a file into blocks at line ends, but a line end inside quotes is
part of a value. Whether a block begins inside quotes depends on the number of
quote characters before it. Every block is therefore numbered on its own, once
as if it began outside quotes and once as if it began inside. A small table with one row per
block then says which of the two holds and how many records come before. Only
records of several lines are shuffled to be put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.ids import uuid_from
from ledgerlake.operators.joins import checked_broadcast
from ledgerlake.sources.uploads import bound_records, split_fields

LINES = ("file string, block long, line long, value string, quotes long, inside boolean, "
         "if_outside long, if_inside long")


def _local(path: F.Column) -> F.Column:
    return F.regexp_replace(path, "^file:(//)?", "")


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with their place in the block, the quotes in them, and the records begun so far under both readings."""
    current, line, quotes, outside, inside = None, 0, 0, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        files, blocks, values = batch.column("file"), batch.column("block").to_numpy(), batch.column("value")
        found = pc.count_substring(values, '"').to_numpy().astype(np.int64)
        filled = ~pc.match_substring_regex(values, r"^[ \t]*$").to_numpy(zero_copy_only=False)
        codes = files.dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((np.diff(codes) != 0) | (np.diff(blocks) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            key = files[int(a)].as_py(), int(blocks[a])
            if key != current:
                current, line, quotes, outside, inside = key, 0, 0, 0, 0
            after = quotes + np.cumsum(found[a:b])
            odd = (after - found[a:b]) % 2 == 1
            if_outside = outside + np.cumsum(filled[a:b] & ~odd)
            if_inside = inside + np.cumsum(filled[a:b] & odd)
            part = batch.slice(a, b - a)
            yield pa.RecordBatch.from_pydict({
                "file": part.column("file"), "block": part.column("block"), "line": pa.array(line + np.arange(b - a)),
                "value": part.column("value"), "quotes": pa.array(found[a:b]), "inside": pa.array(odd),
                "if_outside": pa.array(if_outside), "if_inside": pa.array(if_inside)})
            line, quotes, outside, inside = line + int(b - a), int(after[-1]), int(if_outside[-1]), int(if_inside[-1])


def listed_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """``upload_id, user_id, filename, created_at, path`` of every file in a manifest of ``(user_id, path)``.

    Optional manifest columns ``upload_id`` and ``created_at`` are kept; when
    absent, the id is derived from the user and path and the time is the
    file's modification time. Contents are not read.
    """
    if "upload_id" not in manifest.columns:
        manifest = manifest.withColumn("upload_id", uuid_from(F.col("user_id"), F.col("path")))
    if "created_at" not in manifest.columns:
        manifest = manifest.withColumn("created_at", F.lit(None).cast("timestamp"))
    listed = manifest.select("upload_id", "user_id", F.substring_index("path", "/", -1).alias("filename"), "created_at", "path")
    paths = _paths(manifest)
    if not paths:
        return listed
    found = spark.read.format("binaryFile").load(paths).select(_local(F.col("path")).alias("file"), "modificationTime")
    return listed.join(found, _local(F.col("path")) == F.col("file")).select(
        "upload_id", "user_id", "filename", F.coalesce("created_at", "modificationTime").alias("created_at"), "path")


def _paths(manifest: DataFrame) -> list[str]:
    """The files to read. Spark plans a scan from a list of paths, so they pass through the driver."""
    return [r.path for r in manifest.select("path").distinct().collect()]


def _blocks(lines: DataFrame) -> DataFrame:
    """Per block: whether it begins inside quotes, the records before it, and the file's last quote if that never closes."""
    quoted = F.when(F.col("quotes") > 0, F.struct("block", "line"))
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"), F.max(quoted).alias("last_quote"),
                                                F.max("if_outside").alias("if_outside"), F.max("if_inside").alias("if_inside"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file")
    begins_inside = F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1
    return (blocks.withColumn("begins_inside", begins_inside)
            .withColumn("begun", F.when(F.col("begins_inside"), F.col("if_inside")).otherwise(F.col("if_outside")))
            .select("file", "block", "begins_inside", F.coalesce(F.sum("begun").over(before), F.lit(0)).alias("earlier"),
                    F.when(F.sum("quotes").over(whole) % 2 == 1, F.max("last_quote").over(whole)).alias("unclosed")))


def file_records(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """One row per data record of every file in a manifest, in the shape that ``uploads.records`` gives.

    A quote that never closes ends its record at that line and makes it
    malformed, and what follows in the file is left out: an import rejects such
    a file as a whole. Empty and header-only files give no rows.
    """
    files = listed_files(spark, manifest).withColumn("file", _local(F.col("path")))
    # Without any path there is nothing to scan; an empty frame of lines keeps the columns.
    paths = _paths(manifest)
    text = (spark.read.option("lineSep", "\n").text(paths) if paths else spark.createDataFrame([], "value string"))
    place = (F.col("_metadata.file_path"), F.col("_metadata.file_block_start")) if paths else (F.lit(""), F.lit(0))
    lines = text.select(_local(place[0]).alias("file"), place[1].cast("long").alias("block"),
                        F.regexp_replace("value", r"\r\z", "").alias("value")).mapInArrow(_number_lines, LINES)
    here = F.struct("block", "line")
    inside = F.col("inside") != F.col("begins_inside")
    placed = (lines.join(checked_broadcast(_blocks(lines)), ["file", "block"])
              .filter(F.col("unclosed").isNull() | (here <= F.col("unclosed")))
              .select("file", "block", "line", "value", inside.alias("continues"), (inside != (F.col("quotes") % 2 == 1)).alias("goes_on"),
                      (F.col("earlier") + F.when(F.col("begins_inside"), F.col("if_inside")).otherwise(F.col("if_outside")) - 1).alias("record_no"),
                      F.coalesce(here == F.col("unclosed"), F.lit(False)).alias("open")))
    alone = ~F.col("continues") & ~F.col("goes_on")
    single = placed.filter(alone & ~F.col("value").rlike(r"^[ \t]*$")).select("file", "record_no", F.col("value").alias("record"), "open")
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = placed.filter(~alone).groupBy("file", "record_no").agg(
        F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("record"), F.max("open").alias("open"))
    split = single.unionByName(joined).select("file", "record_no", split_fields(F.col("record")).alias("_f"), "open")
    headers = split.filter("record_no = 0").select("file", F.col("_f").alias("_header"))
    rows = (split.filter("record_no > 0").join(checked_broadcast(headers), "file")
            .join(checked_broadcast(files), "file"))
    return bound_records(rows, F.col("open"))
