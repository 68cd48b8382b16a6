"""Turn a folder of raw documents into a training mix, one stored stage after another.

Every stage takes (spark, docs, folder) and returns what it keeps of ``docs``;
the last returns the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import contamination, mixing, near_duplicates, quality, secrets
from ledgerlake.llm.row_filter import possible_member
from ledgerlake.llm.storage import documents, stored


def _apart(docs: DataFrame, *used: str) -> tuple[DataFrame, list[F.Column]]:
    """``docs`` with every column but those ``used`` under a name that no operator adds, and the selection that undoes it."""
    names = {n: n if n in used else f"other_{k}" for k, n in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(new).alias(old) for old, new in names.items()]


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts do not."""
    rows, columns = _apart(docs, "text", "source")
    return quality.good_documents(rows).select(columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of every group of near copies, once where its row is repeated; missing ids come last.

    Rows are told apart by all their columns, so ids may repeat. Most documents
    have no copy and pass where they are read; only rows that may have to go
    are joined with the list of those that do.
    """
    rows, columns = _apart(docs, "text", "doc_id")
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64(*rows.columns).alias("row"))
    groups = near_duplicates.group_documents(rows.select(key.alias("doc_id"), "text"))
    copies = stored(groups.groupBy("doc_id", "component_id").count().filter("component_id <> doc_id or count > 1")
                    .select(F.col("doc_id").alias("key"), (F.col("component_id") == F.col("doc_id")).alias("first")))
    rows = rows.withColumn("key", key)
    may_go = possible_member(copies.select("key.row"))(F.col("key.row"))
    found = rows.filter(may_go).join(copies, "key", "left")
    return rows.filter(~may_go).select(columns).unionByName(found.filter("first is null").select(columns)) \
        .unionByName(found.filter("first").dropDuplicates(["key"]).select(columns))


def uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark, null and empty texts among them."""
    rows, columns = _apart(docs, "text")
    return contamination.find_passages(rows, documents(spark, root, "benchmark")).filter(F.size("hits") == 0).select(columns)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials blanked out and their lengths brought up to date."""
    rows, columns = _apart(docs, "text", "n_chars")
    return secrets.redact(rows).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, with the number of times each is to be repeated as ``copies``."""
    rows, columns = _apart(docs.drop("copies"), "doc_id", "source", "text")
    return mixing.mix(rows).filter("copies > 0").select(*columns, "copies")


STAGES = [
    ("quality rules", good_documents),
    ("near copies", one_of_each_group),
    ("benchmark passages", uncontaminated),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each stage's result is stored before the next one reads it."""
    docs = documents(spark, root)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
