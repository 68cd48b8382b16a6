"""Holdings exports as CSV and JSON documents, and serving export requests.

A document belongs to one user and lists at most one line per token, so
building it gathers a per-user list whose length is bounded by the number of
tokens a user holds.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_HEADER = '"token_symbol","total_amount","value_usd"'


def _quoted(c) -> F.Column:
    return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))


def _documents(users: DataFrame, positions: DataFrame, line, empty: str, wrap) -> DataFrame:
    per_user = (positions.groupBy("user_id")
                .agg(F.array_sort(F.collect_list(F.struct(F.col("token_symbol").alias("k"), line.alias("l"))))
                     .alias("_lines")))
    everyone = users.select(F.col("id").alias("user_id")).filter(F.col("user_id").isNotNull()).distinct()
    return (everyone.join(per_user, "user_id", "full_outer")
            .select("user_id", F.coalesce(wrap(F.transform("_lines", lambda x: x["l"])), F.lit(empty))
                    .alias("document")))


def csv_documents(users: DataFrame, positions: DataFrame) -> DataFrame:
    """Per user: header line, then one quoted line per holding in symbol order, LF-joined."""
    value = F.when(F.col("value_usd").isNotNull(), _quoted(F.col("value_usd").cast("decimal(38,10)").cast("string")))
    line = F.concat_ws(",", _quoted(F.col("token_symbol")),
                       _quoted(F.col("total_amount").cast("decimal(38,18)").cast("string")),
                       F.coalesce(value, F.lit("")))
    return _documents(users, positions, line, CSV_HEADER,
                      lambda lines: F.array_join(F.concat(F.array(F.lit(CSV_HEADER)), lines), "\n"))


def json_documents(users: DataFrame, positions: DataFrame) -> DataFrame:
    """Per user: a compact JSON array of ``{token_symbol, total_amount, value_usd}`` in symbol order."""
    obj = F.to_json(F.struct(F.col("token_symbol").alias("token_symbol"),
                             F.col("total_amount").cast("decimal(38,18)").cast("string").alias("total_amount"),
                             F.col("value_usd").cast("decimal(38,10)").cast("string").alias("value_usd")),
                    {"ignoreNullFields": "false"})
    return _documents(users, positions, obj, "[]",
                      lambda lines: F.concat(F.lit("["), F.array_join(lines, ","), F.lit("]")))


def pending_batch(requests: DataFrame, n: int | None = 10) -> DataFrame:
    """The ``n`` oldest pending requests by ``created_at`` then ``id`` (all when ``n`` is None)."""
    pending = requests.filter(F.col("status") == "PENDING").orderBy("created_at", "id")
    return pending.limit(n) if n is not None else pending


def data_url(kind: str, document) -> F.Column:
    """``data:<kind>;base64,<document as UTF-8, base64 without line breaks>``."""
    return F.concat(F.lit(f"data:{kind};base64,"),
                    F.regexp_replace(F.base64(F.encode(document, "UTF-8")), "[\\r\\n]", ""))


def serve(batch: DataFrame, csv_docs: DataFrame, json_docs: DataFrame, as_of: datetime) -> DataFrame:
    """Mark each request READY with its document inline as a data URL."""
    docs = (csv_docs.withColumnRenamed("document", "_csv")
            .join(json_docs.withColumnRenamed("document", "_json"), "user_id", "full_outer"))
    csv_doc = F.coalesce(F.col("_csv"), F.lit(CSV_HEADER))
    json_doc = F.coalesce(F.col("_json"), F.lit("[]"))
    url = F.when(F.col("format") == "CSV", data_url("text/csv", csv_doc)) \
        .otherwise(data_url("application/json", json_doc))
    return (batch.join(docs, "user_id", "left")
            .select("id", "user_id", F.lit("READY").alias("status"), url.alias("result_url"),
                    F.lit(as_of).alias("completed_at")))
