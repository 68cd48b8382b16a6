"""Small tables that the tests build. All texts are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def made_documents(spark: SparkSession, texts, sources=None, langs=None) -> DataFrame:
    """Documents 0, 1, 2 ... with the given texts."""
    rows = [(k, t, langs[k] if langs else "en", sources[k] if sources else f"s{k % 3}", None if t is None else len(t))
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def landed(spark: SparkSession, name: str) -> DataFrame:
    """A table of the odd data set, which has nulls and repeated rows."""
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", f"{name}.parquet"))


def odd_texts() -> list:
    """Null, empty, blank, one word, repeated rows, unusual characters and one very long text."""
    return [None, "", " \n\t ", "word", "a b c d e f g h i j k", "a b c d e f g h i j k", "é ß 漢字 \U0001f600 x",
            "one two three four five six " * 40_000, "x" * 300_000, "line\nline\n\n \nline\r\nother # $ %"]
