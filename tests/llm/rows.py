"""Small tables for the corpus operators, odd rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame([(i, t, None, "s", None) for i, t in texts], DOCS)


#: Texts that every operator has to stand: null, empty, blank, one word, repeated
#: rows, a repeated id, no id, one very long line and characters beyond 16 bits.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, "a b c d e f g h"), (5, "other words here"),
       (None, "a b c d e f g h"), (None, None), (6, "long " * 30_000), (7, "x" * 50_000), (8, "\U0001f600 é 漢字. " * 5)]


def odd_documents(spark: SparkSession) -> DataFrame:
    """The odd texts, beside columns named like the operators' own."""
    return documents(spark, ODD).selectExpr(
        "*", "'x' AS id", "1 AS n_lines", "2 AS spans", "3 AS node", "4 AS key", "5 AS row", "6 AS length",
        "7 AS batch", "8 AS score", "9 AS ids", "10 AS lines", "11 AS kept", "12 AS secrets", "13 AS component")
