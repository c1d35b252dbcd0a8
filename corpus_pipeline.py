"""Turns documents into batches of clean training text, one stored stage at a time.

    from corpus_pipeline import run
    batches = run(spark, "/folder/with/documents.parquet/and/labels.parquet")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm import near_duplicates, packing, queries, repeated_lines, secrets, toxicity
from farelane.session import fresh_dir


def _counted(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, with ``n_chars`` as the text now is."""
    return docs.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, data_dir))
    return scored.where("score < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document has."""
    return _counted(repeated_lines.drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return _counted(secrets.redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of whole texts in padded batches."""
    return packing.pack_batches(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's rows.

    Each stage's rows are written to the shared checkpoint folder and read
    again, so a lost executor never repeats an earlier stage.
    """
    folder = fresh_dir(spark, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
