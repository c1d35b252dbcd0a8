"""Corpus jobs over the tables of one folder: ``documents``, ``labels``,
``pages`` and ``embeddings``, each as Parquet.

Every job applies one operator to its whole table and returns a row for each
input row, mostly with digests in place of texts, so that results stay small.
"""

from __future__ import annotations

import os
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm import (
    alignment,
    byte_pairs,
    chunk_reuse,
    main_text,
    near_duplicates,
    near_vectors,
    packing,
    repeated_lines,
    repeated_passages,
    secrets,
    toxicity,
    vocabularies,
)
from farelane.session import prepare

#: One document in this many is kept out of training, by a hash of its id.
FOLDS = 5
#: Up to this many labels (16 bytes each) go to every executor; more are joined by
#: a shuffle.
BROADCAST_LABELS = 2_000_000
#: Texts that a Python worker gets at a time where it holds their tokens too.
TOKENIZED_ROWS = 2_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir}/{table}.parquet")


def read_to_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, which go to Python workers in small batches from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TOKENIZED_ROWS))
    return read(spark, data_dir, "documents").select("doc_id", "text")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is in the fold that nothing is learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each kind, and where they are."""
    found = secrets.scan_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
                        count("literal"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """A classifier learnt from the labelled documents outside the held-out fold."""
    docs = read(spark, data_dir, "documents").where(~held_out()).select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where("toxic IS NOT NULL").select("doc_id", "toxic")
    if labels.count() <= BROADCAST_LABELS:
        labels = F.broadcast(labels)  # so that no text has to be shuffled
    return toxicity.train_toxicity(docs.join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how likely it is toxic."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its text without passages that an earlier document has."""
    return repeated_passages.drop_repeated_passages(
        read(spark, data_dir, "documents").select("doc_id", "text"))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as sequences in padded batches."""
    return packing.pack_batches(read(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its group of documents whose shingle sets overlap by 85%."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"), percent=85)


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: digests of its token ids and of the text decoded from them.

    ``vocabulary`` is a file of ranked byte pairs; by default the one for many
    languages in the folder that the environment names TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    pieces = byte_pairs.read_ranks(spark, path)
    decode = byte_pairs.decoder(pieces)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(rows: pd.Series) -> pd.DataFrame:
        out = []
        for ids in (row.tolist() for row in rows):
            out.append((len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
                        sha256(decode(ids)).hexdigest()))
        return pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = byte_pairs.encode_texts(read(spark, data_dir, "documents").select("doc_id", "text"), pieces)
    return docs.select("doc_id", digest("ids").alias("of")).select("doc_id", "of.*")


def tokenizer_alignment(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Per document: how the tokens of two vocabularies cover each other, and how
    usual its pairs of tokens are in the whole corpus.

    ``vocabulary_dir`` holds both vocabularies' files; by default it is the folder
    that the environment names TOKENIZER_DIR.
    """
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    first = vocabularies.ByteLevelVocabulary(vocabularies.read_bytes(spark, f"{folder}/byte_bpe_50k.json"))
    second = vocabularies.SentencePieceVocabulary(vocabularies.read_bytes(spark, f"{folder}/piece_bpe_32k.model"))
    aligned = alignment.align_tokens(read_to_tokenize(spark, data_dir), first, second)
    digests = aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "n_overlaps", "links",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
    return alignment.count_links(digests).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")


def documents_encoded_by_chunks(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: digests of its ids by a vocabulary of whole words, and of the
    text decoded from them.  Passages that documents share are encoded once.

    ``vocabulary`` is the vocabulary's file; by default the one in the folder
    that the environment names TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = vocabularies.WordVocabulary(vocabularies.read_bytes(spark, path))
    shared = spark.sparkContext.broadcast(words)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(rows: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(len(ids), sha256(ids.astype("<u4").tobytes()).hexdigest(),
                              sha256(shared.value.decode(ids).encode()).hexdigest()) for ids in rows],
                            columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = chunk_reuse.encode_shared(read_to_tokenize(spark, data_dir), words)
    return docs.select("doc_id", digest("ids").alias("of")).select("doc_id", "of.*")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its article as plain text."""
    found = main_text.extract_main_text(read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: a digest of its text without lines that an earlier document has."""
    kept = repeated_lines.drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding: its links to embeddings of the same label, and their group."""
    return near_vectors.near_vectors(read(spark, data_dir, "embeddings"))
