"""Packing: length buckets with the least padding, and token-budget batches in them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from farelane.llm.common import packed

MAX_LENGTH = 4096
BUCKET_COUNT = 16
BATCH_TOKENS = 65_536
#: Sequences that one task numbers at a time.
SHARD_ROWS = 20_000


def length_buckets(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The upper bounds of at most ``buckets`` length buckets whose sequences,
    padded to their bucket's bound, take the fewest tokens.

    Dynamic programming over the sorted distinct lengths: the best cost of the
    first i lengths in k buckets is the least, over the last bucket's start j,
    of the best for j in k - 1 buckets plus bound times sequences of the rest.
    """
    order = np.argsort(lengths)
    lengths, counts = lengths[order].astype(np.int64), counts[order].astype(np.int64)
    n, total = len(lengths), np.concatenate([[0], np.cumsum(counts)])
    if not n:
        return []
    best = np.concatenate([[0.0], lengths * total[1:].astype(float)])
    starts = []
    for _ in range(min(buckets, n) - 1):
        following, start = np.zeros(n + 1), np.zeros(n + 1, np.int64)
        for i in range(1, n + 1):
            costs = best[:i] + lengths[i - 1] * (total[i] - total[:i]).astype(float)
            start[i] = np.argmin(costs)
            following[i] = costs[start[i]]
        best, starts = following, [*starts, start]
    bounds, i = [int(lengths[-1])], n
    for start in reversed(starts):
        i = int(start[i])
        if i:
            bounds.append(int(lengths[i - 1]))
    return sorted(set(bounds))


def pack_batches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 max_length: int = MAX_LENGTH, buckets: int = BUCKET_COUNT,
                 batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Sequences of at most ``max_length`` tokens, dealt into padded batches.

    A token is a word with the white space behind it (white space that leads a
    text belongs to its first token).  Texts beyond ``max_length`` are cut into
    several sequences, so that their ``text`` columns put together give the
    whole text.  Null, empty and blank texts give no sequence; equal rows each
    give their own.

    Returns ``id_col``, ``part`` (from 0), ``text``, ``length``, ``width`` (the
    bucket's bound, to which a batch is padded), and ``batch`` (within the
    width).  A batch holds ``batch_tokens // width`` sequences, one at least;
    only the last one of a width can hold fewer.
    """
    rows = packed(docs, id=id_col, text=text_col)
    tokens = F.regexp_extract_all("text", F.lit(r"(?s)^\s*\S+\s*|\S+\s*"), F.lit(0))
    parts = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("tokens") - 1) / max_length).cast("int")),
        lambda i: F.slice("tokens", i * max_length + 1, F.lit(max_length)))
    sequences = (
        rows.select("id", tokens.alias("tokens")).where(F.size("tokens") > 0)
        .select("id", F.posexplode(parts).alias("part", "piece"))
        .select("id", "part", F.size("piece").alias("length"), F.array_join("piece", "").alias("text")))
    # One row for each length up to max_length.
    histogram = sequences.groupBy("length").count().toPandas()
    bounds = length_buckets(histogram["length"].to_numpy(), histogram["count"].to_numpy(), buckets)
    shards = max(1, int(histogram["count"].sum()) // SHARD_ROWS)
    dealt = sequences.select(
        "*", width_of("length", bounds).alias("width"),
        F.pmod(F.xxhash64("id", "part", "text"), F.lit(shards)).alias("shard"))
    # Numbers within a shard, plus the sequences of the shards before it.
    sizes = dealt.groupBy("width", "shard").count()
    before = W.partitionBy("width").orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    offsets = sizes.select("width", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(W.partitionBy("width", "shard").orderBy("id", "part")) - 1
    return (dealt.withColumn("number", number).join(offsets, ["width", "shard"])
            .select(F.col("id").alias(id_col), "part", "text", "length", "width",
                    F.floor((F.col("before") + F.col("number"))
                            / F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("width")))).alias("batch")))


def width_of(length: str, bounds: list[int]) -> Column:
    """The least bound that is not below the length."""
    if not bounds:
        return F.col(length)
    return F.element_at(F.filter(F.lit(bounds), lambda bound: bound >= F.col(length)), 1)
