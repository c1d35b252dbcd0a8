"""BPE encoding that encodes a passage once for all documents that share it."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.common import Scratch, packed, unpacked
from farelane.llm.vocabularies import WordVocabulary

#: A chunk ends where the hash of the last WINDOW characters has CUT_BITS zero
#: bits: every 1,024 characters on average, and at the same places in every copy.
WINDOW, CUT_BITS, LEAST = 32, 10, 128
#: Characters of text that are encoded at a time.
BATCH_CHARS = 500_000
#: Bits of the filter that keeps texts without shared chunks out of a shuffle: 2 MB.
#: It serves some million texts; with many more it lets all of them pass.
FILTER_BITS = 2**24


def chunk_ends(text: str) -> list[int]:
    """Where the text's chunks end; chunks but the last have LEAST characters."""
    rolled = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) * np.uint32(0x9E3779B1)
    factor, span = 0x85EBCA6B, 1
    while span < WINDOW and len(rolled) > span:
        # A hash over twice as many characters from those of both halves.
        rolled = rolled[:-span] * np.uint32(factor) + rolled[span:]
        factor, span = factor * factor % 2**32, 2 * span
    ends: list[int] = []
    if span == WINDOW:
        last = 0
        for end in (np.flatnonzero(rolled >> np.uint32(32 - CUT_BITS) == 0) + WINDOW).tolist():
            if end - last >= LEAST:
                ends.append(end)
                last = end
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return ends


def inner_span(text: str, start: int, end: int) -> tuple[int, int]:
    """The stretch from a chunk's first blank to its last.

    Words at the ends of a chunk may go on beyond it.  At a blank the encoding of
    the chunk agrees exactly with that of any text around it, since neither a
    token nor a rule of the vocabulary reaches across one.
    """
    first = min((at for at in (text.find(" ", start, end), text.find("\n", start, end)) if at >= 0), default=end)
    return first, max(first, text.rfind(" ", start, end), text.rfind("\n", start, end))


def shared_chunks(text: str) -> Iterator[tuple[bytes, int, int]]:
    """``(key, start, end)`` of the stretches that other texts may share."""
    last = 0
    for chunk_end in chunk_ends(text):
        start, end = inner_span(text, last, chunk_end)
        last = chunk_end
        if end - start >= LEAST // 2:
            yield blake2b(text[start:end].encode("utf-8", "surrogatepass"), digest_size=16).digest(), start, end


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sizes = frame["text"].str.len().fillna(0).cumsum() // BATCH_CHARS
        for _, part in frame.groupby(sizes.to_numpy(), sort=False):
            yield part


def may_be_among(docs: DataFrame, doc: str) -> Column:
    """Whether ``doc`` may be among the column ``doc`` of ``docs``: true for all that
    are, and false for nearly all others.

    Two bits for each key are set in a table of fixed size, which the plan reads
    as a scalar, so no Python worker is needed to look them up.
    """
    def places(key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(FILTER_BITS)) for i in range(2)]

    table = np.zeros(FILTER_BITS, bool)
    some = (docs.select(F.explode(F.array(*places(F.col("doc")))).alias("bit"))
            .groupBy(F.floor(F.col("bit") / 32).alias("word")).agg(F.collect_set(F.col("bit") % 32).alias("bits")))
    for word, bits in some.toPandas().itertuples(index=False):
        table[word * 32 + np.asarray(bits)] = True
    packed_bits = docs.sparkSession.createDataFrame([(np.packbits(table).tobytes(),)], "bits binary").scalar()
    found = F.lit(True)
    for place in places(F.col(doc)):
        byte = F.substring(packed_bits, (F.floor(place / 8) + 1).cast("int"), F.lit(1))
        value = F.conv(F.hex(byte), 16, 10).cast("int")
        found = found & (value.bitwiseAND(F.element_at(F.lit([128, 64, 32, 16, 8, 4, 2, 1]), (place % 8 + 1).cast("int"))) > 0)
    return found


def encode_shared(docs: DataFrame, vocabulary: WordVocabulary, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Every input row with ``ids``, its whole text encoded.

    A rolling hash cuts texts into chunks.  A chunk that several documents hold is
    encoded once, in one of them, and its ids are joined to the others.  What lies
    between two such chunks, at least the word that their ends cut, is encoded
    anew in each document, up to the blanks where both encodings agree.

    Null and empty texts have no ids; repeated rows each get theirs.  An input
    column named ``ids`` is replaced.
    """
    scratch = Scratch(docs.sparkSession, "chunks")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a vocabulary file: a few MB
    small = vocabulary.count <= 2**16
    # Copies of a text lie apart if their ids differ.  Should two rows share this
    # key, each finds its chunks among those of both.
    rows = packed(docs, id=id_col, text=text_col).select("row", "text", F.xxhash64("id", "text").alias("doc"))

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(doc, key) for doc, text in zip(frame["doc"], frame["text"])
                     for key in {key for key, *_ in shared_chunks(text)}]
            yield pd.DataFrame(found, columns=["doc", "chunk"])

    def encode_owned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _batches(frames):
            found = {}
            for text, owned in zip(frame["text"], frame["owned"]):
                wanted = {bytes(key) for key in owned}
                found |= {key: text[start:end] for key, start, end in shared_chunks(text) if key in wanted}
            ids = shared.value.ids(list(found.values()))
            yield pd.DataFrame({"chunk": list(found), "ids": [as_bytes(x, small) for x in ids]})

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series, known: pd.Series) -> pd.Series:
        out = []
        for _, part in texts.groupby((texts.str.len().fillna(0).cumsum() // BATCH_CHARS).to_numpy(), sort=False):
            out += encode_around(part.tolist(), known.loc[part.index].tolist(), shared.value, small)
        return pd.Series(out, dtype=object)

    chunks = scratch.store(rows.where("text IS NOT NULL").select("doc", "text")
                           .mapInPandas(keys, "doc long, chunk binary"))
    owners = (chunks.groupBy("chunk").agg(F.min("doc").alias("doc"), F.max("doc").alias("other"))
              .where("doc <> other"))
    owned = scratch.store(owners.groupBy("doc").agg(F.collect_set("chunk").alias("owned")))
    encoded = scratch.store(
        rows.select("doc", "text").where(may_be_among(owned, "doc")).join(owned, "doc").select("text", "owned")
        .mapInPandas(encode_owned, "chunk binary, ids binary").dropDuplicates(["chunk"]))
    known = scratch.store(chunks.join(encoded, "chunk").groupBy("doc").agg(
        F.collect_list(F.struct("chunk", "ids")).alias("known")))
    # Texts without shared chunks are encoded where they are read.
    sharing = rows.withColumn("sharing", may_be_among(known, "doc"))
    joined = (sharing.where("sharing").join(known, "doc", "left")
              .unionByName(sharing.where("NOT sharing").withColumn("known", F.lit(None))))
    return unpacked(joined, {"ids": encode("text", F.col("known"))})


def as_bytes(ids: np.ndarray, small: bool) -> bytes:
    return ids.astype("<u2" if small else "<u4").tobytes()


def encode_around(texts: list[str | None], known: list, vocabulary: WordVocabulary, small: bool) -> list[np.ndarray]:
    """Each text's ids, from the known ids of its chunks and what lies between them."""
    between: list[str] = []
    parts: list[list[np.ndarray | int]] = []
    for text, chunks in zip(texts, known):
        row: list[np.ndarray | int] = []
        at = 0
        if chunks is not None and text:
            ids = {bytes(x["chunk"]): x["ids"] for x in chunks}
            for key, start, end in shared_chunks(text):
                if key in ids:
                    row += [len(between), np.frombuffer(ids[key], "<u2" if small else "<u4")]
                    between.append(text[at:start])
                    at = end
        parts.append([*row, len(between)])
        between.append((text or "")[at:])
    found = vocabulary.ids(between)
    return [np.concatenate([found[x] if isinstance(x, int) else x for x in row]).astype(np.int32) for row in parts]


def decode_tokens(ids: Column | str, vocabulary: WordVocabulary) -> Column:
    """The text of a column of ids: their tokens with blanks between; null gives null."""
    shared = vocabulary

    @F.pandas_udf("string")
    def run(rows: pd.Series) -> pd.Series:
        return pd.Series([None if row is None else shared.decode(row) for row in rows], dtype=object)

    return run(ids)
