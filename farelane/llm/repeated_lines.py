"""Line deduplication: lines that many documents share stay in one of them."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.common import Scratch, packed, unpacked

SPACE = b" \t\n\x0b\x0c\r"


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """A 128-bit hash of each line's key; None for lines too short to count.

    The key is the line without ASCII white space at its ends, A-Z lower-cased.
    """
    keys: list[bytes | None] = []
    for line in (text or "").encode().lower().split(b"\n"):
        line = line.strip(SPACE)
        n = len(line) if len(line) < min_chars or line.isascii() else len(line.decode())
        keys.append(blake2b(line, digest_size=16).digest() if n >= min_chars else None)
    return keys


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Every input row, its text without lines that other documents repeat.

    Lines are exploded and hashed, the distinct documents of each hash are
    counted, and a line found in ``min_docs`` documents or more loses all its
    copies except those in the least id that holds it.  Texts are put together
    again in their line order.  ``n_lines`` (before dropping) and ``n_dropped``
    are added; a null text counts as one empty line and becomes an empty text.

    Rows that share an id count as one document.  Rows without an id keep all
    lines and do not count as documents.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    rows = packed(docs, id=id_col, text=text_col)

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [(key, doc) for doc, text in zip(batch["id"], batch["text"])
                     for key in set(line_keys(text, min_chars)) - {None}]
            yield pd.DataFrame(pairs, columns=["line", "id"])

    id_type = rows.schema["id"].dataType.simpleString()
    lines = scratch.store(rows.where("id IS NOT NULL AND text IS NOT NULL").select("id", "text")
                          .mapInPandas(explode, f"line binary, id {id_type}"))
    # Counting distinct documents first groups by line and document, so a line
    # that a third of the corpus holds is counted by many tasks.
    repeated = (lines.groupBy("line").agg(F.count_distinct("id").alias("n"), F.min("id").alias("first"))
                .where(F.col("n") >= min_docs).select("line", "first"))
    dropped = (lines.join(repeated, "line").where(F.col("id") != F.col("first"))
               .groupBy("id").agg(F.collect_set("line").alias("lines")))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def keep(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        out = []
        for text, drop in zip(texts, drops):
            lines = (text or "").split("\n")
            kept = lines
            if drop is not None:
                gone = {bytes(key) for key in drop}
                kept = [line for line, key in zip(lines, line_keys(text, min_chars)) if key not in gone]
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    joined = rows.join(dropped, "id", "left").withColumn("kept", keep("text", "lines"))
    return unpacked(joined, {text_col: F.col("kept.text"), "n_lines": F.col("kept.n_lines"),
                             "n_dropped": F.col("kept.n_dropped")})
