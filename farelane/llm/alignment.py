"""Alignment of two tokenizers: which of their tokens cover the same text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.common import Scratch, unpacked
from farelane.llm.vocabularies import LOST, Vocabulary

#: Characters of text that are aligned at a time; a longer text goes alone.
BATCH_CHARS = 500_000
#: Rows whose links are judged together.
PART_ROWS = 1_000


def overlaps(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of tokens whose bytes overlap, as positions on both sides.

    Each token's start is looked up among the other side's starts, where the
    last one before it belongs to the token that covers it.  Of two tokens that
    overlap, the one that starts later is found so; a common start counts once.
    """
    a = pd.DataFrame({"start": first, "a": np.arange(len(first))})
    b = pd.DataFrame({"start": second, "b": np.arange(len(second))})
    covering = pd.merge_asof(a, b, on="start")["b"].to_numpy()
    covered = pd.merge_asof(b, a, on="start", allow_exact_matches=False)
    later = covered["a"].notna().to_numpy()
    # A start that both sides share is found from the first side already.
    later &= ~np.isin(second, first, assume_unique=True)
    return (np.concatenate([a["a"].to_numpy(), covered["a"].to_numpy()[later].astype(np.int64)]),
            np.concatenate([covering, covered["b"].to_numpy()[later]]))


def group_texts(ids: list[np.ndarray], cuts: list[np.ndarray], docs: np.ndarray) -> list[str]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``.

    ``cuts`` are the last tokens of all groups on both sides; ``docs`` tells how
    many groups each document has.
    """
    sizes = [np.diff(cut, prepend=-1) for cut in cuts]
    both = np.cumsum(sizes[0] + sizes[1])
    number, mark = np.empty(len(ids[0]) + len(ids[1]), np.int64), np.full(len(ids[0]) + len(ids[1]), ord(","), np.uint8)
    for side, start in ((0, both - sizes[0] - sizes[1]), (1, both - sizes[1])):
        place = np.arange(len(ids[side])) + np.repeat(start - np.cumsum(sizes[side]) + sizes[side], sizes[side])
        number[place] = ids[side]
        mark[place[cuts[side]]] = ord("|;"[side])
    # Decimal digits of every number that occurs, right-aligned, and which of them show.
    numbers = np.arange(number.max(initial=0) + 1)[:, None]
    powers = 10 ** np.arange(len(str(len(numbers))) - 1, -1, -1)
    digits = np.concatenate([numbers // powers % 10 + ord("0"), numbers], axis=1).astype(np.uint8)[number]
    digits[:, -1] = mark
    visible = np.concatenate([numbers >= powers, numbers >= 0], axis=1)
    visible[0, -2] = True
    text = digits[visible[number]].tobytes().decode()
    ends = np.concatenate([[0], np.cumsum(visible.sum(axis=1)[number])])
    ends = ends[np.concatenate([[0], both])[np.concatenate([[0], np.cumsum(docs)])]].tolist()
    return [text[start:max(start, end - 1)] for start, end in zip(ends, ends[1:])]


def align_batch(texts: list[str | None], first: Vocabulary, second: Vocabulary) -> pd.DataFrame:
    """The columns that ``align_tokens`` adds, for some texts."""
    ids = [first.ids([" " + text if text else "" for text in texts]), second.ids([text or "" for text in texts])]
    whole = [min(a.min(initial=0), b.min(initial=0)) != LOST for a, b in zip(*ids)]
    ids = [[row if kept else row[:0] for row, kept in zip(side, whole)] for side in ids]
    n = [np.array([len(row) for row in side], np.int64) for side in ids]
    flat = [np.concatenate([np.empty(0, np.int32), *side]) for side in ids]
    # One document's bytes follow another's, so a position belongs to one document.
    sizes = [vocabulary.sizes[x] for vocabulary, x in zip((first, second), flat)]
    ends = [np.cumsum(size) for size in sizes]
    a, b = overlaps(*(end - size for end, size in zip(ends, sizes)))
    together = ends[0][a] == ends[1][b]
    cuts = [np.sort(a[together]), np.sort(b[together])]
    doc = np.repeat(np.arange(len(texts)), n[0])
    n_groups = np.bincount(doc[cuts[0]], minlength=len(texts))
    links = flat[0][cuts[0]].astype(np.int64) << 32 | flat[1][cuts[1]]
    return pd.DataFrame({
        "n_a": n[0], "n_b": n[1], "n_groups": n_groups, "n_overlaps": np.bincount(doc[a], minlength=len(texts)),
        "groups": group_texts(flat, cuts, n_groups),
        "links": np.split(links, np.cumsum(n_groups)[:-1]) if len(texts) else []})


def align_tokens(docs: DataFrame, first: Vocabulary, second: Vocabulary, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row for each input row: how two tokenizers cut its text.

    Both see the text behind a blank.  Returns ``id_col`` and

    * ``n_a`` and ``n_b``: tokens of the first and the second vocabulary,
    * ``groups``: the ids as ``a1,a2|b1;a3|b2,b3``, with a group ending wherever
      tokens of both sides end together, and ``n_groups``,
    * ``links``: for each pair of tokens that end together, both ids, the first
      32 bits higher,
    * ``n_overlaps``: pairs of tokens that share any bytes.

    Null and empty texts, and texts that a vocabulary can't give back, have no
    tokens.  Repeated rows and rows without an id each get their own row.
    """
    shared = docs.sparkSession.sparkContext.broadcast((first, second))  # two vocabulary files: a few MB

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["text"].str.len().fillna(0).cumsum() // BATCH_CHARS
            for _, part in batch.groupby(sizes.to_numpy(), sort=False):
                found = align_batch([text or None for text in part["text"]], *shared.value)
                found.insert(0, "id", part["id"].array)
                yield found
        for vocabulary in shared.value:
            vocabulary.forget()

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(align, f"id {kind}, n_a long, n_b long, n_groups long, n_overlaps long, groups string,"
                                   " links array<long>").withColumnRenamed("id", id_col)


def count_links(aligned: DataFrame, links_col: str = "links") -> DataFrame:
    """Every input row with its links judged by all rows' links, in place of ``links_col``.

    The count of a link is how often its two ids are linked anywhere.  Adds
    ``count_sum``, the sum over a row's links, and ``n_best``, how many of them have
    the highest count of their second id.  Rows with null or no links get zeros.

    Each pair of ids is counted once for a few thousand rows, and those counts are
    added up and joined back to the rows they came from.  So the most common pair
    is one row for each such part, and no part gets pairs that it doesn't hold.
    """
    scratch = Scratch(aligned.sparkSession, "links")
    others = [F.col(f"`{c}`") for c in aligned.columns if c != links_col]
    part = F.floor(F.monotonically_increasing_id() / PART_ROWS)
    rows = scratch.store(aligned.select(
        F.struct(*others).alias("row"), F.coalesce(f"`{links_col}`", F.array().cast("array<long>")).alias("links"),
        part.alias("part")))
    lists = rows.select("part", F.explode("links").alias("pair")).groupBy("part", "pair").agg(F.count("*").alias("n"))
    lists = scratch.store(lists)
    totals = lists.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(2**32 - 1))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    judged = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    tables = lists.join(judged, "pair").select(F.col("part").alias("of"), "pair", "total", "best")

    def judge(batch: pa.Table, table: pa.Table) -> pa.Table:
        links = batch["links"].combine_chunks()
        place = pd.Index(table["pair"].to_numpy()).get_indexer(links.flatten().to_numpy())
        ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
        sums = [np.concatenate([[0], np.cumsum(table[c].to_numpy().astype(np.int64)[place])]) for c in ("total", "best")]
        return pa.table([batch["row"], *(pa.array(x[ends[1:]] - x[ends[:-1]], pa.int64()) for x in sums)],
                        ["row", "count_sum", "n_best"])

    kind = rows.schema["row"].dataType.simpleString()
    found = (rows.groupBy("part").cogroup(tables.groupBy("of"))
             .applyInArrow(judge, f"row {kind}, count_sum long, n_best long"))
    return unpacked(found, {"count_sum": F.col("count_sum"), "n_best": F.col("n_best")})
