"""Near-duplicate embeddings: rotated binary codes choose what is compared exactly."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.common import Scratch, connected_components, packed

#: Vectors of a label that one cell should hold, and the chance at most that a
#: pair right at the threshold meets in no cell.
CELL_ROWS = 500
MISS = 1e-4
#: Rows that one task compares with as many others.
BLOCK = 1000
#: Standard errors of an estimate before a pair counts as ruled out.
CONFIDENCE = 5.0


def rotation(dim: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for a seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def codes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest corners of the cube to unit vectors, and each corner's inner
    product with its vector, which corrects estimates made from it."""
    signs = np.where(rotated >= 0, 1.0, -1.0) / np.sqrt(rotated.shape[1])
    return signs, (signs * rotated).sum(axis=1)


def possible_links(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of rotated unit vectors may reach the threshold.

    The corner of one vector gives an unbiased estimate of its inner product
    with any other: ``<corner, other> / factor``, with an error of about
    ``sqrt((1 - factor**2) / factor**2 / (dim - 1))`` times the part of the other
    vector that is orthogonal to it.
    """
    signs, factor = codes(left)
    estimate = (signs @ right.T) / factor[:, None]
    error = np.sqrt((1 - factor**2) / factor**2 / max(1, left.shape[1] - 1))
    return estimate + CONFIDENCE * error[:, None] * np.sqrt(1 - threshold**2) >= threshold


def cell_plan(rows: int, threshold: float) -> tuple[int, int]:
    """Sign bits of a cell's key, and how many keys each vector gets, for a
    label of so many rows.  Two vectors at the threshold agree in a sign with
    probability 1 - angle / pi."""
    bits = min(60, max(0, ceil(log2(max(1, rows) / CELL_ROWS))))
    together = (1 - np.arccos(threshold) / pi) ** bits
    return bits, 1 if bits == 0 else ceil(log(MISS) / log(1 - together))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", threshold: float = 0.93) -> DataFrame:
    """One row for each input row, with its links to other vectors of its label.

    Two vectors are linked if their labels are equal and their cosine, computed
    in double precision, is at least ``threshold``.  Returns ``id_col``,
    ``n_links`` (other rows linked directly), ``component_id`` (the least id
    reachable over links, its own included) and ``kept`` (whether that is the
    row's own id).

    Equal vectors of a label form one node.  Signs of randomly rotated vectors
    deal nodes into cells, several times over; nodes that share a cell are
    compared in blocks.  There a binary code of each vector estimates all inner
    products, and only pairs whose confidence bound reaches the threshold are
    computed exactly.  A pair that shares several cells counts in the first.

    A vector links with nothing if it or its label is null, or if it is empty,
    zero or holds null or non-finite components.  Vectors of different lengths
    don't link.  Rows that repeat an id count as different vectors.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    usable = ("label IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL OR isnan(x)"
              " OR abs(x) = double('infinity')) AND exists(vector, x -> x <> 0)")
    rows = packed(vectors, id=id_col, vector=vector_col, label=label_col).select(
        "id", F.col("vector").cast("array<double>").alias("vector"), "label")
    node = F.when(F.expr(usable), F.sha2(F.concat_ws(
        ",", F.col("label").cast("string"), F.transform("vector", lambda x: F.hex(x.cast("string")))), 256))
    rows = scratch.store(rows.withColumn("node", node))
    nodes = (rows.where("node IS NOT NULL").groupBy("node")
             .agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies")))
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = cell_plan(largest, threshold)

    @F.pandas_udf("array<long>")
    def cells(values: pd.Series) -> pd.Series:
        keys = np.zeros((len(values), tables), np.int64)
        for dim, part in values.groupby(values.map(len)):
            x = np.stack(part.to_numpy())
            at = values.index.get_indexer(part.index)
            signs = np.concatenate([x @ rotation(dim, seed + 1) >= 0
                                    for seed in range(-(-bits * tables // dim))] or [x[:, :0] > 0], axis=1)
            weight = 1 << np.arange(bits, dtype=np.int64)
            for t in range(tables):
                keys[at, t] = signs[:, t * bits:(t + 1) * bits] @ weight
        return pd.Series(list(keys))

    placed = (scratch.store(nodes.withColumn("cells", cells("vector")))
              .select("*", F.posexplode("cells").alias("table", "cell")))
    placed = placed.withColumn("dim", F.size("vector"))
    cell = ["label", "dim", "table", "cell"]
    blocks = placed.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (placed.join(blocks, cell).withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "vector", "copies", "cells", *cell, "mine",
                     F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")))

    def compare(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        table, low, high = key[2], key[4], key[5]
        first, second = (block[block["mine"] == n] for n in (low, high))
        x, y = (np.stack(part["vector"].to_numpy()) if len(part) else np.empty((0, key[1])) for part in (first, second))
        x, y = (part / np.linalg.norm(part, axis=1, keepdims=True) for part in (x, y))
        turn = rotation(x.shape[1], 0)
        i, j = np.nonzero(possible_links(x @ turn, y @ turn, threshold))
        if low == high:
            i, j = i[i < j], j[i < j]
        if table and len(i):
            a, b = (np.stack(part["cells"].to_numpy())[:, :table] for part in (first, second))
            new = ~np.any(a[i] == b[j], axis=1)
            i, j = i[new], j[new]
        close = np.concatenate([np.empty(0, bool), *(
            np.einsum("ij,ij->i", x[i[at:at + 50_000]], y[j[at:at + 50_000]]) >= threshold
            for at in range(0, len(i), 50_000))])
        i, j = i[close], j[close]
        left, right = first["node"].to_numpy(), second["node"].to_numpy()
        n = len(left)
        links = np.zeros(n + len(right), np.int64)
        np.add.at(links, i, second["copies"].to_numpy()[j])
        np.add.at(links, n + j, first["copies"].to_numpy()[i])
        # Inside a block, links shrink to one parent for each vector.
        names = np.concatenate([left, right])
        parent = np.arange(len(names))
        if low == high:
            parent[n:] = np.arange(n)
        ends = (parent[i], parent[n + j])
        while True:
            before = parent.copy()
            least = np.minimum(parent[ends[0]], parent[ends[1]])
            np.minimum.at(parent, ends[0], least)
            np.minimum.at(parent, ends[1], least)
            parent = parent[parent]
            if (parent == before).all():
                break
        some = np.flatnonzero(links)
        return pd.DataFrame({"node": names[some], "parent": names[parent[some]], "links": links[some]})

    found = scratch.store(dealt.groupBy(*cell, "low", "high")
                          .applyInPandas(compare, "node string, parent string, links long"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("parent").alias("b")), scratch)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (rows.join(nodes.select("node", "copies"), "node", "left").join(links, "node", "left")
             .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = named.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("least"))
    component = F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("least"))
    return named.join(least, "component", "left").select(
        F.col("id").alias(id_col),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
