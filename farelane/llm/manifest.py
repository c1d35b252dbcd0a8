"""Dataset manifest: a hash tree over all rows, and proofs that a row is in it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from farelane.llm.common import Scratch

#: Children of a node, and the levels of the tree that one task builds: it holds
#: ARITY ** LEVELS nodes at most, however large a group is.
ARITY, LEVELS = 3, 7
SPAN = ARITY**LEVELS


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of values, each as its length in bytes, a colon and its text; null is a dash."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat(*parts), 256)


class Slot:
    """A child's place in its parent: the parent's hash state before the child,
    and the siblings behind it."""

    __slots__ = ("state", "left", "right")

    def __init__(self, left: str, right: str) -> None:
        self.state, self.left, self.right = sha256(left.encode()), left, right

    def fold(self, digest: str) -> str:
        """The parent's digest if the child were ``digest``: the copied state goes
        on with it and the siblings behind, and reads none before."""
        state = self.state.copy()
        state.update((digest + self.right).encode())
        return state.hexdigest()


def fold_proof(digest: str, proof: Sequence[str]) -> str:
    """The root that a digest leads to.  A step of a proof is the text that the
    parent hashes, with ``*`` where the child's digest stands."""
    return reduce(lambda below, step: Slot(*step.split("*")).fold(below), proof, digest)


def level_slots(digests: list[str], depth: int) -> tuple[list[list[Slot]], str]:
    """The slots of ``depth`` levels over consecutive nodes, and the digest on top."""
    levels = []
    for _ in range(depth):
        runs = [digests[at:at + ARITY] for at in range(0, len(digests), ARITY)]
        levels.append([Slot("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))])
        digests = [levels[-1][at].fold(run[0]) for at, run in zip(range(0, len(digests), ARITY), runs)]
    return levels, digests[0]


def depth_over(nodes: int) -> int:
    """Levels until so many nodes have become one, or SPAN of them have."""
    return next((depth for depth in range(LEVELS) if ARITY**depth >= nodes), LEVELS)


def _numbered(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """``rows`` with ``at``, their position in their group by ``id`` and ``digest``,
    and ``n``, the group's size.

    Rows are sorted in ranges, so a group of any size is numbered by many tasks:
    a row's number in its range, plus the rows of its group in earlier ranges.
    """
    order = ["group", F.asc_nulls_first("id"), "digest"]
    ranged = scratch.store(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("seq")))
    group = W.partitionBy("group")
    starts = (ranged.groupBy("group", "range").agg(F.min("seq").alias("first"), F.count("*").alias("rows"))
              .select("group", "range", F.sum("rows").over(group).alias("n"),
                      (F.col("first") - F.sum("rows").over(group.orderBy("range")) + F.col("rows")).alias("start")))
    return ranged.join(starts, ["group", "range"]).select(
        *rows.columns, (F.col("seq") - F.col("start")).alias("at"), "n")


def _layers(nodes: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """The nodes, then every LEVELS-th level above them, up to one node a group."""

    def top(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("at")
        n = int(part["n"].iloc[0])
        _, digest = level_slots(part["digest"].tolist(), depth_over(n))
        return pd.DataFrame({"group": [key[0]], "at": [key[1]], "n": [-(-n // SPAN)], "digest": [digest]})

    layers = [nodes]
    while (layers[-1].agg(F.max("n")).first()[0] or 0) > 1 or len(layers) == 1:
        above = layers[-1].groupBy("group", F.floor(F.col("at") / SPAN).alias("over")).applyInPandas(
            top, "group string, at long, n long, digest string")
        layers.append(scratch.store(above))
    return layers


def _proofs(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest nodes with their ``proof`` up to the root, and the root as
    folded from their ``found`` digests.

    ``tops`` holds the proof of each group's top node and the group's
    ``subroot``.  A task gets the nodes below one node of the layer above, and
    that node's proof.
    """

    def prove(key: tuple, part: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("at")
        levels, _ = level_slots(part["digest"].tolist(), depth_over(int(part["n"].iloc[0])))
        upper = [Slot(*step.split("*")) for step in above["proof"].iloc[0]]
        proofs, folded = [], []
        for i in range(len(part)):
            slots = [level[i // ARITY**depth] for depth, level in enumerate(levels)] + upper
            proofs.append([f"{slot.left}*{slot.right}" for slot in slots])
            folded.append(reduce(lambda below, slot: slot.fold(below), slots, part["found"].iat[i])
                          if "found" in part else None)
        part = part.assign(proof=proofs, subroot=above["subroot"].iloc[0], folded_root=folded)
        return part.drop(columns=["n", "found"], errors="ignore")

    proofs = tops
    for nodes in layers[-2::-1]:
        kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema if f.name not in ("n", "found"))
        proofs = (nodes.groupBy("group", F.floor(F.col("at") / SPAN).alias("over"))
                  .cogroup(proofs.groupBy("group", "at"))
                  .applyInPandas(prove, f"{kept}, proof array<string>, subroot string, folded_root string"))
    return proofs


def dataset_manifest(docs: DataFrame, id_col: str = "doc_id", group_col: str = "source",
                     columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                     found: Mapping[str, str] | None = None) -> DataFrame:
    """One row for each input row: its place in a hash tree over all rows.

    A row's ``leaf`` is the digest of its ``columns``.  In each group, leaves in
    the order of their ids form runs of three, whose digest is a node of the next
    level, until one node is left: the ``subroot``.  Subroots, in the order of
    their groups, lead to the ``root`` alike.  ``proof`` has one step for each
    level: what the parent hashes, with ``*`` in place of the row's own side.

    ``found`` names, for some of the columns, others that hold what was read
    later.  ``folded_root`` is the root recomputed from those values and the
    proof alone, so it differs from ``root`` if a row was changed.

    Rows without a group form one of their own, before all others; rows without
    an id come first in their group; rows with equal ids are ordered by digest.
    An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "manifest")
    key = F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit(""))
    quoted = [f"`{c}`" for c in columns]
    changed = [f"`{(found or {}).get(c, c)}`" for c in columns]
    leaves = scratch.store(docs.select(
        key.alias("group"), F.col(f"`{id_col}`").alias("id"), row_digest(*quoted).alias("digest"),
        row_digest(*changed).alias("found")))
    layers = _layers(scratch.store(_numbered(leaves, scratch)), scratch)
    # The groups' top nodes are the leaves of one more tree.
    groups = layers[-1].select(F.lit("").alias("group"), F.col("group").alias("id"), "digest", F.col("digest").alias("found"))
    upper = _layers(scratch.store(_numbered(groups, scratch)), scratch)
    root = (upper[-1].first() or {"digest": None})["digest"]
    none = upper[-1].select("group", "at", F.lit("").alias("subroot"), F.array().cast("array<string>").alias("proof"))
    tops = _proofs(upper, none).select(
        F.col("id").alias("group"), F.lit(0).cast("long").alias("at"), F.col("digest").alias("subroot"), "proof")
    return _proofs(layers, scratch.store(tops)).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", F.lit(root).alias("root"), "proof",
        "folded_root")
