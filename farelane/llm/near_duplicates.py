"""Near-duplicate documents: fast similarity sketches, banding, exact checks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.common import Scratch, connected_components, packed, unpacked

#: 32 bands of 6 coordinates: two sets with a similarity of 0.85 share no band
#: with probability 3e-7, at 0.8 with 6e-5.
BANDS, BAND_ROWS = 32, 6
SIZE = 320
#: Rounds in which each band's members are compared with one common member.
CENTRE_ROUNDS = 2
#: Four bits of each coordinate are kept beside the bands.  Two sets differ in
#: SIZE * (1 - similarity) * 15 / 16 of them on average; pairs beyond that by more
#: than this many standard deviations don't get an exact check.
MARGIN = 4.0
#: Sets that one block holds at most, and about how many shingles.
BLOCK_ROWS, BLOCK_SHINGLES = 2_000, 500_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(defaultdict):
    """64-bit hashes of words, remembered within a task's batch."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Each text's set of hashed shingles, sorted.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  A text
    with fewer words than a shingle has one shingle, its whole sequence.
    """
    hashes, sets = _WordHashes(), []
    for text in texts:
        row = [hashes[w] for w in (text or "").encode("utf-8", "surrogatepass").lower().split()]
        h = np.array(row, np.uint64)
        if len(h):
            n = min(words, len(h))
            rolled = h[:len(h) - n + 1].copy()
            for k in range(1, n):
                rolled = mix(rolled * _ODD + h[k:len(h) - n + 1 + k])
            h = np.unique(mix(rolled + np.uint64(n)))
        sets.append(h)
    return sets


def fast_sketches(sets: list[np.ndarray], size: int = SIZE) -> np.ndarray:
    """One row of ``size`` coordinates for each set that isn't empty.

    In round i every element falls into one hashed bin with the value (i, hash)
    and a bin keeps its least value.  After ``size`` such rounds, round
    ``size + b`` puts every element into bin b, so no coordinate stays empty.
    A set leaves as soon as its bins are full: after one round if it is large.
    Two sets agree in a coordinate with probability equal to their similarity,
    and the share of agreeing ones is as concentrated as for independent draws.
    """
    empty = np.uint64(2**64 - 1)
    sketch = np.full((len(sets), size), empty)
    active = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
    lengths = np.array([len(s) for s in sets], np.int64)
    for i in range(2 * size):
        if not len(active):
            break
        flat = np.concatenate([sets[j] for j in active])
        row = np.repeat(active, lengths[active])
        h = mix(flat + np.uint64((i + 1) * int(_ODD) % 2**64))
        bin_ = (h % np.uint64(size)).astype(np.int64) if i < size else np.full(len(h), i - size)
        value = (np.uint64(i) << np.uint64(54)) | (mix(h) >> np.uint64(10))
        np.minimum.at(sketch.reshape(-1), row * size + bin_, value)
        active = active[(sketch[active] == empty).any(axis=1)]
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a sketch."""
    grouped = sketch[:, :BANDS * BAND_ROWS].reshape(len(sketch), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), grouped.shape[:2]).copy()
    for k in range(BAND_ROWS):
        keys = mix(keys * _ODD + grouped[:, :, k])
    return keys.view(np.int64)


def sketch_bits(sketch: np.ndarray) -> np.ndarray:
    """Four bits of each coordinate, packed into 64-bit words."""
    bits = (mix(sketch) & np.uint64(15)).astype(np.uint8)
    return (bits[:, ::2] | bits[:, 1::2] << 4).copy().view(np.int64)


def _sketched(rows: DataFrame, words: int) -> DataFrame:
    """``(id, text_key, node, n, keys, bits)`` for each row; a node is a set."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                sets = shingle_sets(list(part["text"]), words)
                sketch = fast_sketches(sets)
                yield pd.DataFrame({
                    "id": part["id"].array, "text_key": part["text_key"].array,
                    "node": [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "n": [len(s) for s in sets],
                    "keys": list(band_keys(sketch)), "bits": list(sketch_bits(sketch))})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(
        run, f"id {kind}, text_key long, node binary, n long, keys array<long>, bits array<long>")


def _node_sets(rows: DataFrame, words: int) -> DataFrame:
    """``(node, shingles)`` of texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_sets(list(batch["text"]), words)
            yield pd.DataFrame({"node": batch["node"], "shingles": [s.view(np.int64) for s in sets]})

    return rows.mapInPandas(run, "node binary, shingles array<long>")


def _may_link(similarity: float) -> Column:
    """Whether sizes and sketch bits leave a link between x and y possible."""
    differ = F.lit(0)
    for i in range(SIZE // 16):
        # The highest bit of each group of four tells whether the group differs.
        x = F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])
        any_of_four = x.bitwiseOR(F.shiftleft(x, 1)).bitwiseOR(F.shiftleft(x, 2)).bitwiseOR(F.shiftleft(x, 3))
        differ = differ + F.bit_count(any_of_four.bitwiseAND(F.lit(-0x7777777777777778)))
    p = (1 - similarity) * 15 / 16
    most = int(SIZE * p + MARGIN * (SIZE * p * (1 - p)) ** 0.5)
    return ((F.least("x.n", "y.n") >= F.greatest("x.n", "y.n") * (similarity - 1e-9)) & (differ <= most))


def joining_links(sets: list[np.ndarray], groups: list[bytes], first: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """Links that join different groups, as few as join all that can be joined.

    Sets marked in ``first`` are compared with those that aren't, or all with one
    another if all are marked.  A set meets only sets of other groups, and groups grow
    together with each link found, so one link stands for all between two groups.
    """
    group = np.unique(groups, return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    words, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    one, other = (np.flatnonzero(side) for side in (first, first if first.all() else ~first))
    one, other = sorted((one, other), key=len)
    if not len(one):
        return []
    others = np.concatenate([flat[starts[j]:starts[j] + sizes[j]] for j in other])
    ends = np.cumsum(sizes[other])
    marked, found = np.zeros(len(words), bool), []
    for i in one:
        if (group[other] == group[i]).all():
            continue
        mine = flat[starts[i]:starts[i] + sizes[i]]
        marked[mine] = True
        common = np.diff(np.concatenate([[0], np.cumsum(marked[others])[ends - 1]]))
        marked[mine] = False
        for j in other[100 * common >= percent * (sizes[i] + sizes[other] - common)]:
            if group[j] != group[i]:
                found.append((i, j))
                group[group == group[j]] = group[i]
    return found


def _links_in_blocks(now: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between members of a band that are in different components.

    One side of such a link is outside the band's largest component.  Members are
    dealt into blocks, those of the largest component apart from the rest, and a
    task compares the full sets of two blocks at a time.  Of bands with the same
    members, which similar sets share by the dozen, one is enough.
    """
    def blocks(rows: Column) -> Column:
        return F.greatest(F.ceil(F.sum(F.when(rows, F.col("count"))) / BLOCK_ROWS),
                          F.ceil(F.sum(F.when(rows, F.col("total"))) / BLOCK_SHINGLES)).cast("int")

    digests = {f"digest_{i}": F.xxhash64(F.lit(i), "node") for i in range(2)}
    parts = now.groupBy("key", "component").agg(F.count("*").alias("count"), F.sum("n").alias("total"),
                                                *[F.bit_xor(value).alias(name) for name, value in digests.items()])
    most = (parts.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                                     F.count("*").alias("parts"), *[F.bit_xor(name).alias(name) for name in digests])
            .where("parts > 1").groupBy(*digests).agg(F.min(F.struct("key", "largest")).alias("one")).select("one.*"))
    is_largest = F.col("component") == F.col("largest")
    plan = parts.join(most, "key").groupBy("key", "largest").agg(
        blocks(is_largest).alias("near"), blocks(~is_largest).alias("far"))
    place = F.xxhash64("node")
    dealt = (now.join(plan, "key")
             .withColumn("mine", F.when(is_largest, F.pmod(place, "near")).otherwise(F.col("near") + F.pmod(place, "far")))
             .withColumn("other", F.explode(F.sequence(F.when(is_largest, F.col("near")).otherwise(F.lit(0)),
                                                       F.col("near") + F.col("far") - 1)))
             .select("key", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"),
                     (F.col("mine") < F.col("other")).alias("first"), "node", "component"))
    block = ["key", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for (_, low, high), members in groupby(rows, itemgetter(0, 1, 2)):
            _, _, _, first, nodes, groups, shingles = zip(*members)
            links = joining_links(list(shingles), list(groups), np.array(first) | (low == high), percent)
            if links:
                yield pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["a", "b"])

    return (dealt.join(sets, "node").select(*block, "first", "node", "component", "shingles")
            .repartition(*block).sortWithinPartitions(*block).mapInPandas(compare, "a binary, b binary"))


def _components(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """``(id, text_key, n, node, component)`` for each row; see near_duplicates."""
    scratch = Scratch(rows.sparkSession, "near-duplicates")
    sketches = scratch.store(_sketched(rows.select("id", "text_key", "text"), words))
    filled = sketches.where("node IS NOT NULL")
    nodes = scratch.store(filled.groupBy("node").agg(
        F.min(F.struct("id", "text_key")).alias("source"), F.first("n").alias("n"),
        F.first("keys").alias("keys"), F.first("bits").alias("bits")))
    banded = nodes.select("node", F.explode("keys").alias("key"))
    crowded = banded.groupBy("key").count().where("count > 1").select("key")
    members = scratch.store(banded.join(crowded, "key", "left_semi")
                            .join(nodes.select("node", "n", "bits"), "node"))
    sources = (nodes.join(members.select("node").distinct(), "node", "left_semi")
               .select("node", "source.id", "source.text_key"))
    texts = rows.join(sources, rows["id"].eqNullSafe(sources["id"])
                      & rows["text_key"].eqNullSafe(sources["text_key"]))
    sets = scratch.store(_node_sets(texts.select("node", "text"), words).dropDuplicates(["node"]))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` whose full sets are similar enough."""
        common = F.size(F.array_intersect("s", "t"))
        return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("s")), "a")
                .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("t")), "b")
                .where(100 * common >= percent * (F.size("s") + F.size("t") - common)).select("a", "b"))

    may_link = (F.col("x.component") != F.col("y.component")) & _may_link(percent / 100)
    now, edges, groups = members.withColumn("component", F.col("node")), None, None
    for turn in range(CENTRE_ROUNDS + 1):
        if turn < CENTRE_ROUNDS:
            centre = F.min_by(F.struct("node", "n", "bits", "component"), F.xxhash64(F.lit(turn), "node"))
            split = (now.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                            centre.alias("y")).where("least <> most"))
            pairs = now.alias("x").join(split, "key").where(may_link)
            found = linked(pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
        else:
            found = _links_in_blocks(now, sets, percent)
        found = scratch.store(found)
        edges = found if edges is None else edges.unionByName(found)
        groups = connected_components(edges, scratch)
        now = (members.join(groups, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    return (sketches.select("id", "text_key", "n", "node").join(groups, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def _work_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return packed(docs, id=id_col, text=text_col).withColumn("text_key", F.xxhash64("text"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each input row, with its group of near duplicates.

    Documents are linked if ``100 * |A & B| >= percent * |A | B|`` for their sets
    of ``words``-word shingles.  Returns ``id_col``, ``n_shingles`` (the size of
    the row's set), ``component_id`` (the least id reachable over links, its own
    included) and ``kept`` (whether that is the row's own id).

    Rows with equal sets form one node.  Sketches put nodes into bands, and a
    shared band makes a candidate; a link counts only after the full sets were
    compared.  First the members of a band meet one common member, which joins
    most of a large group by one comparison each.  Then members of a band that are
    still in different components are compared in blocks inside tasks, which return
    one link for each two components that they join.

    Null, empty and blank texts have no shingles and stand for themselves.  A
    row without an id takes the least id of its group.
    """
    rows = _components(_work_rows(docs, id_col, text_col), words, percent)
    least = rows.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("least"))
    found = F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("least"))
    return rows.join(least, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), found.alias("component_id"),
        F.col("id").eqNullSafe(found).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = 5, percent: int = 80) -> DataFrame:
    """The input rows without near duplicates: one of each group stays, the one
    with the least id.  Repeated rows count as duplicates; blank texts stay,
    once for each id."""
    docs_rows = _work_rows(docs, id_col, text_col)
    rows = _components(docs_rows, words, percent)
    group = F.coalesce("component", F.encode(F.concat_ws(":", F.coalesce(F.col("id").cast("string"), F.lit("")),
                                                         "text_key"), "UTF-8"))
    keep = rows.groupBy(group.alias("group")).agg(F.min(F.struct("id", "text_key")).alias("one")).select("one.*")
    return (docs_rows.join(keep.select(F.col("id").alias("one_id"), F.col("text_key").alias("one_key")),
                           F.col("id").eqNullSafe(F.col("one_id")) & F.col("text_key").eqNullSafe(F.col("one_key")))
            .dropDuplicates(["one_id", "one_key"]).select("row.*"))
