"""Byte-level BPE: ranked merges over the distinct words, and decoding."""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.common import packed, unpacked

#: The split pattern published with byte-level vocabularies, and the same for
#: ASCII texts, where the standard module is faster.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ASCII_SPLIT = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
#: Words whose ids a task remembers; beyond that it starts anew.
REMEMBERED = 1_000_000
#: Bytes of words that are merged side by side.
BLOCK = 2_000_000
NONE = np.int64(2**62)


def read_ranks(spark: SparkSession, path: str) -> list[tuple[bytes, int]]:
    """The pieces and ranks of a vocabulary file: base64, a blank, the rank."""
    lines = (row.value.split() for row in spark.read.text(path).collect())
    return sorted(((b64decode(line[0]), int(line[1])) for line in lines if line), key=lambda x: x[1])


def split_words(text: str | None) -> list[str]:
    """The stretches of a text that are encoded each by itself."""
    return (ASCII_SPLIT if text.isascii() else SPLIT).findall(text) if text else []


class Merges:
    """Merges words of one vocabulary, many at a time."""

    def __init__(self, pieces: list[tuple[bytes, int]]) -> None:
        self.ranks = dict(pieces)
        self.letters = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for piece, rank in pieces:
            for cut in range(1, len(piece)):
                left, right = self.ranks.get(piece[:cut]), self.ranks.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 31 | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.values = np.array([pairs[key] for key in self.keys.tolist()], np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair joined, NONE if it isn't in the vocabulary."""
        key = left << 31 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.values[at], NONE)

    def encode(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Each word's ids: the pair with the lowest rank is joined first, the
        leftmost of equals, until no pair is in the vocabulary."""
        out: list[tuple[int, ...]] = [()] * len(words)
        rest = []
        for i, word in enumerate(words):
            whole = self.ranks.get(word)
            if whole is None:
                rest.append(i)
            else:
                out[i] = (whole,)
        rest.sort(key=lambda i: len(words[i]))
        while rest:
            width = len(words[rest[-1]])
            block = rest[-max(1, BLOCK // max(1, width)):]
            del rest[-len(block):]
            for i, ids in zip(block, self._merge([words[i] for i in block], width)):
                out[i] = ids
        return out

    def _merge(self, words: list[bytes], width: int) -> Iterator[tuple[int, ...]]:
        sizes = np.array([len(word) for word in words])
        ids = np.full((len(words), width + 1), -1, np.int64)
        ids[np.arange(width + 1) < sizes[:, None]] = self.letters[np.frombuffer(b"".join(words), np.uint8)]
        done = np.full_like(ids, -1)
        ranks = np.full_like(ids, NONE)
        ranks[:, :-1] = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        place = np.arange(len(words))
        while len(ids):
            best = ranks.argmin(axis=1)
            rows = np.arange(len(ids))
            lowest = ranks[rows, best]
            going = lowest < NONE
            if not going.all():
                done[place[~going], :ids.shape[1]] = ids[~going]
                ids, ranks, best, lowest, place = (x[going] for x in (ids, ranks, best, lowest, place))
                rows = np.arange(len(ids))
                if not len(ids):
                    break
            after = np.arange(ids.shape[1] - 1) > best[:, None]
            for table, fill in ((ids, -1), (ranks, NONE)):
                table[:, :-1] = np.where(after, table[:, 1:], table[:, :-1])
                table[:, -1] = fill
            ids[rows, best] = lowest
            ranks[rows, best] = self.pair_ranks(lowest, ids[rows, np.minimum(best + 1, ids.shape[1] - 1)])
            inner = np.flatnonzero(best > 0)
            at = best[inner] - 1
            ranks[inner, at] = self.pair_ranks(ids[inner, at], lowest[inner])
        lengths = (done >= 0).sum(axis=1)
        return (tuple(row[:n].tolist()) for row, n in zip(done, lengths))


class WordIds(dict):
    """Numbers for words, and behind them the words' ids in one flat array."""

    def __init__(self, merges: Merges) -> None:
        super().__init__()
        self.merges, self.new = merges, []
        self.flat, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number

    def ids(self, rows: list[list[str]]) -> list[np.ndarray]:
        """The ids of each row of words."""
        sizes = np.array([len(row) for row in rows])
        words = np.fromiter(map(self.__getitem__, chain.from_iterable(rows)), np.int64, sizes.sum())
        if self.new:
            found = self.merges.encode([word.encode("utf-8", "surrogatepass") for word in self.new])
            self.new = []
            self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.int32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(ids) for ids in found])])
        lengths = self.starts[words + 1] - self.starts[words]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.flat[np.arange(ends[-1]) + np.repeat(self.starts[words] - ends[:-1], lengths)]
        return np.split(ids, ends[np.cumsum(sizes)][:-1])


def encode_texts(docs: DataFrame, pieces: list[tuple[bytes, int]], text_col: str = "text") -> DataFrame:
    """Every input row with ``ids``, its whole text encoded.

    Each match of the split pattern is encoded by itself; strings that look like
    special tokens are ordinary text.  A task merges the distinct words of its
    texts side by side and remembers them for later texts.  Null and empty texts
    have no ids.  An input column named ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Merges(pieces))  # a vocabulary: a few MB
    tasks: dict[str, WordIds] = {}

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), 1000):
            if "words" not in tasks or len(tasks["words"]) > REMEMBERED:
                tasks["words"] = WordIds(shared.value)
            out += tasks["words"].ids([split_words(text) for text in texts.iloc[at:at + 1000]])
        return pd.Series(out, dtype=object)

    return unpacked(packed(docs, text=text_col), {"ids": encode("text")})


def decoder(pieces: list[tuple[bytes, int]]) -> Callable[[Iterable[int]], bytes]:
    """A function from ids to the bytes they stand for: their binary pieces, one
    after the other.  An id outside the vocabulary is an error."""
    by_id = {rank: piece for piece, rank in pieces}
    return lambda ids: b"".join(map(by_id.__getitem__, ids))


def decode_ids(ids: Column | str, pieces: list[tuple[bytes, int]]) -> Column:
    """The bytes of a column of ids; null gives null."""
    decode = decoder(pieces)

    @F.pandas_udf("binary")
    def run(rows: pd.Series) -> pd.Series:
        return pd.Series([None if row is None else decode(row.tolist()) for row in rows], dtype=object)

    return run(ids)
