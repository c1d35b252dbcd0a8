"""Substring deduplication over sliding runs of sentences."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.common import Scratch, packed, unpacked

#: Letters of scripts that put no blanks between words, and how many make a word.
HAN_KANA = r"\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
THAI_TO_KHMER = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
UNSPACED = ((re.compile(f"[{HAN_KANA}]"), 2), (re.compile(f"[{THAI_TO_KHMER}]"), 4))

SENTENCE_END = re.compile(r"[.!?]+\s+|[。！？]+\s*|\n\s*")
CLAUSE_END = re.compile(rf"[,;:]\s+|[，、；：]\s*|(?<=[{THAI_TO_KHMER}])\s+")
WORD = re.compile(r"\S+\s*")
#: Sentences longer than this are cut at their commas, and parts still longer
#: behind certain words, so that a passage that starts inside a long sentence
#: still lines up with its copies.
LONG_SENTENCE = 160
#: One word in about this many ends a part; which ones depends on the word alone.
PART_WORDS = 8


def ends_part(word: str) -> bool:
    return crc32(word.strip().encode("utf-8", "surrogatepass")) % PART_WORDS == 0


def sentences(text: str) -> list[str]:
    """The text's sentences with the white space behind them; joined, the text."""
    found, start = [], 0
    for end in [*(m.end() for m in SENTENCE_END.finditer(text)), len(text)]:
        clauses = [m.end() for m in CLAUSE_END.finditer(text, start, end)] if end - start > LONG_SENTENCE else []
        for stop in [*clauses, end]:
            if stop - start > LONG_SENTENCE:
                for m in WORD.finditer(text, start, stop):
                    if ends_part(m[0]):
                        found.append(text[start:m.end()])
                        start = m.end()
            if stop > start:
                found.append(text[start:stop])
                start = stop
    return found


def word_count(sentence: str) -> int:
    """Words between blanks; where a script has none, as many as its letters make."""
    words = sentence.count(" ") + 1
    if not sentence.isascii():
        words += sum(len(letters.findall(sentence)) // size for letters, size in UNSPACED)
    return words


def run_hashes(units: list[str], run: int, min_words: int, short_words: int) -> list[tuple[int, int, bytes]]:
    """``(start, length, hash)`` of the runs of consecutive sentences that count.

    Runs of ``run`` sentences need ``min_words`` words in all, shorter ones
    ``short_words``.  A run is left out if the two that are one sentence shorter
    count: wherever it is repeated they are too, and they cover it.  Where
    ``run`` sentences are too short, as in a list, as many are taken as
    ``short_words`` need.
    """
    def digest(start: int, length: int) -> tuple[int, int, bytes]:
        joined = "\n".join(stripped[start:start + length]).encode("utf-8", "surrogatepass")
        return start, length, blake2b(joined, digest_size=12).digest()

    stripped = [unit.strip() for unit in units]
    total = [0, *accumulate(map(word_count, stripped))]
    found, shorter = [], [False] * (len(units) + 1)
    for length in range(1, run + 1):
        least = min_words if length == run else short_words
        counts = [total[i + length] - total[i] >= least for i in range(len(units) - length + 1)]
        found += [digest(i, length) for i, enough in enumerate(counts)
                  if enough and not (shorter[i] and shorter[i + 1])]
        shorter = counts
    for i, enough in enumerate(shorter[:max(0, len(units) - run + 1)]):
        if not enough and (end := bisect_left(total, total[i] + short_words, i + run)) <= len(units):
            found.append(digest(i, end - i))
    return sorted(found)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           run: int = 3, min_words: int = 10, short_words: int = 20) -> DataFrame:
    """Every input row, its text without sentences that repeat an earlier passage.

    Runs of ``run`` consecutive sentences with ``min_words`` words, and shorter
    runs with ``short_words``, are hashed and the hashes are joined over all
    documents.  The first occurrence of a repeated run (least
    id, then position) stays; sentences that any other occurrence covers go.
    ``n_sentences`` and ``n_removed`` are added.

    Texts with too few words for a run stay as they are, null texts stay null.  Rows that
    share an id count as one document.  Rows without an id stay as they are and
    do not count as occurrences.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    rows = packed(docs, id=id_col, text=text_col)

    def hashes(units: list[str]) -> list[tuple[int, int, bytes]]:
        return run_hashes(units, run, min_words, short_words)

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(key, doc, n) for doc, text in zip(batch["id"], batch["text"])
                   for key, n in Counter(key for *_, key in hashes(sentences(text))).items()]
            yield pd.DataFrame(out, columns=["run", "id", "n"])

    id_type = rows.schema["id"].dataType.simpleString()
    runs = scratch.store(rows.where("id IS NOT NULL AND text IS NOT NULL").select("id", "text")
                         .mapInPandas(explode, f"run binary, id {id_type}, n long"))
    repeated = (runs.groupBy("run").agg(F.sum("n").alias("n"), F.min("id").alias("first"))
                .where("n > 1").select("run", "first"))
    marks = (runs.join(repeated, "run").groupBy("id")
             .agg(F.collect_set(F.when(F.col("id") != F.col("first"), F.col("run"))).alias("gone"),
                  F.collect_set(F.when(F.col("id") == F.col("first"), F.col("run"))).alias("own")))

    @F.pandas_udf("text string, n_sentences long, n_removed long")
    def keep(texts: pd.Series, gone: pd.Series, own: pd.Series) -> pd.DataFrame:
        out = []
        for text, others, firsts in zip(texts, gone, own):
            units = sentences(text or "")
            covered: set[int] = set()
            if others is not None:
                drop, once = {bytes(x) for x in others}, {bytes(x) for x in firsts}
                for i, length, key in hashes(units):
                    if key in drop:
                        covered.update(range(i, i + length))
                    elif key in once:
                        once.remove(key)
                        drop.add(key)
            kept = text if not covered else "".join(u for i, u in enumerate(units) if i not in covered)
            out.append((kept, len(units), len(covered)))
        return pd.DataFrame(out, columns=["text", "n_sentences", "n_removed"])

    joined = rows.join(marks, "id", "left").withColumn("kept", keep("text", "gone", "own"))
    return unpacked(joined, {text_col: F.col("kept.text"), "n_sentences": F.col("kept.n_sentences"),
                             "n_removed": F.col("kept.n_removed")})
