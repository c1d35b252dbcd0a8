"""Document fingerprints: a hash tree over a text's sections and paragraphs.

A fingerprint is a string: the root's hash, then per section ``/`` and its
hash, and per paragraph ``.``, its hash and eight hex digits for each stretch of
up to 48 characters in it.  Equal roots mean equal texts.  Where roots differ,
only sections and paragraphs with differing hashes need a closer look.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.common import packed, unpacked

STRETCH = re.compile(r"[^.!?]{1,48}[.!?]*|[.!?]+")
#: A section ends at an empty line, and after a paragraph whose hash divides by
#: this; so an edit moves only the section ends near it.
SECTION_PARAGRAPHS = 8
NODE = 16


def fingerprint(text: str | None) -> str:
    """The hash tree of a text; null counts as empty."""
    root, section = blake2b(digest_size=16), blake2b(digest_size=16)
    parts, body = [], []
    lines = (text or "").split("\n")
    for i, line in enumerate(lines):
        digest = blake2b(line.encode("utf-8", "surrogatepass"), digest_size=16).digest()
        section.update(digest)
        marks = ["%08x" % crc32(x.encode("utf-8", "surrogatepass")) for x in STRETCH.findall(line)]
        body.append("." + digest[:8].hex() + "".join(marks))
        if not line or digest[-1] % SECTION_PARAGRAPHS == 0 or i == len(lines) - 1:
            root.update(section.digest())
            parts.append("/" + section.digest()[:8].hex() + "".join(body))
            section, body = blake2b(digest_size=16), []
    return root.hexdigest() + "".join(parts)


def likeness(one: str, other: str) -> float:
    """0 to 1: the share of both texts' stretches that the other has too.

    Whole sections with equal hashes count without a look at their stretches.
    """
    if one[:32] == other[:32]:
        return 1.0
    a, b = Counter(one.split("/")[1:]), Counter(other.split("/")[1:])
    common, sizes = 0, 0
    marks = (Counter(), Counter())
    shared = a & b
    for side, sections in enumerate((a, b)):
        for section, n in sections.items():
            for paragraph in section[NODE + 1:].split("."):
                size = (len(paragraph) - NODE) // 8
                sizes += n * size
                common += shared[section] * size
                if n > shared[section]:
                    for at in range(NODE, len(paragraph), 8):
                        marks[side][paragraph[at:at + 8]] += n - shared[section]
    common += 2 * sum((marks[0] & marks[1]).values())
    return common / sizes if sizes else 0.0


def changed_paragraphs(old: str, new: str) -> list[int]:
    """Positions of the new text's paragraphs that the old text doesn't have."""
    known = {p[:NODE] for s in old.split("/")[1:] for p in s[NODE + 1:].split(".")}
    sections = set(old.split("/")[1:])
    found, at = [], 0
    for section in new.split("/")[1:]:
        paragraphs = section[NODE + 1:].split(".")
        if section not in sections:
            found += [at + i for i, p in enumerate(paragraphs) if p[:NODE] not in known]
        at += len(paragraphs)
    return found


def fingerprint_of(text: Column | str) -> Column:
    """The fingerprint of a text column; null counts as empty."""

    @F.pandas_udf("string")
    def build(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(value) for value in texts], dtype=object)

    return build(text)


def likeness_of(one: Column | str, other: Column | str) -> Column:
    """How alike two fingerprint columns are; null if either is null."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(a, b)],
                         dtype="float64")

    return compare(one, other)


def fingerprint_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every input row with the ``fingerprint`` of its whole text.

    Null and empty texts share one fingerprint, equal texts have equal ones.
    An input column named ``fingerprint`` is replaced.
    """
    return unpacked(packed(docs, text=text_col), {"fingerprint": fingerprint_of("text")})
