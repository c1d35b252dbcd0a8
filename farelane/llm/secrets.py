"""Secret scan: known credential shapes, and literals assigned to telling names."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.common import packed, unpacked

#: Kinds in the order that breaks ties between spans with one start.
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
ASSIGN_HINT = re.compile(r"passw|secret|token|api_?key", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: How strongly a part of a name says that its value is secret.
NAME_SCORES = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.7,
    "secret": 1.0, "token": 0.9, "apikey": 1.0, "credential": 0.9, "credentials": 0.9,
    "private": 0.5, "access": 0.4, "api": 0.4, "auth": 0.5, "bearer": 0.8,
    "encryption": 0.5, "signing": 0.5, "key": 0.5, "salt": 0.6, "dsn": 0.6,
}
#: Words in a value that mark it as a stand-in for a secret.
STAND_INS = ("example", "changeme", "placeholder", "your", "dummy", "xxxx", "****", "none", "null", "true", "false")
MIN_NAME = 0.8
MIN_LITERAL = 0.6

NAME = r"[A-Za-z_][A-Za-z0-9_.\-]*"
QUOTED = r"""\"(?:[^"\\\n]|\\.)*\"|'(?:[^'\\\n]|\\.)*'"""
#: Letters before the quotes of a string, as in ``b"..."``.
PREFIX = r"(?:[bBfFrRuU]{1,2}(?=[\"']))?"
#: A declared type.  Digits stand only in its brackets, so that few values look like one.
ARGUMENTS = r"(?:\[[^=\n]{0,80}?\]|<[^=\n]{0,80}?>)"
TYPE_NAME = rf"""&?(?:'[a-z]+[ ])?(?:["']?[A-Za-z_][A-Za-z_.]*+["']?{ARGUMENTS}?|{ARGUMENTS})(?:\[\])?\??"""
TYPE = rf"{TYPE_NAME}(?:[ ]?\|[ ]?{TYPE_NAME}){{0,5}}"
PAIR = re.compile(
    rf"""["']?(?<![A-Za-z_])({NAME}+)(?:["'][ \t]*\]|["'])?[ \t]*"""
    rf"""(?:(?:[?!]?:[ \t]*|(?<=[ \t])(?=string\b)){TYPE}"""
    rf"""(?:[ \t]*=[ \t]*(?={PREFIX}(?:{QUOTED}))|[ \t]+=[ \t]*(?={NAME}))"""
    r"""|(?::=|=>|=|:)(?!=))[ \t]*""")
#: A type and the string given to what is declared.
DECLARED = re.compile(rf"{TYPE}[ \t]*=[ \t]*{PREFIX}(?:{QUOTED})")
TERM = re.compile(rf"""{PREFIX}({QUOTED})|({NAME})(?=[ \t]*(?:[+;,)}}\]]|$))|([^\s"';,]+)""")
JOIN = re.compile(r"[ \t]*\+[ \t]*")
WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def name_score(name: str) -> float:
    """0 to 1: how surely a variable or setting of this name holds a secret."""
    parts = [word.lower() for word in WORD.findall(name)]
    joined = max((NAME_SCORES.get(a + b, 0.0) for a, b in zip(parts, parts[1:])), default=0.0)
    return min(1.0, max(joined, sum(NAME_SCORES.get(part, 0.0) for part in set(parts))))


def literal_score(value: str) -> float:
    """0 to 1: how much a literal looks like a secret and not like prose."""
    low = value.lower()
    if len(value) < 6 or " " in value or any(word in low for word in STAND_INS) or value[:1] in "<$%{":
        return 0.0
    kinds = sum(map(bool, (re.search("[a-z]", value), re.search("[A-Z]", value),
                           re.search("[0-9]", value), re.search("[^A-Za-z0-9]", value))))
    return min(1.0, 0.4 + 0.2 * kinds + 0.1 * (len(set(value)) >= 10))


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Where literals stand that end up in a variable or setting with a telling name.

    Lines of source and configuration are read as name and value; the name may
    be a subscript or have a type, and a value may join quoted strings and names
    with ``+``.  Names of constants are followed
    to the literals they were given earlier in the text.
    """
    found: set[tuple[int, int]] = set()
    constants: dict[str, list[tuple[int, int, str]]] = {}
    start = 0
    for line in text.split("\n"):
        pos = 0
        while ("=" in line or ":" in line) and (pair := PAIR.search(line, pos)):
            pos, pieces, quoted = pair.end(), [], False
            while term := TERM.match(line, pos):
                pos = term.end()
                if term[1] is not None:
                    quoted = True
                    pieces.append((start + term.start(1) + 1, start + term.end() - 1, term[1][1:-1]))
                elif term[2] is not None and term[2] in constants:
                    pieces += constants[term[2]]
                else:
                    pieces.append((start + term.start(), start + term.end(), term[0]))
                if not (plus := JOIN.match(line, pos)):
                    break
                pos = plus.end()
            pieces = list(dict.fromkeys(pieces))
            if quoted or len(pieces) == 1:
                constants[pair[1]] = pieces
            value = "".join(piece[2] for piece in pieces)
            if name_score(pair[1]) >= MIN_NAME and literal_score(value) >= MIN_LITERAL:
                found.update((a, b) for a, b, _ in pieces if a < b)
        start += len(line) + 1
    return sorted(found)


def find_spans(text: str | None) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, value_start)`` of each secret, by start and kind."""
    if not text:
        return []
    spans = []
    if ASSIGN_HINT.search(text):
        spans += [("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text)
                  if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        known = {(value, end) for _, _, end, value in spans}
        spans += [("literal", a, b, a) for a, b in assigned_literals(text) if (a, b) not in known]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every input row with ``secrets``: its spans as an array of
    ``(kind, start, end, value_start)`` in code points, ends exclusive.

    Kinds: ``assign`` (a credential word, a sign and a value), ``access`` (cloud
    access key ids), ``hex`` (long hexadecimal runs) and ``literal`` (literals
    that reach a telling name through assignments).  Null and empty texts have
    no spans.  An input column named ``secrets`` is replaced.
    """

    @F.pandas_udf("array<struct<kind string, start long, end long, value_start long>>")
    def scan(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "value_start")
        return pd.Series([[dict(zip(names, span)) for span in find_spans(text)] for text in texts])

    rows = packed(docs, text=text_col)
    return unpacked(rows, {"secrets": scan("text")})


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Every input row, the values of found secrets replaced by ``mark``.

    Overlapping values are replaced together.  A type between a name and its
    string is no value and stays.  Null texts stay null.
    """

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            values = sorted((value, end) for kind, start, end, value in find_spans(text)
                            if not (kind == "assign" and ":" in text[start:value] and DECLARED.match(text, value)))
            parts, at = [], 0
            for start, end in values:
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if values else text)
        return pd.Series(out, dtype=object)

    return unpacked(packed(docs, text=text_col), {text_col: redact("text")})
