"""Key-store glob patterns as Spark predicates.

A pattern is a glob when it has an unescaped ``*``, ``?`` or ``[``. It
matches the whole key, case-sensitively, character by character: ``*`` is
any run (newlines included), ``?`` one character, ``[...]`` a set with
ranges and ``^`` negation, and ``\\`` makes the next character literal. A
pattern without wildcards names one key exactly, escapes removed.

The predicate is chosen on the driver from the pattern text: equality for a
literal, else an anchored regular expression, always paired with the
pattern's literal prefix as a ``startswith`` conjunct, which Parquet can
push down to skip row groups (a regular expression alone cannot be pushed).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Glob:
    pattern: str
    is_literal: bool
    literal: str        # the unescaped key when is_literal
    prefix: str         # literal text before the first wildcard
    regex: str          # anchored Java regular expression


def _quote(ch: str) -> str:
    """One character as a literal in a Java regular expression."""
    if ch.isalnum() or ch == "_" or ord(ch) > 127:
        return ch
    if ch == "\n":
        return r"\n"
    return "\\" + ch


def _class_char(ch: str) -> str:
    if ch.isalnum() or ord(ch) > 127:
        return ch
    return "\\" + ch if ch != "\n" else r"\n"


def parse_glob(pattern: str) -> Glob:
    out: list[str] = []
    prefix: list[str] = []
    literal: list[str] = []
    wild = False
    i, n = 0, len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "\\" and i + 1 < n:
            out.append(_quote(pattern[i + 1]))
            literal.append(pattern[i + 1])
            if not wild:
                prefix.append(pattern[i + 1])
            i += 2
            continue
        if ch == "*":
            wild = True
            out.append(".*")
        elif ch == "?":
            wild = True
            out.append(".")
        elif ch == "[" and "]" in pattern[i + 1:]:
            wild = True
            j = i + 1
            negate = j < n and pattern[j] == "^"
            if negate:
                j += 1
            items: list[str] = []
            while j < n and pattern[j] != "]":
                c = pattern[j]
                if c == "\\" and j + 1 < n:
                    c = pattern[j + 1]
                    j += 1
                if j + 2 < n and pattern[j + 1] == "-" and pattern[j + 2] != "]":
                    hi = pattern[j + 2]
                    lo_c, hi_c = (c, hi) if c <= hi else (hi, c)
                    items.append(_class_char(lo_c) + "-" + _class_char(hi_c))
                    j += 3
                    continue
                items.append(_class_char(c))
                j += 1
            body = "".join(items)
            if not body:
                out.append("[^\\s\\S]" if not negate else "[\\s\\S]")
            else:
                out.append(("[^" if negate else "[") + body + "]")
            i = j + 1
            continue
        else:
            out.append(_quote(ch))
            literal.append(ch)
            if not wild:
                prefix.append(ch)
        i += 1
    return Glob(pattern=pattern, is_literal=not wild, literal="".join(literal),
                prefix="".join(prefix), regex=r"(?s)\A" + "".join(out) + r"\z")


def glob_match(key: str | Column, pattern: str) -> Column:
    """Predicate: ``key`` matches the glob ``pattern``."""
    k = F.col(key) if isinstance(key, str) else key
    g = parse_glob(pattern)
    if g.is_literal:
        return k == F.lit(g.literal)
    cond = k.rlike(g.regex)
    if g.prefix:
        cond = k.startswith(g.prefix) & cond
    return cond
