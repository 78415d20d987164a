"""Shell-style globs (`*`, `?`, `[seq]`, `[!seq]`) as Java regular expressions.

The translation is plain Python over the glob text. Globs live in the job
table, which holds user configuration and does not grow with the archive, so
they are translated by a vectorised pandas UDF next to that table and the
symbols are then matched with the JVM's `rlike`.

Rules: `*` matches any run of characters (also `/` and none), `?` exactly
one, `[seq]` one character of the set, which may hold ranges such as `A-M`,
and `[!seq]` one character outside it. A `]` right after `[` or `[!` belongs to
the set; a `[` without a closing `]` is literal. Every other character matches
only itself, and matching is case-sensitive and over the whole string.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _lit(ch: str) -> str:
    """One literal character, safe both inside and outside a character class."""
    if ch.isascii() and ch.isalnum():
        return ch
    return "\\x{%x}" % ord(ch)


def _set_items(body: str) -> list[tuple[str, str]]:
    """Characters and ranges of a set body, in order, as (low, high) pairs.
    Ranges whose low end is above the high end match nothing and are dropped."""
    items: list[tuple[str, str]] = []
    k = 0
    while k < len(body):
        lo = body[k]
        if k + 2 < len(body) and body[k + 1] == "-":
            hi = body[k + 2]
            k += 3
            if lo <= hi:
                items.append((lo, hi))
            continue
        items.append((lo, lo))
        k += 1
    return items


def glob_to_regex(glob: str) -> str:
    """Anchored Java regex equivalent to a whole-string shell glob match."""
    out: list[str] = []
    i, n = 0, len(glob)
    while i < n:
        ch = glob[i]
        i += 1
        if ch == "*":
            if not out or out[-1] != ".*":
                out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            j = i
            if j < n and glob[j] == "!":
                j += 1
            if j < n and glob[j] == "]":
                j += 1
            while j < n and glob[j] != "]":
                j += 1
            if j >= n:
                out.append(_lit("["))
                continue
            body = glob[i:j]
            i = j + 1
            negated = body.startswith("!")
            if negated:
                body = body[1:]
            items = _set_items(body)
            if not items:
                out.append("." if negated else "(?!)")
                continue
            parts = "".join(_lit(a) if a == b else f"{_lit(a)}-{_lit(b)}" for a, b in items)
            out.append(f"[{'^' if negated else ''}{parts}]")
        else:
            out.append(_lit(ch))
    return r"(?s)\A" + "".join(out) + r"\z"


def glob_like(glob: str) -> str | None:
    """A LIKE pattern equal to the glob when it uses only `*` and `?`, else None.
    Catalyst turns such patterns into StartsWith/EndsWith/Contains."""
    if "[" in glob:
        return None
    out = []
    for ch in glob:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "\\%_":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


@pandas_udf(StringType())
def glob_regex(globs: pd.Series) -> pd.Series:
    """Vectorised translation of a column of globs; null stays null."""
    return globs.map(lambda g: None if g is None else glob_to_regex(g))


def glob_match(value: Column | str, glob: str) -> Column:
    """Match a column against one fixed glob: LIKE when possible, else rlike."""
    v = F.col(value) if isinstance(value, str) else value
    like = glob_like(glob)
    if like is not None:
        return v.like(like)
    return v.rlike(glob_to_regex(glob))
