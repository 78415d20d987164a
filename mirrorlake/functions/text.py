"""Column expressions for URLs, paths, manifest names and raw text lines.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# information separators U+001C to U+001F, which Java's \s leaves out.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_RE = rf"(?U)\A{_WS}+|{_WS}+\z"

# Scheme prefix that the mirror layout drops from every URL.
HTTPS = "https://"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space at both ends, as a text-line reader would."""
    return F.regexp_replace(col_of(c), _STRIP_RE, "")


def manifest_name(pattern: Column | str, glob: Column | str) -> Column:
    """Manifest file name of a listing job: the template with '/' turned into
    '_', then '$', the glob and '.txt'. Null when either part is null."""
    return F.concat(F.replace(col_of(pattern), F.lit("/"), F.lit("_")), F.lit("$"), col_of(glob), F.lit(".txt"))


def listing_root(pattern: Column | str, placeholder: str = "SYMBOL") -> Column:
    """The part of a path template before its first placeholder."""
    return F.substring_index(col_of(pattern), placeholder, 1)


def fill_template(pattern: Column | str, symbol: Column | str, placeholder: str = "SYMBOL") -> Column:
    """Every placeholder of the template replaced by the symbol."""
    return F.replace(col_of(pattern), F.lit(placeholder), col_of(symbol))


def mirror_path(url: Column | str) -> Column:
    """Path of a URL in the mirror tree: every 'https://' removed, so the host
    becomes the top folder. Other schemes are left as they are."""
    return F.replace(col_of(url), F.lit(HTTPS), F.lit(""))


def path_escapes_root(path: Column | str) -> Column:
    """True for paths that would land outside the mirror root: empty, absolute,
    or with a '..' segment."""
    p = col_of(path)
    return (p == "") | p.startswith("/") | F.array_contains(F.split(p, "/"), "..")


def parent_folder(path: Column | str) -> Column:
    """Text before the last '/' (empty when there is none)."""
    p = col_of(path)
    return F.when(F.instr(p, "/") > 0, F.regexp_extract(p, r"(?s)\A(.*)/", 1)).otherwise(F.lit(""))


def text_between(s: Column | str, start: str, end: str) -> Column:
    """Text after the first occurrence of `start` up to the next `end`; null
    when either is missing. Plain string search, no regular expression."""
    s = col_of(s)
    pos = F.instr(s, start)
    rest = F.substring(s, pos + F.lit(len(start)), F.lit(2**31 - 1))
    stop = F.instr(rest, end)
    return F.when((pos > 0) & (stop > 0), F.substring(rest, F.lit(1), stop - F.lit(1)))


def utf8_bytes(c: Column | str) -> Column:
    return F.octet_length(col_of(c)).cast("bigint")


def key_from_url(url: Column | str, base_url: str) -> Column:
    """Object key of a public download URL, null for URLs on another host."""
    u = col_of(url)
    return F.when(u.startswith(base_url), F.substring(u, len(base_url) + 1, 2**31 - 1))
