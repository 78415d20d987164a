"""Expressions over S3-style ListBucketResult pages.

Pages are parsed on the JVM with `from_xml`: white space inside values is
kept, entities are decoded and a document that is not well-formed lands in
`_corrupt_record`. `from_xml` reports neither the root element nor what follows
it, so a page is also required to open with a `ListBucketResult` root in the
2006-03-01 S3 namespace (as default namespace or by prefix) or in no namespace,
and to end after it. Anything else, such as an `<Error>` document, counts as
malformed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from mirrorlake.functions.text import col_of, strip_ws

S3_NAMESPACE = "http://s3.amazonaws.com/doc/2006-03-01/"

# Only the fields a listing needs; all text, cast later so that an unreadable
# value becomes null instead of failing the page.
PAGE_SCHEMA = (
    "IsTruncated string, NextMarker string, "
    "Contents array<struct<Key:string,Size:string,LastModified:string,ETag:string>>, "
    "CommonPrefixes array<struct<Prefix:string>>, "
    "_corrupt_record string"
)

_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreNamespace": "true",
}

_NS = S3_NAMESPACE.replace(".", r"\.")
_IS_NS = rf"""\s*=\s*(?:"{_NS}"|'{_NS}')"""
_ATTRIBUTE = r"""\s+[^\s=/>]+\s*=\s*(?:"[^"]*"|'[^']*')"""
# Comments, instructions and white space may stand before and after the root.
_MISC = r"\s*(?:(?><!--.*?-->|<\?.*?\?>)\s*)*"
_ROOT_RE = (
    rf"(?s)\A\x{{feff}}?{_MISC}<(?:"
    rf"ListBucketResult(?:\s+xmlns(?:{_IS_NS}|\s*=\s*(?:\"\"|''))|(?!\s+xmlns\s*=){_ATTRIBUTE})*"
    rf"|([^\s:=/<>]+):ListBucketResult(?=(?:{_ATTRIBUTE})*?\s+xmlns:\1{_IS_NS})(?:{_ATTRIBUTE})*"
    r")\s*/?>"
)
# The name comes first and is looked at backwards: a search for a fixed text
# passes over the keys much faster than one that stops at each of their tags.
_AFTER_ROOT_RE = r"(?s)ListBucketResult(?<=</(?:[^\s:<>/]{1,1000}:)?ListBucketResult)\s*>(.*)\z"


def parse_page(xml: Column | str) -> Column:
    """Struct of the listing fields of one page (see PAGE_SCHEMA)."""
    return F.from_xml(col_of(xml), PAGE_SCHEMA, _XML_OPTIONS)


def page_is_malformed(xml: Column | str, parsed: Column) -> Column:
    """Not well-formed, or a root other than an S3 ListBucketResult."""
    rest = F.regexp_extract(col_of(xml), _AFTER_ROOT_RE, 1)
    return parsed["_corrupt_record"].isNotNull() | ~col_of(xml).rlike(_ROOT_RE) | ~rest.rlike(rf"(?s)\A{_MISC}\z")


def page_is_truncated(parsed: Column) -> Column:
    """IsTruncated, trimmed and lower-cased, equals 'true'; missing means false."""
    return F.coalesce(F.lower(strip_ws(parsed["IsTruncated"])) == "true", F.lit(False))


def page_cursor(parsed: Column) -> Column:
    """Marker of the next request: a non-empty NextMarker, else the page's last
    non-empty key of any suffix (the server continues after it), else null."""
    keys = F.filter(parsed["Contents"], lambda c: c["Key"].isNotNull() & (c["Key"] != ""))
    last_key = F.try_element_at(keys, F.lit(-1))["Key"]
    next_marker = parsed["NextMarker"]
    return F.coalesce(F.when(next_marker != "", next_marker), last_key)


def page_entries(parsed: Column, prefix: Column | str, suffix: str = ".zip") -> Column:
    """Ordered entries of a page: every CommonPrefixes/Prefix as kind 'dir'
    (text after the listed prefix, '/' trimmed from both ends), then every
    Contents/Key ending in `suffix` as kind 'file' (text after the prefix).
    Empty elements and empty names are dropped."""
    start = F.length(col_of(prefix)) + F.lit(1)
    big = F.lit(2**31 - 1)
    dirs = F.transform(
        F.coalesce(parsed["CommonPrefixes"], F.array()),
        lambda p: F.struct(
            F.lit("dir").alias("kind"),
            F.btrim(F.substring(p["Prefix"], start, big), F.lit("/")).alias("name"),
        ),
    )
    files = F.transform(
        F.filter(F.coalesce(parsed["Contents"], F.array()), lambda c: c["Key"].endswith(suffix)),
        lambda c: F.struct(F.lit("file").alias("kind"), F.substring(c["Key"], start, big).alias("name")),
    )
    return F.filter(F.concat(dirs, files), lambda e: e["name"].isNotNull() & (e["name"] != ""))


def utc_wall_clock(text: Column | str) -> Column:
    """An ISO-8601 instant (e.g. '2025-11-27T00:00:00.000Z') as the UTC wall
    clock time without zone, whatever the session's zone; a text without a
    zone is in UTC. Null when unreadable."""
    text = F.btrim(col_of(text))
    dated = F.when(text.contains(":"), text).otherwise(F.concat(text, F.lit("T00:00:00")))
    zoned = F.when(dated.rlike(r"(Z|[+-]\d\d(:?\d\d)?)$"), dated).otherwise(F.concat(dated, F.lit("Z")))
    # Counted from the epoch, so that the session's time zone plays no part.
    return F.timestamp_add("MICROSECOND", F.unix_micros(F.try_to_timestamp(zoned)), F.lit("1970-01-01").cast("timestamp_ntz"))


def may_be_since(text: Column | str, moment: dt.datetime) -> Column:
    """False only for texts whose `utc_wall_clock` is before `moment` or null.
    Dates sort as text, and a zone shifts them by less than a day, so most
    texts needn't be read as a time."""
    text = F.btrim(col_of(text))
    day_before = F.lit((moment - dt.timedelta(days=1)).date().isoformat())
    return (text >= day_before) | (F.substring(text, 5, 1) != "-")
