"""Finding secrets in texts: known forms, and tokens that look random.

Three kinds are known by their form: values assigned to names such as
`password`, access key ids, and long hexadecimal numbers. Other keys have no
form, but they are random, and text is not. So every long token is tested for
randomness over the alphabet of the encoding that it seems to be in:

- chi-squared: are all characters of the alphabet used equally often?
- runs: does it change between the halves of the alphabet as often as chance does?
- serial correlation: is a character independent of the one before it?

A fourth chance is that of a token without any digit, or without anything
else. The smallest of the four p-values, times four, is the token's own. Testing
millions of tokens sets some random ones aside by chance. The
Benjamini-Hochberg procedure over all documents picks the p-value up to which
tokens are set aside, so that random ones are at most a given share of these.
Short tokens carry less evidence than long ones, so each range of lengths has
a limit of its own. What isn't set aside is reported as kind `random`.

Everything runs on DataFrame functions. Per range of lengths only a histogram
of p-values is gathered.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorlake.session import cut_lineage

#: Known kinds in the order in which spans with equal starts are listed: pattern and least length, of the value for `assign`.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
MIN_VALUE = 6
#: Tokens to test for randomness: whole runs of the characters of base64, plain or for URLs.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
KINDS = ["assign", "access", "hex", "random"]

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings from the narrowest on: name, characters in the order of their values.
ENCODINGS = [
    ("hex", _DIGITS + "abcdef"), ("HEX", _DIGITS + "ABCDEF"), ("base32", _UPPER + "234567"), ("base36", _DIGITS + _LOWER),
    ("BASE36", _DIGITS + _UPPER), ("base64", _UPPER + _LOWER + _DIGITS + "+/"), ("base64url", _UPPER + _LOWER + _DIGITS + "-_")]
#: Parts of equal size that an alphabet is cut into for the tests of order.
PARTS = 8
#: Tokens from each of these lengths on have a limit of their own.
LENGTHS = (20, 28, 40, 64, 128)
#: Largest share of random tokens among those set aside as ordinary.
RATE = 0.01
#: Steps of the histogram in a tenfold change of p.
STEPS = 10


def _spans(text: str, pattern: str) -> Column:
    """(start, end, hit) of all matches, in code points from 0. Their places
    follow from the lengths of the matches and of the text between them."""
    between = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,hit:string>>").alias("found"))

    def add(s: Column, pair: Column) -> Column:
        first = s["at"] + F.length(pair["between"])
        last = first + F.length(pair["hit"])
        return F.struct(last.alias("at"), F.concat(s["found"], F.array(F.struct(first.alias("start"), last.alias("end"), pair["hit"].alias("hit")))).alias("found"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(hits)).alias("between"), hits.alias("hit"))
    return F.when(F.size(hits) > 0, F.aggregate(pairs, start, add, lambda s: s["found"])).otherwise(F.array())


def _upper_tail(z: Column) -> Column:
    """Chance of a standard normal value above z (for z >= 0), to seven digits."""
    t = 1 / (1 + 0.2316419 * z)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series


def _encoding(token: Column) -> Column:
    """The narrowest encoding that has all characters of the token: the size of
    its alphabet, how many of it are digits, and for each character its part, as
    a digit from 0. Null if no encoding fits."""
    out = F.lit(None).cast("struct<size:int,digits:int,parts:string>")
    for _, alphabet in reversed(ENCODINGS):
        part = "".join(str(i * PARTS // len(alphabet)) for i in range(len(alphabet)))
        fits = F.length(F.translate(token, alphabet, "")) == 0
        out = F.when(fits, F.struct(F.lit(len(alphabet)).alias("size"), F.lit(sum(map(str.isdigit, alphabet))).alias("digits"), F.translate(token, alphabet, part).alias("parts"))).otherwise(out)
    return out


def randomness(token: Column) -> Column:
    """The p-value of a token under the hypothesis that it is random; null if it
    is in no known encoding. Tokens should have 20 characters or more."""

    def tested(e: Column) -> Column:
        parts, n = e["parts"], F.length(e["parts"]).cast("double")
        counts = F.transform(F.array_distinct(F.split(token, "")), lambda c: n - F.length(F.replace(token, c, F.lit(""))))
        chi = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c) * e["size"] / n - n
        # The cube root of chi-squared over its degrees of freedom is nearly normal.
        free = 2 / (9 * (e["size"] - 1))
        uneven = (F.pow(F.greatest(chi, F.lit(0.0)) / (e["size"] - 1), F.lit(1 / 3)) - (1 - free)) / F.sqrt(free)

        halves = F.translate(parts, "01234567", "00001111")
        runs = F.length(F.regexp_replace(halves, "0+|1+", "r")).cast("double")
        ones = F.length(F.regexp_replace(halves, "0+", "")).cast("double")
        expected = 2 * ones * (n - ones) / n + 1
        spread = (expected - 1) * (expected - 2) / (n - 1)
        changes = F.when(spread > 0, F.abs(runs - expected) / F.sqrt(spread)).otherwise(0.0)

        # Sums over all characters and all neighbours, each in one pass however long the token is.
        values = F.transform(F.filter(F.split(parts, ""), lambda c: c != ""), lambda c: c.cast("double"))

        def total(numbers: Column) -> Column:
            return F.aggregate(numbers, F.lit(0.0), lambda a, x: a + x)

        mean = total(values) / n
        power = total(F.transform(values, lambda x: x * x)) - n * mean * mean
        with_next = total(F.zip_with(F.slice(values, F.lit(1), F.size(values) - 1), F.slice(values, F.lit(2), F.size(values) - 1), lambda x, y: x * y))
        ends = F.element_at(values, 1) + F.element_at(values, -1)
        together = with_next - mean * (2 * n * mean - ends) + (n - 1) * mean * mean
        serial = F.when(power > 1e-6, F.abs(together / power * F.sqrt(n) + 1 / F.sqrt(n))).otherwise(0.0)

        chances = [F.when(uneven > 0, _upper_tail(F.greatest(uneven, F.lit(0.0)))).otherwise(1.0), 2 * _upper_tail(changes), 2 * _upper_tail(serial)]
        plain = F.length(F.regexp_replace(token, "[0-9]+", ""))
        used = F.when(plain == 0, e["digits"]).when(plain == n, e["size"] - e["digits"]).otherwise(e["size"])
        chances.append(F.pow(used / e["size"], n))
        return F.least(len(chances) * F.least(*chances), F.lit(1.0))

    return F.when(_encoding(token).isNotNull(), F.element_at(F.transform(F.array(_encoding(token)), tested), 1))


def _length_range(n: Column) -> Column:
    return F.greatest(*(F.when(n >= low, low).otherwise(LENGTHS[0]) for low in LENGTHS))


def ordinary_limits(tokens: DataFrame, rate: float = RATE) -> dict[int, float]:
    """For each range of lengths, the p-value up to which tokens (n, p) are
    ordinary. Of those, random ones are a share of `rate` at most."""
    # Tokens of equal p to a step count as having the largest p of the step.
    step = F.floor(-F.log10(F.greatest("p", F.lit(1e-300))) * STEPS).cast("int")
    bins = tokens.select(_length_range(F.col("n")).alias("range"), step.alias("step")).groupBy("range", "step").agg(F.count("*").alias("k"))
    smaller, whole = Window.partitionBy("range").orderBy(F.desc("step")), Window.partitionBy("range")
    ranked = bins.select("range", F.pow(F.lit(10.0), -F.col("step") / STEPS).alias("p"), F.sum("k").over(smaller).alias("rank"), F.sum("k").over(whole).alias("all"))
    return {r["range"]: r.p for r in ranked.where(F.col("p") <= rate * F.col("rank") / F.col("all")).groupBy("range").agg(F.max("p").alias("p")).collect()}


def find_secrets(docs: DataFrame, rate: float = RATE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) for every row of docs: spans is an array of (start, kind,
    end), in code points from 0 with the end left out, sorted by start, then by
    the order of KINDS.

    Spans of kind `random` never overlap others. Null and empty texts have no
    spans, repeated rows come back as often as given, and other columns are left
    out. Whole texts are read, however long.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = found.withColumns({"assign": _spans("text", ASSIGN), "access": _spans("text", ACCESS), "hex": _spans("text", HEX), "token": _spans("text", TOKEN)})
    long_enough = F.filter("assign", lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN, 2)) >= MIN_VALUE)
    found = found.select("doc_id", long_enough.alias("assign"), "access", "hex", "token")

    def span(kind: str):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"))

    known = F.concat(*(F.transform(k, span(k)) for k in KINDS[:3]))
    other = F.filter("token", lambda t: ~F.exists("known", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    tested = F.transform("token", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), randomness(t["hit"]).alias("p")))
    found = found.select("doc_id", known.alias("known"), "token").withColumn("token", other)
    found = cut_lineage(found.select("doc_id", "known", tested.alias("token")), "tokens")

    tokens = found.select(F.explode("token").alias("t")).select((F.col("t.end") - F.col("t.start")).alias("n"), "t.p").where("p is not null")
    limits = ordinary_limits(tokens, rate)

    def is_random(t: Column) -> Column:
        limit, n = F.lit(0.0), t["end"] - t["start"]
        for low in LENGTHS:
            limit = F.when(n >= low, F.lit(limits.get(low, 0.0))).otherwise(limit)
        return F.coalesce(t["p"] > limit, F.lit(False))

    spans = F.array_sort(F.concat("known", F.transform(F.filter("token", is_random), span("random"))))
    named = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", named.alias("spans"))
