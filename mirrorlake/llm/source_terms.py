"""How the word use of each source differs from the others of its language.

The term index is built in a single pass. A task counts terms in memory; when
its block is full, it leaves a run sorted by term and starts another. Runs are
dealt to shards by a hash of the term, where Spark's sorter merges them (it
spills and merges by a heap, so a shard can be larger than memory), and the
merged stream is folded into one row of frequencies for each term.

Two sources differ by the sum, over all terms, of how far their shares of a
term are apart. Nearly all terms are missing in most sources, and a missing
term has the same share everywhere in a source. So the sum starts from those
shares, and each term only corrects it for pairs with a source that has it.

Shares are integers, in billionths, and every sum is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorlake.llm.tasks import batch, map_batches
from mirrorlake.llm.words import LOWER_CASE, Words, slices, split_words
from mirrorlake.session import cut_lineage

#: Documents of a language that have a term, at least, for it to be compared.
MIN_DOCS = 30
#: Added to each term's count, so that a missing one has a share above 0.
PRIOR = 5
#: Terms reported for each source.
TOP_TERMS = 50
#: Size of the postings that a task holds before it leaves a run.
BLOCK_BYTES = 32 << 20

#: Separators: ASCII but letters.
NOT_A_LETTER = np.ones(256, bool)
NOT_A_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_KEYS = ["lang", "term", "source"]
_RUN = "lang string, term string, source string, n long, docs long"


def shares(n: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (n + PRIOR) / (total + PRIOR * terms)), by long
    division in steps of a thousand, so that no step leaves 64 bits."""
    whole = np.asarray(total, np.int64) + PRIOR * terms
    out, rest = np.divmod(np.asarray(n, np.int64) + PRIOR, whole)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digit
    return 1 + out


def _texts_at(words: Words, at: np.ndarray) -> pa.Array:
    """The words with these numbers as strings."""
    starts, sizes = words.starts[at], words.ends[at] - words.starts[at]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[places].tobytes())).cast(pa.string())


def _postings(b: pa.RecordBatch) -> pa.Table:
    """Counts of each term by language and source, and documents that have it."""
    words = split_words(b.column("text"), NOT_A_LETTER, LOWER_CASE)
    _, at, term = np.unique(words.hashes, return_index=True, return_inverse=True)
    pairs, n = np.unique(words.owner() * len(at) + term, return_counts=True)
    groups = pa.Table.from_batches([b.select(["lang", "source"])])
    numbered = groups.group_by(["lang", "source"], use_threads=False).aggregate([])
    known = {g: i for i, g in enumerate(zip(*(numbered[c].to_pylist() for c in ("lang", "source")), strict=True))}
    group = np.array([known[g] for g in zip(*(groups[c].to_pylist() for c in ("lang", "source")), strict=True)], np.int64)
    width = max(len(at), 1)
    cells, where = np.unique(group[pairs // width] * width + pairs % width, return_inverse=True)
    counts = np.bincount(where, weights=n, minlength=len(cells)).astype(np.int64)
    of = pa.array(cells // width)
    terms = _texts_at(words, at)
    return pa.table({"lang": numbered["lang"].combine_chunks().take(of), "term": terms.take(pa.array(cells % width)), "source": numbered["source"].combine_chunks().take(of),
                     "n": counts, "docs": np.bincount(where, minlength=len(cells)).astype(np.int64)})


def _folded(tables: list[pa.Table]) -> pa.Table:
    folded = pa.concat_tables(tables).group_by(_KEYS, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return folded.select([*_KEYS, "n_sum", "docs_sum"]).rename_columns([*_KEYS, "n", "docs"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Postings of blocks of documents, each block sorted by term."""
    held: list[pa.Table] = []
    folded = 0
    for b in slices(batches):
        held.append(_postings(b))
        if sum(t.nbytes for t in held) - folded >= BLOCK_BYTES // 2:
            held = [_folded(held)]
            folded = held[0].nbytes
            if folded >= BLOCK_BYTES // 2:
                yield from _sorted(held)
                held, folded = [], 0
    if held:
        yield from _sorted([_folded(held)])


def _sorted(block: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    yield from block[0].sort_by([(k, "ascending") for k in _KEYS]).combine_chunks().to_batches(max_chunksize=1 << 16)


def _merged(min_docs: int):
    """Fold runs merged in order of their keys: one row for each term that
    `min_docs` documents of its language have."""

    def rows(t: pa.Table) -> pa.RecordBatch:
        new = _changes(t, _KEYS[:2])
        first = np.flatnonzero(new)
        enough = np.add.reduceat(t["docs"].to_numpy(), first) >= min_docs
        ends = np.append(first[1:], len(new))
        keep, heads = t.filter(pa.array(np.repeat(enough, ends - first))), t.take(pa.array(first[enough]))
        offsets = pa.array(np.concatenate([[0], np.cumsum((ends - first)[enough])]).astype(np.int32))
        lists = (pa.ListArray.from_arrays(offsets, keep[c].combine_chunks()) for c in ("source", "n"))
        return pa.RecordBatch.from_arrays([heads["lang"].combine_chunks(), heads["term"].combine_chunks(), *lists], ["lang", "term", "sources", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for b in batches:
            if not b.num_rows:
                continue
            t = _sums(pa.concat_tables([*([held] if held else []), pa.Table.from_batches([b])]).combine_chunks())
            last = int(np.flatnonzero(_changes(t, _KEYS[:2]))[-1])
            held = t.slice(last)  # the last term may go on
            if last:
                yield rows(t.slice(0, last))
        if held:
            yield rows(held)

    return run


def _changes(t: pa.Table, keys: list[str]) -> np.ndarray:
    """Which rows differ from the row before in one of these columns."""
    new = np.ones(len(t), bool)
    new[1:] = False
    for k in keys:
        c = t[k].combine_chunks()
        new[1:] |= pc.not_equal(c.slice(1), c.slice(0, len(t) - 1)).to_numpy(zero_copy_only=False)
    return new


def _sums(t: pa.Table) -> pa.Table:
    """Rows in order of their keys, with those of equal keys added up."""
    first = np.flatnonzero(_changes(t, _KEYS))
    sums = {c: pa.array(np.add.reduceat(t[c].to_numpy(), first)) for c in ("n", "docs")}
    return pa.table({**{k: t[k].take(pa.array(first)) for k in _KEYS}, **sums})


def term_frequencies(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(lang, term, sources, counts) for every term that at least `min_docs`
    documents of a language have: how often each source that has it uses it.

    docs has text, lang and source; null counts as empty, and other columns are
    left out. Terms are runs of letters and of characters beyond ASCII, with
    A-Z lower-cased. Every row of docs is a document of its own.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    runs = map_batches(rows, _runs, _RUN).repartition("lang", "term").sortWithinPartitions(*_KEYS)
    return cut_lineage(map_batches(runs, _merged(min_docs), "lang string, term string, sources array<string>, counts array<long>"), "terms")


class _Language:
    """What a task has to know of a language: its sources, the count of all
    terms in each, and the number of terms."""

    def __init__(self, sources: list[str], totals: list[int], terms: int):
        self.at = {s: i for i, s in enumerate(sources)}
        self.sources, self.totals, self.terms = sources, np.array(totals, np.int64), terms
        self.missing = shares(np.zeros(len(sources), np.int64), self.totals, terms) if terms else np.zeros(len(sources), np.int64)


def _languages(docs: DataFrame, terms: DataFrame) -> dict[str, _Language]:
    """One entry for each language and source. The result has a row for each
    pair of these, so they fit in memory wherever the result can be written."""
    groups = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    used = terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("u")).groupBy("lang", F.col("u.sources").alias("source")).agg(F.sum("u.counts").alias("total"))
    sizes = {r.lang: r.n for r in terms.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    found: dict[str, list] = {}
    for r in groups.join(used, ["lang", "source"], "left").select("lang", "source", F.coalesce("total", F.lit(0)).alias("total")).orderBy("lang", "source").toLocalIterator():
        found.setdefault(r.lang, []).append((r.source, r.total))
    return {lang: _Language([s for s, _ in g], [n for _, n in g], sizes.get(lang, 0)) for lang, g in found.items()}


def _by_language(batches: Iterator[pa.RecordBatch], languages: dict[str, _Language]):
    """(language, its name, terms, for each posting its term, source and count)"""
    for b in batches:
        langs = b.column("lang")
        for lang in pc.unique(langs).to_pylist():
            part = b.filter(pc.equal(langs, lang))
            known, lists = languages[lang], part.column("sources")
            row = np.repeat(np.arange(part.num_rows), pc.list_value_length(lists).to_numpy())
            source = np.array([known.at[s] for s in lists.flatten().to_pylist()], np.int64)
            yield known, lang, part.column("term"), row, source, part.column("counts").flatten().to_numpy()


def _corrections(languages):
    """For ordered pairs of sources, how far terms move them from the distance
    that they have if both miss every term. Each pair's terms are in one of its
    two orders, once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for known, lang, terms, row, source, n in _by_language(batches, languages.value):
            k = len(known.sources)
            moved = sums.setdefault(lang, np.zeros((k, k), np.int64))
            step = max(1, (1 << 20) // k)
            share = shares(n, known.totals[source], known.terms)
            for low in range(0, len(terms), step):
                i, j = np.searchsorted(row, [low, low + step])
                table = np.tile(known.missing, (min(step, len(terms) - low), 1))
                has = np.zeros(table.shape, bool)
                table[row[i:j] - low, source[i:j]] = share[i:j]
                has[row[i:j] - low, source[i:j]] = True
                for s in np.unique(source[i:j]):
                    mine = has[:, s]
                    change = np.abs(table[mine] - table[mine, s][:, None]) - np.abs(known.missing - known.missing[s])
                    counted = ~has[mine]
                    counted[:, s + 1 :] = True
                    moved[s] += np.where(counted, change, 0).sum(axis=0)
        for lang, moved in sums.items():
            names = languages.value[lang].sources
            for s, name in enumerate(names):
                yield batch(lang=pa.repeat(lang, len(names)), source=pa.repeat(name, len(names)), item=names, value=moved[s])

    return run


def _favourites(languages):
    """Terms with a larger share in a source than in its language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for known, lang, terms, row, source, n in _by_language(batches, languages.value):
            used = np.zeros(len(terms), np.int64)
            np.add.at(used, row, n)
            ahead = shares(n, known.totals[source], known.terms) - shares(used, known.totals.sum(), known.terms)[row]
            keep = np.flatnonzero((ahead > 0) & (n > 0))
            yield batch(lang=pa.repeat(lang, len(keep)), source=pa.array([known.sources[s] for s in source[keep]], pa.string()), item=terms.take(pa.array(row[keep])), value=ahead[keep])

    return run


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every
    language in docs (text, lang, source; null counts as empty).

    Part `pair` has every other source of the language as item, and as value the
    sum over all terms of how far their shares are apart; 0 if the language has
    no term that `min_docs` documents have. Part `term` has the `top_terms` terms
    whose share is furthest above that in the whole language. Ranks start
    from 1 with the largest value, and equal values go by item. Repeated rows
    count each time, an empty table gives no rows, and a source without terms
    is compared like any other.
    """
    spark = docs.sparkSession
    terms = term_frequencies(docs, min_docs)
    found = _languages(docs, terms)
    languages = spark.sparkContext.broadcast(found)
    rows = "lang string, source string, item string, value long"

    groups = spark.createDataFrame([(lang, s, int(m), k.terms) for lang, k in found.items() for s, m in zip(k.sources, k.missing, strict=True)], "lang string, source string, missing long, terms long")
    others = groups.select("lang", F.col("source").alias("item"), F.col("missing").alias("other"))
    pairs = groups.join(others, "lang").where("source != item").select("lang", "source", "item", (F.col("terms") * F.abs(F.col("missing") - F.col("other"))).alias("value"))
    moved = map_batches(terms, _corrections(languages), rows).where("value != 0")
    moved = moved.unionByName(moved.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    pairs = pairs.unionByName(moved.where("source != item")).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    best = map_batches(terms, _favourites(languages), rows)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [d.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(part)) for part, d in (("pair", pairs), ("term", best))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms)).select("lang", "source", "part", "item", "value", "rank")
