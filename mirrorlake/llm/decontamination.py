"""Finding benchmark passages in training documents.

Every window of `width` words of a benchmark item (or the whole item, if it
has fewer) is hashed. Documents are scanned once against the sorted hashes,
possible hits are compared word by word, and the words inside hits are
counted and can be cut out. The benchmark is sent to the executors in blocks
of bounded size; a benchmark that fills several blocks costs one scan each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlake.llm.tasks import batch, map_batches
from mirrorlake.llm.words import LOWER_CASE, NOT_ALPHANUMERIC, Words, cover, slices, split_words, whole_windows, window_hashes

WIDTH = 13
BLOCK_BYTES = 32 << 20


class _Index:
    """The windows of a block of benchmark items, by width."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        self.texts = split_words(pa.array([t for _, t in items], pa.string()), NOT_ALPHANUMERIC, LOWER_CASE)
        self.names = [i for i, _ in items]
        counts, by_width = self.texts.counts(), {}
        for w in sorted({min(width, int(n)) for n in counts if n}):
            at = whole_windows(self.texts, w)
            size = counts[np.searchsorted(self.texts.first, at, "right") - 1]
            at = at[np.minimum(size, width) == w]
            by_width[w] = (window_hashes(self.texts.hashes, w)[at], at)
        self.windows = {}
        for w, (hashes, at) in by_width.items():
            order = np.argsort(hashes, kind="stable")
            self.windows[w] = (hashes[order], at[order])

    def hits(self, doc: Words) -> Iterator[tuple[int, int, int]]:
        """(first word in `doc`, width, benchmark item) of every occurrence."""
        for w, (hashes, at) in self.windows.items():
            starts = whole_windows(doc, w)
            mine = window_hashes(doc.hashes, w)[starts]
            lo = np.searchsorted(hashes, mine)
            possible = np.flatnonzero((lo < len(hashes)) & (hashes[np.minimum(lo, len(hashes) - 1)] == mine))
            for i in possible:
                first, k = int(starts[i]), int(lo[i])
                words = _words(doc, first, w)
                while k < len(hashes) and hashes[k] == mine[i]:
                    if _words(self.texts, int(at[k]), w) == words:
                        yield first, w, int(np.searchsorted(self.texts.first, at[k], "right")) - 1
                    k += 1


def _words(t: Words, first: int, n: int) -> list[bytes]:
    return [t.data[a:b].tobytes() for a, b in zip(t.starts[first : first + n], t.ends[first : first + n], strict=True)]


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for item, text in benchmark.toLocalIterator():
        if not text:
            continue
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every document: doc_id, text, n_words, hit_words (positions of the
    words inside benchmark windows, as runs of first and words) and items
    (identifiers of the benchmark items that occur, as sorted strings).

    docs needs doc_id and text, benchmark item_id and text; all other columns
    are left out. Null and empty texts have no words and no hits. Repeated
    rows are judged each. An empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = []
    for block in _blocks(benchmark.select(F.col("item_id").cast("string"), "text"), block_bytes):
        sent = spark.sparkContext.broadcast(block)

        def scan(batches, sent=sent) -> Iterator[pa.RecordBatch]:
            index = _Index(sent.value, width)
            for b in slices(batches):
                words = split_words(b.column("text"), NOT_ALPHANUMERIC, LOWER_CASE)
                hits, items = defaultdict(list), defaultdict(set)
                for first, w, item in index.hits(words):
                    d = int(np.searchsorted(words.first, first, "right")) - 1
                    hits[d].append((first - int(words.first[d]), w))
                    items[d].add(index.names[item])
                n = words.counts()
                yield batch(
                    doc_id=b.column("doc_id"), text=b.column("text"), n_words=n.astype(np.int64),
                    hit_words=pa.array([_runs(hits.get(d), int(n[d])) for d in range(len(n))], _RUNS),
                    items=pa.array([sorted(items.get(d, ())) for d in range(len(n))], pa.list_(pa.string())),
                )

        found.append(map_batches(rows, scan, "doc_id long, text string, n_words long, hit_words array<struct<first:long,words:long>>, items array<string>"))
    if len(found) == 1:
        return found[0]
    n_blocks = len(found)
    merged = reduce(DataFrame.unionByName, found).groupBy("doc_id", "text", "n_words").agg(
        F.flatten(F.collect_list("hit_words")).alias("hit_words"), F.flatten(F.collect_list("items")).alias("items"), F.count("*").alias("n"))
    return map_batches(merged, lambda batches: _merge(batches, n_blocks), "doc_id long, text string, n_words long, hit_words array<struct<first:long,words:long>>, items array<string>")


_RUNS = pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64())]))


def _runs(hits: list[tuple[int, int]] | None, n: int) -> list[dict]:
    if not hits:
        return []
    first, width = np.array(hits).T
    inside = np.concatenate([[False], cover(first, width, n), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    return [{"first": int(a), "words": int(b - a)} for a, b in edges]


def _merge(batches: Iterator[pa.RecordBatch], n_blocks: int) -> Iterator[pa.RecordBatch]:
    """Join what the blocks found; a repeated row comes back as often as it was given."""
    for b in slices(batches):
        out = []
        for r in b.to_pylist():
            runs = _runs([(h["first"], h["words"]) for h in r["hit_words"]], r["n_words"])
            row = {"doc_id": r["doc_id"], "text": r["text"], "n_words": r["n_words"], "hit_words": runs, "items": sorted(set(r["items"]))}
            out += [row] * (r["n"] // n_blocks)
        yield pa.RecordBatch.from_pylist(out, pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("hit_words", _RUNS), ("items", pa.list_(pa.string()))]))


def hit_count(runs="hit_words"):
    return F.aggregate(runs, F.lit(0).cast("long"), lambda n, r: n + r["words"])


def is_contaminated(percent: int = 5):
    """Whether a document is contaminated: at least `percent` % of its words are in hits."""
    return (hit_count() > 0) & (hit_count() * 100 >= F.col("n_words") * percent)


def remove_documents(found: DataFrame, percent: int = 5) -> DataFrame:
    """What `find_passages` found, without contaminated documents."""
    return found.where(~is_contaminated(percent))


def remove_passages(found: DataFrame) -> DataFrame:
    """doc_id and text with every hit cut out, from its first to its last word."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            words = split_words(b.column("text"), NOT_ALPHANUMERIC, LOWER_CASE)
            texts = b.column("text").to_pylist()
            for d, runs in enumerate(b.column("hit_words").to_pylist()):
                if not runs:
                    continue
                data, base, kept, at = texts[d].encode(), int(words.bounds[d]), [], 0
                for r in runs:
                    i = int(words.first[d]) + r["first"]
                    kept.append(data[at : int(words.starts[i]) - base])
                    at = int(words.ends[i + r["words"] - 1]) - base
                texts[d] = b"".join([*kept, data[at:]]).decode()
            yield batch(doc_id=b.column("doc_id"), text=pa.array(texts, pa.string()))

    return map_batches(found.select("doc_id", "text", "hit_words"), cut, "doc_id long, text string")
