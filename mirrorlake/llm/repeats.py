"""Removing passages that already occur earlier in the corpus.

Two equal windows of `WINDOW` words anywhere in the corpus also agree on a
shorter run of words whose position is in a difference cover in both texts:
for any two offsets, some common shift brings both into the cover. So only
runs at cover positions are compared first, about a third of all positions.
Windows around runs that occur twice are then compared in full, and every
occurrence but the first has its words removed.

Whole texts that occur earlier are found by fingerprint and go at once; none
of their windows is a first one, so no other text needs them for comparison.

Texts are dealt out once by document. Equal keys are compared by sorting, so
a passage in very many documents needs no more memory than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mirrorlake.llm.tasks import batch, map_batches, runs_of
from mirrorlake.llm.words import Words, cover, signed, slices, split_words, whole_windows, window_hashes
from mirrorlake.session import cut_lineage

WINDOW = 20
#: Every difference modulo 13 is the difference of two of these.
PERIOD, COVER = 13, (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
#: In place of window starts: the whole text occurs earlier.
WHOLE = -1


def _position(words: Words) -> np.ndarray:
    return np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts())


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashed runs of words at cover positions of texts that have a window."""
    in_cover = np.isin(np.arange(PERIOD), COVER)
    for b in slices(batches):
        words = split_words(b.column("text"))
        at, owner, position = whole_windows(words, ANCHOR), words.owner(), _position(words)
        at = at[in_cover[position[at] % PERIOD] & (words.counts()[owner[at]] >= WINDOW)]
        # 48 bits are enough here: what they let through is compared in full later.
        h, owner = window_hashes(words.hashes, ANCHOR) >> np.uint64(16), pa.array(owner[at])
        yield batch(h=_picked(h, at), _id=b.column("_id").take(owner), _text=b.column("_text").take(owner), at=position[at].astype(np.int32))


def _picked(hashes: np.ndarray, at: np.ndarray) -> pa.Array:
    return signed(hashes[at] if len(at) else np.zeros(0, np.uint64))


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by h, those whose h occurs more than once."""
    for b, before, after in runs_of(batches, "h"):
        yield b.select(["_id", "_text", "at"]).filter(pa.array(before | after))


def _near_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows with a repeated anchor at one of their first `PERIOD` words."""
    for b in slices(batches):
        words = split_words(b.column("text"))
        marks, found = np.zeros(len(words.hashes) + PERIOD + 1, np.int64), b.column("marks")
        marks[np.repeat(words.first[:-1], np.diff(found.offsets.to_numpy())) + found.flatten().to_numpy() + 1] = 1
        marks = np.cumsum(marks)
        starts = whole_windows(words, WINDOW)
        starts = starts[marks[starts + PERIOD] > marks[starts]]
        owner = pa.array(words.owner()[starts])
        yield batch(h=_picked(window_hashes(words.hashes, WINDOW), starts), _id=b.column("_id").take(owner), _text=b.column("_text").take(owner), at=_position(words)[starts].astype(np.int32))


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by h and place, those behind the first place of their h."""
    names, carried = ["_id", "_text", "at"], None
    for b in batches:
        if not b.num_rows:
            continue
        h, place = b.column("h").to_numpy(), [b.column(c).to_numpy() for c in names]
        new = np.concatenate([[True], h[1:] != h[:-1]])
        first = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))
        later = np.zeros(len(h), bool)
        for c in place:
            later |= c != c[first]
        if carried is not None and carried[0] == h[0]:
            same = first == 0
            later[same] = np.any([c[same] != x for c, x in zip(place, carried[1], strict=True)], axis=0)
            if not first[-1]:
                yield b.select(names).filter(pa.array(later))
                continue
        carried = (h[-1], [c[first[-1]] for c in place])
        yield b.select(names).filter(pa.array(later))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of the windows listed in `removed`."""
    for b in slices(batches):
        words, names = split_words(b.column("text")), b.schema.names
        texts, removed = b.column("text"), np.zeros(b.num_rows, np.int64)
        lists = b.column("removed")
        changed = {}
        for d in np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)):
            starts, n = lists[int(d)].values.to_numpy(), int(words.first[d + 1] - words.first[d])
            gone = np.full(n, n >= WINDOW) if starts[0] == WHOLE else cover(starts, WINDOW, n)
            removed[d] = gone.sum()
            changed[int(d)] = _without(texts[int(d)].as_py().encode(), words, int(d), gone)
        if changed:
            texts = pa.array([changed.get(i, t) for i, t in enumerate(texts.to_pylist())], pa.string())
        own = [texts if c == "text" else b.column(c) for c in names[:-1]]
        yield pa.RecordBatch.from_arrays([*own, pa.array(words.counts().astype(np.int64)), pa.array(removed)], [*names[:-1], "n_words", "n_removed"])


def _without(data: bytes, words: Words, d: int, gone: np.ndarray) -> str:
    """The text without its removed words and the white space behind them."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
    base, first, kept, at = int(words.bounds[d]), int(words.first[d]), [], 0
    for a, z in edges:
        kept.append(data[at : int(words.starts[first + a]) - base])
        at = int(words.starts[first + z]) - base if z < len(gone) else len(data)
    return b"".join([*kept, data[at:]]).decode()


def _later_copies(texts: DataFrame) -> DataFrame:
    """_id and _text of texts that a document with a smaller id has as well."""
    prints = texts.where("text is not null").select("_id", "_text", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(0), "text").alias("b"))
    firsts = prints.groupBy("a", "b").agg(F.min("_id").alias("first"), F.max("_id").alias("last")).where("first < last")
    return prints.join(firsts, ["a", "b"]).where("_id > first").select("_id", "_text").distinct()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """docs with repeated passages cut from `text`, and two more columns:
    n_words (before) and n_removed.

    A word goes if it lies in a window of 20 words whose sequence also starts
    earlier: in a document with a smaller doc_id, or before it in the same one.
    Windows are judged on the texts as given.

    Null texts have no words and stay null; texts of fewer than 20 words are
    never cut. A null doc_id comes first. Repeated rows count as one document
    and are cut alike; other rows with one doc_id go by a hash of the text.
    Columns of docs named n_words or n_removed are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    own, kept = docs.columns, ("doc_id", "text")
    # Own columns get names that clash with none of those used here.
    docs = docs.toDF(*(c if c in kept else f"own {i}" for i, c in enumerate(own)))
    key = ["_id", "_text"]
    texts = docs.withColumns({"_id": F.expr("coalesce(cast(doc_id as long), -9223372036854775808)"), "_text": F.hash("text")})
    places = "_id long, _text int, at int"
    copies = cut_lineage(_later_copies(texts), "copies")
    # All columns go along, so that every join reads one shuffle of the texts.
    anchors = map_batches(texts.join(copies, key, "left_anti"), _anchors, f"h long, {places}")
    marks = map_batches(anchors.repartition("h").sortWithinPartitions("h"), _repeated, places)
    marks = marks.groupBy(key).agg(F.collect_list("at").alias("marks"))
    windows = map_batches(texts.join(marks, key), _near_anchors, f"h long, {places}")
    later = map_batches(windows.repartition("h").sortWithinPartitions("h", *key, "at"), _later, places)
    later = later.groupBy(key).agg(F.collect_list("at").alias("removed")).unionByName(
        copies.withColumn("removed", F.array(F.lit(WHOLE))))
    joined = texts.join(later, key, "left").select(*docs.columns, "removed")
    out = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return map_batches(joined, _cut, out).toDF(*own, "n_words", "n_removed")
