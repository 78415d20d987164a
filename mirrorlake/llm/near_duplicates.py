"""Groups of near-duplicate documents by an exact Jaccard join.

A document is the set of its word shingles, and the Jaccard distance between
sets is a metric. Documents are measured against pivots, which divide them
into regions. In a small region that is not one group by then, the others are
measured too. Large ones that share documents are joined and measured against
one centre: by the triangle inequality two documents can only be close if
their distances from it are, so the region falls into rings, and each ring is
compared with itself and the next. Sets of too different sizes are never
measured, nor those whose sketches already show that they share too little.

Most pairs of documents share nothing and are all at distance 1, where no
pivot tells them apart. So regions start from an exact condition: two sets
with similarity s share one of the first n - ceil(s * n) + 1 shingles of
each, under any common order. With common shingles last in that order, those
who share one are mostly copies, and the first of them is their pivot.

Unrelated documents share a shingle by chance, and in a larger corpus nearly
every document does with some other. Among k - 1 more of the first shingles,
close sets share k, so pairs of a small region that share fewer are dropped
before anything else is looked up for them.

Documents with equal sets are one point throughout, so exact copies cost
nothing beyond their first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlake.llm.bloom import bloom_filter, filter_size, possible
from mirrorlake.llm.components import as_links, components
from mirrorlake.llm.tasks import batch, map_batches
from mirrorlake.llm.words import LOWER_CASE, WHITE_SPACE, mix, signed, slices, split_words, whole_windows, window_hashes
from mirrorlake.session import cut_lineage

SHINGLE = 5
PERCENT = 80
#: Shingles that go last in the order: at most so many, the most frequent.
COMMON = 1 << 18
_COUNTED_TOGETHER = 1 << 22
#: First shingles that close sets have in common, unless they are smaller.
SHARED = 4
#: Bytes of text that are cut into shingles at a time.
_SLICE = 1 << 20
#: Points of a small region, at most.
SMALL = 32
#: Documents of a ring that are compared at a time with as many others.
BLOCK = 256
#: Counters in the sketch of a set.
COUNTERS = 256


def _by_text(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The order by text, then hash."""
    order = np.argsort(hashes)
    return order[_stable(owner[order])]


def _stable(owner: np.ndarray) -> np.ndarray:
    """A stable order by text; small numbers are sorted in linear time."""
    return np.argsort(owner.astype(np.uint16) if owner.max(initial=0) < 1 << 16 else owner, kind="stable")


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, the text of each, and the set
    sizes. A text with fewer than SHINGLE words is one shingle."""
    words = split_words(texts, WHITE_SPACE, LOWER_CASE)
    n = words.counts()
    at = whole_windows(words, SHINGLE)
    hashes, owner = [window_hashes(words.hashes, SHINGLE)[at] if len(at) else np.zeros(0, np.uint64)], [words.owner()[at]]
    for w in range(1, SHINGLE):
        few = np.flatnonzero(n == w)
        if len(few):
            hashes.append(mix(window_hashes(words.hashes, w)[words.first[few]] + np.uint64(w)))
            owner.append(few)
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    order = _by_text(hashes, owner)
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, owner, np.bincount(owner, minlength=len(texts))


def _digests(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes), out=sums[1:])
    ends = np.cumsum(np.bincount(owner, minlength=texts))
    return mix(np.diff(sums[ends], prepend=np.uint64(0)))


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The set digest of every document. Between them, in rows without a
    document, shingles that occur three times or more among some thousand."""
    held, n = [], 0
    for b in slices(batches, limit=_SLICE):
        hashes, owner, sizes = shingle_sets(b.column("text"))
        none = pa.nulls(b.num_rows, pa.int64())
        yield batch(doc_id=b.column("doc_id"), key=b.column("key"), point=signed(_digests(hashes, owner, b.num_rows)), n_shingles=sizes.astype(np.int64), h=none, n=none)
        key = b.schema.field("key").type
        held.append(hashes)
        n += len(hashes)
        if n >= _COUNTED_TOGETHER:
            yield _frequent(held, key)
            n = 0
    if n:
        yield _frequent(held, key)


def _frequent(held: list[np.ndarray], key: pa.DataType) -> pa.RecordBatch:
    """Counts of the held shingles, which are let go."""
    together = np.concatenate(held)
    held.clear()
    together.sort()
    first = np.flatnonzero(np.append(True, together[1:] != together[:-1])[: len(together)])
    h, n = together[first], np.diff(first, append=len(together))
    h, n = h[n > 2], n[n > 2]
    none = pa.nulls(len(h), pa.int64())
    return batch(doc_id=none, key=pa.nulls(len(h), key), point=none, n_shingles=none, h=signed(h), n=n.astype(np.int64))


def _common_shingles(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and their counts. They only order
    the others, so a missed one costs time and no links."""
    found = counts.groupBy("h").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "h").limit(COMMON).toArrow()
    h, n = found["h"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(h)
    return h[order], n[order]


def _first_shingles(texts: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """(h, point): of each set, the shingles of which close sets share SHARED,
    or as many as they share at all."""
    common = texts.sparkSession.sparkContext.broadcast(_common_shingles(counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = common.value
        for b in slices(batches, limit=_SLICE):
            hashes, owner, sizes = shingle_sets(b.column("text"))
            points = _digests(hashes, owner, b.num_rows)
            rarity = np.zeros(len(hashes), np.int64)
            if len(known):
                i = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                rarity = np.where(known[i] == hashes, counts[i], 0)
            order = np.argsort(rarity, kind="stable")
            order = order[_stable(owner[order])]
            first = np.cumsum(sizes) - sizes
            rank = np.arange(len(order)) - first[owner[order]]
            chosen = order[rank < (sizes - -(-sizes * percent // 100) + SHARED)[owner[order]]]
            yield batch(h=signed(hashes[chosen]), point=signed(points[owner[chosen]]))

    return map_batches(texts, run, "h long, point long")


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by h and point: distinct points of an h that has several,
    ranked from 0, with the first as pivot."""
    held, h0, p0, pivot, rank = None, None, None, None, 0
    for b in batches:
        if not b.num_rows:
            continue
        h, p = b.column("h").to_numpy(), b.column("point").to_numpy()
        if held is not None:
            h, p = np.concatenate([[h0], h]), np.concatenate([[p0], p])
        fresh = np.concatenate([[True], (h[1:] != h[:-1]) | (p[1:] != p[:-1])])
        h, p = h[fresh], p[fresh]
        new = np.concatenate([[True], h[1:] != h[:-1]])
        start = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))
        pivots, ranks = p[start], np.arange(len(h)) - start
        if held is not None:  # the first row was held back and goes on with its region
            pivots[start == 0] = pivot
            ranks[start == 0] += rank
        several = (ranks > 0) | np.concatenate([~new[1:], [False]])
        several[-1] = False
        yield batch(h=h[several], point=p[several], pivot=pivots[several], rank=ranks[several].astype(np.int64))
        held, h0, p0, pivot, rank = True, h[-1], p[-1], pivots[-1], int(ranks[-1])
    if held and rank > 0:
        yield batch(h=[h0], point=[p0], pivot=[pivot], rank=[rank])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes of the intersection and union of two texts' sets."""
    for b in slices(slices(batches, "a_text", _SLICE), "b_text", _SLICE):
        one, whose, n = shingle_sets(b.column("a_text"))
        two, of, m = shingle_sets(b.column("b_text"))
        keys, rows = np.concatenate([one, two]), np.concatenate([whose, of])
        order = _by_text(keys, rows)
        keys, rows = keys[order], rows[order]
        both = np.bincount(rows[1:][(keys[1:] == keys[:-1]) & (rows[1:] == rows[:-1])], minlength=b.num_rows)
        yield batch(a=b.column("a"), b=b.column("b"), shared=both.astype(np.int64), total=(n + m - both).astype(np.int64))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of each text have each of COUNTERS short hashes, by key. Sets
    with a count that takes more than a byte get no sketch."""
    for b in slices(batches, limit=_SLICE):
        hashes, owner, _ = shingle_sets(b.column("text"))
        at = owner * COUNTERS + (hashes % np.uint64(COUNTERS)).astype(np.int64)
        counts = np.bincount(at, minlength=b.num_rows * COUNTERS).reshape(-1, COUNTERS)
        fits = counts.max(axis=1, initial=0) < 256
        sketch = [c.tobytes() if f else None for c, f in zip(counts.astype(np.uint8), fits, strict=True)]
        yield batch(key=b.column("key"), sketch=pa.array(sketch, pa.binary()))


def _maybe_close(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """pairs without those that their sketches rule out: two sets share at most
    the smaller count of each short hash. No close pair is lost."""
    one, two = (sketches.withColumnsRenamed({"point": c, "sketch": f"{c}_sketch"}) for c in ("a", "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            both = [b.column(f"{c}_sketch") for c in ("a", "b")]
            known = np.logical_and(*(c.is_valid().to_numpy(zero_copy_only=False) for c in both))
            x, y = (np.frombuffer(b"".join(s or bytes(COUNTERS) for s in c.to_pylist()), np.uint8).reshape(-1, COUNTERS) for c in both)
            shared = np.minimum(x, y).sum(axis=1, dtype=np.int64)
            total = x.sum(axis=1, dtype=np.int64) + y.sum(axis=1, dtype=np.int64) - shared
            yield b.select(["a", "b"]).filter(pa.array(~known | (100 * shared >= percent * total)))

    return cut_lineage(map_batches(pairs.join(one, "a").join(two, "b").select("a", "b", "a_sketch", "b_sketch"), run, "a long, b long"), "pairs")


def _distances(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b, shared, total) for pairs of points; texts has one text by point."""
    one, two = (texts.withColumnsRenamed({"point": c, "text": f"{c}_text"}).join(pairs.select(c).distinct(), c, "left_semi") for c in ("a", "b"))
    return cut_lineage(map_batches(pairs.join(one, "a").join(two, "b").select("a", "b", "a_text", "b_text"), _measure, "a long, b long, shared long, total long").distinct(), "distances")


def _connected(table: pa.Table, percent: int) -> pa.Table:
    """(a, b) for points that are linked within a block, directly or not: b is
    the first of those that a is connected with."""
    table = table.combine_chunks()
    points = table["point"].to_numpy()
    hashes, owner, n = shingle_sets(table["text"])
    _, column = np.unique(hashes, return_inverse=True)
    shared, width = np.zeros((len(n), len(n)), np.float32), 4096
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + width + 1, width))
    for k, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        part = np.zeros((len(n), width), np.float32)
        part[owner[i:j], column[i:j] - k * width] = 1
        shared += part @ part.T
    linked = 100 * shared >= percent * (n[:, None] + n[None, :] - shared)
    label = np.arange(len(n))
    while True:
        least = np.where(linked, label[None, :], len(n)).min(axis=1)
        least = np.minimum(label, least)
        if (least == label).all():
            break
        label = least
    moved = label != np.arange(len(n))
    return pa.table({"a": points[moved], "b": points[label[moved]]})


def _open(members: DataFrame, groups: DataFrame, region: str) -> DataFrame:
    """members with the root of their group, in regions of several groups."""
    rooted = members.join(groups.select(F.col("node").alias("point"), "root"), "point", "left").withColumn("root", F.coalesce("root", "point"))
    several = rooted.groupBy(region).agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select(region)
    return rooted.join(several, region, "left_semi")


def _join_rings(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(a, b): links between members of a region (region, point, root, away),
    block by block. Blocks of one group aren't compared with each other."""
    size = members.groupBy("region", "root").agg(F.count("*").alias("n")).where(F.col("n") >= BLOCK // 2).select("region", "root", F.col("root").alias("known"))
    ringed = members.join(size, ["region", "root"], "left").withColumn("ring", F.floor(F.col("away") / (1 - percent / 100 + 1e-9)))
    cell = ["region", "known", "ring"]
    counts = ringed.groupBy(cell).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    same = F.lit(True)
    for c in cell:
        same = same & F.col(f"m.{c}").eqNullSafe(F.col(f"c.{c}"))
    placed = ringed.alias("m").join(counts.alias("c"), same).select("m.point", "m.region", F.struct("m.known", "m.ring", F.pmod(F.xxhash64("m.point"), "c.blocks").alias("i")).alias("block"))
    placed = cut_lineage(placed, "blocks")
    blocks = placed.select("region", "block").distinct()
    one, two = blocks.select("region", F.col("block").alias("x")), blocks.select("region", F.col("block").alias("y"))
    pairs = one.join(two, "region").where("x <= y and abs(x.ring - y.ring) <= 1 and not coalesce(x.known = y.known, false)")
    sides = pairs.select("region", "x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    # Written first, so that its size is known and a small one is sent to the texts.
    rows = cut_lineage(placed.join(sides, ["region", "block"]).select("region", "x", "y", "point"), "sides").join(texts, "point")
    return rows.groupBy("region", "x", "y").applyInArrow(lambda t: _connected(t, percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of docs: the size of its
    set of 5-word shingles, and the smallest doc_id that it is linked with,
    directly or through others. Two documents are linked if their sets'
    intersection is at least `percent` % of their union.

    Words are split at ASCII white space and A-Z lower-cased. A text of fewer
    than five words is one shingle. Null texts and those without words have no
    shingles and stay alone. Repeated rows come back as often as given. Other
    columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.xxhash64("text").alias("hash")).alias("key"), "text")
    seen = cut_lineage(map_batches(docs, _points, "doc_id long, key struct<id:long,hash:long>, point long, n_shingles long, h long, n long"), "points")
    points = seen.where("h is null").select("doc_id", "key", "point", "n_shingles")
    firsts = _first_shingles(docs.select("text"), seen.where("h is not null").select("h", "n"), percent).repartition("h").sortWithinPartitions("h", "point")
    regions = cut_lineage(map_batches(firsts, _regions, "h long, point long, pivot long, rank long"), "regions")

    # Sets can only be close if their sizes are.
    stands = points.where("n_shingles > 0").groupBy("point").agg(F.min("key").alias("key"), F.min("n_shingles").alias("n")).join(regions.select("point").distinct(), "point", "left_semi")
    stands = cut_lineage(stands, "stands")

    def of_like_size(pairs: DataFrame) -> DataFrame:
        """pairs (a, b, shared, pivot) that can be close by their sizes and the
        first shingles that they share (null: not known)."""
        one, two = (stands.select(F.col("point").alias(c), F.col("n").alias(f"{c}_n")) for c in ("a", "b"))
        near = F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent
        needed = F.least(F.lit(SHARED), F.ceil(F.greatest("a_n", "b_n") * percent / 100))
        return cut_lineage(pairs.join(one, "a").join(two, "b").where(near & (F.col("shared").isNull() | (F.col("shared") >= needed))).select("a", "b", "pivot"), "pairs")

    # All pairs of small regions, and those with the pivot of large ones. What two
    # documents share in large regions isn't counted, but those compare them anyway.
    large = regions.where(F.col("rank") == SMALL).select("h")
    small = regions.join(large, "h", "left_anti").select("h", "point", "rank")
    within = small.join(small.select("h", F.col("point").alias("b"), F.col("rank").alias("b_rank")), "h").where("rank > b_rank")
    within = of_like_size(within.groupBy(F.col("point").alias("a"), "b").agg(F.count("*").alias("shared"), F.min("b_rank").alias("b_rank")).select("a", "b", "shared", (F.col("b_rank") == 0).alias("pivot")))
    around = regions.where("rank > 0").join(large, "h", "left_semi").select(F.col("point").alias("a"), F.col("pivot").alias("b")).distinct()
    around = of_like_size(around.select("a", "b", F.lit(None).cast("long").alias("shared"), F.lit(True).alias("pivot")))
    first = within.where("pivot").select("a", "b").unionByName(around.select("a", "b")).distinct()
    later = within.where("not pivot").select("a", "b")
    members = cut_lineage(regions.join(large, "h", "left_semi").select("point", "pivot").distinct(), "members")

    # One document stands for all with its set. Its sketch tells which pairs can be
    # close, and only their texts leave the documents' own tasks.
    rows = docs.select("key", "text")

    def standing_for(points: DataFrame) -> tuple[DataFrame, DataFrame]:
        chosen = cut_lineage(stands.join(points.distinct(), "point", "left_semi").select("key", "point"), "stands")
        blocks = filter_size(chosen.count())
        return chosen, possible(rows, "key", bloom_filter(chosen, "key", blocks), blocks)

    ends = F.explode(F.array("a", "b")).alias("point")
    chosen, wanted = standing_for(first.unionByName(later).select(ends))
    sketches = map_batches(wanted, _sketches, "key struct<id:long,hash:long>, sketch binary").join(chosen, "key")
    sketches = cut_lineage(sketches.select("point", "sketch").dropDuplicates(["point"]), "sketches")
    first, later = _maybe_close(first, sketches, percent), _maybe_close(later, sketches, percent)
    chosen, wanted = standing_for(first.unionByName(later).select(ends).unionByName(members.select("point")))
    texts = cut_lineage(wanted.join(chosen, "key").select("point", "text"), "texts", compression="zstd")

    # First every point against the pivot of its regions.
    close = F.col("shared") * 100 >= F.col("total") * percent
    links = _distances(first, texts).where(close).select("a", "b")

    # Then the others of small regions, unless they are in one group by now.
    groups = components(links)
    for c in ("a", "b"):
        later = later.join(groups.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")), c, "left")
    later = later.where("not coalesce(a_root = b_root, false)").select("a", "b").join(first, ["a", "b"], "left_anti")
    more = _distances(later, texts).where(close).select("a", "b")

    # Large regions are joined if they share a pivot or point, and measured from a centre.
    joined = components(members.select(F.col("pivot").alias("a"), F.col("point").alias("b")))
    members = members.select("point").distinct().join(joined.select(F.col("node").alias("point"), F.col("root").alias("region")), "point")
    degree = links.unionByName(more).select(F.explode(F.array("a", "b")).alias("point")).groupBy("point").agg(F.count("*").alias("n"))
    centre = members.join(degree, "point", "left").groupBy("region").agg(F.max(F.struct(F.coalesce("n", F.lit(0)), "point"))["point"].alias("centre"))
    members = cut_lineage(members.join(centre, "region"), "members")
    far = _distances(members.select(F.col("point").alias("a"), F.col("centre").alias("b")), texts)
    groups = components(as_links(groups).unionByName(more).unionByName(far.where(close).select("a", "b")))

    # Last, what can be close by its distance from there.
    away = far.select(F.col("a").alias("point"), F.col("b").alias("centre"), (1 - F.col("shared") / F.col("total")).alias("away"))
    members = cut_lineage(_open(members.join(away, ["point", "centre"]).select("region", "point", "away"), groups, "region"), "open")
    groups = components(as_links(groups).unionByName(_join_rings(members, texts, percent)))

    rooted = points.join(groups.withColumnRenamed("node", "point"), "point", "left").withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "point")))
    least = rooted.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
