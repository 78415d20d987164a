"""Which tokens of two tokenizers cover the same text.

One tokenizer is a byte-level BPE, the other a SentencePiece model that puts a
space before the text, so both are given the text with that space. Their
tokens are aligned by byte offsets: the ends of each side's tokens go into a
dictionary from end to token, the ends that both have cut the tokens into
groups, and inside a group every two tokens that overlap are linked.

Neither tokenizer has a token with a space behind another character, so both
always break at a single space between two words. Text is therefore aligned
word by word, and each word only once for a block of documents.

How often two ids are linked is counted over the whole corpus. A block keeps
its own list of id pairs, and its documents refer to places in it. Blocks'
lists are added up, and the sums go back to the blocks that asked, so common
pairs travel once for each block and not once for each document.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlake.llm.byte_bpe import load_bpe
from mirrorlake.llm.tasks import batch, map_batches
from mirrorlake.llm.words import slices
from mirrorlake.session import cut_lineage, ship_package

#: Words that a block of documents has at most, and bytes of text.
BLOCK_WORDS = 600_000
BLOCK_BYTES = 64 << 20
_BREAK = re.compile(r"(?<=\S) (?=\S)")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
_COUNTED = "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<int>, times array<int>, ids array<long>, docs array<long>"
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two token lists by the byte offsets at which their tokens end.

    Returns, for each group, how many tokens of either list lie up to its end,
    and, for each link, the places of its two tokens. Both lists end together."""
    a_at, b_at = (dict(zip(e.tolist(), range(1, len(e) + 1), strict=True)) for e in (a_ends, b_ends))
    common = sorted(a_at.keys() & b_at.keys())
    cuts = [np.fromiter(map(at.__getitem__, common), np.int64, len(common)) for at in (a_at, b_at)]
    ends = _all_ends(a_ends, b_ends)
    return *cuts, np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)


def _all_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Ends of either side in order. Between two neighbours, one token of each side lies."""
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    return ends[np.append(ends[1:] != ends[:-1], True)]


class Tokenizers:
    """Both tokenizers, from what their files hold."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece

        self.bpe = load_bpe(definition, special=False)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        texts = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        self.piece_bytes: list[bytes] = [bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(t)) else t.replace("▁", " ").encode() for t in texts]
        self.names = list(map(str, range(max(len(texts), max(self.bpe.token_bytes) + 1))))
        self.sizes = [np.zeros(len(self.names), np.int64) for _ in range(2)]
        for i, token in self.bpe.token_bytes.items():
            self.sizes[0][i] = len(token)
        self.sizes[1][: len(texts)] = list(map(len, self.piece_bytes))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of both sides and where they end; None if the pieces don't spell the
        text with a space before it (a byte-level BPE always does)."""
        spaced = " " + text
        a, b = self.bpe.encode(spaced), self.pieces.encode(text)
        if b"".join(map(self.piece_bytes.__getitem__, b)) != spaced.encode():
            return None
        ids = np.array(a, np.int64), np.array(b, np.int64)
        return *ids, *(np.cumsum(sizes[i]) for sizes, i in zip(self.sizes, ids, strict=True))


class Words:
    """The words of a block of documents, each with a number: how its tokens are
    grouped (as text), numbers of tokens and groups, and its links as numbers of
    id pairs."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.at: dict[str, int | None] = {}  # -1: tokens don't spell it; None: not to be cut off here
        self.edges: dict[str, int] = {}  # with white space at an edge
        self.groups: list[str] = []
        self.sizes, self.links, self.ends = array("i"), array("i"), array("q", [0])
        self.pairs: dict[int, int] = {}

    def __len__(self) -> int:
        return len(self.at) + len(self.edges)

    def _add(self, words: list[str], at: dict[str, int | None]) -> None:
        """Align words that can stand side by side, all at once."""
        coded = self.tokenizers.encode(" ".join(words)) if words else None
        if coded is None:
            if len(words) > 1:
                for w in words:
                    self._add([w], at)
            elif words:
                at[words[0]] = -1
            return
        a, b, a_ends, b_ends = coded
        a_cuts, b_cuts, one, two = align(a_ends, b_ends)
        names = [list(map(self.tokenizers.names.__getitem__, ids.tolist())) for ids in (a, b)]
        sides = [[of[i] if j - i == 1 else ",".join(of[i:j]) for i, j in itertools.pairwise([0, *cuts.tolist()])] for of, cuts in zip(names, (a_cuts, b_cuts), strict=True)]
        groups = [f"{x}|{y}" for x, y in zip(*sides, strict=True)]
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        to_group = np.searchsorted(a_ends[a_cuts - 1], ends, "right")
        to_link = np.searchsorted(_all_ends(a_ends, b_ends), ends, "right")
        sizes = [np.diff(np.searchsorted(e, ends, "right"), prepend=0) for e in (a_ends, b_ends)]
        self.sizes.extend(np.stack([*sizes, np.diff(to_group, prepend=0)], axis=1).ravel().tolist())
        self.ends.extend((to_link + len(self.links)).tolist())
        known = self.pairs
        pairs, which = np.unique(a[one] << 32 | b[two], return_inverse=True)
        self.links.frombytes(np.array([known.setdefault(p, len(known)) for p in pairs.tolist()], np.int32)[which].tobytes())
        first = 0
        for w, last in zip(words, to_group.tolist(), strict=True):
            at[w] = len(self.groups)
            self.groups.append(";".join(groups[first:last]))
            first = last

    def number(self, texts: list[str | None]) -> list[list[int]]:
        """Numbers of each text's words in order; none if it can't be aligned."""
        split = [t.split(" ") if t else [] for t in texts]
        new = set().union(*split).difference(self.at)
        whole = {w for w in new if w and not w[0].isspace() and not w[-1].isspace()}
        self.at.update(dict.fromkeys(new - whole))
        odd = sorted(w for w in whole if "▁" in w)  # the sign for a space in one vocabulary
        self._add(sorted(whole.difference(odd)), self.at)
        for w in odd:
            self._add([w], self.at)
        out = []
        for text, words in zip(texts, split, strict=True):
            found = list(map(self.at.__getitem__, words))
            if None in found:
                found = [self._between_breaks(w) for w in _BREAK.split(text)]
            out.append([] if -1 in found else found)
        return out

    def _between_breaks(self, word: str) -> int:
        at = self.at if self.at.get(word) is not None else self.edges
        if word not in at:
            self._add([word], at)
        return at[word]


def _word_maker(docs: DataFrame, bpe_file: str, piece_file: str) -> Callable[[], Words]:
    """A function for tasks that makes an empty list of words."""
    with open(bpe_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    made: list[Tokenizers] = []

    def make() -> Words:
        if not made:
            made.append(Tokenizers(*files.value))
        return Words(made[0])

    return make


def align_tokens(docs: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """(doc_id, groups) for every row of docs (doc_id, text): groups of token ids
    that cover the same bytes, in order, like `a1,a2|b1;a3|b2,b3`.

    Null and empty texts, and those that a tokenizer changes, have an empty text
    as groups. Other columns are left out. Both files are read on the driver.
    """
    make = _word_maker(docs, bpe_file, piece_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = make()
        for b in slices(batches):
            groups = [";".join([words.groups[i] for i in found]) for found in words.number(b.column("text").to_pylist())]
            yield batch(doc_id=b.column("doc_id"), groups=pa.array(groups, pa.string()))
            if len(words) > BLOCK_WORDS:
                words = make()

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, groups string")


def _counted(make: Callable[[], Words]):
    """A row for each document, and behind those of a block one with its id pairs."""
    schema = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
                        ("pairs", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())), ("ids", pa.list_(pa.int64())), ("docs", pa.list_(pa.int64()))])

    def rows(b: pa.RecordBatch, words: Words, block: int) -> tuple[pa.RecordBatch, np.ndarray]:
        found = words.number(b.column("text").to_pylist())
        digests = [hashlib.sha256(";".join([words.groups[i] for i in w]).encode()).hexdigest() if w else "" for w in found]
        owner = np.repeat(np.arange(len(found)), [len(w) for w in found])
        at = np.fromiter((i for w in found for i in w), np.int64, len(owner))
        sizes, ends = np.array(words.sizes).reshape(-1, 3), np.array(words.ends)
        n_links = ends[at + 1] - ends[at] if len(at) else at
        totals = [np.bincount(owner, c, len(found)).astype(np.int64) for c in (*(sizes[at].T if len(at) else [at] * 3), n_links)]
        skip = np.repeat(ends[at] - np.cumsum(n_links) + n_links, n_links)
        links = np.array(words.links, np.int64)[np.arange(len(skip)) + skip]
        width = max(len(words.pairs), 1)
        cells, times = np.unique(np.repeat(owner, n_links) * width + links, return_counts=True)
        offsets = pa.array(np.searchsorted(cells, np.arange(len(found) + 1) * width).astype(np.int32))
        pairs = cells % width
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (pairs, times)]
        none = pa.nulls(len(found), pa.list_(pa.int64()))
        columns = [pa.array(np.full(len(found), block)), b.column("doc_id"), *map(pa.array, totals), pa.array(digests, pa.string()), *lists, none, none]
        return pa.RecordBatch.from_arrays(columns, schema=schema), np.bincount(pairs, minlength=width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, words, docs, size = TaskContext.get().partitionId() << 32, make(), np.zeros(0, np.int64), 0

        def closing() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"block": block, "ids": list(words.pairs), "docs": docs[: len(words.pairs)].tolist()}], schema)

        for b in slices(batches):
            out, more = rows(b, words, block)
            yield out
            more[: len(docs)] += docs
            docs, size = more, size + b.column("text").nbytes
            if len(words) > BLOCK_WORDS or size > BLOCK_BYTES:
                yield closing()
                block, words, docs, size = block + 1, make(), np.zeros(0, np.int64), 0
        if size:
            yield closing()

    return run


def _looked_up(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of a block with what the corpus says about their links."""
    at = counts["at"].to_numpy()
    table = np.zeros((2, at.max(initial=-1) + 1), np.int64)
    table[:, at] = counts["n"].to_numpy(), counts["best"].to_numpy()
    pairs, times = (docs[c].combine_chunks() for c in ("pairs", "times"))
    owner = np.repeat(np.arange(len(docs)), pairs.value_lengths().to_numpy(zero_copy_only=False))
    found = table[:, pairs.flatten().to_numpy()] * times.flatten().to_numpy() if len(owner) else np.zeros((2, 0), np.int64)
    sums = np.zeros((2, len(docs)), np.int64)
    for s, f in zip(sums, found, strict=True):
        np.add.at(s, owner, f)
    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return kept.append_column("n_best", pa.array(sums[1])).append_column("count_sum", pa.array(sums[0])).append_column("groups_sha256", docs["groups_sha256"])


def link_counts(docs: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """How the tokens of every document are linked, and how usual these links
    are: doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose two ids
    are linked in as many documents as the first id with any other), count_sum
    (documents with these two ids linked, added up over the links) and
    groups_sha256, a digest of what `align_tokens` returns.

    Texts without groups there have 0 in all columns and an empty digest.
    Repeated rows count each time, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    table = cut_lineage(map_batches(rows, _counted(_word_maker(docs, bpe_file, piece_file)), _COUNTED), "links", compression="zstd")

    asked = table.where("ids is not null").select("block", F.posexplode(F.arrays_zip("ids", "docs")).alias("at", "p")).select("block", "at", "p.ids", "p.docs")
    counts = asked.groupBy("ids").agg(F.sum("docs").alias("n"))
    first = F.shiftright("ids", 32).alias("a")
    most = counts.groupBy(first).agg(F.max("n").alias("most"))
    judged = counts.withColumn("a", first).join(most, "a").select("ids", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    answers = asked.select("block", "at", "ids").join(judged, "ids").select(F.col("block").alias("asker"), "at", "n", "best")
    kept = table.where("ids is null").drop("ids", "docs")
    return kept.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(_looked_up, _RESULT)


def default_tokenizers() -> tuple[str, str]:
    """The two files in the folder that TOKENIZER_DIR names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
