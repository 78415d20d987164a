"""Packing tokenised documents into fixed-length training sequences.

All documents form one long stream of tokens that is cut every `length`
tokens. Where a document lies in the stream follows from two passes: the
first tokenises, writes the tokens and numbers them inside each partition;
prefix sums over the partitions' totals then give every partition its place,
and the second pass cuts. No task sees more than its own rows, and only one
number for each partition is gathered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorlake.llm.byte_bpe import load_bpe
from mirrorlake.llm.tasks import batch, map_batches
from mirrorlake.llm.words import slices
from mirrorlake.session import cut_lineage

_CACHED_PIECES = 400_000
#: Longer pieces are rare and would fill the memory of a task.
_CACHED_CHARS = 100


class _Pieces(dict):
    """Token bytes (little-endian, 32 bits each) of text pieces that start at
    a space. Natural text repeats its words, so most are looked up. A piece
    with white space at an edge has no entry of its own, as its tokens depend
    on the next piece."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str):
        if len(self) >= _CACHED_PIECES:
            self.clear()
        alone = not piece or piece[0].isspace() or piece[-1].isspace()
        out = None if alone else self.encode(" " + piece)
        if len(piece) <= _CACHED_CHARS:
            self[piece] = out
        return out


@lru_cache(maxsize=2)
def _encoder(definition: str):
    """A function from text to token bytes, from the JSON of a byte-level BPE
    tokenizer whose ids follow its merge order."""
    coder = load_bpe(definition)

    def plain(text: str) -> bytes:
        return np.asarray(coder.encode(text), np.uint32).tobytes()

    pieces = _Pieces(plain)

    def encode(text: str) -> bytes:
        head, *rest = text.split(" ")
        if rest and (not head or head[-1].isspace()):
            return plain(text)
        try:
            return plain(head) + b"".join([pieces[p] for p in rest])
        except TypeError:  # a piece without an entry of its own
            return plain(text)

    return encode


def tokenise(docs: DataFrame, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every document as (id, part, at, tokens): `tokens` are
    little-endian 32-bit ids with `end_id` behind them, `at` is their offset in
    partition `part`. A null text counts as empty. `tokenizer` is the path of
    a byte-level BPE file that the driver can read."""
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.uint32(end_id).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(definition.value)
        part, at = TaskContext.get().partitionId(), 0
        for b in slices(batches):
            tokens = [encode(t or "") + end for t in b.column("text").to_pylist()]
            ends = at + np.cumsum([len(t) // 4 for t in tokens], dtype=np.int64)
            yield batch(doc_id=b.column("doc_id"), part=np.full(len(tokens), part), at=np.concatenate([[at], ends[:-1]]), tokens=pa.array(tokens, pa.binary()))
            at = int(ends[-1])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, run, "doc_id long, part long, at long, tokens binary")


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of a document in a training sequence:
    doc_id, start (tokens of the document before the piece), length, tokens
    (little-endian 32-bit ids), doc_tokens, sequence_id, offset in the sequence.

    Every token of every document, and the `end_id` behind it, is in exactly
    one piece. All sequences are full but the last. Repeated rows are packed
    once each, other columns are left out, and an empty table gives no rows.
    """
    table = cut_lineage(tokenise(docs, tokenizer, end_id, id_col, text_col), "tokens", compression="zstd")
    size = F.expr("length(tokens) div 4")
    totals = table.groupBy("part").agg(F.sum(size).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    # One row for each partition of the input, so the size of this side is bounded.
    placed = table.join(F.broadcast(bases), "part").select("doc_id", "tokens", (F.col("base") + F.col("at")).alias("from"), size.alias("doc_tokens"))
    cut = F.expr(f"""transform(sequence(`from` div {length}, (`from` + doc_tokens - 1) div {length}), s -> named_struct(
        'sequence_id', s,
        'first', greatest(`from`, s * {length}),
        'last', least(`from` + doc_tokens, (s + 1) * {length})))""")
    pieces = F.transform(cut, lambda p: F.struct(
        (p["first"] - F.col("from")).alias("start"),
        (p["last"] - p["first"]).alias("length"),
        F.substring("tokens", (4 * (p["first"] - F.col("from")) + 1).cast("int"), (4 * (p["last"] - p["first"])).cast("int")).alias("tokens"),
        p["sequence_id"].alias("sequence_id"),
        (p["first"] - p["sequence_id"] * length).alias("offset"),
    ))
    out = placed.select("doc_id", "doc_tokens", F.explode(pieces).alias("p"))
    return out.select("doc_id", "p.start", "p.length", "p.tokens", "doc_tokens", "p.sequence_id", "p.offset")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
