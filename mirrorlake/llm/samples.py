"""Samples of labelled documents to train on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters in each passage of an excerpt.
PASSAGE = 4000


def excerpt(text: Column | str, max_chars: int) -> Column:
    """A text of up to `max_chars` characters as it is; of a longer one,
    passages spread evenly from its start to its end, one a line."""
    n = max(2, max_chars // PASSAGE)
    width = max(1, max_chars // n - 1)
    text = F.col(text) if isinstance(text, str) else text
    starts = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.floor(i * (F.length(text) - width) / (n - 1)).cast("int") + 1)
    return F.when(F.length(text) <= max_chars, text).otherwise(F.array_join(F.transform(starts, lambda at: F.substring(text, at, F.lit(width))), "\n"))


def labelled_texts(docs: DataFrame, known: DataFrame, max_docs: int, max_bytes: int, max_chars: int) -> tuple[list[str], list[int]]:
    """Texts and qualities of documents of every length. `known` has doc_id and
    quality, 0 or 1. Of each quality at most `max_docs` documents are chosen by a
    hash of doc_id, and `max_bytes` of text; one document gives an `excerpt` of
    `max_chars` at most."""
    texts, labels = [], []
    for quality in (0, 1):
        chosen = known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs).select("doc_id")
        rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", excerpt("text", max_chars).alias("text"))
        size = 0
        for r in rows.orderBy(F.xxhash64("doc_id"), "doc_id").toLocalIterator():
            size += len(r.text)
            if size > max_bytes:
                break
            texts.append(r.text)
            labels.append(quality)
    return texts, labels
