"""A quality classifier for texts: a small convolutional network over bytes.

A text is cut into chunks that overlap by a filter's width, so every run of
bytes is seen. Learned filters slide over each chunk, the strongest response
of each filter is kept, and a hidden layer turns these into chunk features.
Their maxima over all chunks of the text give one probability. Training and
scoring are numpy; Spark tasks score whole columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from mirrorlake.llm.samples import labelled_texts
from mirrorlake.llm.tasks import map_batches
from mirrorlake.llm.words import slices, text_bytes

WIDTH, STRIDE, EMBEDDING, FILTERS, HIDDEN = 8, 2, 6, 24, 16
CHUNK = 1024
#: Training reads so many documents of each label at most, and so many bytes of their texts.
TRAINING_DOCS = 1500
TRAINING_BYTES = 2 << 20
#: Passes over the training texts, and the least number of steps they take together.
EPOCHS, MIN_STEPS = 12, 180
#: Longer documents are trained on in passages of so many characters together.
TRAINING_CHARS = 100_000
_TOGETHER = 64


@dataclass
class Network:
    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.embed, self.filters, self.bias, self.hidden, self.hidden_bias, self.out]


def new_network(seed: int = 7) -> Network:
    r = np.random.default_rng(seed)
    draw = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    return Network(draw(256, EMBEDDING) * 8, draw(WIDTH * EMBEDDING, FILTERS), np.zeros(FILTERS, np.float32),
                   draw(FILTERS, HIDDEN), np.zeros(HIDDEN, np.float32), np.append(draw(HIDDEN), np.float32(0)))


def cut_chunks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of all texts, filled up with zero bytes, and each one's text.
    An empty text is one chunk of zeros."""
    step = CHUNK - WIDTH + STRIDE
    sizes = np.diff(bounds)
    n = np.maximum(1, -(-(sizes - WIDTH + STRIDE) // step))
    owner = np.repeat(np.arange(len(n)), n)
    at = (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * step
    padded = np.append(data, np.zeros(CHUNK, np.uint8))
    start = bounds[owner] + at
    chunks = padded[np.minimum(start[:, None] + np.arange(CHUNK), len(padded) - 1)]
    chunks[np.arange(CHUNK) >= (sizes[owner] - at)[:, None]] = 0
    return chunks, owner


def _views(net: Network, chunks: np.ndarray) -> np.ndarray:
    """What the filters see at each position: (chunks, positions, inputs)."""
    seen = sliding_window_view(net.embed[chunks].reshape(len(chunks), -1), WIDTH * EMBEDDING, axis=1)
    return seen[:, :: STRIDE * EMBEDDING]


def _respond(net: Network, chunks: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each filter's strongest response in each chunk, and where."""
    most, where = np.empty((len(chunks), FILTERS), np.float32), np.empty((len(chunks), FILTERS), np.int64) if places else None
    for i in range(0, len(chunks), _TOGETHER):
        part = _views(net, chunks[i : i + _TOGETHER])
        found = (np.ascontiguousarray(part).reshape(-1, WIDTH * EMBEDDING) @ net.filters).reshape(*part.shape[:2], FILTERS)
        most[i : i + _TOGETHER] = found.max(axis=1)
        if places:
            where[i : i + _TOGETHER] = found.argmax(axis=1)
    return most, where


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def probabilities(net: Network, texts: pa.Array) -> np.ndarray:
    """For each text, how likely its label is 1."""
    data, bounds = text_bytes(texts)
    chunks, owner = cut_chunks(data, bounds)
    if not len(owner):
        return np.zeros(0)
    pooled = np.tanh(_respond(net, chunks)[0] + net.bias)
    features = np.tanh(pooled @ net.hidden + net.hidden_bias)
    first = np.searchsorted(owner, np.arange(len(bounds) - 1))
    return _sigmoid(np.maximum.reduceat(features, first) @ net.out[:-1] + net.out[-1]).astype(float)


def train(texts: list[str], labels: list[int], rate: float = 0.01, seed: int = 7) -> Network:
    """Adam on the log loss, both labels weighted alike. Few texts are passed over
    more often than `EPOCHS` times, until there were `MIN_STEPS` steps."""
    net, r = new_network(seed), np.random.default_rng(seed)
    y = np.asarray(labels, np.float32)
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())) * len(y)
    chunks, owner = cut_chunks(*text_bytes(pa.array(texts, pa.string())))
    first = np.searchsorted(owner, np.arange(len(y) + 1))
    means, squares, step = [np.zeros_like(p) for p in net.parts()], [np.zeros_like(p) for p in net.parts()], 0
    groups = max(1, len(y) // 32)
    epochs = max(EPOCHS, -(-MIN_STEPS // groups))
    for epoch in range(epochs):
        for rows in np.array_split(r.permutation(len(y)), groups):
            mine = np.concatenate([np.arange(first[i], first[i + 1]) for i in rows])
            starts = np.cumsum([0, *(first[rows + 1] - first[rows])[:-1]])
            seen = chunks[mine]
            most, where = _respond(net, seen, places=True)
            pooled = np.tanh(most + net.bias)
            features = np.tanh(pooled @ net.hidden + net.hidden_bias)
            best = np.stack([s + features[s:e].argmax(axis=0) for s, e in zip(starts, [*starts[1:], len(mine)], strict=True)])
            top = features[best, np.arange(HIDDEN)]
            miss = ((_sigmoid(top @ net.out[:-1] + net.out[-1]) - y[rows]) * weight[rows] / len(rows)).astype(np.float32)
            d_out = np.append(miss @ top, miss.sum())
            d_features = np.zeros_like(features)
            np.add.at(d_features, (best, np.arange(HIDDEN)), miss[:, None] * net.out[:-1] * (1 - top**2))
            d_pooled = (d_features @ net.hidden.T) * (1 - pooled**2)
            d_filters, d_embed = np.zeros_like(net.filters), np.zeros_like(net.embed)
            at = where * STRIDE
            for f in range(FILTERS):
                run = seen[np.arange(len(mine))[:, None], at[:, f, None] + np.arange(WIDTH)]
                d_filters[:, f] = d_pooled[:, f] @ net.embed[run].reshape(len(mine), -1)
                np.add.at(d_embed, run, d_pooled[:, f, None, None] * net.filters[:, f].reshape(WIDTH, EMBEDDING))
            step += 1
            grads = [d_embed, d_filters, d_pooled.sum(axis=0), pooled.T @ d_features, d_features.sum(axis=0), d_out]
            for p, m, v, g in zip(net.parts(), means, squares, grads, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= (rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


def is_held_out(doc_id: Column | str) -> Column:
    """A fifth of all documents, by a checksum of doc_id, is never trained on."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS, max_bytes: int = TRAINING_BYTES, max_chars: int = TRAINING_CHARS) -> Network:
    """Train on labelled documents that aren't held out: of each label at most
    `max_docs`, chosen by a hash of doc_id, and `max_bytes` of text. A document
    of more than `max_chars` characters gives so many, in passages spread over
    all of it. Without both labels the network is untrained, and scores mean
    nothing."""
    known = labels.where("quality in (0, 1)").where(~is_held_out("doc_id")).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    texts, targets = labelled_texts(docs.where("text is not null"), known, max_docs, max_bytes, max_chars)
    return train(texts, targets) if len(set(targets)) == 2 else new_network()


def score(docs: DataFrame, net: Network) -> DataFrame:
    """docs with column `score`, from 0 to 1: how likely the whole text has
    quality 1. Only `text` is read. Null and empty texts get the score of no
    bytes, repeated rows equal scores, and a column of docs with that name is
    replaced."""
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, limit=1 << 20):
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(probabilities(net, b.column("text")))], [*b.schema.names, "score"])

    return map_batches(docs, run, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
