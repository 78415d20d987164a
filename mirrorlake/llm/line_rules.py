"""Quality rules for documents, judged line by line.

A linear-chain conditional random field labels each line of a text as content
or boilerplate: a line's own features speak for one label, and neighbouring
lines tend to share theirs. Viterbi decoding finds the best sequence, and a
document stays if enough of its characters are in content lines. A few base
rules on counts of words and repeats come first.

The field is trained on documents with quality labels, whose lines all take
their document's label; single wrong ones are outvoted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from mirrorlake.llm.samples import labelled_texts
from mirrorlake.llm.tasks import map_batches
from mirrorlake.llm.words import Words, cover, mix, slices, span_hashes, split_words, whole_windows, window_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT = 0.5
#: Labelled documents that training reads, at most, and text bytes of each class.
TRAINING_DOCS = 3000
TRAINING_BYTES = 6 << 20
#: Longer documents are trained on in passages of so many characters together.
TRAINING_CHARS = 100_000

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_MARKS = np.zeros(256, bool)
_MARKS[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True
_CODE_POINT = np.ones(256, bool)
_CODE_POINT[0x80:0xC0] = False

#: Upper edges of the buckets that each share of a line falls into.
_SHARES = np.array([0.12, 0.2, 0.35, 0.6])


@dataclass
class Lines:
    """Lines with a word, in order. owner: their text; size: bytes;
    features: index of each feature that holds, a fixed number by line."""

    owner: np.ndarray
    size: np.ndarray
    same_as_earlier: np.ndarray
    features: np.ndarray


N_KINDS = 5
N_FEATURES = N_KINDS * (len(_SHARES) + 1)


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[ends] - total[starts]


def _seen_before(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return out


def split_lines(data: np.ndarray, words: Words) -> Lines:
    """Lines end at a newline; those without a word are left out."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([words.bounds[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    newline = data[ends - 1] == 0x0A if len(ends) else np.zeros(0, bool)
    ends = ends - newline
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    some = last > first
    starts, ends, first, last = starts[some], ends[some], first[some], last[some]
    owner = np.searchsorted(words.bounds, starts, "right") - 1
    size, n_words = ends - starts, last - first
    keys = span_hashes(data, starts, ends) ^ mix(owner.astype(np.uint64))
    again = np.concatenate([[False], words.hashes[1:] == words.hashes[:-1]])[: len(words.hashes)]
    shares = [
        _sums(_MARKS[data], starts, ends) / (size + 10),
        _sums(_UPPER[data], starts, ends) / (_sums(_LETTER[data], starts, ends) + 10),
        _sums(_DIGIT[data], starts, ends) / (size + 10),
        _sums(again, first, last) / n_words,
        _sums(words.ends - words.starts == 1, first, last) / n_words,
    ]
    kinds = [np.searchsorted(_SHARES, s) for s in shares]
    features = np.stack([k + i * (len(_SHARES) + 1) for i, k in enumerate(kinds)], axis=1) if len(starts) else np.zeros((0, N_KINDS), np.int64)
    return Lines(owner, size, _seen_before(keys), features)


@dataclass
class Chain:
    """A field over two labels, 0 boilerplate and 1 content: score of each
    feature for each label, and of each label behind another."""

    emit: np.ndarray
    step: np.ndarray

    def content(self, lines: Lines) -> np.ndarray:
        """Viterbi: whether each line is content in its text's best labelling.
        All texts move on together, a line at a time, the long ones alone."""
        scores = self.emit[lines.features].sum(axis=1)
        n = len(scores)
        if not n:
            return np.zeros(0, bool)
        gain = scores[:, 1] - scores[:, 0]
        new = np.concatenate([[True], lines.owner[1:] != lines.owner[:-1]]).tolist()
        (s00, s01), (s10, s11) = self.step.tolist()
        from_0, from_1, lead = [0] * n, [0] * n, 0.0
        leads = [0.0] * n
        # `lead` is how far the best path to content is ahead of that to boilerplate.
        for i, g in enumerate(gain.tolist()):
            if new[i]:
                lead = g
            else:
                to_0, to_1 = lead + s10 - s00, lead + s11 - s01
                from_0[i], from_1[i] = to_0 > 0, to_1 > 0
                lead = g + max(to_1, 0) + s01 - max(to_0, 0) - s00
            leads[i] = lead
        out, label = [False] * n, 0
        for i in range(n - 1, -1, -1):
            if i == n - 1 or new[i + 1]:
                label = leads[i] > 0
            out[i] = bool(label)
            label = from_1[i] if label else from_0[i]
        return np.array(out)


def _lines_of(texts: list[str]) -> Lines:
    """The lines of many texts, read some at a time to save memory."""
    parts, first = [], 0
    for b in slices([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])], limit=1 << 20):
        words = split_words(b.column("text"))
        lines = split_lines(words.data, words)
        lines.owner = lines.owner + first
        parts.append(lines)
        first += b.num_rows
    return Lines(*(np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(Lines))) if parts else split_lines(np.zeros(0, np.uint8), split_words(pa.array([], pa.string())))


def train_chain(texts: list[str], good: list[bool], epochs: int = 60) -> Chain:
    """Fit by gradient ascent on the likelihood of the line labels; forward and
    backward sums run over all texts at once, a line at a time. Lines weigh as
    much as they are long, and both labels the same in all."""
    lines = _lines_of(texts)
    emit, step = np.zeros((N_FEATURES, 2)), np.zeros((2, 2))
    if not len(lines.owner):
        return Chain(emit, step)
    label = np.asarray(good, np.int64)[lines.owner]
    first = np.searchsorted(lines.owner, np.arange(len(texts)))
    count = np.bincount(lines.owner, minlength=len(texts))
    weight = lines.size * np.where(label == 1, 0.5 / max(1, lines.size[label == 1].sum()), 0.5 / max(1, lines.size[label == 0].sum()))
    longest = int(count.max())
    order = np.argsort(-count, kind="stable")
    first, active = first[order], [int(np.searchsorted(-count[order], -k, "left")) for k in range(longest + 1)]
    moment = [np.zeros_like(emit), np.zeros_like(step)]
    for _ in range(epochs):
        score = emit[lines.features].sum(axis=1)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        for k in range(longest):
            at = first[: active[k]]
            ahead[at + k] = score[at + k]
            if k:
                ahead[at + k] += np.logaddexp.reduce(ahead[at + k - 1][:, :, None] + step, axis=1)
        for k in range(longest - 2, -1, -1):
            at = first[: active[k + 1]]
            behind[at + k] = np.logaddexp.reduce(step + (score[at + k + 1] + behind[at + k + 1])[:, None, :], axis=2)
        belief = ahead + behind
        belief = np.exp(belief - np.logaddexp.reduce(belief, axis=1)[:, None])
        miss = (np.eye(2)[label] - belief) * weight[:, None]
        up = np.zeros_like(emit)
        for k in range(N_KINDS):
            np.add.at(up, lines.features[:, k], miss)
        inner = np.flatnonzero(lines.owner[1:] == lines.owner[:-1])
        pair = ahead[inner][:, :, None] + step + (score[inner + 1] + behind[inner + 1])[:, None, :]
        pair = np.exp(pair - np.logaddexp.reduce(pair.reshape(-1, 4), axis=1)[:, None, None]) if len(inner) else np.zeros((0, 2, 2))
        seen = np.zeros((len(inner), 2, 2))
        seen[np.arange(len(inner)), label[inner], label[inner + 1]] = 1
        over = ((seen - pair) * weight[inner][:, None, None]).sum(axis=0)
        for value, m, g in ((emit, moment[0], up - 1e-4 * emit), (step, moment[1], over - 1e-3 * step)):
            m *= 0.9
            m += g
            value += 2.0 * m
    return Chain(emit, step)


def learn(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS, max_bytes: int = TRAINING_BYTES, max_chars: int = TRAINING_CHARS) -> Chain:
    """A field from at most `max_docs` labelled documents of each quality and
    `max_bytes` of their text, chosen by a hash of doc_id. A document of more than
    `max_chars` characters gives so many, in passages spread over all of it.
    Without labels of both kinds every line counts as content."""
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    texts, good = labelled_texts(docs.where("text != ''"), known, max_docs, max_bytes, max_chars)
    if len(set(good)) < 2:
        return Chain(np.tile([0.0, 1.0], (N_FEATURES, 1)), np.zeros((2, 2)))
    return train_chain(texts, good)


_RESULT = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share", "base_failed", "kept")


def judge(docs: DataFrame, chain: Chain, min_content: float = MIN_CONTENT) -> DataFrame:
    """docs with the counts and verdicts of the rules:

    n_words; word_chars, the characters in them; n_symbols, how many of
    # * $ % & | < > the text has; n_dup_lines, lines with a word that equal an
    earlier one; n_repeat_words, words in 3-word windows that occur twice or
    more in the text; content_share, the part of the bytes in content lines;
    base_failed, fewer than 50 words or more than half of them in repeats;
    kept, neither that nor less than `min_content` content.

    Null and empty texts have no words and fail. Repeated rows are judged
    alike. Columns of docs with these names are replaced.
    """
    docs = docs.drop(*_RESULT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, limit=1 << 20):
            words = split_words(b.column("text"))
            data, n, texts = words.data, words.counts().astype(np.int64), b.num_rows
            lines = split_lines(data, words)
            by_text = lambda values, owner: np.bincount(owner, weights=values, minlength=texts).astype(np.int64)
            owner = words.owner()
            content = _content_share(lines, chain.content(lines), texts)
            repeats = _repeat_words(words, owner)
            n_repeat = by_text(repeats, owner)
            failed = (n < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n)
            columns = [n, by_text(_sums(_CODE_POINT[data], words.starts, words.ends), owner), _sums(_SYMBOLS[data], words.bounds[:-1], words.bounds[1:]),
                       by_text(lines.same_as_earlier, lines.owner), n_repeat, content, failed, ~failed & (content >= min_content)]
            yield pa.RecordBatch.from_arrays([*b.columns, *map(pa.array, columns)], [*b.schema.names, *_RESULT])

    kinds = [LongType()] * 5 + [DoubleType(), BooleanType(), BooleanType()]
    return map_batches(docs, run, StructType([*docs.schema.fields, *(StructField(c, k) for c, k in zip(_RESULT, kinds, strict=True))]))


def _content_share(lines: Lines, content: np.ndarray, texts: int) -> np.ndarray:
    total = np.bincount(lines.owner, weights=lines.size, minlength=texts)
    return np.bincount(lines.owner, weights=lines.size * content, minlength=texts) / np.maximum(1, total)


def _repeat_words(words: Words, owner: np.ndarray) -> np.ndarray:
    starts = whole_windows(words, 3)
    if not len(starts):
        return np.zeros(len(words.hashes), bool)
    keys = window_hashes(words.hashes, 3)[starts] ^ mix(owner[starts].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return cover(starts[twice], 3, len(words.hashes))
