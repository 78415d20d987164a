"""Corpus jobs over a folder of tables.

Each takes a Spark session and a folder with `documents`, `pages`,
`benchmark` and `labels` as Parquet, and returns a compact result: counts,
places and digests instead of whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlake.llm import byte_cnn, line_rules
from mirrorlake.llm.chat import fold_events, read_loss, read_turns, render
from mirrorlake.llm.decontamination import find_passages, hit_count, is_contaminated
from mirrorlake.llm.near_duplicates import near_duplicates
from mirrorlake.llm.packing import default_tokenizer, pack
from mirrorlake.llm.page_text import extract_text
from mirrorlake.llm.repeats import remove_repeats
from mirrorlake.llm.secrets import KINDS, find_secrets
from mirrorlake.llm.sharding import assign_shards
from mirrorlake.llm.source_terms import source_divergence
from mirrorlake.llm.tasks import map_batches
from mirrorlake.llm.token_alignment import default_tokenizers, link_counts
from mirrorlake.llm.url_filter import judge_urls
from mirrorlake.llm.words import slices
from mirrorlake.sources.tables import load

SHARDS = 24
#: Sites and paths to keep or leave out.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: A score from which a document counts as good.
GOOD = 0.3


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = pack(load(spark, tables, "documents"), default_tokenizer(), length=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard and slot. Shards hold equal numbers of rows, one apart at most."""
    text = F.coalesce("text", F.lit(""))
    rows = load(spark, tables, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, "doc_id", SHARDS).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is in benchmark passages, and whose."""
    found = find_passages(load(spark, tables, "documents"), load(spark, tables, "benchmark"))
    return found.select(
        "doc_id", "n_words", hit_count().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = load(spark, tables, "documents")
    judged = line_rules.judge(docs.select("doc_id", "text"), line_rules.learn(docs, load(spark, tables, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(load(spark, tables, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """A digest of each document without the passages that occur earlier."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            words = pa.array([b" ".join((t or "").encode().split()) for t in b.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*b.columns[:3], words], [*b.schema.names[:3], "words"])

    cut = remove_repeats(load(spark, tables, "documents").select("doc_id", "text")).select("doc_id", "n_words", "n_removed", "text")
    return map_batches(cut, joined, "doc_id long, n_words long, n_removed long, words binary").select("doc_id", "n_words", "n_removed", F.sha2("words", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is a good one."""
    docs = load(spark, tables, "documents")
    scored = byte_cnn.score(docs.select("doc_id", "text"), byte_cnn.learn(docs, load(spark, tables, "labels")))
    return scored.select("doc_id", byte_cnn.is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Digests of conversations as read back from their training format."""
    out = render(fold_events(events)).withColumns({"turns": read_turns("formatted"), "learned": read_loss("formatted", "loss")})
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(load(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's address is allowed by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(load(spark, tables, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def source_audit(spark: SparkSession, tables: str) -> DataFrame:
    """How far the word use of each source is from that of the others, and its favourite terms."""
    return source_divergence(load(spark, tables, "documents"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds secrets, and how many of the known kinds."""

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_secrets(load(spark, tables, "documents"))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    known = listed(F.filter("spans", lambda s: s["kind"] != "random"))
    return found.select("doc_id", *counts, F.sha2(known.cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how usual that is."""
    return link_counts(load(spark, tables, "documents"), *default_tokenizers())
