"""A blocked Bloom filter as a table, made and probed with DataFrame functions.

Each key sets a few bits of one 64-bit word. The filter has at most
MAX_BLOCKS words, 16 MB when sent to an executor, whatever the number of
keys: with very many it lets more through, and it never loses a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 20
BITS = 4


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: str) -> Column:
    """A word with up to BITS bits set, from a second hash."""
    h = F.xxhash64(F.lit("bits"), key)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(BITS)]
    out = bits[0]
    for b in bits[1:]:
        out = out.bitwiseOR(b)
    return out


def filter_size(keys: int) -> int:
    return max(1, min(MAX_BLOCKS, keys // 4))


def bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """(_block, _word): the filter of column `key`."""
    return keys.groupBy(_block(key, blocks).alias("_block")).agg(F.bit_or(_bits(key)).alias("_word"))


def possible(rows: DataFrame, key: str, words: DataFrame, blocks: int) -> DataFrame:
    """The rows whose `key` may be in the filter: all that are, and few others."""
    probed = rows.withColumns({"_block": _block(key, blocks), "_bits": _bits(key)}).join(F.broadcast(words), "_block")
    return probed.where(F.col("_word").bitwiseAND(F.col("_bits")) == F.col("_bits")).select(rows.columns)


def split(rows: DataFrame, key: str, words: DataFrame, blocks: int) -> tuple[DataFrame, DataFrame]:
    """The rows of `possible`, and all others."""
    probed = rows.withColumns({"_block": _block(key, blocks), "_bits": _bits(key)}).join(F.broadcast(words), "_block", "left")
    found = F.coalesce(F.col("_word").bitwiseAND(F.col("_bits")) == F.col("_bits"), F.lit(False))
    return probed.where(found).select(rows.columns), probed.where(~found).select(rows.columns)
