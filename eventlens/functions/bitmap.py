"""One-hash bitmaps of the unique-visitor jobs: a user's offset, and bitmaps that are stored, merged and counted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default bitmap size and string-hash multiplier of the bitmap unique-visitor job.
DEFAULT_BITS = 1 << 28
HASH_MULTIPLIER = 62


def bitmap_offset(user: Column, bits: int = DEFAULT_BITS, multiplier: int = HASH_MULTIPLIER) -> Column:
    """Offset of a user id in a bitmap of ``bits`` bits.

    Over the decimal text of the id, ``h = (h * multiplier + code(c)) mod bits``, reduced at
    every step so that it never overflows. ``bits`` must be a power of two.
    """
    if bits <= 0 or bits & (bits - 1):
        raise ValueError("bits must be a power of two")
    chars = F.split(user.cast("string"), "")
    return F.aggregate(
        chars,
        F.lit(0).cast("bigint"),
        lambda h, c: F.pmod(h * F.lit(multiplier) + F.ascii(c), F.lit(bits).cast("bigint")),
    )


# Bits of one stored word.
WORD = 64


def set_bits(rows: DataFrame, keys: Sequence[str], offset: str) -> DataFrame:
    """A bitmap per ``keys`` as rows ``keys, word, bits``: 64 bits of it each, without words that are all zero.

    A sparse bitmap stays small this way, and a full one takes little more than its bits.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(offset, F.lit(WORD)).cast("int"))
    return rows.groupBy(*keys, F.floor(F.col(offset) / WORD).cast("bigint").alias("word")).agg(F.bit_or(bit).alias("bits"))


def merge_bits(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The union of all bitmaps with the same ``keys``."""
    return bitmaps.groupBy(*keys, "word").agg(F.bit_or("bits").alias("bits"))


def count_bits(bitmaps: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    return bitmaps.groupBy(*keys).agg(F.sum(F.bit_count("bits")).cast("bigint").alias(out))
