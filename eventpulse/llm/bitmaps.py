"""A bitmap of hashed keys: a filter of fixed size for keys of any number."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One megabyte, whatever the number of keys.
BITS = 1 << 23
#: Bits of a row that Spark's bitmap functions build.
ROW_BITS = 32_768


def bitmap_slot(key: Column | str) -> Column:
    """The bit that stands for a key."""
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def slot_bitmap(table: DataFrame, slot: str, size: int = BITS) -> np.ndarray:
    """The slots below ``size`` that occur in a column, as bits. Keys may share a
    slot, so what passes the bitmap still has to be joined."""
    number = F.col(slot) + 1  # Spark's rows of bits begin at 1
    rows = (table.groupBy(F.bitmap_bucket_number(number).alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")).collect())
    bits = np.zeros((size // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row in rows:
        bits[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def in_bitmap(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which of the slots are set."""
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def rows_with_keys(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` whose hashed ``key`` may be among those of ``wanted``, by Spark functions alone.

    The keys' bits are broadcast as up to 262,144 words of 64, whatever the
    number of keys. Keys may share a bit, so what passes still has to be joined."""
    slot = F.pmod(key, F.lit(1 << 24))
    word, bit = F.shiftright(slot, 6), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    bits = wanted.groupBy(word.alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    return (rows.withColumn("__word", word).join(F.broadcast(bits), "__word")
            .where(F.col("__bits").bitwiseAND(bit) != 0).drop("__word", "__bits"))
