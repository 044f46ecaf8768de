"""A bit table of hashes: tells tasks which of their rows can find a partner in a join, before those rows are shuffled."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

BITS = 1 << 25  # 4 MB, whatever the number of hashes; a fuller table lets more rows through but loses none


def hash_bits(hashes: DataFrame, column: str) -> np.ndarray:
    """One bit for each value that the last 25 bits of the hashes take."""
    slot = F.col(column).bitwiseAND(BITS - 1) + 1
    blocks = hashes.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros(BITS // 8, np.uint8)
    for block, bits in blocks.collect():  # at most 1,024 blocks of 4 KB
        out[(block - 1) * 4096 : (block - 1) * 4096 + len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def may_match(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False where a hash is certainly not in the table."""
    slot = (hashes.view(np.uint64) & np.uint64(BITS - 1)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
