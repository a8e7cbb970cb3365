"""A Bloom filter over 64-bit hashes, built by Spark and probed with NumPy inside tasks."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from searchtide.operators.combine import aggregate

# Caps the filter at 32 MiB. Exceeding its capacity only increases the false positive rate.
MAX_BLOCKS = 1 << 22
# A hash's low bits select a 64-bit block; the six bits at each shift select a bit in that block.
_SHIFTS = (34, 40, 46, 52, 58)


def build_bloom_filter(rows: DataFrame, column: str) -> Broadcast:
    """Build and broadcast a Bloom filter from a column of hashes."""
    blocks = np.zeros(min(1 << (8 * rows.count()).bit_length(), MAX_BLOCKS), np.int64)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))" for shift in _SHIFTS
    )
    masks_df = rows.selectExpr(
        f"{column} & {len(blocks) - 1} AS block", f"{mask} AS bits"
    )
    block_masks = aggregate(masks_df, ["block"], {"bits": "bit_or(bits)"}).toArrow()
    blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(blocks)


def probe_bloom_filter(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all hashes in the filter, plus a small number of false positives."""
    indices = np.flatnonzero(blocks[hashes & (len(blocks) - 1)])
    for shift in _SHIFTS:
        candidates = hashes[indices]
        indices = indices[
            (blocks[candidates & (len(blocks) - 1)] >> (candidates >> shift & 63) & 1)
            == 1
        ]
    return indices
