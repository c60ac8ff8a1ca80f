"""A bounded-size Bloom filter for pruning non-matching rows before a join shuffles them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter is a table of at most this many 64-bit cells: 4 MB of values to broadcast.
CELLS = 1 << 18
# With more keys than this, the false positive rate exceeds one third.
CAPACITY = CELLS * 32


def split(
    rows: DataFrame, join_key: str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``join_key`` may occur in ``keys_df`` and definite non-matches.

    The key must have the same type on both sides, and nulls match each other. A fuller filter gives
    more false positives, but never false negatives. Each output scans ``rows`` separately.
    """
    key_hash = F.xxhash64(join_key)
    cell_idx = F.pmod(F.shiftright(key_hash, 6), F.lit(CELLS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    cells_df = keys_df.groupBy(cell_idx.alias("cell")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    is_set = (cell_idx == cells_df["cell"]) & (
        cells_df["bits"].bitwiseAND(bit_mask) != 0
    )
    broadcast_df = F.broadcast(cells_df)
    return rows.join(broadcast_df, is_set, "left_semi"), rows.join(
        broadcast_df, is_set, "left_anti"
    )
