"""Row numbering that avoids shuffling an entire table or group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.numbers import array_literal
from logwarden.operators.frames import estimate_size_bytes, materialize

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33
_MERGE_FAN_IN = 1_000
_PARTITION_BYTES = 64 << 20


def add_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based global row number by ``order``, which must have no ties.

    Rows are range-sorted and numbered within each partition. Only the partition row counts are
    collected, to compute each partition's offset.
    """
    sorted_df = materialize(
        rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    cumulative_counts = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    offsets = array_literal(cumulative_counts, "array<bigint>")
    local_index = F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(
        name, F.get(offsets, partition_id) + local_index + 1
    ).drop("_id")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``order``, ranked from 1 in column ``name``.

    Spark already keeps only ``limit`` rows per group in each input partition. Inputs with many
    partitions are merged in two stages, so no task receives a group's rows from all of them.
    """

    def take_top_n(df: DataFrame, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        return df.withColumn(name, row_number).filter(F.col(name) <= limit)

    if estimate_size_bytes(rows) > _MERGE_FAN_IN * _PARTITION_BYTES:
        salted_df = rows.withColumn("_branch", F.spark_partition_id() % _MERGE_FAN_IN)
        rows = take_top_n(salted_df, *keys, "_branch").drop("_branch", name)
    return take_top_n(rows, *keys)
