"""Join strategies for skewed keys and for inputs of very different sizes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators import bloom
from logwarden.operators.extract import computed_once
from logwarden.operators.frames import (
    estimate_size_bytes,
    ensure_size_estimate,
    ensure_rereadable,
    create_small_df,
)

HOT_KEY_ROWS_SETTING = "spark.logwarden.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 100
# Any key excluded by this limit holds less than 1 / _MAX_HOT_KEYS of all rows.
_MAX_HOT_KEYS = 10_000
# Approximate size of a log line in Parquet; only used to skip skew detection on small inputs.
_BYTES_PER_ROW = 40


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def too_small_for_skew(df: DataFrame) -> bool:
    """Check whether all of ``df`` is small enough for a single task."""
    return (
        estimate_size_bytes(df)
        <= _get_hot_key_threshold(df.sparkSession) * _BYTES_PER_ROW
    )


def is_hot_key(spark: SparkSession, row_count: int) -> bool:
    """Check whether a key with ``row_count`` rows is too large for a single task."""
    return row_count > _get_hot_key_threshold(spark)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns into a single value, which is non-null even for null keys."""
    return F.xxhash64(*keys)


def sample_for_hot_keys(df: DataFrame) -> DataFrame:
    """Sample ``df`` for :func:`find_hot_keys`. The sample affects the plan, never the result."""
    return df.sample(_sample_fraction(df.sparkSession), seed=1)


def _sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / _get_hot_key_threshold(spark))


def find_hot_keys(sample: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's hash to the number of buckets to split it into."""
    spark = sample.sparkSession
    threshold = _get_hot_key_threshold(spark) * _sample_fraction(spark)
    key_counts = (
        sample.groupBy(key_hash(keys))
        .count()
        .filter(F.col("count") > threshold)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    # The target bucket size is at least the threshold and never far below a shuffle partition.
    hot_row_count = sum(count for _, count in key_counts)
    bucket_size = max(threshold, hot_row_count / (4 * get_shuffle_partitions(spark)))
    return {
        hashed_key: math.ceil(count / bucket_size)
        for hashed_key, count in key_counts
        if count > bucket_size
    }


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join ``left_df``, which may be heavily skewed on the join key, to ``right_df``.

    ``right_df`` is broadcast if it is small enough. Otherwise the hot keys of ``left_df`` are
    salted by the ``spread_by`` columns, and the ``right_df`` rows for only those keys are
    replicated once per salt. ``how`` must be an inner join or any kind of left join.

    A derived ``left_df`` is materialized before hot-key detection. To avoid this, pass a
    ``sample`` that is cheaper to compute, such as one taken before parsing.
    """
    on = list(on)
    if too_small_for_skew(left_df):
        return left_df.join(right_df, on, how)
    if not fits_broadcast(right_df):
        right_df = ensure_size_estimate(right_df)
    if fits_broadcast(right_df):
        return left_df.join(F.broadcast(right_df), on, how)
    return salted_join(left_df, right_df, on, how, spread_by=spread_by, sample=sample)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join like :func:`skew_join`, but without attempting to broadcast ``right_df``.

    Use this when ``right_df`` grows with ``left_df``.
    """
    on = list(on)
    if sample is None:
        left_df = ensure_rereadable(left_df)
        sample = sample_for_hot_keys(left_df)
    hot_key_buckets = find_hot_keys(sample, on)
    if not hot_key_buckets:
        return left_df.join(right_df, on, how)

    hot_keys_df = F.broadcast(
        create_small_df(
            left_df.sparkSession, hot_key_buckets.items(), "_hash bigint, _pieces int"
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        tagged_df = df.withColumn("_hash", key_hash(on)).join(
            hot_keys_df, "_hash", "left"
        )
        return tagged_df.withColumn("_salt", salt).drop("_hash", "_pieces")

    num_buckets = F.coalesce("_pieces", F.lit(1))
    salted_df = add_salt(left_df, F.pmod(F.hash(*spread_by), num_buckets))
    replicated_df = add_salt(right_df, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def sparse_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str,
    *,
    spread_by: Sequence[str],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Run a left :func:`skew_join` optimized for when few ``left_df`` rows have a match.

    If ``right_df`` is too large to broadcast but its keys fit in a Bloom filter, ``left_df`` is
    read twice and only the rows that pass the filter are shuffled.
    """
    if not fits_broadcast(right_df):
        right_df = ensure_size_estimate(right_df)
    if fits_broadcast(right_df) or right_df.count() > bloom.CAPACITY:
        return skew_join(
            left_df, right_df, [on], "left", spread_by=spread_by, sample=sample
        )
    candidates_df, unmatched_df = bloom.split(computed_once(left_df, on), on, right_df)
    joined_df = salted_join(
        candidates_df, right_df, [on], "left", spread_by=spread_by, sample=sample
    )
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def lookup_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join an often small ``left_df`` to a stored ``right_df``; both must have unique keys.

    Spark cannot broadcast the left side of a left join and would shuffle all of ``right_df``. If
    ``left_df`` is small enough, its keys are broadcast to pre-filter ``right_df`` with a semi join.
    """
    on = list(on)
    if not fits_broadcast(right_df):
        left_df = ensure_size_estimate(left_df)
        if fits_broadcast(left_df):
            right_df = right_df.join(F.broadcast(left_df.select(on)), on, "left_semi")
    return left_df.join(right_df, on, "left")
