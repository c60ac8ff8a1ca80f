"""Skew-tolerant lags, running sums and rolling aggregates per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.times import floor_to_interval
from logwarden.operators.frames import materialize, ensure_rereadable
from logwarden.operators.skew import (
    find_hot_keys,
    key_hash,
    sample_for_hot_keys,
    too_small_for_skew,
)


def with_lags_and_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Mapping[str, str] | None = None,
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add lag and running-sum columns per key, sorted by ``order``, which must have no ties.

    ``previous`` maps each output column to the source column to lag by one row. ``sums`` maps
    each output column to the source column to sum over all preceding rows.

    Regular keys use a single window partition. Hot keys are range-partitioned into slices that
    are processed in parallel, then adjusted with the values carried over from earlier slices.
    """
    previous, sums = previous or {}, sums or {}
    hot_key_buckets = {}
    if not too_small_for_skew(df):
        df = ensure_rereadable(df)
        hot_key_buckets = find_hot_keys(sample_for_hot_keys(df), keys)
    if not hot_key_buckets:
        return _apply_window(df, keys, order, previous, sums)

    is_hot = key_hash(keys).isin(list(hot_key_buckets))
    num_slices = sum(hot_key_buckets.values())
    sliced_df = materialize(
        df.filter(is_hot)
        .repartitionByRange(num_slices, *keys, *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    return _apply_window(df.filter(~is_hot), keys, order, previous, sums).unionByName(
        _apply_sliced_window(sliced_df, num_slices, keys, order, previous, sums)
    )


def _apply_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Mapping[str, str],
    sums: Mapping[str, str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {name: F.lag(column).over(window) for name, column in previous.items()}
        | {
            name: F.coalesce(F.sum(column).over(preceding), F.lit(0))
            for name, column in sums.items()
        }
    )


def _apply_sliced_window(
    sliced_df: DataFrame,
    num_slices: int,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Mapping[str, str],
    sums: Mapping[str, str],
) -> DataFrame:
    slice_summary_df = sliced_df.groupBy(F.struct(*keys).alias("_key"), "_slice").agg(
        *(
            F.max_by(column, F.struct(*order)).alias(name)
            for name, column in previous.items()
        ),
        *(F.sum(column).alias(name) for name, column in sums.items()),
    )
    # One row per (hot key, slice), so this is small enough to broadcast at any input size.
    carryover_df = _apply_window(
        slice_summary_df,
        ["_key"],
        ["_slice"],
        {f"_carried_{name}": name for name in previous},
        {f"_carried_{name}": name for name in sums},
    ).drop(*previous, *sums)

    is_slice_start = (
        F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order)) == 1
    )
    # Repartition explicitly: hot-key rows compress so well that Spark would coalesce the slices.
    repartitioned_df = sliced_df.repartitionById(num_slices, "_slice")
    windowed_df = (
        _apply_window(repartitioned_df, [*keys, "_slice"], order, previous, sums)
        .withColumns({"_starts_slice": is_slice_start, "_key": F.struct(*keys)})
        .join(F.broadcast(carryover_df), ["_key", "_slice"])
    )
    return windowed_df.select(
        *sliced_df.drop("_slice").columns,
        *(
            F.when(F.col("_starts_slice"), F.col(f"_carried_{name}"))
            .otherwise(F.col(name))
            .alias(name)
            for name in previous
        ),
        *((F.col(name) + F.col(f"_carried_{name}")).alias(name) for name in sums),
    )


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    window_seconds: int,
    *,
    include_now: bool,
    sums: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add rolling sums and minima per key over the trailing ``window_seconds``.

    ``df`` must have a ``second`` column and be pre-aggregated to one or two rows per key and
    second. The window at t is (t - window_seconds, t] with ``include_now``, and
    [t - window_seconds, t) without.

    Time is bucketed by ``window_seconds``, so each window is a prefix of its own bucket plus a
    suffix of the previous one (van Herk, 1992). A window partition holds at most two buckets of
    a key, and both parts are running aggregates, whereas a sliding frame is recomputed per row.
    """
    is_carried = F.col("_carried")
    replicated_df = (
        df.withColumn("_carried", F.explode(F.lit([False, True])))
        .withColumn(
            "_at", F.col("second") + F.when(is_carried, window_seconds).otherwise(0)
        )
        .withColumn("_slot", floor_to_interval(F.col("_at"), window_seconds))
    )
    window = Window.partitionBy(*keys, "_slot")
    prefix_window = window.orderBy("_at").rangeBetween(
        Window.unboundedPreceding, 0 if include_now else -1
    )
    suffix_window = window.orderBy(F.desc("_at")).rangeBetween(
        Window.unboundedPreceding, -1 if include_now else 0
    )

    def build_partials(agg_func, value: Column) -> tuple[Column, Column]:
        current_value = F.when(~is_carried, value)
        carried_value = F.when(is_carried, value)
        return agg_func(current_value).over(prefix_window), agg_func(
            carried_value
        ).over(suffix_window)

    rolling_cols = {
        name: sum(
            F.coalesce(partial, F.lit(0)) for partial in build_partials(F.sum, value)
        )
        for name, value in (sums or {}).items()
    } | {
        name: F.least(*build_partials(F.min, value))
        for name, value in (minima or {}).items()
    }
    return (
        replicated_df.withColumns(rolling_cols)
        .filter(~is_carried)
        .drop("_carried", "_at", "_slot")
    )
