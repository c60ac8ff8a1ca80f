"""Unsupervised anomaly scoring of HDFS blocks by message counts and message order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.numbers import snap_to_zero
from logwarden.functions.times import to_epoch_seconds
from logwarden.operators.extract import where_present
from logwarden.operators.frames import materialize, create_small_df
from logwarden.operators.sequences import with_lags_and_running_sums
from logwarden.operators.skew import skew_join
from logwarden.operators.subspace import compute_subspace_residuals
from logwarden.plans.blocks import count_templates

# Sentinel used in place of a template hash to mark the start or end of a sequence.
_MARK = 0


def subspace_outliers(
    events: DataFrame,
    inverse_min_support: int = 1_000,
    explained_variance: float = 0.95,
    threshold_factor: float = 5,
) -> DataFrame:
    """Score each block by the PCA residual of its message counts and flag outliers.

    Based on Xu et al., "Detecting Large-Scale System Problems by Mining Console Logs", 2009.
    A template is included if it occurs in at least one in ``inverse_min_support`` blocks. A block
    is an outlier if its residual exceeds ``threshold_factor`` times the mean.
    """
    hashed_events = events.withColumn("template", F.xxhash64("template"))
    vectors, dimensions = _build_count_vectors(
        materialize(count_templates(hashed_events)), inverse_min_support
    )
    distinct_vectors = materialize(
        vectors.groupBy("id", "entries").agg(F.count("*").alias("weight"))
    )
    component_count, scored = compute_subspace_residuals(
        distinct_vectors, dimensions, explained_variance
    )
    residuals = materialize(
        skew_join(
            vectors.drop("entries"), scored, ["id"], spread_by=["block_id"]
        ).select("block_id", snap_to_zero(F.col("residual")).alias("residual"))
    )
    mean_residual = residuals.agg(F.avg("residual")).first()[0] or 0.0
    return residuals.select(
        "block_id",
        F.lit(component_count).alias("component_count"),
        "residual",
        (F.col("residual") > threshold_factor * mean_residual).alias("is_outlier"),
    )


def _build_count_vectors(
    counts: DataFrame, inverse_min_support: int
) -> tuple[DataFrame, int]:
    """Return per-block sparse ln(1 + count) vectors of frequent templates, and their dimension.

    The dimension is at most ``inverse_min_support`` times the average number of templates per
    block. Blocks with equal vectors get the same ``id``.
    """
    block_count = counts.select("block_id").distinct().count()
    frequent = (
        counts.groupBy("template")
        .count()
        .filter(F.col("count") * inverse_min_support >= block_count)
    )
    templates = sorted(row.template for row in frequent.collect())
    indexes = create_small_df(
        counts.sparkSession, enumerate(templates), "index int, template bigint"
    )
    entry = F.struct("index", F.log1p("event_count").alias("value"))
    vectors = (
        skew_join(counts, indexes, ["template"], "left", spread_by=["block_id"])
        .groupBy("block_id")
        .agg(
            F.sort_array(F.collect_list(F.when(F.isnotnull("index"), entry))).alias(
                "entries"
            )
        )
        .withColumn("id", F.sha2(F.to_json("entries"), 256))
    )
    return materialize(vectors), len(templates)


def sequence_surprise(events: DataFrame) -> DataFrame:
    """Compute each block's message sequence surprisal under a Markov chain fitted on all blocks."""
    order_cols = ["second", "line_id"]
    lines = materialize(
        where_present(events, "block_id", "event_time").select(
            "block_id",
            to_epoch_seconds("event_time").alias("second"),
            "line_id",
            F.xxhash64("template").alias("template"),
        )
    )
    transitions = (
        with_lags_and_running_sums(
            lines, ["block_id"], order_cols, previous={"before": "template"}
        )
        .groupBy(
            "block_id",
            F.coalesce("before", F.lit(_MARK)).alias("before"),
            F.col("template").alias("after"),
        )
        .agg(F.count("*").alias("steps"))
    )
    end_transitions = lines.groupBy("block_id").agg(
        F.max_by("template", F.struct(*order_cols)).alias("before"),
        F.lit(_MARK).alias("after"),
        F.lit(1).alias("steps"),
    )
    all_transitions = materialize(transitions.unionByName(end_transitions))

    pair_counts = all_transitions.groupBy("before", "after").agg(
        F.sum("steps").alias("pair_steps")
    )
    outgoing_counts = all_transitions.groupBy("before").agg(
        F.sum("steps").alias("leaving_steps")
    )
    surprisals = skew_join(
        pair_counts, outgoing_counts, ["before"], spread_by=["after"]
    ).select(
        "before",
        "after",
        F.log(F.col("leaving_steps") / F.col("pair_steps")).alias("surprise"),
    )
    # Decimal sums are order-independent, so identical sequences get exactly equal means.
    total_surprisal = F.sum(
        (F.col("steps") * F.col("surprise")).cast("decimal(38, 20)")
    ).cast("double")
    return (
        skew_join(
            all_transitions, surprisals, ["before", "after"], spread_by=["block_id"]
        )
        .groupBy("block_id")
        .agg(
            F.sum("steps").alias("step_count"),
            (total_surprisal / F.sum("steps")).alias("mean_surprise"),
            F.max("surprise").alias("max_surprise"),
        )
    )
