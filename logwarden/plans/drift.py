"""Drift detection for source features between two consecutive periods."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.plans.candidates import COUNT_COLUMNS, anomaly_candidates
from logwarden.sources.lines import filter_received_between

# Additive smoothing of bin counts keeps the index defined when a bin is empty in one period.
_SMOOTHING = 0.5


def compute_feature_drift(
    staged: DataFrame, end_date: date, days: int = 7, threshold: float = 0.2
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between two periods of ``days``.

    A mart is built for each period, with the recent one ending on ``end_date``. Counts are binned
    by powers of two and the rate in steps of 10. A PSI above ``threshold`` typically indicates
    that a model fitted on the earlier period is stale.
    """
    bins = {column: F.floor(F.log2(2 * F.col(column) + 1)) for column in COUNT_COLUMNS}
    bins["suspicion_rate"] = F.floor(F.col("suspicion_rate") / 10)

    def build_binned_mart(is_recent: bool) -> DataFrame:
        period_end = end_date if is_recent else end_date - timedelta(days=days)
        mart = anomaly_candidates(
            filter_received_between(
                staged, period_end - timedelta(days=days - 1), period_end
            )
        )
        return mart.withColumns(bins | {"is_recent": F.lit(is_recent)})

    histogram = (
        build_binned_mart(is_recent=False)
        .unionByName(build_binned_mart(is_recent=True))
        .unpivot("is_recent", list(bins), "feature", "band")
        .groupBy("feature", "band")
        .agg(
            F.count_if(~F.col("is_recent")).alias("earlier"),
            F.count_if("is_recent").alias("recent"),
        )
    )
    # Window partitions stay small because a feature has at most 64 bins.
    earlier_share, recent_share = (
        (F.col(name) + _SMOOTHING)
        / F.sum(F.col(name) + _SMOOTHING).over(Window.partitionBy("feature"))
        for name in ("earlier", "recent")
    )
    has_both_periods = (F.sum("earlier") > 0) & (F.sum("recent") > 0)
    return (
        histogram.withColumn(
            "shift",
            (recent_share - earlier_share) * F.log(recent_share / earlier_share),
        )
        .groupBy("feature")
        .agg(
            F.sum("earlier").alias("earlier_groups"),
            F.sum("recent").alias("recent_groups"),
            F.when(has_both_periods, F.sum("shift")).alias("stability_index"),
        )
        .withColumn("has_drifted", F.col("stability_index") > threshold)
    )
