"""Feature standardization to mean 0 and sample standard deviation 1."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaling:
    """Per-feature means and standard deviations. Constant features have stddev 0 and scale to 0."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> "Scaling":
        """Compute the means and standard deviations in one pass, treating nulls as 0."""
        feature_cols = [_feature_or_zero(feature) for feature in features]
        stddevs = (
            F.when(F.min(c) < F.max(c), F.stddev_samp(c)).otherwise(0.0)
            for c in feature_cols
        )
        means, stddevs = rows.agg(
            F.array(*(F.coalesce(F.avg(c), F.lit(0.0)) for c in feature_cols)),
            F.array(*stddevs),
        ).first()
        return cls(tuple(features), tuple(means), tuple(stddevs))

    def reproducible(self) -> "Scaling":
        """Return a copy rounded to remove floating-point noise caused by summation order."""
        means, stddevs = (
            tuple(float(f"{value:.9e}") for value in values)
            for values in (self.means, self.deviations)
        )
        return Scaling(self.features, means, stddevs)

    def scaled(self) -> list[Column]:
        """Return the standardized feature columns."""
        return [
            (_feature_or_zero(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in zip(self.features, self.means, self.deviations)
        ]

    def restore(self, point: Sequence[float]) -> tuple[float, ...]:
        """Convert a standardized point back to the original units."""
        return tuple(
            z * sd + mean for z, sd, mean in zip(point, self.deviations, self.means)
        )


def _feature_or_zero(feature: str) -> Column:
    return F.coalesce(F.col(feature).cast("double"), F.lit(0.0))
