"""Feature ranges for min-max scaling and mean normalization."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsieve.functions.columns import ColumnOrName, to_column


class FeatureRange(NamedTuple):
    """Minimum, maximum and mean of one feature; all ``None`` for empty input."""

    low: float | None
    high: float | None
    mean: float | None

    def _relative_to(self, origin: float | None, value: ColumnOrName) -> Column:
        if self.high == self.low:
            return F.lit(0.0)
        return (to_column(value) - origin) / float(self.high - self.low)

    def min_max_scale(self, value: ColumnOrName) -> Column:
        """Return ``(x - min) / (max - min)`` without clipping, or 0 for a constant feature."""
        return self._relative_to(self.low, value)

    def mean_normalize(self, value: ColumnOrName) -> Column:
        """Return ``(x - mean) / (max - min)``, or 0 for a constant feature."""
        return self._relative_to(self.mean, value)


def compute_feature_ranges(
    df: DataFrame, features: Sequence[str], weight_col: str | None = None
) -> dict[str, FeatureRange]:
    """Compute the range of each feature in one pass. The mean is weighted by ``weight_col``."""
    weight = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)

    def build_stats_struct(name: str) -> Column:
        total_weight = F.sum(F.when(F.col(name).isNotNull(), weight))
        return F.struct(
            F.min(name), F.max(name), F.sum(F.col(name) * weight) / total_weight
        )

    row = df.agg(*map(build_stats_struct, features)).first()
    return {name: FeatureRange(*values) for name, values in zip(features, row)}
