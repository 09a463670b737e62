"""Settings and centroid initialisation shared by dense and sparse k-means.

Both run Lloyd's algorithm: assign each point to its nearest centroid, then update each centroid to
the mean of its points. Empty clusters keep their centroid. Squared distances are compared at nine
decimal places and ties go to the lowest cluster id, so the result does not depend on partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsieve.operators.ranking import top_rows

ZERO_DISTANCE = 1e-6


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters.

    Training stops once no centroid moves more than ``tolerance``, or after ``max_iterations``.
    """

    k: int = 10
    tolerance: float = 0.04
    seed: int = 42
    max_iterations: int = 20

    def __post_init__(self):
        if self.k < 1 or self.max_iterations < 1:
            raise ValueError("K-means needs at least one cluster and one iteration.")


def sample_seed_points(points: DataFrame, key_col: str, k: int, seed: int) -> DataFrame:
    """Sample ``k`` distinct rows by a seeded hash of the key and add a 0-based ``cluster_id``."""
    key_hash = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key_col).cast("string")))
    sampled = top_rows(points, [key_hash], k, "cluster_id")
    return sampled.withColumn("cluster_id", F.col("cluster_id") - 1)


def distance(sq_distance: Column) -> Column:
    """Return the square root of a squared distance, treating floating-point noise as 0."""
    return F.when(sq_distance < ZERO_DISTANCE**2, 0.0).otherwise(F.sqrt(sq_distance))
