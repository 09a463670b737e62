"""K-means on dense vectors, from given initial centroids.

*Points* are rows with an array column ``vector``. They are never shuffled: each iteration sends the
k x d centroids to the tasks and collects only per-cluster sums.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsieve.operators.kmeans import KMeansSettings, distance, sample_seed_points


class ClusterTotals(NamedTuple):
    """Per-cluster point count, sum of squared distances to the centroid, and mean vector."""

    sizes: np.ndarray
    costs: np.ndarray
    means: np.ndarray


class DenseModel(NamedTuple):
    """The final ``centroids``, and those used in the last assignment step (``assigned_by``)."""

    centroids: np.ndarray
    assigned_by: np.ndarray
    iterations: int

    @property
    def last_shift(self) -> float:
        """The maximum distance that any centroid moved in the last iteration."""
        return centroid_shifts(self.assigned_by, self.centroids).max(initial=0)


def filter_valid_points(
    df: DataFrame, key_col: str, vector_col: str, dimensions: int
) -> DataFrame:
    """Return the key and ``vector`` of rows with exactly ``dimensions`` values, all finite."""
    is_finite = F.forall(
        vector_col, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    valid_df = df.filter((F.size(vector_col) == dimensions) & is_finite)
    return valid_df.select(key_col, F.col(vector_col).alias("vector"))


def seed_centroids(points: DataFrame, key_col: str, k: int, seed: int) -> np.ndarray:
    """Sample ``k`` points as initial centroids, or all points if there are fewer than ``k``."""
    seeds = (
        sample_seed_points(points, key_col, k, seed)
        .select("cluster_id", "vector")
        .collect()
    )
    return (
        np.array([vector for _, vector in sorted(seeds)], float)
        if seeds
        else np.empty((0, 0))
    )


def _as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(-1, dimensions)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sq_distances = np.empty((len(points), len(centroids)))
    for cluster_id, centroid in enumerate(centroids):
        diffs = points - centroid
        sq_distances[:, cluster_id] = np.einsum("ij,ij->i", diffs, diffs)
    cluster_ids = sq_distances.round(9).argmin(axis=1)
    return cluster_ids, sq_distances[np.arange(len(points)), cluster_ids]


def compute_cluster_totals(
    points: DataFrame, centroid_sets: Sequence[np.ndarray]
) -> list[ClusterTotals]:
    """Compute per-cluster totals for several sets of centroids in a single pass over the points."""
    dimensions = centroid_sets[0].shape[1]
    boundaries = np.cumsum([len(centroids) for centroids in centroid_sets])
    shape = (boundaries[-1], 2 + dimensions)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            vectors = _as_matrix(batch["vector"], dimensions)
            for centroids, cluster_sums in zip(
                centroid_sets, np.split(sums, boundaries)
            ):
                cluster_ids, sq_distances = _find_nearest_centroids(vectors, centroids)
                rows = np.column_stack([np.ones(len(vectors)), sq_distances, vectors])
                for cluster_id in np.unique(cluster_ids):
                    cluster_sums[cluster_id] += rows[cluster_ids == cluster_id].sum(
                        axis=0
                    )
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = points.select("vector").mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    sums = np.zeros(shape)
    for flat_index, value in partial_sums.groupBy("cell").sum("value").collect():
        sums.flat[flat_index] = value

    def build_totals(centroids: np.ndarray, cluster_sums: np.ndarray) -> ClusterTotals:
        means = np.divide(
            cluster_sums[:, 2:],
            cluster_sums[:, :1],
            out=centroids.copy(),
            where=cluster_sums[:, :1] > 0,
        )
        return ClusterTotals(cluster_sums[:, 0].astype(int), cluster_sums[:, 1], means)

    return list(map(build_totals, centroid_sets, np.split(sums, boundaries)))


def centroid_shifts(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance that each centroid moved."""
    return np.linalg.norm(new - old, axis=1)


def fit(
    points: DataFrame, initial_centroids: Sequence[np.ndarray], settings: KMeansSettings
) -> list[DenseModel]:
    """Fit one model per set of initial centroids, sharing each pass over the points."""
    models = [DenseModel(centroids, centroids, 0) for centroids in initial_centroids]
    unconverged = list(range(len(models)))
    for iteration in range(1, settings.max_iterations + 1):
        totals = compute_cluster_totals(
            points, [models[i].centroids for i in unconverged]
        )
        for i, model_totals in zip(unconverged, totals):
            models[i] = DenseModel(model_totals.means, models[i].centroids, iteration)
        unconverged = [
            i for i in unconverged if models[i].last_shift > settings.tolerance
        ]
        if not unconverged:
            break
    return models


def assign(points: DataFrame, model: DenseModel) -> DataFrame:
    """Replace ``vector`` with its last ``cluster_id`` and ``distance`` to that final centroid."""
    final_centroids = model.centroids
    previous_centroids = model.assigned_by

    @F.arrow_udf("cluster_id int, squared double")
    def assign_cluster(vectors: pa.Array) -> pa.Array:
        matrix = _as_matrix(vectors, final_centroids.shape[1])
        cluster_ids, _ = _find_nearest_centroids(matrix, previous_centroids)
        sq_distances = ((matrix - final_centroids[cluster_ids]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(cluster_ids, pa.int32()), pa.array(sq_distances)],
            ["cluster_id", "squared"],
        )

    assigned_df = points.withColumn("place", assign_cluster("vector"))
    return assigned_df.select(
        *[name for name in points.columns if name != "vector"],
        "place.cluster_id",
        distance(F.col("place.squared")).alias("distance"),
    )
