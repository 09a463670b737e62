"""Sparse k-means that distributes centroids to tasks through the shared scratch directory.

The matrix is partitioned up front into bounded-size blocks, once by point and once by feature. In
each pass, a task multiplies one block by the previous pass's result and writes its part of the next
result. Passes need no shuffle, and only a few values per block and cluster are collected.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsieve.operators.blocks import (
    Arrays,
    Block,
    Blocks,
    ScratchSpace,
    map_task_per_number,
    run_starts,
    scratch_blocks,
)
from blogsieve.operators.kmeans import KMeansSettings
from blogsieve.operators.skew import get_core_count
from blogsieve.session import materialize
from blogsieve.settings import BROADCAST_BYTES, SHARD_ENTRIES

_CELLS_PER_TASK = 250_000

# Every task reads every block of the previous pass, so joins are cheaper above this many blocks.
_MAX_BLOCKS = 1024

# Keys increment from multiples of a large power of two. A prime modulus spreads them evenly.
_KEY_MODULUS = 1_000_000_007


def _pack_block(own: str, other: str, n_blocks: int, rows: pa.Table) -> Arrays:
    """Pack a block's sorted ``keys`` and its cells, ordered by the other axis's block and key."""
    is_cell = rows[other].is_valid().to_numpy()
    encoded = rows[own].combine_chunks().dictionary_encode()
    keys, key_indices = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    key_indices = key_indices.astype(np.int32)[encoded.indices.to_numpy()]
    other_keys = rows[other].drop_null().to_numpy()
    other_block_ids = (other_keys % _KEY_MODULUS % n_blocks).astype(np.uint16)
    order = np.lexsort([other_keys, other_block_ids])
    starts = run_starts(other_keys[order])
    arrays = {
        "keys": keys,
        "places": key_indices[is_cell][order],
        "others": other_keys[order[starts]],
        "offsets": np.append(starts, len(order)),
        "edges": other_block_ids[order[starts]].searchsorted(np.arange(n_blocks + 1)),
        **{factor: rows[factor].drop_null().to_numpy()[order] for factor in ("l", "r")},
    }
    if own == "vector":
        points = rows.filter(~is_cell).sort_by("vector")
        arrays |= {name: points[name].to_numpy() for name in ("copies", "square_sum")}
    return arrays


def _as_matrix(block: Block) -> np.ndarray:
    return block.values.reshape(-1, len(block.keys))


def _multiply_block(block: Block, factor: str, operand: Blocks, k: int) -> np.ndarray:
    """Multiply one factor of a sparse block by a dense operand, returning a k x keys matrix.

    ``operand`` holds ``k`` values per key of the other axis.
    """
    sums = np.zeros((k, len(block.keys)))
    for block_id in operand.numbers:
        start, end = block.edges[block_id : block_id + 2]
        operand_block = operand.read(block_id)
        cell_slice = slice(block.offsets[start], block.offsets[end])
        col_indices = operand_block.keys.searchsorted(block.others[start:end])
        col_indices = col_indices.repeat(np.diff(block.offsets[start : end + 1]))
        key_indices = block.places[cell_slice].astype(np.intp)
        values = getattr(block, factor)[cell_slice]
        for sum_row, operand_row in zip(sums, _as_matrix(operand_block)):
            np.add.at(sum_row, key_indices, operand_row[col_indices] * values)
    return sums


class _Centroids(NamedTuple):
    """Centroids represented by each cluster's mean row of R.

    Multiplying a point's row of R by ``pulls`` gives its dot product with each centroid.
    """

    means: Blocks
    pulls: Blocks
    squares: np.ndarray
    shift: float

    def squared_distances(self, points: Block) -> np.ndarray:
        dot_products = _multiply_block(points, "r", self.pulls, len(self.squares))
        return points.square_sum - 2 * dot_products + self.squares[:, None]


class _IterationSteps(NamedTuple):
    """The steps of a k-means iteration over the stored block matrix."""

    spark: SparkSession
    scratch: ScratchSpace
    by_point: Blocks
    by_feature: Blocks

    def run(
        self,
        blocks: Blocks,
        block_fn: Callable[[int, Block], tuple[np.ndarray, Sequence]],
    ) -> tuple[Blocks, np.ndarray]:
        """Apply ``block_fn`` to each block, write its k x keys matrix, and sum the totals."""
        result = self.scratch.new(blocks.numbers)

        def process_block(block_id: int) -> Iterator[pa.RecordBatch]:
            block = blocks.read(block_id)
            values, totals = block_fn(block_id, block)
            result.write(block_id, {"keys": block.keys, "values": values.ravel()})
            yield pa.record_batch({"totals": [np.ravel(totals).astype(float)]})

        rows = map_task_per_number(
            self.spark, blocks.numbers, process_block, "totals array<double>"
        ).collect()
        return result, np.sum([row.totals for row in rows], axis=0)

    def start(self, seeds: Sequence[int]) -> tuple[Blocks, np.ndarray]:
        """Return the initial assignments and cluster sizes, with one seed point per cluster."""

        def assign_seeds(_: int, points: Block) -> tuple[np.ndarray, np.ndarray]:
            weights = np.equal.outer(seeds, points.keys).astype(np.uint8)
            return weights, weights.sum(axis=1)

        return self.run(self.by_point, assign_seeds)

    def assign(self, centroids: _Centroids) -> tuple[Blocks, np.ndarray]:
        """Return one-hot nearest-cluster assignments weighted by ``copies``, and cluster sizes."""

        def assign_nearest(_: int, points: Block) -> tuple[np.ndarray, np.ndarray]:
            sq_distances = centroids.squared_distances(points).round(9)
            weights = points.copies * np.equal.outer(
                range(len(sq_distances)), sq_distances.argmin(axis=0)
            )
            return weights.astype(np.min_scalar_type(weights.max())), weights.sum(
                axis=1
            )

        return self.run(self.by_point, assign_nearest)

    def move(
        self,
        assignments: Blocks,
        sizes: np.ndarray,
        previous: _Centroids | None,
        multiplied_out: bool,
    ) -> _Centroids:
        """Update each centroid to the mean of its points. Empty clusters keep their centroid."""
        k, sizes = len(sizes), sizes[:, None]

        def compute_norms_and_shifts(
            block_id: int, means: np.ndarray, projections: np.ndarray
        ) -> list[np.ndarray]:
            sq_norms = (means * projections).sum(axis=1)
            if previous:
                means = means - _as_matrix(previous.means.read(block_id))
                projections = projections - _as_matrix(previous.pulls.read(block_id))
            return [sq_norms, (means * projections).sum(axis=1)]

        def compute_means(
            block_id: int, features: Block
        ) -> tuple[np.ndarray, Sequence]:
            sums = _multiply_block(features, "r", assignments, k)
            block_means = (
                _as_matrix(previous.means.read(block_id)).copy() if previous else sums
            )
            np.divide(sums, sizes, out=block_means, where=sizes > 0)
            return block_means, (
                ()
                if multiplied_out
                else compute_norms_and_shifts(block_id, block_means, block_means)
            )

        means, totals = self.run(self.by_feature, compute_means)
        projections = means
        if multiplied_out:
            # A centroid's coordinates are L times its mean, weighted by each document's copy count.
            def compute_coordinates(
                _: int, points: Block
            ) -> tuple[np.ndarray, Sequence]:
                return points.copies * _multiply_block(points, "l", means, k), ()

            def project_to_features(
                block_id: int, features: Block
            ) -> tuple[np.ndarray, Sequence]:
                projected = _multiply_block(features, "l", coordinates, k)
                return projected, compute_norms_and_shifts(
                    block_id, _as_matrix(means.read(block_id)), projected
                )

            coordinates, _ = self.run(self.by_point, compute_coordinates)
            projections, totals = self.run(self.by_feature, project_to_features)
        return _Centroids(
            means, projections, totals[:k], math.sqrt(totals[k:].max(initial=0))
        )

    def placed_points(
        self, assignments: Blocks, sizes: np.ndarray, centroids: _Centroids
    ) -> DataFrame:
        """Return each ``vector`` with its ``cluster_id`` and ``squared`` centroid distance."""
        by_point = self.by_point

        def read_assignments(block_id: int) -> Iterator[pa.RecordBatch]:
            points = by_point.read(block_id)
            cluster_ids = _as_matrix(assignments.read(block_id)).argmax(axis=0)
            sq_distances = centroids.squared_distances(points)[
                cluster_ids, np.arange(len(cluster_ids))
            ]
            sq_distances[sizes[cluster_ids] == points.copies] = 0
            columns = [points.keys, cluster_ids.astype(np.int32), sq_distances]
            yield pa.record_batch(columns, ["vector", "cluster_id", "squared"])

        schema = "vector bigint, cluster_id int, squared double"
        return materialize(
            map_task_per_number(self.spark, by_point.numbers, read_assignments, schema)
        )

    def coordinates(self, means: Blocks) -> DataFrame:
        """Return the positive entries of the cluster means as ``(cluster_id, feature, weight)``."""

        def unpack_block(block_id: int) -> Iterator[pa.RecordBatch]:
            block = means.read(block_id)
            cluster_ids, key_indices = np.nonzero(_as_matrix(block) > 0)
            weights = _as_matrix(block)[cluster_ids, key_indices]
            columns = [cluster_ids.astype(np.int32), block.keys[key_indices], weights]
            yield pa.record_batch(columns, ["cluster_id", "feature", "weight"])

        schema = "cluster_id int, feature bigint, weight double"
        return materialize(
            map_task_per_number(self.spark, means.numbers, unpack_block, schema)
        )


class PackedPoints(NamedTuple):
    """Points and their sparse matrix cells, with the number of blocks per axis."""

    points: DataFrame
    cells: DataFrame
    n_blocks: int

    @classmethod
    def if_blocks_fit(
        cls, points: DataFrame, cells: DataFrame, k: int
    ) -> "PackedPoints | None":
        """Plan the blocks, or return ``None`` if there are too many or one won't fit in a task."""
        feature_counts = cells.groupBy("feature").count()
        stats = feature_counts.agg(F.count("*"), F.sum("count"), F.max("count")).first()
        n_features, n_cells, max_feature_count = (value or 0 for value in stats)
        block_capacity = SHARD_ENTRIES.of(cells)
        parallelism = min(get_core_count(cells), n_cells / _CELLS_PER_TASK)
        n_blocks = math.ceil(
            max((n_cells + points.count()) / block_capacity, parallelism, 1)
        )
        fits = (
            max_feature_count <= block_capacity
            and 8 * k * n_features <= n_blocks * BROADCAST_BYTES.of(cells)
        )
        return (
            cls(points, cells, n_blocks) if fits and n_blocks <= _MAX_BLOCKS else None
        )

    def _store(
        self, scratch: ScratchSpace, rows: DataFrame, own: str, other: str
    ) -> Blocks:
        block_id = F.pmod(own, F.lit(_KEY_MODULUS)) % self.n_blocks
        pack = partial(_pack_block, own, other, self.n_blocks)
        return scratch.new().fill(
            rows.withColumn("block", block_id.cast("int")), self.n_blocks, pack
        )

    def fit(
        self,
        seeds: Sequence[int],
        settings: KMeansSettings,
        multiplied_out: bool = False,
    ) -> tuple[DataFrame, DataFrame | None]:
        """Cluster the rows of R or, if ``multiplied_out``, the rows of the symmetric matrix L R'.

        Returns each ``vector`` with its ``cluster_id``, ``squared`` distance and ``iterations``,
        and the centroids as ``(cluster_id, feature, weight)`` (``None`` if ``multiplied_out``).
        """
        spark = self.points.sparkSession
        with scratch_blocks(spark) as scratch:
            points_and_cells = self.points.unionByName(
                self.cells, allowMissingColumns=True
            )
            by_point = self._store(scratch, points_and_cells, "vector", "feature")
            by_feature = self._store(scratch, self.cells, "feature", "vector")
            steps = _IterationSteps(spark, scratch, by_point, by_feature)
            centroids = steps.move(*steps.start(seeds), None, multiplied_out)
            for iteration in range(1, settings.max_iterations + 1):
                scratch.keep_only(
                    by_point, by_feature, centroids.means, centroids.pulls
                )
                assignments, sizes = steps.assign(centroids)
                centroids = steps.move(assignments, sizes, centroids, multiplied_out)
                if centroids.shift <= settings.tolerance:
                    break
            assigned_df = steps.placed_points(assignments, sizes, centroids)
            centroids_df = (
                None if multiplied_out else steps.coordinates(centroids.means)
            )
        return assigned_df.withColumn("iterations", F.lit(iteration)), centroids_df
