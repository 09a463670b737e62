"""Join-based sparse k-means, for centroids too large to hold on a single machine.

Each centroid is stored as a weighted combination of points: the points table has one weight column
per cluster (``share0``, ``share1``, ...). Dot products of points and centroids are computed by
joining with the sparse matrix, and only a few values per cluster are collected.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsieve.operators.kmeans import KMeansSettings
from blogsieve.operators.skew import skew_aware_join, get_shuffle_partitions
from blogsieve.session import cached, materialize, materialize_iteration
from blogsieve.settings import BROADCAST_BYTES

# Multiplies columns keyed by ``vector`` by a matrix, returning terms to be summed per vector.
Multiplier = Callable[[DataFrame], DataFrame]


def cluster_column_names(prefix: str, k: int) -> list[str]:
    """Return one numbered column name for each of ``k`` clusters."""
    return [f"{prefix}{cluster_id}" for cluster_id in range(k)]


def sum_by(df: DataFrame, key_col: str) -> DataFrame:
    """Group by ``key_col`` and sum all other columns."""
    value_cols = [name for name in df.columns if name != key_col]
    return df.groupBy(key_col).sum(*value_cols).toDF(key_col, *value_cols)


def scale_columns(
    df: DataFrame, key_col: str, factor: str, columns: Sequence[str]
) -> DataFrame:
    """Select ``key_col`` and each of ``columns`` multiplied by the SQL expression ``factor``."""
    return df.selectExpr(
        key_col, *[f"{factor} * {column} AS {column}" for column in columns]
    )


def _assigned_cluster_expr(exprs: Sequence[str]) -> str:
    return f"array({', '.join(exprs)})[cluster_id]"


def _squared_distance_exprs(sq_norms: Sequence[float]) -> list[str]:
    return [
        f"square_sum - 2 * dot{i} + {sq_norm!r}D" for i, sq_norm in enumerate(sq_norms)
    ]


def with_nearest_cluster(points: DataFrame, sq_norms: Sequence[float]) -> DataFrame:
    """Add the nearest ``cluster_id`` and ``squared`` distance, given the centroids' squared norms.

    ``points`` must have ``square_sum`` and a dot product per centroid (``dot0``, ``dot1``, ...).
    """
    distance_exprs = _squared_distance_exprs(sq_norms)
    candidates = [
        f"struct(rint(({d}) * 1e9) AS steps, {i} AS id)"
        for i, d in enumerate(distance_exprs)
    ]
    assigned_df = points.withColumn(
        "cluster_id", F.expr(f"array_min(array({', '.join(candidates)})).id")
    )
    return assigned_df.withColumn(
        "squared", F.expr(_assigned_cluster_expr(distance_exprs))
    )


@contextmanager
def factored_matrix(cells: DataFrame, columns: Sequence[str]) -> Iterator[Multiplier]:
    """Yield a function that multiplies by the vector-by-vector matrix L R' without building it.

    The ``cells`` of both factors stay cached during the ``with`` block, partitioned by the join
    keys, so each multiplication shuffles only sums. The sums of *hot* features are broadcast to
    avoid skew. Each hot feature exceeds a fixed fraction of all cells, which bounds their number.
    """
    shared_features = materialize(cells.groupBy("feature").count().filter("count > 1"))
    n_cells = shared_features.agg(F.sum("count")).first()[0] or 0
    max_hot_features = BROADCAST_BYTES.of(cells) // (8 * (len(columns) + 4))
    salting_kwargs = {"loads": shared_features, "spread_by": ["vector"]}
    cells = materialize(
        skew_aware_join(
            cells, shared_features, ["feature"], "count", "left", **salting_kwargs
        )
        .withColumn("is_hot", F.col("count") * max_hot_features > n_cells)
        .drop("count")
    )
    # Most features occur in a single vector, so they contribute only to its diagonal entry.
    diagonal = materialize(
        cells.filter("is_hot IS NULL")
        .groupBy("vector")
        .agg(F.expr("sum(l * r)").alias("l"))
    )
    n_partitions = get_shuffle_partitions(cells)
    by_vector = cells.filter("is_hot IS NOT NULL").repartition(n_partitions, "vector")
    cold_by_feature = cells.filter("NOT is_hot").repartition(n_partitions, "feature")

    def multiply(operand: DataFrame) -> DataFrame:
        operand = operand.select("vector", *columns).hint("shuffle_hash")

        def sum_by_feature(condition: str) -> DataFrame:
            joined = by_vector.filter(condition).join(operand, "vector")
            return sum_by(scale_columns(joined, "feature", "r", columns), "feature")

        parts = [
            by_vector.join(F.broadcast(sum_by_feature("is_hot")), "feature"),
            cold_by_feature.join(
                sum_by_feature("NOT is_hot").hint("shuffle_hash"), "feature"
            ),
            diagonal.join(operand, "vector"),
        ]
        hot_terms, cold_terms, diagonal_terms = (
            scale_columns(part, "vector", "l", columns) for part in parts
        )
        return hot_terms.union(cold_terms).union(diagonal_terms)

    with cached(by_vector), cached(cold_by_feature):
        yield multiply


def fit(
    points: DataFrame,
    inner_products: Multiplier,
    seeds: Sequence[int],
    settings: KMeansSettings,
) -> DataFrame:
    """Run k-means from the given seed points.

    Returns each ``vector`` with its final weights, ``cluster_id``, ``squared`` distance and
    ``iterations``. ``inner_products`` maps the weights to each point's dot product with each
    centroid.
    """
    weight_cols = cluster_column_names("share", settings.k)
    dot_cols = cluster_column_names("dot", settings.k)

    def update_centroids(
        state: DataFrame, new_weights: dict[int, str], iteration: int
    ) -> tuple[DataFrame, list[float]]:
        """Update the given clusters' weights, then recompute all dot products and squared norms."""
        weight_exprs = [
            f"{new_weights.get(i, name)} AS {name}"
            for i, name in enumerate(weight_cols)
        ]
        state = state.selectExpr(
            "vector", "copies", "square_sum", "cluster_id", *weight_exprs
        )
        dot_terms = inner_products(state).toDF("vector", *dot_cols)
        padded = state.selectExpr("*", *[f"0D AS {dot}" for dot in dot_cols])
        state = sum_by(
            padded.unionByName(dot_terms, allowMissingColumns=True), "vector"
        )
        state = materialize_iteration(state, iteration + 1)
        sq_norm_exprs = [
            f"coalesce(sum({weight} * {dot}), 0D)"
            for weight, dot in zip(weight_cols, dot_cols)
        ]
        return state, list(
            state.selectExpr(*sq_norm_exprs[: max(len(seeds), 1)]).first()
        )

    initial_state = points.selectExpr(
        "*", "0 AS cluster_id", *[f"0D AS {name}" for name in weight_cols]
    )
    seed_weights = {
        cluster_id: f"double(vector = {seed})" for cluster_id, seed in enumerate(seeds)
    }
    state, sq_norms = update_centroids(initial_state, seed_weights, 0)

    for iteration in range(1, settings.max_iterations + 1):
        assigned_df = with_nearest_cluster(state, sq_norms)
        # The dot product of the old and new centroid equals the members' mean dot product with the
        # old centroid.
        centroid_dot = F.expr(
            f"sum(copies * {_assigned_cluster_expr(dot_cols)}) / sum(copies)"
        )
        cluster_stats = (
            assigned_df.groupBy("cluster_id")
            .agg(F.sum("copies"), centroid_dot)
            .collect()
        )
        mean_weights = {
            i: f"if(cluster_id = {i}, copies / {size}, 0D)"
            for i, size, _ in cluster_stats
        }
        old_sq_norms = sq_norms
        state, sq_norms = update_centroids(assigned_df, mean_weights, iteration)
        sq_shifts = [
            sq_norms[i] - 2 * dot + old_sq_norms[i] for i, _, dot in cluster_stats
        ]
        if math.sqrt(max([0.0, *sq_shifts])) <= settings.tolerance:
            break

    sq_distance_expr = _assigned_cluster_expr(_squared_distance_exprs(sq_norms))
    return state.selectExpr(
        "vector",
        *weight_cols,
        "int(cluster_id) AS cluster_id",
        f"if({_assigned_cluster_expr(weight_cols)} = 1, 0D, {sq_distance_expr}) AS squared",
        f"{iteration} AS iterations",
    )
