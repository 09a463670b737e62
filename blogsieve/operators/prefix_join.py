"""Candidate pairs for high cosine similarity, from a prefix-filtered self-join. No false negatives.

With terms ordered from rare to common, a vector's *suffix norm* (``tail``) at a term is the norm of
its unit vector from that term on. The terms two vectors share from there on contribute at most the
product of their suffix norms to the cosine. A similar pair must therefore share a rare term while
both suffix norms are still large, and common terms that would cause a near-Cartesian product are
never joined. See
Anastasiu and Karypis, "L2AP: Fast Cosine Similarity Search With Prefix L-2 Norm Bounds", 2014.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blogsieve.operators.skew import (
    broadcast_if_small,
    join_lookup,
    salt_count,
    get_shuffle_partitions,
)
from blogsieve.operators.vectors import COSINE_STEP, postings, apply_prefix_filter
from blogsieve.session import materialize, create_small_df
from blogsieve.settings import ROWS_PER_VECTOR

# Limit on the mean number of join output rows per vector. As the corpus grows, even rare terms get
# long posting lists, and the index compares their pairs without shuffling them.
_MEAN_ROWS = 100

# If the dense subset exceeds this fraction of all vectors, use them all to avoid storing a copy.
_NEARLY_ALL = 0.9

# Joining on slightly longer prefixes than needed lets the partial sums prune nearly all candidates.
_JOINED_SHARE = 0.85

# Number of suffix norm buckets. Pairs of levels whose product is below the bound are never joined.
_LEVELS = 4

# Prevents rounding errors in a squared suffix norm from making a bound too small.
_SLACK = 1e-12


class CandidatePairs(NamedTuple):
    """Unordered ``pairs`` of ``vector`` and ``other_vector``, and the dense subset ``crowd``.

    The dense subset holds vectors whose rare terms still have very long posting lists, as in a
    large group of near-duplicates. Pairs within it are omitted and must be found with a
    ``VectorIndex``. If joining the other vectors would produce too many rows for the corpus size,
    every vector that shares a rare term goes into the dense subset.
    """

    pairs: DataFrame
    crowd: DataFrame


def _shared_prefix_entries(
    entries: DataFrame, shared_terms: DataFrame, max_rows: int
) -> DataFrame:
    """Return shared prefix entries with the suffix norm at (``tail``) and after (``rest``) each."""
    running_window = Window.partitionBy("vector").orderBy("place")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    squared_weight = F.col("weight") * F.col("weight")
    salting = {"loads": shared_terms, "load": "holders", "spread_by": ["vector"]}
    return (
        join_lookup(entries, shared_terms, ["term"], "left", **salting)
        .withColumns(
            {
                "unspent": 1
                + _SLACK
                - F.least(F.sum(squared_weight).over(running_window), F.lit(1.0)),
                "in_crowd": F.sum("holders").over(full_window) > max_rows,
            }
        )
        .filter("holders IS NOT NULL")
        .withColumns(
            {
                "tail": F.sqrt(F.col("unspent") + squared_weight),
                "rest": F.sqrt("unspent"),
            }
        )
        .drop("place", "unspent")
    )


def _distinct_vectors(entries: DataFrame) -> DataFrame:
    return materialize(entries.select("vector").distinct())


def _filter_vectors(vectors: DataFrame, vector_ids: DataFrame) -> DataFrame:
    return materialize(vectors.join(broadcast_if_small(vector_ids), "vector"))


def find_candidate_pairs(vectors: DataFrame, min_cosine: float) -> CandidatePairs:
    """Find the pairs of non-zero vectors whose cosine upper bound reaches ``min_cosine``."""
    bound = min_cosine * _JOINED_SHARE
    max_rows = ROWS_PER_VECTOR.of(vectors)
    entries = postings(apply_prefix_filter(vectors, F.lit(bound)), "vector", "norm")
    entries = entries.selectExpr("vector", "place", "term", "weight / norm AS weight")
    shared_terms = materialize(
        entries.groupBy("term").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    # Every vector with a more frequent prefix term is in the dense subset.
    is_joinable = F.col("holders") <= max_rows
    n_rows = (
        shared_terms.filter(is_joinable).agg(F.sum(F.pow("holders", 2))).first()[0] or 0
    )
    n_vectors = vectors.count()
    if n_rows > _MEAN_ROWS * n_vectors:
        empty_pairs = create_small_df(
            vectors.sparkSession, [], "vector bigint, other_vector bigint"
        )
        salting = {"loads": shared_terms, "load": "holders", "spread_by": ["vector"]}
        shared_entries = join_lookup(
            entries.select("vector", "term"), shared_terms, ["term"], **salting
        )
        dense_ids = _distinct_vectors(shared_entries)
        use_all = dense_ids.count() > _NEARLY_ALL * n_vectors
        return CandidatePairs(
            empty_pairs, vectors if use_all else _filter_vectors(vectors, dense_ids)
        )

    entries = materialize(_shared_prefix_entries(entries, shared_terms, max_rows))
    n_salts = salt_count(vectors, F.pow("holders", 2))
    # The product of two suffix norms reaches the bound only if their levels sum to under _LEVELS.
    log_ratio = F.log("tail") / math.log(max(bound, COSINE_STEP) * (1 - COSINE_STEP))
    level = F.least(
        F.greatest(F.floor(_LEVELS * log_ratio), F.lit(0)), F.lit(_LEVELS - 1)
    )
    # Outside the dense subset both vectors are probes, so only the lower-level one needs to match.
    max_level = F.least(_LEVELS - 1 - level, F.when(~F.col("in_crowd"), level))
    probes = entries.filter("NOT in_crowd").withColumns(
        {"level": level, "salt": F.pmod(F.hash("vector"), n_salts)}
    )
    replicated = (
        entries.filter(is_joinable)
        .withColumn("own_level", level)
        .withColumn("level", F.explode(F.sequence(F.lit(0), max_level)))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    )
    join_keys = ["term", "level", "salt"]
    vector_cols = ["a.vector", "b.vector"]
    pairs = (
        probes.repartition(get_shuffle_partitions(vectors), *join_keys)
        .alias("a")
        .join(replicated.hint("merge").alias("b"), join_keys)
        .filter("a.vector < b.vector OR level < own_level OR b.in_crowd")
        .filter(F.expr("a.tail * b.tail") >= bound)
        .groupBy(
            F.least(*vector_cols).alias("vector"),
            F.greatest(*vector_cols).alias("other_vector"),
        )
        .agg(
            F.expr("sum(a.weight * b.weight)").alias("joined"),
            F.least(F.expr("min(a.rest * b.rest)"), F.lit(bound)).alias("not_joined"),
        )
        .filter(F.col("joined") + F.col("not_joined") >= min_cosine - COSINE_STEP)
        .select("vector", "other_vector")
    )
    return CandidatePairs(
        pairs, _filter_vectors(vectors, _distinct_vectors(entries.filter("in_crowd")))
    )


def score_pairs(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the ``cosine``, ``shared_terms`` and each side's ``id`` and ``copies`` to pairs."""
    pairs = materialize(pairs)
    vector_ids = pairs.select(
        F.explode(F.array("vector", "other_vector")).alias("vector")
    ).distinct()
    columns = ["vector", "id", "copies", "norm", "terms", "weights"]
    left = materialize(
        vectors.join(broadcast_if_small(vector_ids), "vector").select(*columns)
    )
    right = left.toDF(*[f"other_{name}" for name in columns])
    joined = pairs
    for key, side in (("vector", left), ("other_vector", right)):
        key_counts = pairs.groupBy(key).count()
        joined = join_lookup(
            joined, side, [key], loads=key_counts, spread_by=pairs.columns
        )
    products = F.map_zip_with(
        F.map_from_arrays("terms", "weights"),
        F.map_from_arrays("other_terms", "other_weights"),
        lambda term, weight, other_weight: weight * other_weight,
    )
    return materialize(
        joined.withColumn(
            "products", F.array_compact(F.map_values(products))
        ).selectExpr(
            *[
                f"{prefix}{name}"
                for prefix in ("", "other_")
                for name in ("vector", "id", "copies")
            ],
            "aggregate(products, 0D, (a, b) -> a + b) / (norm * other_norm) AS cosine",
            "bigint(size(products)) AS shared_terms",
        )
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return every scored pair in both directions."""
    renames = {
        name: f"other_{name}"
        for name in pairs.columns
        if f"other_{name}" in pairs.columns
    }
    renames |= {other: name for name, other in renames.items()}
    return pairs.unionByName(
        pairs.toDF(*[renames.get(name, name) for name in pairs.columns])
    )
