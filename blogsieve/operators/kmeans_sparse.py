"""K-means on documents, where centroids have one dimension per vocabulary term or per document.

Distances are computed from inner products: |x - c|^2 = |x|^2 - 2 x.c + |c|^2. The input is two
tables. ``points`` has one row per distinct ``vector``, with its ``copies`` and its ``square_sum``
|x|^2. ``entries`` stores two sparse matrices L and R as rows of ``(vector, feature, l, r)``.

``kmeans_broadcast`` runs the iterations if the entries fit in a bounded number of blocks;
otherwise ``kmeans_joined`` does. Both produce the same clusters.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsieve.functions.columns import round_for_comparison
from blogsieve.operators import kmeans_joined
from blogsieve.operators.kmeans import (
    ZERO_DISTANCE,
    KMeansSettings,
    distance,
    sample_seed_points,
)
from blogsieve.operators.kmeans_broadcast import PackedPoints
from blogsieve.operators.kmeans_joined import (
    factored_matrix,
    cluster_column_names,
    scale_columns,
    sum_by,
)
from blogsieve.operators.prefix_join import (
    symmetrize_pairs,
    find_candidate_pairs,
    score_pairs,
)
from blogsieve.operators.row_lengths import squared_row_norms
from blogsieve.operators.similarity import MASK_COSINE, check_mask, in_range
from blogsieve.operators.skew import broadcast_if_small, join_lookup
from blogsieve.operators.tfidf import WeightedCorpus
from blogsieve.operators.vector_search import Search, VectorIndex
from blogsieve.operators.vectors import COSINE_STEP, DistinctVectors, postings
from blogsieve.session import materialize

# Limit on near-duplicate pairs materialized for the dense subset, per vector in the whole corpus.
_LISTED_PAIRS_PER_VECTOR = 16


class Topics(NamedTuple):
    """Clustered documents, and the final centroids as ``(cluster_id, term_id, weight)``."""

    documents: DataFrame
    centroids: DataFrame


def _select_seed_vectors(documents: DataFrame, settings: KMeansSettings) -> list[int]:
    """Return the vector ids of the documents sampled as initial centroids."""
    sampled = sample_seed_points(
        documents.toDF("id", "seed"), "id", settings.k, settings.seed
    ).collect()
    return [row.seed for row in sorted(sampled)]


def _term_matrix_entries(vectors: DataFrame) -> DataFrame:
    """Return the entries of the unit-vector matrix X, used as both L and R."""
    return postings(vectors, "vector", "norm").selectExpr(
        "vector", "term AS feature", "weight / norm AS l", "weight / norm AS r"
    )


def _join_to_documents(corpus: DistinctVectors, fitted: DataFrame) -> DataFrame:
    documents = corpus.to_documents(
        fitted.select("vector", "cluster_id", "squared", "iterations")
    )
    return documents.withColumn("distance", distance(F.col("squared")))


def _centroids_from_shares(
    fitted: DataFrame, entries: DataFrame, share_cols: Sequence[str]
) -> DataFrame:
    """Compute the coordinates of centroids represented as weighted sums of points."""
    shares = fitted.select(
        "vector", F.posexplode(F.array(*share_cols)).alias("cluster_id", "share")
    )
    return (
        entries.join(broadcast_if_small(shares.filter("share > 0")), "vector")
        .groupBy("cluster_id", F.col("feature").alias("term_id"))
        .agg(F.expr("sum(share * r)").alias("weight"))
    )


def cluster_by_terms(corpus: DistinctVectors, settings: KMeansSettings) -> Topics:
    """Cluster the documents' L2-normalized weight vectors. Zero vectors are excluded."""
    points = corpus.nonzero.selectExpr("vector", "copies", "1D AS square_sum")
    entries = _term_matrix_entries(corpus.nonzero)
    seeds = _select_seed_vectors(
        corpus.to_documents(points.selectExpr("vector", "vector AS seed")), settings
    )
    if seeds and (packed := PackedPoints.if_blocks_fit(points, entries, settings.k)):
        fitted, centroids = packed.fit(seeds, settings)
        centroids = centroids.withColumnRenamed("feature", "term_id")
    else:
        share_cols = cluster_column_names("share", settings.k)
        with factored_matrix(entries, share_cols) as multiply:
            fitted = kmeans_joined.fit(points, multiply, seeds, settings)
        centroids = _centroids_from_shares(fitted, entries, share_cols)
    return Topics(_join_to_documents(corpus, fitted), centroids)


def _centroid_products(
    corpus: WeightedCorpus, centroids: DataFrame, k: int
) -> DataFrame:
    """Compute each non-zero unit vector's dot products with the centroids, as ``dot0``, etc."""
    dot_cols = cluster_column_names("dot", k)
    by_term = (
        centroids.groupBy("term").pivot("cluster_id", list(range(k))).sum("weight")
    )
    by_term = materialize(by_term.toDF("term", *dot_cols))
    norm = "sqrt(sum(weight * weight))"
    return (
        join_lookup(corpus.weights(), by_term, ["term"], "left", spread_by=[corpus.key])
        .filter("weight > 0")
        .groupBy(corpus.key)
        .agg(
            *[
                F.expr(f"coalesce(sum(weight * {dot}), 0) / {norm}").alias(dot)
                for dot in dot_cols
            ]
        )
    )


def assign_topics(corpus: WeightedCorpus, centroids: DataFrame) -> DataFrame:
    """Assign each document to its nearest centroid and compute the ``distance``.

    The centroids are fixed ``(cluster_id, term, weight)`` rows. Zero vectors are excluded.
    """
    norm_rows = (
        centroids.groupBy("cluster_id").agg(F.expr("sum(weight * weight)")).collect()
    )
    squared_norms = [squared_norm for _, squared_norm in sorted(norm_rows)] or [0.0]
    points = _centroid_products(corpus, centroids, len(squared_norms))
    points = points.withColumn("square_sum", F.lit(1.0))
    assigned = kmeans_joined.with_nearest_cluster(points, squared_norms)
    return assigned.select(
        corpus.key, "cluster_id", distance(F.col("squared")).alias("distance")
    )


def compute_silhouettes(corpus: WeightedCorpus, topics: Topics) -> DataFrame:
    """Compute ``other_cluster_id`` and ``silhouette`` per clustered document, by squared distance.

    A unit vector's mean squared distance to a cluster's members is 2 - 2 x.c, where c is their
    mean, so no pairwise comparison is needed. Centroid coordinates must be keyed by ``term``.
    """
    documents = topics.documents.select(F.col("id").alias(corpus.key), "cluster_id")
    sizes = dict(documents.groupBy("cluster_id").count().collect())
    k = max(sizes, default=0) + 1
    own_cluster = F.col("cluster_id")
    mean_distances = [
        F.greatest(2 - 2 * F.col(dot), F.lit(0.0))
        for dot in cluster_column_names("dot", k)
    ]
    candidates = [
        F.when(
            (own_cluster != cluster) & F.lit(cluster in sizes),
            F.struct(
                round_for_comparison(mean).alias("steps"),
                F.lit(cluster).alias("id"),
                mean.alias("mean"),
            ),
        )
        for cluster, mean in enumerate(mean_distances)
    ]
    size = F.lit([sizes.get(cluster, 0) for cluster in range(k)])[own_cluster]
    intra = F.try_divide(F.array(*mean_distances)[own_cluster] * size, size - 1)
    inter = F.col("other.mean")
    is_neutral = (size == 1) | (F.abs(inter - intra) < ZERO_DISTANCE)
    silhouette = F.when(is_neutral, 0.0).otherwise(
        (inter - intra) / F.greatest(intra, inter)
    )
    return (
        documents.join(_centroid_products(corpus, topics.centroids, k), corpus.key)
        .withColumn("other", F.array_min(F.array(*candidates)))
        .select(
            *documents.columns,
            F.col("other.id").alias("other_cluster_id"),
            F.when(inter.isNotNull(), silhouette).alias("silhouette"),
        )
    )


def _fit_similarity_rows_by_joins(
    points: DataFrame,
    entries: DataFrame,
    dense_search: Search | None,
    seeds: Sequence[int],
    settings: KMeansSettings,
) -> DataFrame:
    share_cols = cluster_column_names("share", settings.k)
    copies = broadcast_if_small(points.select("vector", "copies"))
    with factored_matrix(entries, share_cols) as multiply_by_factors:

        def multiply(operand: DataFrame) -> DataFrame:
            if dense_search is None:
                return multiply_by_factors(operand)
            correction = scale_columns(
                dense_search.multiply(operand, share_cols), "vector", "-1", share_cols
            )
            return multiply_by_factors(operand).union(correction)

        def compute_inner_products(state: DataFrame) -> DataFrame:
            centroids = sum_by(multiply(state), "vector").join(copies, "vector")
            # Weight by copies, because each duplicate document is a separate dimension.
            return multiply(
                materialize(scale_columns(centroids, "vector", "copies", share_cols))
            )

        return kmeans_joined.fit(points, compute_inner_products, seeds, settings)


def cluster_by_similarity(
    corpus: DistinctVectors, settings: KMeansSettings, mask: float = MASK_COSINE
) -> DataFrame:
    """Cluster the rows of the masked similarity matrix without materializing it.

    With unit vectors as the rows of X, the matrix is M = X X' - E, where E holds the masked
    cosines. So M = L R' for L = [X, -E] and R = [X, I], and multiplying by M takes two sparse
    products. Large numbers of near-duplicates would make E dense. For a group F whose pairs are
    all masked, that block is X_F X_F', so the group's terms are added to L and R again as separate
    columns. The remaining pairs of the dense subset (``CandidatePairs.crowd``) are stored in E if
    there are few of them, and are otherwise recomputed in each multiplication.
    """
    check_mask(mask)
    min_cosine = mask + COSINE_STEP
    pairs, dense_vectors = find_candidate_pairs(corpus.nonzero, min_cosine)
    near_duplicates = in_range(
        symmetrize_pairs(score_pairs(pairs, corpus.vectors)), min_cosine, 1.0
    )
    index = VectorIndex.build(dense_vectors, settle_from=min_cosine)
    dense_search = index.search_itself(min_cosine, 1.0)
    group_terms = F.transform(
        "terms", lambda term: F.abs(F.xxhash64(term, "settled") % 2**62)
    )
    group_members = index.family_members.withColumn("terms", group_terms)

    masked = near_duplicates.selectExpr(
        "vector", "other_copies * cosine * cosine AS square_sum"
    )
    near_duplicates = near_duplicates.select("vector", "other_vector", "cosine")
    is_factored = True
    if index.n_shards:
        match_summaries = materialize(dense_search.summaries())
        masked = masked.union(match_summaries.select(*masked.columns))
        masked = masked.union(squared_row_norms(group_members))
        n_pairs = match_summaries.agg(F.sum("n_vectors")).first()[0] or 0
        is_factored = n_pairs <= _LISTED_PAIRS_PER_VECTOR * corpus.vectors.count()
        if n_pairs and is_factored:
            dense_pairs = materialize(
                dense_search.pairs().select(*near_duplicates.columns)
            )
            near_duplicates = near_duplicates.union(dense_pairs)
    partial_sums = squared_row_norms(corpus.nonzero).union(
        masked.selectExpr("vector", "-square_sum")
    )
    points = corpus.vectors.selectExpr("vector", "copies", "0D AS square_sum")
    points = materialize(
        sum_by(points.unionByName(partial_sums, allowMissingColumns=True), "vector")
    )
    # Term ids are non-negative, so negative feature ids are free for the columns of E and I.
    # A group's columns already mask its members' diagonal entries, so those in E are cancelled.
    entries = (
        _term_matrix_entries(corpus.nonzero)
        .union(corpus.nonzero.selectExpr("vector", "-1 - vector", "-1D", "1D"))
        .union(
            near_duplicates.selectExpr("vector", "-1 - other_vector", "-cosine", "0D")
        )
        .union(_term_matrix_entries(group_members).withColumn("l", -F.col("l")))
        .union(group_members.selectExpr("vector", "-1 - vector", "1D", "0D"))
    )

    seeds = _select_seed_vectors(corpus.members, settings)
    packed = (
        seeds
        and is_factored
        and PackedPoints.if_blocks_fit(points, entries, settings.k)
    )
    if packed:
        fitted, _ = packed.fit(seeds, settings, multiplied_out=True)
    else:
        residual_search = None if is_factored else dense_search
        fitted = _fit_similarity_rows_by_joins(
            points, entries, residual_search, seeds, settings
        )
    return _join_to_documents(corpus, fitted)
