"""K-means jobs for the dense vectors in ``embeddings`` and the text in ``blog_posts``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsieve.functions.columns import round_for_comparison
from blogsieve.functions.markup import clean_content
from blogsieve.functions.text import keywords
from blogsieve.operators import kmeans_dense, kmeans_sparse
from blogsieve.operators.kmeans import KMeansSettings, sample_seed_points
from blogsieve.operators.ranking import latest_per_key, add_preceding_sum
from blogsieve.operators.similarity import MASK_COSINE, nearest_neighbours
from blogsieve.operators.skew import broadcast_if_small, join_lookup
from blogsieve.operators.tfidf import WeightedCorpus
from blogsieve.operators.topics import top_keywords
from blogsieve.operators.vectors import DistinctVectors
from blogsieve.plans.similarity import post_vectors
from blogsieve.plans.text import TEXT_FIELDS, build_post_documents, raw_post_keywords
from blogsieve.schemas import POST_FIELDS
from blogsieve.session import materialize, new_shared_path, create_small_df
from blogsieve.sources.exports import recover_records, split_corrupt
from blogsieve.sources.sinks import Output
from blogsieve.sources.tables import Inputs, Tables

DIMENSIONS = 64

_DEFAULT_SETTINGS = KMeansSettings()


def _get_valid_points(embeddings: DataFrame, dimensions: int) -> DataFrame:
    return kmeans_dense.filter_valid_points(
        embeddings, "vec_id", "embedding", dimensions
    )


def _build_weighted_corpus(tables: Tables) -> WeightedCorpus:
    return WeightedCorpus.of(build_post_documents(tables), "post_id")


def _fit_post_topics(
    corpus: WeightedCorpus, settings: KMeansSettings
) -> kmeans_sparse.Topics:
    """Cluster posts into topics and label each centroid coordinate with its ``term``."""
    topics = kmeans_sparse.cluster_by_terms(DistinctVectors.of(corpus), settings)
    labeled = topics.centroids.join(corpus.terms, "term_id").select(
        "cluster_id", "term", "weight"
    )
    return topics._replace(centroids=labeled)


def _select_post_clusters(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "id AS post_id", "cluster_id", "distance", "iterations AS rounds"
    )


def kmeans_seed_centroids(
    spark: SparkSession,
    inputs: Inputs,
    *,
    k: int = _DEFAULT_SETTINGS.k,
    seed: int = _DEFAULT_SETTINGS.seed,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Sample ``k`` distinct embeddings as initial centroids, deterministically for a given seed."""
    points = _get_valid_points(Tables(spark, inputs).read("embeddings"), dimensions)
    centroid = F.col("vector").cast("array<double>").alias("centroid")
    return sample_seed_points(points, "vec_id", k, seed).select(
        "cluster_id", "vec_id", centroid
    )


def kmeans_single_round(
    spark: SparkSession,
    inputs: Inputs,
    *,
    k: int = _DEFAULT_SETTINGS.k,
    seed: int = _DEFAULT_SETTINGS.seed,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Run one iteration on the embeddings and report each cluster's size, cost and shift."""
    schema = (
        "cluster_id int, n_points bigint, cost double, centroid array<double>, "
        "shift double, max_shift double"
    )
    points = _get_valid_points(Tables(spark, inputs).read("embeddings"), dimensions)
    initial_centroids = kmeans_dense.seed_centroids(points, "vec_id", k, seed)
    (totals,) = kmeans_dense.compute_cluster_totals(points, [initial_centroids])
    shifts = kmeans_dense.centroid_shifts(initial_centroids, totals.means)
    rows = [
        (cluster_id, *row, shifts.max())
        for cluster_id, row in enumerate(zip(*totals, shifts))
    ]
    return create_small_df(spark, rows, schema)


def kmeans_dense_vectors(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    k: int = _DEFAULT_SETTINGS.k,
    tolerance: float = _DEFAULT_SETTINGS.tolerance,
    seed: int = _DEFAULT_SETTINGS.seed,
    max_iterations: int = _DEFAULT_SETTINGS.max_iterations,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Cluster the embeddings until convergence and write the final centroids to ``centroids``."""
    tables = Tables(spark, inputs)
    settings = KMeansSettings(k, tolerance, seed, max_iterations)
    sink = Output(
        tables, output, "kmeans_dense_vectors", dimensions=dimensions, **vars(settings)
    )
    points = materialize(_get_valid_points(tables.spread("embeddings"), dimensions))
    initial_centroids = kmeans_dense.seed_centroids(points, "vec_id", k, seed)
    (model,) = kmeans_dense.fit(points, [initial_centroids], settings)
    centroids = enumerate(model.centroids)
    sink.write(
        "centroids",
        create_small_df(spark, centroids, "cluster_id int, centroid array<double>"),
    )
    clusters = kmeans_dense.assign(points, model).withColumn(
        "rounds", F.lit(model.iterations)
    )
    return sink.deliver("clusters", clusters)


def kmeans_choose_k(
    spark: SparkSession,
    inputs: Inputs,
    *,
    ks: Sequence[int] = (2, 5, 10, 20, 40),
    tolerance: float = _DEFAULT_SETTINGS.tolerance,
    seed: int = _DEFAULT_SETTINGS.seed,
    max_iterations: int = _DEFAULT_SETTINGS.max_iterations,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Cluster the embeddings for all ``ks`` at once and report within-cluster sums of squares."""
    settings = KMeansSettings(max(ks), tolerance, seed, max_iterations)
    points = materialize(
        _get_valid_points(Tables(spark, inputs).spread("embeddings"), dimensions)
    )
    initial_centroids = kmeans_dense.seed_centroids(points, "vec_id", max(ks), seed)
    models = kmeans_dense.fit(points, [initial_centroids[:k] for k in ks], settings)
    totals = kmeans_dense.compute_cluster_totals(
        points, [model.centroids for model in models]
    )
    rows = [
        (k, cluster_id, size, cost, centroid)
        for k, model, (sizes, costs, _) in zip(ks, models, totals)
        for cluster_id, (size, cost, centroid) in enumerate(
            zip(sizes, costs, model.centroids)
        )
        if size
    ]
    schema = (
        "k int, cluster_id int, n_points bigint, cost double, centroid array<double>"
    )
    return create_small_df(spark, rows, schema)


def kmeans_post_topics(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    k: int = _DEFAULT_SETTINGS.k,
    tolerance: float = _DEFAULT_SETTINGS.tolerance,
    seed: int = _DEFAULT_SETTINGS.seed,
    max_iterations: int = _DEFAULT_SETTINGS.max_iterations,
) -> DataFrame:
    """Cluster posts into topics by their L2-normalized TF-IDF vectors.

    Writes the non-zero coordinates of the final centroids to ``centroids`` and the term weights
    to ``vocabulary``. Together they form the model used by ``new_post_topics``.
    """
    tables = Tables(spark, inputs)
    settings = KMeansSettings(k, tolerance, seed, max_iterations)
    sink = Output(tables, output, "kmeans_post_topics", **vars(settings))
    corpus = _build_weighted_corpus(tables)
    topics = _fit_post_topics(corpus, settings)
    sink.write("vocabulary", corpus.terms)
    sink.write("centroids", topics.centroids)
    return sink.deliver("clusters", _select_post_clusters(topics.documents))


def new_post_topics(
    spark: SparkSession, inputs: Inputs, *, model: str = ""
) -> DataFrame:
    """Assign the latest version of each post in ``raw_posts`` to the nearest existing topic.

    ``model`` is the output directory of ``kmeans_post_topics``. If omitted, topics are first
    fitted on ``blog_posts``. Posts with no keywords in the model's vocabulary are dropped.
    """
    tables = Tables(spark, inputs)
    if not model:
        model = new_shared_path(spark, "topics")
        kmeans_post_topics(spark, inputs, model)
    posts = latest_per_key(tables.read("raw_posts"), ["entry_id"], ["crawled_at"])
    documents = posts.select("entry_id", raw_post_keywords(tables))
    vocabulary = spark.read.parquet(f"{model}/vocabulary")
    corpus = WeightedCorpus.against(documents, "entry_id", vocabulary)
    return kmeans_sparse.assign_topics(corpus, spark.read.parquet(f"{model}/centroids"))


def cluster_top_keywords(
    spark: SparkSession,
    inputs: Inputs,
    *,
    n_terms: int = 10,
    k: int = _DEFAULT_SETTINGS.k,
    tolerance: float = _DEFAULT_SETTINGS.tolerance,
    seed: int = _DEFAULT_SETTINGS.seed,
    max_iterations: int = _DEFAULT_SETTINGS.max_iterations,
) -> DataFrame:
    """Summarise each topic by its size, its top terms and the post nearest to its centroid."""
    tables = Tables(spark, inputs)
    settings = KMeansSettings(k, tolerance, seed, max_iterations)
    topics = _fit_post_topics(_build_weighted_corpus(tables), settings)
    posts = tables.read("blog_posts").selectExpr("post_id AS id", "blog_id", "title")
    cluster_stats = (
        topics.documents.join(broadcast_if_small(posts), "id")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("blog_id").alias("n_blogs"),
            F.min(F.struct(round_for_comparison("squared"), "id", "title")).alias(
                "central"
            ),
        )
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct("keyword_rank", "term")))[
        "term"
    ]
    terms = top_keywords(topics.centroids, "cluster_id", n_terms).groupBy("cluster_id")
    return cluster_stats.join(
        terms.agg(ranked_terms.alias("top_terms")), "cluster_id"
    ).selectExpr(
        "cluster_id",
        "n_posts",
        "n_blogs",
        "top_terms",
        "central.id AS central_post_id",
        "central.title AS central_title",
    )


def cluster_posts_by_similarity(
    spark: SparkSession,
    inputs: Inputs,
    *,
    k: int = _DEFAULT_SETTINGS.k,
    tolerance: float = _DEFAULT_SETTINGS.tolerance,
    seed: int = _DEFAULT_SETTINGS.seed,
    max_iterations: int = _DEFAULT_SETTINGS.max_iterations,
    mask: float = MASK_COSINE,
    fields: Sequence[str] = TEXT_FIELDS,
    idf_mode: str = "smooth",
) -> DataFrame:
    """Cluster posts with similar neighbours by running k-means on similarity matrix rows."""
    settings = KMeansSettings(k, tolerance, seed, max_iterations)
    vectors = post_vectors(Tables(spark, inputs), fields, idf_mode)
    return _select_post_clusters(
        kmeans_sparse.cluster_by_similarity(vectors, settings, mask)
    )


def post_topic_silhouette(
    spark: SparkSession,
    inputs: Inputs,
    *,
    k: int = _DEFAULT_SETTINGS.k,
    tolerance: float = _DEFAULT_SETTINGS.tolerance,
    seed: int = _DEFAULT_SETTINGS.seed,
    max_iterations: int = _DEFAULT_SETTINGS.max_iterations,
) -> DataFrame:
    """Compute each post's silhouette score (-1 to 1), comparing its topic with the next nearest.

    A negative ``silhouette`` suggests a misassigned post. It is null if there is only one topic.
    """
    corpus = _build_weighted_corpus(Tables(spark, inputs))
    topics = _fit_post_topics(
        corpus, KMeansSettings(k, tolerance, seed, max_iterations)
    )
    return kmeans_sparse.compute_silhouettes(corpus, topics)


def exports_to_post_clusters(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    idf_mode: str = "floor",
    k: int = _DEFAULT_SETTINGS.k,
    tolerance: float = _DEFAULT_SETTINGS.tolerance,
    seed: int = _DEFAULT_SETTINGS.seed,
    max_iterations: int = _DEFAULT_SETTINGS.max_iterations,
    mask: float = MASK_COSINE,
) -> DataFrame:
    """Parse possibly malformed crawler exports and find each post's nearest neighbour and cluster.

    Reads ``post_exports`` and ``stop_words``, and assigns post ids by file name and position.
    Writes the cleaned posts with their results to ``posts``, and corrupt lines to ``quarantine``.
    """
    tables = Tables(spark, inputs)
    settings = KMeansSettings(k, tolerance, seed, max_iterations)
    stop_words = tables.stop_words()
    options = {"idf_mode": idf_mode, "mask": mask, **vars(settings)}
    sink = Output(tables, output, "exports_to_post_clusters", **options)
    recovered = recover_records(tables.spread("post_exports"), POST_FIELDS)
    records, corrupt = split_corrupt(
        materialize(recovered.withColumn("post_content", clean_content("post_content")))
    )
    sink.write("quarantine", corrupt)

    # Sort only the per-file counts. A post's id is its file's offset plus its position in the file.
    offsets = add_preceding_sum(
        records.groupBy("file_name").count(), ["file_name"], "count", "start"
    )
    posts = join_lookup(
        records, offsets, ["file_name"], loads=offsets, spread_by=["pos"]
    ).select(
        (F.col("start") + F.col("pos")).alias("post_id"), "file_name", *POST_FIELDS
    )
    documents = posts.select(
        "post_id", keywords(TEXT_FIELDS, stop_words).alias("keywords")
    )
    vectors = DistinctVectors.of(WeightedCorpus.of(documents, "post_id", idf_mode))
    neighbours = nearest_neighbours(vectors, 1, mask).drop("rank")
    clusters = _select_post_clusters(
        kmeans_sparse.cluster_by_similarity(vectors, settings, mask)
    )
    neighbours = neighbours.toDF("post_id", "other_post_id", "cosine")
    results = materialize(neighbours.join(clusters, "post_id"))
    enriched = posts.join(broadcast_if_small(results), "post_id")
    stored = spark.read.schema(enriched.schema).parquet(sink.write("posts", enriched))
    return stored.select("post_id", "file_name", "post_url", *results.columns[1:])
