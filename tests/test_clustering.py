"""Tests comparing the k-means jobs with a dense-matrix implementation of Lloyd's algorithm."""

import numpy as np
import pytest

from blogsieve.operators import kmeans_dense
from blogsieve.operators.kmeans import KMeansSettings
from blogsieve.plans import clustering, exports_sql, posts_sql
from blogsieve.plans.shared_sql import clean_text
from blogsieve.session import create_small_df
from tests.plain import vectors as plain
from tests.support import (
    assert_same_rows,
    make_timestamp,
    select_columns,
    run_duckdb_query,
    read_rows,
    session_settings,
    write_tables,
)


def dense_points(tables) -> tuple[list[int], np.ndarray]:
    valid_vectors = {
        row["vec_id"]: vector
        for row in read_rows(tables, "embeddings")
        if np.isfinite(vector := np.array(row["embedding"] or [], float)).sum()
        == len(vector)
        == 64
    }
    return list(valid_vectors), np.array(list(valid_vectors.values()))


def topic_points(tables) -> tuple[list[dict], np.ndarray, list[str]]:
    posts = read_rows(tables, "blog_posts")
    tfidf, terms = plain.unit_tfidf(posts, read_rows(tables, "stop_words"))
    nonzero_mask = tfidf.any(axis=1)
    return (
        [post for post, keep in zip(posts, nonzero_mask) if keep],
        tfidf[nonzero_mask],
        terms,
    )


def get_post_ids(posts: list[dict]) -> list[int]:
    return [post["post_id"] for post in posts]


def expected_similarity_clusters(tables, **settings) -> list[dict]:
    posts = read_rows(tables, "blog_posts")
    tfidf, _ = plain.unit_tfidf(posts, read_rows(tables, "stop_words"))
    return plain.cluster_rows(
        "post_id", get_post_ids(posts), plain.masked_cosines(tfidf), **settings
    )


def test_fit_converges_to_means_and_keeps_empty_cluster_centroids(spark):
    points_df = create_small_df(
        spark, [([x],) for x in (0.0, 1.0, 10.0, 11.0)], "vector array<double>"
    )
    (model,) = kmeans_dense.fit(
        points_df, [np.array([[0.0], [1.0], [99.0]])], KMeansSettings()
    )
    assert model.centroids.tolist() == [[0.5], [10.5], [99.0]]
    assert model.iterations == 3


def test_dense_vectors(spark, tables, tmp_path):
    ids, points = dense_points(tables)
    result = clustering.kmeans_dense_vectors(spark, tables, str(tmp_path))
    assert_same_rows(result, plain.cluster_rows("vec_id", ids, points))
    centroids = plain.kmeans(ids, points).centroids.tolist() if ids else []
    expected = [
        {"cluster_id": i, "centroid": centroid} for i, centroid in enumerate(centroids)
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "centroids")), expected)


def test_choose_k(spark, tables):
    ids, points = dense_points(tables)
    expected = []
    for k in (2, 5, 10, 20, 40) if ids else ():
        centroids = plain.kmeans(ids, points, k).centroids
        sq_distances = plain.squared_distances(points, centroids)
        assignments = sq_distances.argmin(axis=1)
        expected += [
            {
                "k": k,
                "cluster_id": cluster,
                "n_points": int((assignments == cluster).sum()),
                "cost": float(sq_distances[assignments == cluster, cluster].sum()),
                "centroid": centroids[cluster].tolist(),
            }
            for cluster in set(assignments.tolist())
        ]
    assert_same_rows(clustering.kmeans_choose_k(spark, tables), expected)


def test_post_topics(spark, tables, tmp_path):
    posts, points, terms = topic_points(tables)
    result = clustering.kmeans_post_topics(spark, tables, str(tmp_path))
    assert_same_rows(result, plain.cluster_rows("post_id", get_post_ids(posts), points))
    centroids = (
        plain.kmeans(get_post_ids(posts), points).centroids.tolist() if posts else []
    )
    expected = [
        {"cluster_id": cluster, "term": term, "weight": weight}
        for cluster, centroid in enumerate(centroids)
        for term, weight in zip(terms, centroid)
        if weight
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "centroids")), expected)


def expected_new_post_topics(tables, **settings) -> list[dict]:
    posts, points, _ = topic_points(tables)
    if not posts:
        return []
    centroids = plain.kmeans(get_post_ids(posts), points, **settings).centroids
    new_posts = run_duckdb_query(tables, posts_sql.POST_CORPUS_UPSERT)
    corpus = read_rows(tables, "blog_posts")
    stop_words = read_rows(tables, "stop_words")
    tfidf, _ = plain.unit_tfidf(corpus, stop_words, new_posts)
    rows = []
    for post, point, sq_distances in zip(
        new_posts, tfidf, plain.squared_distances(tfidf, centroids)
    ):
        cluster = int(sq_distances.round(9).argmin())
        distance = (
            float(np.sqrt(sq_distances[cluster]))
            if sq_distances[cluster] >= 1e-12
            else 0.0
        )
        if point.any():
            rows.append(
                {
                    "entry_id": post["entry_id"],
                    "cluster_id": cluster,
                    "distance": distance,
                }
            )
    return rows


def test_assigns_new_posts_to_nearest_topic(spark, tables):
    assert_same_rows(
        clustering.new_post_topics(spark, tables), expected_new_post_topics(tables)
    )


def test_applies_saved_topic_model_without_corpus(spark, awkward_tables, tmp_path):
    clustering.kmeans_post_topics(spark, awkward_tables, str(tmp_path), k=3)
    inputs = {
        name: f"{awkward_tables}/{name}.parquet" for name in ("raw_posts", "stop_words")
    }
    result = clustering.new_post_topics(spark, inputs, model=str(tmp_path))
    assert_same_rows(result, expected_new_post_topics(awkward_tables, k=3))


def test_cluster_top_keywords(spark, tables):
    posts, points, terms = topic_points(tables)
    expected = []
    if posts:
        model = plain.kmeans(get_post_ids(posts), points)
        for cluster in set(model.clusters.tolist()):
            member_indices = np.flatnonzero(model.clusters == cluster)
            central_index = min(
                member_indices,
                key=lambda i: (model.squared[i].round(9), posts[i]["post_id"]),
            )
            ranked_terms = sorted(zip(-model.centroids[cluster].round(9), terms))
            expected.append(
                {
                    "cluster_id": cluster,
                    "n_posts": len(member_indices),
                    "n_blogs": len(
                        {posts[i]["blog_id"] for i in member_indices} - {None}
                    ),
                    "top_terms": [
                        term for neg_weight, term in ranked_terms[:10] if neg_weight < 0
                    ],
                    "central_post_id": posts[central_index]["post_id"],
                    "central_title": posts[central_index]["title"],
                }
            )
    assert_same_rows(clustering.cluster_top_keywords(spark, tables), expected)


def test_similarity_clustering(spark, tables):
    assert_same_rows(
        clustering.cluster_posts_by_similarity(spark, tables),
        expected_similarity_clusters(tables),
    )


def test_broadcast_centroids_on_edge_case_posts(spark, awkward_tables):
    posts, points, _ = topic_points(awkward_tables)
    topics_df = clustering.kmeans_post_topics(spark, awkward_tables)
    assert_same_rows(
        topics_df, plain.cluster_rows("post_id", get_post_ids(posts), points)
    )
    similarity_clusters_df = clustering.cluster_posts_by_similarity(
        spark, awkward_tables
    )
    assert_same_rows(
        similarity_clusters_df, expected_similarity_clusters(awkward_tables)
    )


def test_joins_with_hot_and_cold_terms(spark, sample_tables):
    posts, points, _ = topic_points(sample_tables)
    with session_settings(spark, {"spark.blogsieve.broadcastBytes": "200000"}):
        result = clustering.kmeans_post_topics(spark, sample_tables)
    assert_same_rows(result, plain.cluster_rows("post_id", get_post_ids(posts), points))


def test_row_norms_with_multiple_tiles_and_hot_terms(spark, sample_tables):
    with session_settings(spark, {"spark.blogsieve.shardEntries": "5000"}):
        result = clustering.cluster_posts_by_similarity(
            spark, sample_tables, max_iterations=1
        )
    assert_same_rows(
        result, expected_similarity_clusters(sample_tables, max_iterations=1)
    )


def test_masks_near_duplicate_group_in_factored_form(spark, tmp_path, monkeypatch):
    template = " ".join(f"word{i}" for i in range(40)) + " "
    contents = [template * 30 + f"visitor{i % 140}" for i in range(150)]
    contents += [f"word{i % 5} visitor{i % 9} other{i}" for i in range(300)]
    posts = [
        {"post_id": i, "post_content": content} for i, content in enumerate(contents)
    ]
    tables = write_tables(tmp_path, blog_posts=posts)
    monkeypatch.delattr("blogsieve.operators.vector_search.Search.multiply")
    settings = {
        "spark.blogsieve.shardEntries": "1000",
        "spark.blogsieve.rowsPerVector": "200",
    }
    with session_settings(spark, settings):
        result = clustering.cluster_posts_by_similarity(spark, tables)
    assert_same_rows(result, expected_similarity_clusters(tables), tolerance=1e-6)


def test_similarity_clustering_with_custom_settings(spark, awkward_tables):
    settings = {"k": 3, "tolerance": 1e-4, "seed": 7, "max_iterations": 2}
    result = clustering.cluster_posts_by_similarity(spark, awkward_tables, **settings)
    assert_same_rows(result, expected_similarity_clusters(awkward_tables, **settings))


def test_fewer_posts_than_clusters(spark, tmp_path):
    titles = ["red apples", "red pears", "plums", None]
    posts = [
        {"post_id": i, "title": title, "crawled_at": make_timestamp()}
        for i, title in enumerate(titles)
    ]
    tables = write_tables(tmp_path, blog_posts=posts)
    assert_same_rows(
        clustering.cluster_posts_by_similarity(spark, tables),
        expected_similarity_clusters(tables),
    )


def test_silhouette_scores(spark, tables):
    posts, points, _ = topic_points(tables)
    clusters = plain.kmeans(get_post_ids(posts), points).clusters if posts else []
    expected = []
    for post, point, own_cluster in zip(posts, points, clusters):
        sq_distances, cluster_size = ((points - point) ** 2).sum(axis=1), (
            clusters == own_cluster
        ).sum()
        means = {
            cluster: sq_distances[clusters == cluster].mean()
            for cluster in set(clusters) - {own_cluster}
        }
        other_cluster = min(
            means, key=lambda cluster: (means[cluster].round(9), cluster)
        )
        a = sq_distances[clusters == own_cluster].sum() / max(cluster_size - 1, 1)
        b = means[other_cluster]
        expected.append(
            {
                "post_id": post["post_id"],
                "cluster_id": int(own_cluster),
                "other_cluster_id": int(other_cluster),
                "silhouette": (
                    (b - a) / max(a, b)
                    if cluster_size > 1 and abs(b - a) >= 1e-6
                    else 0.0
                ),
            }
        )
    assert_same_rows(clustering.post_topic_silhouette(spark, tables), expected)


def test_silhouette_is_null_for_single_cluster(spark, awkward_tables):
    result = clustering.post_topic_silhouette(spark, awkward_tables, k=1)
    assert {row[1:] for row in result.collect()} == {(0, None, None)}


@pytest.mark.parametrize("which", ["sample", "awkward", "empty"])
def test_exports_to_post_clusters(spark, request, tmp_path, which):
    tables = request.getfixturevalue(f"{which}_tables")
    posts = run_duckdb_query(
        tables,
        f"""SELECT file_name, record ->> 'post_url' AS post_url, record ->> 'title' AS title,
                   {clean_text("(record ->> 'post_content')")} AS post_content
            FROM {exports_sql.recovered_records("post_exports")} ORDER BY file_name, pos""",
    )
    tfidf, _ = plain.unit_tfidf(
        posts, read_rows(tables, "stop_words"), idf_mode="floor"
    )
    cosines = plain.masked_cosines(tfidf)
    expected = plain.cluster_rows("post_id", list(range(len(posts))), cosines)
    for row, post, similarities in zip(expected, posts, cosines):
        nearest_id = int(similarities.round(9).argmax())
        other_id, cosine = (
            (nearest_id, float(similarities[nearest_id]))
            if similarities[nearest_id]
            else (None, None)
        )
        row |= post | {"other_post_id": other_id, "cosine": cosine}

    result = clustering.exports_to_post_clusters(spark, tables, str(tmp_path))
    assert_same_rows(result, select_columns(expected, *result.columns))
    written_df = spark.read.parquet(str(tmp_path / "posts")).select(
        "post_id", "post_content"
    )
    assert_same_rows(written_df, select_columns(expected, "post_id", "post_content"))


def test_settings_reject_zero_clusters():
    with pytest.raises(ValueError, match="at least one"):
        KMeansSettings(k=0)
