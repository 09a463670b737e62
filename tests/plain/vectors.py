"""Reference implementations of TF-IDF, cosine similarity and k-means on dense NumPy matrices."""

import hashlib
import re
from collections import Counter
from typing import NamedTuple

import numpy as np


def words(text: str | None) -> list[str]:
    return re.findall("[a-z0-9_]+", (text or "").lower())


def unit_tfidf(
    posts: list[dict],
    stop_words: list[dict],
    new_posts: list[dict] | None = None,
    idf_mode: str = "smooth",
) -> tuple[np.ndarray, list[str]]:
    """Return the L2-normalised TF-IDF matrix (one row per post) and the term for each column.

    All-zero rows stay zero. If ``new_posts`` is given, vectorise those instead, using the
    vocabulary and IDF weights of ``posts``.
    """
    stop_word_set = {row["word"] for row in stop_words}
    all_posts = posts + (new_posts or [])
    term_counts = [
        Counter(words(post["title"]) + words(post["post_content"]))
        for post in all_posts
    ]
    terms = sorted(set().union(*term_counts[: len(posts)]) - stop_word_set)
    tf = np.array(
        [[counts.get(term, 0) for term in terms] for counts in term_counts], float
    )
    corpus_tf, new_tf = np.split(tf.reshape(len(term_counts), len(terms)), [len(posts)])
    idf = np.log((len(posts) + 1) / ((corpus_tf > 0).sum(axis=0) + 1))
    if idf_mode == "floor":
        idf = np.log((len(posts) // ((corpus_tf > 0).sum(axis=0) + 1)).clip(min=1))
    weights = (corpus_tf if new_posts is None else new_tf) * idf
    norms = np.linalg.norm(weights, axis=1, keepdims=True)
    return weights / np.where(norms > 0, norms, 1), terms


def masked_cosines(unit_vectors: np.ndarray) -> np.ndarray:
    cosines = unit_vectors @ unit_vectors.T
    return np.where(cosines.round(9) > 0.99, 0.0, cosines)


class KMeansResult(NamedTuple):
    clusters: np.ndarray
    centroids: np.ndarray
    squared: np.ndarray
    iterations: int


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )


def kmeans(
    ids, points: np.ndarray, k=10, tolerance=0.04, seed=42, max_iterations=20
) -> KMeansResult:
    id_hashes = [hashlib.md5(f"{seed}:{id_}".encode()).hexdigest() for id_ in ids]
    centroids = points[np.argsort(id_hashes)[:k]]
    iterations, shift = 0, np.inf
    while iterations < max_iterations and shift > tolerance:
        clusters = squared_distances(points, centroids).round(9).argmin(axis=1)
        new_centroids = centroids.copy()
        for cluster in set(clusters):
            new_centroids[cluster] = points[clusters == cluster].mean(axis=0)
        shift = np.linalg.norm(new_centroids - centroids, axis=1).max()
        centroids = new_centroids
        iterations = iterations + 1
    sq_distances = ((points - centroids[clusters]) ** 2).sum(axis=1)
    return KMeansResult(clusters, centroids, sq_distances, iterations)


def cluster_rows(
    key: str, ids: list[int], points: np.ndarray, **settings
) -> list[dict]:
    if not ids:
        return []
    result = kmeans(ids, points, **settings)
    distances = np.sqrt(result.squared)
    return [
        {
            key: id_,
            "cluster_id": cluster,
            "distance": distance if distance >= 1e-6 else 0.0,
            "rounds": result.iterations,
        }
        for id_, cluster, distance in zip(
            ids, result.clusters.tolist(), distances.tolist()
        )
    ]
