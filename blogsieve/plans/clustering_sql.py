"""DuckDB reference queries for the non-iterative k-means jobs."""

_POINTS = """(
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64)"""

KMEANS_SEED_CENTROIDS = f"""
SELECT (row_number() OVER (ORDER BY md5('42:' || vec_id)) - 1)::INTEGER AS cluster_id,
       vec_id, vector AS centroid
FROM {_POINTS} QUALIFY cluster_id < 10
"""

KMEANS_SINGLE_ROUND = f"""
WITH seeds AS ({KMEANS_SEED_CENTROIDS}), assigned AS (
    SELECT cluster_id, vector, list_distance(vector, centroid) ** 2 AS squared
    FROM {_POINTS} points, seeds
    QUALIFY row_number() OVER (
        PARTITION BY points.vec_id ORDER BY round(squared, 9), cluster_id) = 1
), means AS (
    SELECT cluster_id, list(mean ORDER BY place) AS moved
    FROM (SELECT cluster_id, place, avg(x) AS mean
          FROM (SELECT cluster_id, unnest(range(64)) AS place, unnest(vector) AS x FROM assigned)
          GROUP BY ALL)
    GROUP BY cluster_id
), clusters AS (
    SELECT cluster_id, count(squared) AS n_points, coalesce(sum(squared), 0) AS cost,
           any_value(coalesce(moved, seeds.centroid)) AS centroid,
           any_value(coalesce(list_distance(moved, seeds.centroid), 0)) AS shift
    FROM seeds LEFT JOIN assigned USING (cluster_id) LEFT JOIN means USING (cluster_id)
    GROUP BY cluster_id
)
SELECT *, max(shift) OVER () AS max_shift FROM clusters
"""
