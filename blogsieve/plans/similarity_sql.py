"""DuckDB reference queries for the similarity jobs, using brute-force all-pairs comparison."""

from blogsieve.plans.text_sql import POST_KEYWORDS, weights


def with_norms(weight_table: str, key: str = "post_id") -> str:
    """Add each vector's L2 ``norm`` to its term weights and drop zero vectors."""
    return f"""(
    SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY {key})) AS norm
    FROM {weight_table} QUALIFY norm > 0)"""


def _all_pairs_similarity(weight_table: str) -> str:
    return f"""(
    WITH entries AS {with_norms(weight_table)}
    SELECT a.post_id, b.post_id AS other_post_id, sum(a.weight * b.weight) AS dot_product,
           sum(a.weight * b.weight) / any_value(a.norm * b.norm) AS cosine, count(*) AS shared_terms
    FROM entries a JOIN entries b USING (term)
    GROUP BY a.post_id, b.post_id)"""


_PAIRS = _all_pairs_similarity(weights())

_RANKED_PAIRS = f"""(
    SELECT *, row_number() OVER (
               PARTITION BY post_id ORDER BY round(cosine, 9) DESC, other_post_id) AS place
    FROM {_PAIRS} WHERE round(cosine, 9) > 0 AND round(cosine, 9) <= 0.99)"""

NEAREST_POST = f"""
SELECT posts.post_id, other_post_id, cosine,
       other.title_keywords || other.post_content_keywords AS other_keywords
FROM blog_posts posts
LEFT JOIN (SELECT * FROM {_RANKED_PAIRS} WHERE place = 1) USING (post_id)
LEFT JOIN ({POST_KEYWORDS}) other ON other.post_id = other_post_id
"""

RELATED_POSTS = f"""
SELECT own.post_id, place::INTEGER AS related_rank, other_post_id, cosine, own.title,
       other.title AS other_title
FROM {_RANKED_PAIRS}
JOIN blog_posts own USING (post_id)
JOIN blog_posts other ON other.post_id = other_post_id
WHERE place <= 5
"""

SIMILAR_POST_PAIRS = f"""
SELECT post_id, other_post_id, cosine, shared_terms FROM {_PAIRS}
WHERE post_id < other_post_id AND round(cosine, 9) BETWEEN 0.5 AND 0.99
"""

MASKED_NEAR_COPIES = f"""
SELECT post_id, count(*) AS n_hidden, min(other_post_id) AS first_hidden_id,
       max(cosine) AS top_cosine
FROM {_PAIRS} WHERE post_id <> other_post_id AND round(cosine, 9) > 0.99
GROUP BY post_id
"""

REPOSTING_BLOGS = f"""
SELECT own.blog_id, original.blog_id AS source_blog_id, count(*) AS n_reposts,
       count(DISTINCT original.post_id) AS n_originals
FROM ({MASKED_NEAR_COPIES})
JOIN blog_posts own USING (post_id)
JOIN blog_posts original ON original.post_id = first_hidden_id
WHERE original.post_id < own.post_id AND original.blog_id <> own.blog_id
GROUP BY ALL
"""

TITLE_COSINE_MATRIX = f"""
SELECT post_id, other_post_id, dot_product, cosine
FROM {_all_pairs_similarity(weights("title_keywords"))} WHERE dot_product > 0
"""


def _field_agreement_query(field: str, other_field: str) -> str:
    return f"""
SELECT post_id, '{field}' AS field, other_post_id, best.cosine,
       CASE WHEN other_post_id IS NOT NULL THEN coalesce(crossed.cosine, 0) END AS cross_cosine
FROM blog_posts
LEFT JOIN (
    FROM {_all_pairs_similarity(weights(f"{field}_keywords"))}
    WHERE round(cosine, 9) > 0 AND round(cosine, 9) <= 0.99
    QUALIFY row_number() OVER (
        PARTITION BY post_id ORDER BY round(cosine, 9) DESC, other_post_id) = 1
) best USING (post_id)
LEFT JOIN {_all_pairs_similarity(weights(f"{other_field}_keywords"))} crossed USING (post_id, other_post_id)
"""


TITLE_CONTENT_AGREEMENT = f"""
{_field_agreement_query("title", "post_content")} UNION ALL {_field_agreement_query("post_content", "title")}
"""

POST_STORY_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM {_PAIRS} WHERE round(cosine, 9) >= 0.5), reached AS (
    SELECT post_id, post_id AS origin FROM blog_posts
    UNION
    SELECT other_post_id, origin FROM reached JOIN links USING (post_id)
)
SELECT post_id, story_id, count(*) OVER story AS n_posts,
       count(DISTINCT blog_id) OVER story AS n_blogs
FROM (SELECT post_id, min(origin) AS story_id FROM reached GROUP BY post_id)
JOIN blog_posts USING (post_id)
WINDOW story AS (PARTITION BY story_id)
"""
