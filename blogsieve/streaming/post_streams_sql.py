"""DuckDB reference queries for the final output tables of the post streams."""

from blogsieve.plans.posts_sql import CLEAN_POSTS
from blogsieve.plans.shared_sql import keywords, with_stop_words
from blogsieve.plans.similarity_sql import with_norms
from blogsieve.plans.text_sql import VOCABULARY_IDF, weights

STREAM_DOCUMENT_FREQUENCY = f"""
SELECT term, df, sum(tf)::BIGINT AS cf,
       ln(((SELECT count(*) FROM blog_posts) + 1) / (df + 1)) AS idf,
       min(crawled_at) AS first_crawled_at
FROM {weights()} JOIN blog_posts USING (post_id)
GROUP BY term, df
"""

STREAM_NEAREST_POST = f"""
WITH sightings AS (SELECT DISTINCT * FROM ({CLEAN_POSTS})), new_weights AS (
    SELECT entry_id, crawled_at, term, count(*) * idf_smooth AS weight
    FROM (SELECT entry_id, crawled_at,
                 unnest({keywords("title")} || {keywords("post_content")}) AS term
          FROM {with_stop_words("sightings")})
    JOIN ({VOCABULARY_IDF}) USING (term)
    GROUP BY entry_id, crawled_at, term, idf_smooth
), pairs AS (
    SELECT entry_id, crawled_at, post_id, sum(a.weight * b.weight / a.norm / b.norm) AS cosine
    FROM {with_norms("new_weights", "entry_id, crawled_at")} a
    JOIN {with_norms(weights())} b USING (term)
    GROUP BY entry_id, crawled_at, post_id
), best AS (
    SELECT * FROM pairs WHERE round(cosine, 9) > 0 AND round(cosine, 9) <= 0.99
    QUALIFY row_number() OVER (
        PARTITION BY entry_id, crawled_at ORDER BY round(cosine, 9) DESC, post_id) = 1
)
SELECT entry_id, crawled_at, post_id, cosine
FROM sightings LEFT JOIN best USING (entry_id, crawled_at)
"""
