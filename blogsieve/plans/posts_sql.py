"""DuckDB reference queries for the post cleaning and metadata jobs."""

from blogsieve.plans.shared_sql import (
    clean_text,
    epoch_seconds,
    lower_case,
    unescape_brackets,
    strip_tags,
)

CLEAN_POSTS = f"""
SELECT * REPLACE ({clean_text("post_content")} AS post_content) FROM raw_posts
"""

CLEAN_POSTS_ROBUST = rf"""
WITH without_code AS (
    SELECT *, regexp_replace({unescape_brackets("post_content")},
                             '(?is)<script[\s>].*?</script>|<style[\s>].*?</style>',
                             '', 'g') AS html
    FROM raw_posts
), both_ways AS (
    SELECT entry_id, crawled_at, {strip_tags("html")} AS robust,
           {clean_text("post_content")} AS plain
    FROM without_code
)
SELECT entry_id, crawled_at, robust AS post_content, robust IS DISTINCT FROM plain AS differs
FROM both_ways
"""

POST_METADATA = f"""
SELECT post_id, {lower_case("author")} AS author,
       {epoch_seconds("date_created")} AS created_epoch,
       nullif(regexp_extract(post_url, '(?i)^https?://([^/?#]*@)?([^/?#:]*)', 2), '') AS host
FROM blog_posts
"""

AUTHOR_INDEX = f"""
SELECT *, row_number() OVER (ORDER BY n_posts DESC, author) - 1 AS frequency_index,
       row_number() OVER (ORDER BY first_post_id) - 1 AS first_seen_index
FROM (SELECT {lower_case("author")} AS author, count(*) AS n_posts, min(post_id) AS first_post_id
      FROM blog_posts WHERE author IS NOT NULL GROUP BY 1)
"""

POST_CORPUS_UPSERT = f"""
SELECT *, min(crawled_at) OVER (PARTITION BY entry_id) AS first_crawled_at
FROM ({CLEAN_POSTS})
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY crawled_at DESC) = 1
"""
