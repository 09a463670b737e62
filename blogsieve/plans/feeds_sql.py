"""DuckDB reference query for the feed jobs. Only seed coverage has one: DuckDB cannot parse XML."""

FEED_SEED_COVERAGE = """
WITH ids AS (
    SELECT 'posts' AS kind, range AS seed_id FROM range(7007001, 7008000)
    UNION ALL SELECT 'comments', range FROM range(9000001, 9000100)
), seeds AS (
    SELECT *, 'https://feeds.example/feeds/' || seed_id || '/' || kind
              || '/default?max-results=4000' AS url
    FROM ids
), responses AS (
    SELECT 'posts' AS kind, * FROM post_feeds UNION ALL SELECT 'comments', * FROM comment_feeds
)
SELECT kind, url, seed_id, count(fetch_id) AS n_fetches,
       CASE WHEN bool_or(status = 200) THEN 'done'
            WHEN count(fetch_id) > 0 THEN 'failed' ELSE 'missing' END AS crawl_state,
       max(fetched_at) AS last_fetched_at
FROM seeds FULL JOIN responses USING (kind, url)
GROUP BY ALL
"""
