"""DuckDB reference queries for the final output tables of the comment streams."""

from blogsieve.plans.exports_sql import LOAD_COMMENT_LINES
from blogsieve.plans.shared_sql import utc_timestamp
from blogsieve.plans.spam_sql import blacklist_hits, features, hits, scored_groups

STREAM_COMMENT_INGEST = f"""
SELECT file_name, comment_content, published_date, author,
       {utc_timestamp("published_date")} AS published_at
FROM ({LOAD_COMMENT_LINES}) WHERE comment_content IS NOT NULL
"""

STREAM_COMMENT_REPEATS = """
SELECT comment_content, author, count(*) AS repeats, count(DISTINCT comment_id) AS n_comments,
       min(crawled_at) AS first_crawled_at, max(crawled_at) AS last_crawled_at
FROM blog_comments WHERE comment_content IS NOT NULL
GROUP BY comment_content, author HAVING count(*) > 1
"""


def _min_max_scale(feature: str) -> str:
    low, high = (f"(SELECT {agg}({feature}) FROM earlier)" for agg in ("min", "max"))
    return f"coalesce(({feature} - {low}) / nullif({high} - {low}, 0), 0)"


STREAM_SPAM_ALERTS = f"""
WITH earlier AS {scored_groups(features(f"({LOAD_COMMENT_LINES})"))}, streamed AS (
    SELECT comment_content, author, num_of_links, blacklist_count, repeats,
           ({_min_max_scale("num_of_links")} + {_min_max_scale("repeats")} + {_min_max_scale("blacklist_count")} * 2) / 4
               AS spam_factor
    FROM {features()} WHERE NOT is_known
)
SELECT * FROM streamed WHERE spam_factor >= (SELECT max(spam_limit) FROM earlier)
"""

STREAM_DAILY_COMMENT_SIGNALS = f"""
SELECT blog_id, published_at::DATE AS published_day, count(*) AS n_comments,
       count(*) FILTER (author = 'Anonymous') AS n_anonymous,
       sum({hits("'http'")})::BIGINT AS num_of_links,
       sum({blacklist_hits()})::BIGINT AS blacklist_count,
       count(*) FILTER (epoch_us(crawled_at) > epoch_us(published_at + INTERVAL 48 HOURS)) AS n_late
FROM (SELECT *, {utc_timestamp("published_date")} AS published_at FROM blog_comments)
WHERE comment_content IS NOT NULL AND published_at IS NOT NULL
GROUP BY 1, 2
"""
