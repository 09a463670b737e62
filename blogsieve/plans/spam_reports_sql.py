"""DuckDB reference queries for the spam reports."""

from blogsieve.plans.shared_sql import utc_timestamp, words
from blogsieve.plans.spam_sql import (
    BUILT_IN_BLACKLIST,
    MOST_FREQUENT_SPAM_WORDS,
    hits,
    scored_groups,
)

_ALL_COMMENTS = """(
    SELECT comment_content, author, blog_id, false AS is_known FROM blog_comments
    UNION ALL SELECT comment_content, NULL, NULL, true FROM known_spam)"""

_SCORED_COMMENTS = f"""(
    SELECT c.*, g.spam, g.spam_factor, g.is_anonymous
    FROM blog_comments c JOIN {scored_groups()} g
      ON c.comment_content = g.comment_content AND c.author IS NOT DISTINCT FROM g.author
    WHERE NOT g.is_known)"""

LEARN_BLACKLIST = MOST_FREQUENT_SPAM_WORDS

BLACKLIST_CANDIDATES = f"""
WITH texts AS (
    SELECT DISTINCT comment_content, is_known FROM {_ALL_COMMENTS} WHERE comment_content IS NOT NULL
), shares AS (
    SELECT term, count(*) FILTER (is_known) AS known_texts,
           count(*) FILTER (NOT is_known) AS crawled_texts,
           (known_texts + 1) / (SELECT count(*) + 2 FROM texts WHERE is_known) AS p,
           (crawled_texts + 1) / (SELECT count(*) + 2 FROM texts WHERE NOT is_known) AS q
    FROM (SELECT is_known, unnest(list_distinct({words("comment_content")})) AS term FROM texts)
    WHERE length(term) >= 3 GROUP BY term
)
SELECT term, known_texts, crawled_texts, p * ln(p / q) AS score,
       row_number() OVER (ORDER BY round(score, 9) DESC, term)::INTEGER AS term_rank,
       list_contains({BUILT_IN_BLACKLIST}, term) AS is_listed
FROM shares WHERE known_texts > 0 AND score > 0 QUALIFY term_rank <= 100
"""

BLACKLIST_TERM_HITS = f"""
SELECT term, n_listed,
       coalesce(sum({hits("term")}) FILTER (NOT is_known), 0)::BIGINT AS crawled_hits,
       count(*) FILTER (NOT is_known) AS crawled_rows,
       coalesce(sum({hits("term")}) FILTER (is_known), 0)::BIGINT AS known_hits,
       count(*) FILTER (is_known) AS known_rows
FROM (SELECT term, count(*)::INTEGER AS n_listed
      FROM (SELECT unnest({BUILT_IN_BLACKLIST}) AS term) GROUP BY term)
LEFT JOIN {_ALL_COMMENTS} ON contains(comment_content, term)
GROUP BY term, n_listed
"""

REPEATED_COMMENT_TEXTS = f"""
SELECT comment_content, count(*) AS repeats, count(*) FILTER (is_known) AS n_known,
       count(DISTINCT author) AS n_authors, count(DISTINCT blog_id) AS n_blogs
FROM {_ALL_COMMENTS} WHERE comment_content IS NOT NULL
GROUP BY comment_content HAVING count(*) > 1
"""

BLOG_SPAM_TREND = f"""
SELECT blog_id, strftime({utc_timestamp("published_date")}, '%Y-%m') AS published_month,
       count(*) AS n_comments, count(*) FILTER (spam) AS n_spam,
       count(*) FILTER (spam) / count(*) AS spam_share
FROM {_SCORED_COMMENTS} GROUP BY 1, 2
"""

AUTHOR_SPAM_PROFILE = f"""
SELECT author, is_anonymous, count(*) AS n_comments, count(DISTINCT comment_content) AS n_texts,
       count(DISTINCT blog_id) AS n_blogs, count(*) FILTER (spam) AS n_spam,
       max(spam_factor) AS top_spam_factor
FROM {_SCORED_COMMENTS} GROUP BY author, is_anonymous
"""

SPAM_LINK_HOSTS = f"""
WITH links AS (
    SELECT comment_content, author, is_known, is_known OR spam AS is_spam, repeats,
           unnest(regexp_extract_all(comment_content, 'https?://[A-Za-z0-9._@:-]+')) AS link
    FROM {scored_groups()}
), per_group AS (
    SELECT comment_content, author, is_known, is_spam, sum(repeats) AS n,
           lower(regexp_extract(link, '://(.*@)?([^:]*)', 2)) AS host
    FROM links GROUP BY ALL
)
SELECT host, count(*) AS n_groups, count(*) FILTER (is_spam) AS n_spam_groups,
       count(*) FILTER (is_spam) / count(*) AS spam_share, sum(n)::BIGINT AS n_links
FROM per_group WHERE host <> '' GROUP BY host
"""
