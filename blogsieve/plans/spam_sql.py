"""DuckDB reference queries for the spam scoring jobs."""

from blogsieve.functions.spam_signals import BLACKLIST
from blogsieve.operators.spam_score import FIXED_SPAM_LIMIT
from blogsieve.plans.exports_sql import LOAD_COMMENT_LINES, recovered_records
from blogsieve.plans.shared_sql import words

BUILT_IN_BLACKLIST = str(list(BLACKLIST))

_GROUP_KEY = "comment_content, author, is_known"


def hits(term: str) -> str:
    """Return SQL that counts the occurrences of ``term`` in ``comment_content``."""
    return f"(len(string_split(comment_content, {term})) - 1)"


def blacklist_hits(blacklist: str = BUILT_IN_BLACKLIST) -> str:
    """Return SQL that sums the occurrences of all ``blacklist`` terms in ``comment_content``."""
    return f"coalesce(list_sum(list_transform({blacklist}, lambda t: {hits('t')})), 0)::BIGINT"


def features(
    comments_table: str = "blog_comments", blacklist: str = BUILT_IN_BLACKLIST
) -> str:
    """Return a subquery of per-group features for ``comments_table`` and ``known_spam``."""
    return f"""(
    SELECT {_GROUP_KEY}, author IS NOT DISTINCT FROM 'Anonymous' AS is_anonymous,
           {hits("'http'")} AS num_of_links, {blacklist_hits("terms")} AS blacklist_count, repeats
    FROM (SELECT *, count(*) AS repeats
          FROM (SELECT comment_content, author, false AS is_known FROM {comments_table}
                UNION ALL SELECT comment_content, author, true FROM known_spam)
          WHERE comment_content IS NOT NULL GROUP BY ALL),
         (SELECT {blacklist} AS terms))"""


def _normalize_feature(feature: str, offset_agg: str) -> str:
    value_range = f"max({feature}) OVER () - min({feature}) OVER ()"
    return f"coalesce(({feature} - {offset_agg}({feature}) OVER ()) / nullif({value_range}, 0), 0)"


def scored_groups(groups: str = features()) -> str:
    """Return a subquery that adds scaled features, ``spam_factor``, ``spam_limit`` and ``spam``."""
    return f"""(
    WITH factors AS (
        SELECT *, (links_scaled + repeats_scaled + blacklist_scaled * 2) / 4 AS spam_factor
        FROM (SELECT *, {_normalize_feature("num_of_links", "min")} AS links_scaled,
                     {_normalize_feature("blacklist_count", "min")} AS blacklist_scaled,
                     {_normalize_feature("repeats", "min")} AS repeats_scaled
              FROM {groups}))
    SELECT *, spam_factor >= spam_limit AS spam
    FROM factors,
         (SELECT list_sort(list(spam_factor))[(98 * count(*) + 99) // 100] AS spam_limit
          FROM factors))"""


def _top_spam_query(groups: str) -> str:
    return f"""
SELECT row_number() OVER (
           ORDER BY spam_factor DESC, comment_content, author NULLS FIRST, is_known)::INTEGER
           AS spam_rank,
       {_GROUP_KEY}, num_of_links, blacklist_count, repeats, spam_factor, spam
FROM {scored_groups(groups)} QUALIFY spam_rank <= 20
"""


COMMENT_SPAM_FEATURES = f"SELECT * FROM {features()}"

SPAM_SCORE_COMMENTS = f"""
SELECT {_GROUP_KEY}, is_anonymous, links_scaled, blacklist_scaled, repeats_scaled, spam_factor, spam
FROM {scored_groups()}
"""

TOP_SPAM_COMMENTS = _top_spam_query(features())

SPAM_REPORT_FROM_EXPORTS = _top_spam_query(features(f"({LOAD_COMMENT_LINES})"))

FILTER_COMMENT_EXPORTS = f"""
WITH comments AS (
    SELECT file_name, pos, record ->> 'comment_content' AS comment_content,
           record ->> 'published_date' AS published_date, record ->> 'author' AS author
    FROM {recovered_records("comment_exports")}
)
SELECT comments.*, spam_factor,
       (links_scaled + repeats_scaled + blacklist_scaled) / 3 AS mean_factor,
       spam_factor >= {FIXED_SPAM_LIMIT} AS spam
FROM comments
LEFT JOIN (FROM {scored_groups(features("comments"))} WHERE NOT is_known) scores
    ON scores.comment_content = comments.comment_content
   AND scores.author IS NOT DISTINCT FROM comments.author
"""

MOST_FREQUENT_SPAM_WORDS = f"""
SELECT term, row_number() OVER (ORDER BY count(*) DESC, term)::INTEGER AS term_rank, count(*) AS n
FROM (SELECT unnest({words("comment_content")}) AS term FROM known_spam)
WHERE length(term) >= 3 GROUP BY term QUALIFY term_rank <= 100
"""

_LEARNED_BLACKLIST = f"(SELECT list(term) FROM ({MOST_FREQUENT_SPAM_WORDS}))"

SPAM_SCORES_LEARNED_BLACKLIST = f"""
SELECT {_GROUP_KEY}, blacklist_count, spam_factor, spam FROM {scored_groups(features(blacklist=_LEARNED_BLACKLIST))}
"""

SPAM_WEAK_LABELS = f"""
SELECT {_GROUP_KEY}, [links_scaled, blacklist_scaled, repeats_scaled] AS features, spam_factor,
       (is_known OR spam)::INTEGER AS label
FROM {scored_groups()}
"""

SPAM_FEATURE_RANGES = f"WITH found AS {features()}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) AS n_groups, min({name}) AS min_value,
           max({name}) AS max_value, avg({name}) AS mean_value
    FROM found""" for name in ("num_of_links", "blacklist_count", "repeats"))

SPAM_FEATURES_MEAN_NORMALIZED = f"""
SELECT {_GROUP_KEY}, {_normalize_feature("num_of_links", "avg")} AS links_normalized,
       {_normalize_feature("blacklist_count", "avg")} AS blacklist_normalized,
       {_normalize_feature("repeats", "avg")} AS repeats_normalized
FROM {features()}
"""

SPAM_FEATURE_RANKING = f"""
SELECT {_GROUP_KEY}, num_of_links, blacklist_count, repeats,
       rank() OVER (ORDER BY num_of_links DESC, repeats DESC, blacklist_count DESC) AS feature_rank
FROM {features()}
"""

SPAM_THRESHOLD_SWEEP = f"""
WITH found AS {scored_groups()}, scores AS (
    SELECT 'weighted' AS formula, is_known, spam_factor AS score FROM found
    UNION ALL
    SELECT 'mean', is_known, (links_scaled + repeats_scaled + blacklist_scaled) / 3 FROM found
), limits AS (
    SELECT formula, pct, list_sort(list(score))[(pct * count(*) + 99) // 100] AS threshold
    FROM scores, (SELECT unnest([50, 75, 90, 95, 98, 99]) AS pct) GROUP BY formula, pct
)
SELECT formula, pct, threshold, count(*) AS n_flagged,
       count(*) FILTER (is_known) AS n_known_flagged
FROM limits JOIN scores USING (formula) WHERE score >= threshold GROUP BY ALL
"""
