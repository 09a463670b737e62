"""DuckDB reference queries for the text jobs."""

from blogsieve.plans.shared_sql import keywords, lower_case, with_stop_words, words

POST_KEYWORDS = f"""
SELECT post_id, {words("title")} AS title_words, {keywords("title")} AS title_keywords,
       {words("post_content")} AS post_content_words,
       {keywords("post_content")} AS post_content_keywords
FROM {with_stop_words("blog_posts")}
"""

_ALL_KEYWORDS = "title_keywords || post_content_keywords"
_POST_COUNT = "(SELECT count(*) FROM blog_posts)"


def _ngrams(terms: str, n: int) -> str:
    return f"""list_transform(range(1, len({terms}) - {n} + 2),
        lambda i: array_to_string({terms}[i : i + {n} - 1], ' '))"""


def weights(terms: str = _ALL_KEYWORDS) -> str:
    """Return a TF-IDF subquery with columns ``(post_id, term, tf, df, weight)``.

    ``terms`` is a list expression over the columns of ``POST_KEYWORDS``.
    """
    return f"""(
    SELECT *, tf * ln(({_POST_COUNT} + 1) / (df + 1)) AS weight
    FROM (SELECT post_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
          FROM (SELECT post_id, unnest({terms}) AS term FROM ({POST_KEYWORDS}))
          GROUP BY post_id, term))"""


def _frequency_index(column: str) -> str:
    return f"""(
    SELECT {column}, row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS {column}_index
    FROM posts WHERE {column} IS NOT NULL GROUP BY {column})"""


POST_FEATURE_TABLE = f"""
WITH posts AS (SELECT post_id, {lower_case("author")} AS author, post_url FROM blog_posts)
SELECT post_id, author, author_index, post_url_index, title_keywords, post_content_keywords,
       {_ngrams("title_keywords", 2)} AS title_ngrams,
       {_ngrams("post_content_keywords", 10)} AS post_content_ngrams,
       {_ALL_KEYWORDS} AS important_keywords
FROM posts
JOIN ({POST_KEYWORDS}) USING (post_id)
LEFT JOIN {_frequency_index("author")} USING (author)
LEFT JOIN {_frequency_index("post_url")} USING (post_url)
"""

NGRAM_COUNTS = f"""
WITH posts AS ({POST_KEYWORDS}), phrases AS (
    SELECT 'title' AS field, unnest({_ngrams("title_keywords", 2)}) AS ngram, post_id FROM posts
    UNION ALL
    SELECT 'post_content', unnest({_ngrams("post_content_keywords", 10)}), post_id FROM posts
)
SELECT field, ngram, count(*) AS n_occurrences, count(DISTINCT post_id) AS n_posts
FROM phrases GROUP BY ALL HAVING count(*) >= 2
"""

BINARY_BAG_OF_WORDS = f"""
WITH present AS (
    SELECT post_id, dense_rank() OVER (ORDER BY term) - 1 AS term_index
    FROM {weights("post_content_keywords")}
)
SELECT post_id, (SELECT count(DISTINCT term_index) FROM present) AS vocabulary_size,
       coalesce(places, []) AS term_indices
FROM blog_posts
LEFT JOIN (SELECT post_id, list_sort(list(term_index)) AS places FROM present GROUP BY ALL)
USING (post_id)
"""

VOCABULARY_IDF = f"""
SELECT *, ln(({_POST_COUNT} + 1) / (df + 1)) AS idf_smooth,
       ln(greatest({_POST_COUNT} // (df + 1), 1)) AS idf_floor,
       ln(({_POST_COUNT} + 1) / (cf + 1)) AS idf_collection
FROM (SELECT term, df, sum(tf)::BIGINT AS cf FROM {weights()} GROUP BY ALL)
"""

POST_TFIDF = f"SELECT post_id, term, tf, weight FROM {weights()}"

FIELD_TFIDF = f"""
SELECT post_id, 'title' AS field, term, tf, df, weight FROM {weights("title_keywords")}
UNION ALL
SELECT post_id, 'post_content', term, tf, df, weight FROM {weights("post_content_keywords")}
"""

POST_VECTOR_NORMS = f"""
SELECT post_id, count(term) AS n_terms, coalesce(sqrt(sum(weight * weight)), 0) AS norm,
       coalesce(sum(weight), 0) AS weight_sum
FROM blog_posts LEFT JOIN {weights()} USING (post_id)
GROUP BY post_id
"""

POST_TOP_KEYWORDS = f"""
SELECT post_id,
       row_number() OVER (PARTITION BY post_id ORDER BY round(weight, 9) DESC, term)::INTEGER
           AS keyword_rank,
       term, weight
FROM {weights()} WHERE weight > 0 QUALIFY keyword_rank <= 5
"""

KEYWORD_INVERTED_INDEX = f"""
SELECT term, count(*) AS n_posts, list_sort(list(post_id)) AS post_ids
FROM ({POST_TOP_KEYWORDS}) GROUP BY term
"""

KEYWORD_TOPICS = f"""
SELECT min(term) AS first_term, list_sort(list(term)) AS terms, n_posts, post_ids
FROM ({KEYWORD_INVERTED_INDEX}) GROUP BY n_posts, post_ids
"""

BLOG_TOP_KEYWORDS = f"""
SELECT blog_id,
       row_number() OVER (PARTITION BY blog_id ORDER BY round(total_weight, 6) DESC, term)::INTEGER
           AS keyword_rank,
       term, total_weight, n_posts
FROM (SELECT blog_id, term, sum(weight) AS total_weight, count(*) AS n_posts
      FROM blog_posts JOIN {weights()} USING (post_id) WHERE blog_id IS NOT NULL GROUP BY ALL)
WHERE total_weight > 0 QUALIFY keyword_rank <= 10
"""

# Exact counts for validating the HyperLogLog estimates from approx_vocabulary_size.
EXACT_VOCABULARY_SIZES = f"""
SELECT grouping(blog_id) = 1 AS is_total, blog_id, count(DISTINCT post_id) AS n_posts,
       coalesce(sum(tf), 0)::BIGINT AS n_keywords, count(DISTINCT term) AS n_terms
FROM blog_posts LEFT JOIN {weights()} USING (post_id)
GROUP BY ROLLUP (blog_id)
"""

NEXT_WORD_SUGGESTIONS = f"""
WITH pairs AS (
    SELECT unnest(post_content_words[:-2]) AS word, unnest(post_content_words[2:]) AS next_word
    FROM ({POST_KEYWORDS})
)
SELECT word, next_word, n, n / sum(n) OVER (PARTITION BY word) AS probability,
       row_number() OVER (PARTITION BY word ORDER BY n DESC, next_word)::INTEGER AS suggestion_rank
FROM (SELECT word, next_word, count(*) AS n FROM pairs GROUP BY ALL)
QUALIFY suggestion_rank <= 3
"""
