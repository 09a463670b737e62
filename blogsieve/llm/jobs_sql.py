"""DuckDB reference queries that reproduce the job results, where expressible in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_FOLDED_WORDS = _WORDS.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

EXACT_DUPLICATE_DOCUMENTS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER preferred = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW preferred AS (PARTITION BY content ORDER BY size DESC, doc_id NULLS LAST)
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        CASE WHEN len(words) = 0 THEN [] ELSE list_distinct(
            [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]
        ) END AS shingles
    FROM (SELECT doc_id, {_FOLDED_WORDS} AS words FROM documents)
), postings AS (
    SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc <> b.doc
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc, doc_id FROM sets
    UNION
    SELECT other, doc_id FROM reached JOIN links USING (doc)
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.doc = sets.doc) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc = sets.doc) AS n_links
FROM sets
"""
