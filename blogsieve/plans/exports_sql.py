"""DuckDB reference queries for the export file jobs."""

from blogsieve.plans.shared_sql import clean_text, epoch_seconds, lower_case


def lines(table: str) -> str:
    """Build a subquery of non-blank lines; ``record`` is the line's JSON object, if valid."""
    return rf"""(
    SELECT file_name, line,
           CASE WHEN bare LIKE '{{%' AND json_valid(bare) THEN bare END AS record
    FROM (SELECT *, regexp_replace(line, '^\s+|,?\s*$', '', 'g') AS bare
          FROM (SELECT file_name, unnest(regexp_split_to_array(body, '\r?\n')) AS line
                FROM {table}))
    WHERE regexp_matches(line, '\S'))"""


def _parse_json_arrays(table: str) -> str:
    return f"""(
    SELECT file_name, body,
           CASE WHEN json_type(valid) = 'ARRAY'
                 AND list_has_all(['OBJECT'], json_type(valid, '$[*]'))
                THEN json_extract(valid, '$[*]') END AS records
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS valid FROM {table}))"""


def recovered_records(table: str) -> str:
    """Build a subquery of ``record`` and ``pos`` from JSON arrays, falling back to valid lines."""
    return rf"""(
    SELECT file_name, generate_subscripts(found, 1)::INTEGER - 1 AS pos, unnest(found) AS record
    FROM (SELECT file_name, coalesce(records::VARCHAR[], list_filter(
              [regexp_replace(l, '^\s+|,?\s*$', '', 'g') FOR l IN string_split(body, chr(10))],
              lambda bare: bare LIKE '{{%' AND json_valid(bare))) AS found
          FROM {_parse_json_arrays(table)}))"""


_POST_COLUMNS = """file_name, record ->> 'id' AS id, record ->> 'title' AS title,
       record ->> 'author' AS author, record ->> 'date_created' AS date_created,
       try_cast(record ->> 'comment_count' AS BIGINT) AS comment_count,
       record ->> 'post_url' AS post_url, record ->> 'post_content' AS post_content"""

EXPORTS_TO_JSON_LINES = f"""
SELECT {_POST_COLUMNS} FROM (SELECT file_name, unnest(records) AS record FROM {_parse_json_arrays("post_exports")})
"""

TIDY_POST_EXPORTS = f"""
SELECT * REPLACE ({clean_text("post_content")} AS post_content) FROM ({EXPORTS_TO_JSON_LINES})
"""

LOAD_COMMENT_LINES = f"""
SELECT file_name, record ->> 'comment_content' AS comment_content,
       record ->> 'published_date' AS published_date, record ->> 'author' AS author,
       CASE WHEN record IS NULL THEN line END AS corrupt_record
FROM {lines("comment_exports")}
"""

LOAD_POSTS_STRICT = f"""
SELECT * REPLACE ({lower_case("author")} AS author),
       {epoch_seconds("date_created")} AS created_epoch
FROM (SELECT {_POST_COLUMNS} FROM {lines("post_exports")})
WHERE author IS NOT NULL
"""


def _file_audit_query(kind: str, table: str) -> str:
    return rf"""
SELECT '{kind}' AS kind, file_name,
       CASE WHEN NOT regexp_matches(body, '\S') THEN 'blank'
            WHEN records IS NULL THEN 'other' ELSE 'array' END AS file_state,
       len(records) AS array_records,
       coalesce(good, 0) AS good_lines, coalesce(total - good, 0) AS corrupt_lines
FROM {_parse_json_arrays(table)}
LEFT JOIN (SELECT file_name, count(record) AS good, count(*) AS total
           FROM {lines(table)} GROUP BY ALL) USING (file_name)
"""


EXPORT_FILE_AUDIT = f"""
{_file_audit_query("posts", "post_exports")} UNION ALL {_file_audit_query("comments", "comment_exports")}
"""

EXPORT_SCHEMA_PROFILE = f"""
WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY kind) AS total_records
    FROM (SELECT 'posts' AS kind, record FROM {lines("post_exports")}
          UNION ALL SELECT 'comments', record FROM {lines("comment_exports")})
    WHERE record IS NOT NULL
), fields AS (
    SELECT *, json_type(record -> field_name) AS found
    FROM (SELECT *, unnest(list_distinct(json_keys(record))) AS field_name FROM records)
)
SELECT kind, field_name,
       CASE WHEN found = 'VARCHAR' THEN 'string'
            WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(coalesce(found, 'null')) END AS json_type,
       count(*) AS n_records, total_records
FROM fields
GROUP BY ALL
"""
