"""Schemas for the crawl tables and for the records in export files."""

POST_FIELDS = {
    "id": "string",
    "title": "string",
    "author": "string",
    "date_created": "string",
    "comment_count": "bigint",
    "post_url": "string",
    "post_content": "string",
}

COMMENT_FIELDS = {
    "comment_content": "string",
    "published_date": "string",
    "author": "string",
}


def to_ddl(fields: dict[str, str]) -> str:
    """Convert a mapping of field names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


_STORED_POST_SCHEMA = (
    "blog_id bigint, title string, author string, date_created string, comment_count bigint, "
    "post_url string, post_content string, crawled_at timestamp"
)
_RESPONSE_SCHEMA = (
    "fetch_id bigint, url string, fetched_at timestamp, status int, body string"
)
_EXPORT_FILE_SCHEMA = "file_name string, written_at timestamp, body string"

TABLE_SCHEMAS = {
    "blog_comments": (
        f"comment_id bigint, blog_id bigint, {to_ddl(COMMENT_FIELDS)}, crawled_at timestamp"
    ),
    "known_spam": to_ddl(COMMENT_FIELDS),
    "blog_posts": f"post_id bigint, {_STORED_POST_SCHEMA}",
    "raw_posts": f"entry_id bigint, {_STORED_POST_SCHEMA}",
    "post_feeds": _RESPONSE_SCHEMA,
    "comment_feeds": _RESPONSE_SCHEMA,
    "post_exports": _EXPORT_FILE_SCHEMA,
    "comment_exports": _EXPORT_FILE_SCHEMA,
    "site_pages": f"{_RESPONSE_SCHEMA}, redirect_url string",
    "site_rules": (
        "url string, name string, archive_url_selector string, comment_url_selector string, "
        "comment_content_selector string"
    ),
    "stop_words": "word string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
