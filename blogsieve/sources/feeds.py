"""Extract post and comment records from stored Atom feed responses.

Extraction returns one row per entry, plus one row with a ``reason`` and the ``body`` for each
invalid response. A missing element only nulls the corresponding field of that entry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsieve.functions import xml
from blogsieve.functions.columns import bind, null_if_empty, trim_ascii

# Every element is read as an array because a feed may repeat it. The first occurrence is used.
_COMMENT_ENTRY_SCHEMA = "published: array<string>, content: array<string>, author: array<struct<name: array<string>>>"
_POST_ENTRY_SCHEMA = (
    f"{_COMMENT_ENTRY_SCHEMA}, id: array<string>, title: array<string>, "
    "link: array<struct<_rel: string, _type: string, _href: string, _title: string>>"
)

_XML_NAMES = (
    "feed entry id title published content author name link rel type href".split()
)
_ROOT_END_PATTERN = rf"(?s)(?:</feed\s*>|<feed(?:\s[^<]*)?/>){xml.XML_MISC_PATTERN}\z"


def _parse_feed(body: Column, entry_schema: str) -> Column:
    """Parse a feed's ids and entries; null unless the body is well-formed XML with root ``feed``.

    ``from_xml`` accepts any root and ignores what follows it, so the document is parsed inside
    a wrapper element to detect a second root or trailing text.
    """
    feed_schema = f"struct<id: array<string>, entry: array<struct<{entry_schema}>>>"
    schema = f"feed array<{feed_schema}>, _VALUE string, _error string"
    options = {
        "columnNameOfCorruptRecord": "_error",
        "ignoreSurroundingSpaces": "false",
    }

    def unwrap_feed(parsed: Column) -> Column:
        no_extra_text = F.coalesce(trim_ascii(parsed["_VALUE"]), F.lit("")) == ""
        is_valid = (
            parsed["_error"].isNull() & no_extra_text & (F.size(parsed["feed"]) == 1)
        )
        return F.when(is_valid, parsed["feed"][0])

    def parse_document(document: Column) -> Column:
        wrapper = F.concat(F.lit("w"), F.hex(F.xxhash64(document)), F.lit(">"))
        wrapped = F.concat(F.lit("<"), wrapper, document, F.lit("</"), wrapper)
        parsed = F.from_xml(wrapped, schema, options)
        return F.when(document.rlike(_ROOT_END_PATTERN), bind(parsed, unwrap_feed))

    unprefixed = bind(
        xml.strip_prolog(body),
        lambda doc: xml.strip_root_namespace_prefixes(doc, "feed"),
    )
    return bind(
        bind(unprefixed, lambda doc: xml.rename_case_variants(doc, _XML_NAMES, "link")),
        parse_document,
    )


def _trim_to_null(text: Column) -> Column:
    return null_if_empty(trim_ascii(text))


def _first_value(values: Column | str) -> Column:
    return _trim_to_null(F.get(values, 0))


def _author_name() -> Column:
    return _first_value(F.flatten(F.array_compact("entry.author.name")))


def _page_link(rel: str) -> Column:
    def is_matching_link(link: Column) -> Column:
        return (link["_type"] == "text/html") & (link["_rel"] == rel)

    return F.get(F.filter("entry.link", is_matching_link), 0)


def _extract_entries(
    responses_df: DataFrame, entry_schema: str, fields: dict[str, Column]
) -> DataFrame:
    is_success = F.col("status").eqNullSafe(200)
    feed = F.when(is_success, _parse_feed(F.col("body"), entry_schema))
    reason = F.when(~is_success, "failed_request").when(
        F.isnull("feed"), "malformed_feed"
    )
    blog_id = F.regexp_extract(_first_value("feed.id"), r"blog-([0-9]+)\z", 1)
    response_cols = ["fetch_id", "url", "fetched_at", "status"]
    return (
        # The explode blocks predicate pushdown, which would run the parser again for later filters.
        responses_df.select("*", F.explode(F.array(feed)).alias("feed"))
        .select(
            *response_cols,
            reason.alias("reason"),
            F.when(F.isnull("feed"), F.col("body")).alias("body"),
            null_if_empty(blog_id).alias("id"),
            F.col("feed.entry").alias("entries"),
        )
        .select("*", F.posexplode_outer("entries").alias("pos", "entry"))
        .filter("pos IS NOT NULL OR reason IS NOT NULL")
        .select(
            *response_cols,
            "reason",
            "body",
            "pos",
            *[col.alias(name) for name, col in fields.items()],
        )
    )


def extract_posts(responses_df: DataFrame) -> DataFrame:
    """Extract the seven post fields from each entry, plus the entry's id as ``entry_tag``."""
    replies_title = _trim_to_null(_page_link("replies")["_title"])
    fields = {
        "entry_tag": _first_value("entry.id"),
        "id": F.col("id"),
        "title": _first_value("entry.title"),
        "author": _author_name(),
        "date_created": _first_value("entry.published"),
        "comment_count": F.regexp_extract(
            replies_title, r"\A([0-9]+) Comments\z", 1
        ).try_cast("long"),
        "post_url": _trim_to_null(_page_link("alternate")["_href"]),
        "post_content": _first_value("entry.content"),
    }
    return _extract_entries(responses_df, _POST_ENTRY_SCHEMA, fields)


def extract_comments(responses_df: DataFrame) -> DataFrame:
    """Extract the content, publication date and author from each entry."""
    fields = {
        "comment_content": _first_value("entry.content"),
        "published_date": _first_value("entry.published"),
        "author": _author_name(),
    }
    return _extract_entries(responses_df, _COMMENT_ENTRY_SCHEMA, fields)


def entries(extracted_df: DataFrame) -> DataFrame:
    """Return the extracted feed entries, excluding rows for invalid responses."""
    return extracted_df.filter("reason IS NULL").drop("reason", "body")


def filter_invalid_responses(extracted_df: DataFrame) -> DataFrame:
    """Return only the rows for failed or malformed responses."""
    return extracted_df.filter("reason IS NOT NULL").select(
        "fetch_id", "url", "fetched_at", "status", "reason", "body"
    )
