"""Strip HTML markup from post content without inserting or trimming whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blogsieve.functions.columns import ColumnOrName, bind

# Patterns for tags, and for script and style blocks in each cleaning mode.
TAG_PATTERN = "<[^<>]*>"
BLOCK_PATTERNS = {
    "simple": "<(script|style)[^<>]*>[^<>]*</(script|style)>",
    "robust": r"(?is)<(script|style)(?=[\s>]).*?</\1>",
}

# Group 2 captures everything from the first unclosed script or style tag onward, inclusive.
_UNCLOSED_BLOCK_TAIL_PATTERN = (
    rf"(?is)\A(?:[^<]++|{BLOCK_PATTERNS['robust']}|<(?!(?:script|style)[\s>]))*+(.*)"
)


def unescape_brackets(text: ColumnOrName) -> Column:
    """Unescape ``&gt;`` and ``&lt;``, leaving other entities unchanged."""
    return F.replace(
        F.replace(text, F.lit("&gt;"), F.lit(">")), F.lit("&lt;"), F.lit("<")
    )


def _strip_closed_blocks(text: Column) -> Column:
    """Remove blocks matching the ``robust`` pattern in linear time, even with many unclosed tags.

    A naive regex would rescan the remaining text for each unclosed tag. However, once a script or
    style tag is unclosed, no block of that type can follow, and once both types have an unclosed
    tag, no block can follow at all.
    """

    def strip_blocks_by_tag(tag: str, tail: Column) -> Column:
        return F.regexp_replace(
            tail, rf"(?is)<{tag}[\s>].*?</{tag}>|(<{tag}[\s>].*)", "$1"
        )

    def strip_head_and_tail(tail: Column) -> Column:
        head = F.left(text, F.length(text) - F.length(tail))
        clean_tail = F.when(
            tail.rlike(r"(?i)\A<script"), strip_blocks_by_tag("style", tail)
        )
        clean_tail = clean_tail.otherwise(strip_blocks_by_tag("script", tail))
        return F.concat(
            F.regexp_replace(head, BLOCK_PATTERNS["robust"], ""), clean_tail
        )

    return bind(
        F.regexp_extract(text, _UNCLOSED_BLOCK_TAIL_PATTERN, 2), strip_head_and_tail
    )


def strip_script_style(text: ColumnOrName, mode: str = "simple") -> Column:
    """Remove script and style blocks in one pass.

    ``simple`` only matches lowercase blocks that contain no angle brackets; ``robust`` matches
    every block that has a matching closing tag.
    """
    if mode not in BLOCK_PATTERNS:
        raise ValueError(
            f"Unknown cleaning mode {mode!r}; choose from {list(BLOCK_PATTERNS)}."
        )
    if mode == "robust":
        return bind(text, _strip_closed_blocks)
    return F.regexp_replace(text, BLOCK_PATTERNS[mode], "")


def strip_tags(text: ColumnOrName) -> Column:
    """Remove tags repeatedly to handle any nesting depth, e.g. ``a<b<i>>c`` becomes ``ac``."""

    def build_state(remaining: Column) -> Column:
        return F.struct(
            remaining.alias("text"), remaining.rlike(TAG_PATTERN).alias("has_tag")
        )

    def strip_once(state: Column, _: Column) -> Column:
        stripped = F.regexp_replace(state["text"], TAG_PATTERN, "")
        return F.when(state["has_tag"], bind(stripped, build_state)).otherwise(state)

    def strip_nested_tags(remaining: Column) -> Column:
        # Each effective pass removes a '<', so their count bounds the passes. It is 0 for most rows.
        max_passes = F.octet_length(remaining) - F.octet_length(
            F.replace(remaining, F.lit("<"))
        )
        return F.aggregate(
            F.array_repeat(F.lit(0), max_passes), build_state(remaining), strip_once
        )["text"]

    return bind(F.regexp_replace(text, TAG_PATTERN, ""), strip_nested_tags)


def strip_markup(html: ColumnOrName, mode: str = "simple") -> Column:
    """Extract the text from HTML with literal angle brackets, such as decoded feed content."""
    return strip_tags(strip_script_style(html, mode))


def clean_content(content: ColumnOrName, mode: str = "simple") -> Column:
    """Extract the text from crawled HTML whose angle brackets may be literal or escaped."""
    return strip_markup(unescape_brackets(content), mode)
