"""Reference implementation of feed extraction using the standard library's XML parser."""

import re
from xml.etree import ElementTree

POST_FIELDS = [
    "id",
    "title",
    "author",
    "date_created",
    "comment_count",
    "post_url",
    "post_content",
]


def parse_feed(response: dict) -> ElementTree.Element | None:
    """Return the feed's root element, or None if the response is not a valid feed.

    The root's namespace is stripped from all tags.
    """
    if response["status"] != 200:
        return None
    try:
        root = ElementTree.fromstring(response["body"] or "")
    except ElementTree.ParseError:
        return None
    namespace = root.tag[: root.tag.rfind("}") + 1]
    for element in root.iter():
        element.tag = element.tag.removeprefix(namespace)
    return root if root.tag == "feed" else None


def _trim_to_none(text: str | None) -> str | None:
    return (text or "").strip(" \t\r\n") or None


def _iter_entries(responses: list[dict]):
    for response in responses:
        root = parse_feed(response)
        if root is not None:
            for pos, entry in enumerate(root.findall("entry")):
                yield response, root, pos, entry


def _get_link_attribute(
    entry: ElementTree.Element, rel: str, attribute: str
) -> str | None:
    link = entry.find(f"link[@type='text/html'][@rel='{rel}']")
    return None if link is None else _trim_to_none(link.get(attribute))


def posts(responses: list[dict]) -> list[dict]:
    rows = []
    for response, root, pos, entry in _iter_entries(responses):
        blog_id_match = re.search(
            r"blog-([0-9]+)\Z", _trim_to_none(root.findtext("id")) or ""
        )
        count_match = re.fullmatch(
            "([0-9]+) Comments", _get_link_attribute(entry, "replies", "title") or ""
        )
        rows.append(
            {
                "fetch_id": response["fetch_id"],
                "fetched_at": response["fetched_at"],
                "pos": pos,
                "entry_tag": _trim_to_none(entry.findtext("id")),
                "id": blog_id_match and blog_id_match[1],
                "title": _trim_to_none(entry.findtext("title")),
                "author": _trim_to_none(entry.findtext("author/name")),
                "date_created": _trim_to_none(entry.findtext("published")),
                "comment_count": (
                    int(count_match[1])
                    if count_match and int(count_match[1]) < 2**63
                    else None
                ),
                "post_url": _get_link_attribute(entry, "alternate", "href"),
                "post_content": _trim_to_none(entry.findtext("content")),
            }
        )
    return rows


def comments(responses: list[dict]) -> list[dict]:
    return [
        {
            "fetch_id": response["fetch_id"],
            "pos": pos,
            "comment_content": _trim_to_none(entry.findtext("content")),
            "published_date": _trim_to_none(entry.findtext("published")),
            "author": _trim_to_none(entry.findtext("author/name")),
        }
        for response, _, pos, entry in _iter_entries(responses)
    ]


def strip_tags(text: str) -> str:
    changed = True
    while changed:
        text, changed = re.subn("<[^<>]*>", "", text)
    return text


def clean_posts(responses: list[dict]) -> list[dict]:
    rows = posts(responses)
    for row in rows:
        if row["post_content"] is not None:
            script_style_pattern = "<(script|style)[^<>]*>[^<>]*</(script|style)>"
            row["post_content"] = strip_tags(
                re.sub(script_style_pattern, "", row["post_content"])
            )
    return rows


def latest_posts(responses: list[dict]) -> list[dict]:
    sorted_posts = sorted(
        clean_posts(responses), key=lambda r: (r["fetched_at"], r["fetch_id"], r["pos"])
    )
    return list(
        {row["entry_tag"]: row for row in sorted_posts if row["entry_tag"]}.values()
    )
