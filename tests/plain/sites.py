"""Reference page extraction and sequential crawls using the standard library's HTML parser."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    parent: "Node | None"
    children: list = field(default_factory=list)

    def walk(self):
        """Yield this node, then all descendant elements and text nodes in document order."""
        yield self
        for child in self.children:
            yield from child.walk() if isinstance(child, Node) else [child]

    def elements(self) -> list["Node"]:
        return [item for item in self.walk() if isinstance(item, Node)]

    def texts(self) -> list[str]:
        return [item for item in self.walk() if isinstance(item, str)]

    def fits(self, selector: str) -> bool:
        if selector == ":first-child":
            return self.parent.elements()[1] is self
        if selector[0] == ".":
            return selector[1:] in (self.attributes.get("class") or "").split()
        return (
            self.attributes.get("id") == selector[1:]
            if selector[0] == "#"
            else self.tag == selector
        )

    def matches(self, steps: list[str]) -> bool:
        if not steps:
            return True
        simple_selectors = re.findall(r"[.#:]?[\w-]+", steps[-1])
        return (
            bool(self.parent)
            and all(map(self.fits, simple_selectors))
            and self.parent.matches(steps[:-1])
        )


class Page(HTMLParser):
    def __init__(self, url: str, body: str):
        super().__init__()
        self.url = url
        self.root = self.open = Node("", {}, None)
        self.feed(body)
        self.close()

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(reversed(attrs)), self.open)
        self.open.children.append(node)
        if tag not in ("br", "hr", "img", "meta"):
            self.open = node

    def handle_endtag(self, tag):
        if tag == self.open.tag:
            self.open = self.open.parent

    def handle_data(self, data):
        if self.open.children and isinstance(self.open.children[-1], str):
            self.open.children[-1] += data
        else:
            self.open.children.append(data)

    def handle_comment(self, data):
        self.open.children.append(None)

    def select(self, selector: str) -> list[Node]:
        steps = selector.removesuffix(" ::attr(href)").split(" > ")
        return [node for node in self.root.elements() if node.matches(steps)]

    def hrefs(self, selector: str) -> list[str]:
        subtree_nodes = {
            node for match in self.select(selector) for node in match.elements()
        }
        href_nodes = [
            node for node in self.root.elements() if "href" in node.attributes
        ]
        return [
            node.attributes["href"] or ""
            for node in href_nodes
            if node in subtree_nodes
        ]

    def links(self, selector: str) -> list[str]:
        return [resolve_url(self.url, href) for href in self.hrefs(selector)]

    def previous(self) -> list[str]:
        return [
            resolve_url(self.url, href)
            for href in self.hrefs("div.prev-post > a")[:1]
            if href
        ]

    def first_texts(self, selector: str) -> list[str | None]:
        return [next(iter(node.texts()), None) for node in self.select(selector)]

    def titles(self, selector: str = ".entry-title") -> list[str | None]:
        return [
            next(
                (text for a in node.elements() if a.tag == "a" for text in a.texts()),
                None,
            )
            for node in self.select(selector)
        ]


def _remove_dot_segments(path: str) -> str:
    """Remove "." and ".." segments from a URL path (RFC 3986, section 5.2.4)."""
    output = ""
    while path:
        if path.startswith(("../", "./")):
            path = path[path.index("/") + 1 :]
        elif path == "/." or path.startswith("/./"):
            path = "/" + path[3:]
        elif path == "/.." or path.startswith("/../"):
            path = "/" + path[4:]
            output = output[: max(output.rfind("/"), 0)]
        elif path in (".", ".."):
            path = ""
        else:
            segment = re.match("/?[^/]*", path)[0]
            path = path[len(segment) :]
            output = output + segment
    return output


def resolve_url(base_url: str, href: str) -> str:
    """Resolve ``href`` against ``base_url`` (RFC 3986, section 5.2.2), dropping the fragment."""
    url_pattern = re.compile(
        r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?"
    )
    base_scheme, base_authority, base_path, base_query = url_pattern.match(
        base_url
    ).groups("")
    scheme, authority, path, query = url_pattern.match(href).groups("")
    if scheme or authority:
        return (scheme or base_scheme) + authority + _remove_dot_segments(path) + query
    if not path:
        return base_scheme + base_authority + base_path + (query or base_query)
    if not path.startswith("/"):
        path = (base_path[: base_path.rfind("/") + 1] or "/") + path
    return base_scheme + base_authority + _remove_dot_segments(path) + query


def latest_pages(fetches: list[dict]) -> dict[str, Page]:
    successful_fetches = [
        row for row in fetches if row["status"] == 200 and row["body"] is not None
    ]
    successful_fetches.sort(key=lambda row: (row["fetched_at"], row["fetch_id"]))
    return {row["url"]: Page(row["url"], row["body"]) for row in successful_fetches}


def find_matching_rule(url: str, rules: list[dict]) -> dict | None:
    return next((rule for rule in rules if url.startswith(rule["url"])), None)


def page_links(pages: dict[str, Page], rules: list[dict]) -> list[dict]:
    rows = []
    for url, page in pages.items():
        links = {"prev": page.previous()}
        if rule := find_matching_rule(url, rules):
            links |= {
                kind: page.links(rule[f"{kind}_url_selector"])
                for kind in ("archive", "comment")
            }
        for kind, targets in links.items():
            rows += [
                {"src_url": url, "kind": kind, "pos": pos, "dst_url": target}
                for pos, target in enumerate(targets)
            ]
    return rows


def follow_page_links(pages: dict[str, Page], url: str | None) -> list[str]:
    visited = []
    while url in pages and url not in visited:
        visited.append(url)
        url = next(iter(pages[url].previous()), None)
    return visited


def archive_comments(pages: dict[str, Page], rules: list[dict]) -> list[dict]:
    rows = []
    for rule in rules:
        urls = {rule["url"]} & pages.keys()
        for selector in (rule["archive_url_selector"], rule["comment_url_selector"]):
            urls = {
                link for url in urls for link in pages[url].links(selector)
            } & pages.keys()
        rows += [
            {
                "site_url": rule["url"],
                "url": url,
                "pos": pos,
                "post_comment_content": text,
            }
            for url in urls
            for pos, text in enumerate(
                pages[url].first_texts(rule["comment_content_selector"])
            )
        ]
    return rows
