"""Extract links and text from HTML pages using simple CSS selectors.

A selector is a chain of steps joined by ``>``, each made of a tag, ``.class``, ``#id`` and
``:first-child``. Unsupported syntax matches nothing. Built-in expressions cannot handle nesting and
Spark's XPath functions reject HTML, so each page's tags are scanned once in an Arrow UDF.
"""

import html
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from blogsieve.functions.columns import ColumnOrName, to_column

# A selector's suffix specifies what to extract from the matched elements.
HREF_SUFFIX = " ::attr(href)"
LINK_TEXT_SUFFIX = " ::link-text"

# HTML elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | [!?][^>]*+>?
            | (script|style)(?=[\s/>])({_ATTRIBUTES})>(.*?)(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&#?\w+;", re.ASCII)
_SELECTOR_STEP = re.compile(r"([\w-]*)((?:[.#][\w-]+|:first-child)*)")


class _Element:
    """An HTML element, with the index ranges of the elements and text nodes in its subtree."""

    __slots__ = ("tag", "source", "parent", "start", "end", "text_start", "text_end")

    def __init__(self, tag, source, parent, start, text_start):
        self.tag = tag
        self.source = source
        self.parent = parent
        self.start, self.text_start = start, text_start
        self.end = self.text_end = None

    def attribute(self, name: str) -> str | None:
        for attr_name, *value_groups in _ATTRIBUTE.findall(self.source):
            if attr_name.lower() == name:
                # Only decode entities terminated by ';', so that '?a=1&copy=2' is preserved.
                return _ENTITY.sub(
                    lambda entity: html.unescape(entity[0]), "".join(value_groups)
                )
        return None

    def meets(self, condition: str) -> bool:
        if condition == ":first-child":
            return self.start == self.parent.start + 1
        if condition.startswith("#"):
            return self.attribute("id") == condition[1:]
        return condition[1:] in (self.attribute("class") or "").split()


def _scan_page(page: str) -> tuple[list[_Element], list[str]]:
    """Parse a page into its elements and text nodes (still escaped), in document order."""
    elements, text_nodes, position = [], [], 0
    current = root = _Element("", "", None, -1, 0)
    for token in _MARKUP.finditer(page):
        if token.start() > position:
            text_nodes.append(page[position : token.start()])
        position = token.end()
        code_tag, code_attrs, code, is_end_tag, tag, attrs = token.groups("")
        tag = (tag or code_tag).lower()
        if is_end_tag:
            to_close = current
            while to_close is not root and to_close.tag != tag:
                to_close = to_close.parent
        elif tag:
            current = _Element(
                tag, attrs or code_attrs, current, len(elements), len(text_nodes)
            )
            elements.append(current)
            if code:
                text_nodes.append(html.escape(code))
            to_close = current if code_tag or tag in VOID_TAGS else root
        else:
            continue
        while to_close is not root and to_close.end is None:
            current.end, current.text_end = len(elements), len(text_nodes)
            current = current.parent
    if position < len(page):
        text_nodes.append(page[position:])
    return elements, text_nodes


def _compile_selector(
    selector: str,
) -> Callable[[list[_Element], list[str]], list[str | None]]:
    """Compile a selector into a function that applies it to a parsed page."""
    path, _, suffix = selector.partition("::")
    suffix = f" ::{suffix.strip()}"
    step_matches = [
        _SELECTOR_STEP.fullmatch(step.strip()) for step in reversed(path.split(">"))
    ]
    if not all(step and step[0] for step in step_matches):
        return lambda elements, text_nodes: []
    steps = [
        (step[1].lower(), re.findall(r"[.#:][\w-]+", step[2])) for step in step_matches
    ]

    def matches(element: _Element) -> bool:
        for tag, conditions in steps:
            if (tag and tag != element.tag) or element.parent is None:
                return False
            if conditions and not all(map(element.meets, conditions)):
                return False
            element = element.parent
        return True

    def get_first_text(elements: list[_Element], text_nodes: list[str]) -> str | None:
        for element in elements:
            for text in text_nodes[element.text_start : element.text_end]:
                return html.unescape(text)
        return None

    def apply_selector(
        elements: list[_Element], text_nodes: list[str]
    ) -> list[str | None]:
        subtrees = [
            elements[matched.start : matched.end]
            for matched in filter(matches, elements)
        ]
        if suffix == HREF_SUFFIX:
            unique_elements = dict.fromkeys(
                element for subtree in subtrees for element in subtree
            )
            hrefs = (element.attribute("href") for element in unique_elements)
            return [href for href in hrefs if href is not None]
        if suffix == LINK_TEXT_SUFFIX:
            return [
                get_first_text([e for e in tree if e.tag == "a"], text_nodes)
                for tree in subtrees
            ]
        return [get_first_text(subtree[:1], text_nodes) for subtree in subtrees]

    return apply_selector


def _select_batches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for pages, selector_lists in batches:
        compiled = {
            text: _compile_selector(text or "")
            for text in set(selector_lists.flatten().tolist())
        }
        values = []
        for page, selectors in zip(pages.tolist(), selector_lists.tolist()):
            elements, text_nodes = _scan_page(page or "")
            values.append(
                [compiled[selector](elements, text_nodes) for selector in selectors]
            )
        yield pa.array(values, pa.list_(pa.list_(pa.string())))


def select(page: ColumnOrName, *selectors: ColumnOrName) -> Column:
    """Return one array of values per selector, in document order and with entities decoded.

    A selector ending in ``HREF_SUFFIX`` returns every ``href`` on or inside a matched element. One
    ending in ``LINK_TEXT_SUFFIX`` returns the first text node inside each matched element's links.
    Without a suffix, it returns each element's first text node. Missing text is null.
    """
    page_to_parse = F.when(F.coalesce(*selectors).isNotNull(), to_column(page))
    return F.arrow_udf(_select_batches, "array<array<string>>")(
        page_to_parse, F.array(*selectors)
    )
