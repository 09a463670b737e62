"""Host extraction and link resolution. Malformed URLs yield null or pass through without error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blogsieve.functions.columns import ColumnOrName, bind, null_if_empty

LINK_PATTERN = "https?://([A-Za-z0-9._@:-]+)"

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN_PATH_QUERY = rf"\A((?:{_SCHEME})?(?://[^/?#]*)?)([^?#]*)([^#]*)"


def _extract_host(authority: Column) -> Column:
    host_and_port = F.substring_index(authority, "@", -1)
    return null_if_empty(F.regexp_extract(host_and_port, r"\A(\[[^\]]*\]|[^:]*)", 1))


def url_host(url: ColumnOrName) -> Column:
    """Return the host of an HTTP or HTTPS URL, preserving case, or null for any other input.

    Unlike ``parse_url``, this accepts underscores in the host and spaces in the path.
    """
    return _extract_host(F.regexp_extract(url, r"(?i)\Ahttps?://([^/?#]*)", 1))


def extract_link_hosts(text: ColumnOrName) -> Column:
    """Return the lowercase host of every link in the text, preserving order and duplicates."""
    authorities = F.regexp_extract_all(text, F.lit(LINK_PATTERN), 1)
    return F.array_compact(
        F.transform(authorities, lambda authority: F.lower(_extract_host(authority)))
    )


def site_root(url: ColumnOrName) -> Column:
    """Truncate a URL after its third slash, e.g. ``http://host/``. Return null if it has fewer."""
    return null_if_empty(F.regexp_extract(url, r"\A(?:[^/]*/){3}", 0))


def strip_fragment(url: ColumnOrName) -> Column:
    """Remove the URL fragment, starting at the first ``#``."""
    return F.substring_index(url, "#", 1)


def _split_url(url: ColumnOrName) -> list[Column]:
    return [F.regexp_extract(url, _ORIGIN_PATH_QUERY, group) for group in (1, 2, 3)]


def _remove_dot_segments(url: Column) -> Column:
    origin, path, query = _split_url(url)
    # A leading './' or '../' has no parent to resolve, and a trailing '.' or '..' is a directory.
    prepared_path = F.regexp_replace(
        F.regexp_replace(path, r"\A(?:\.\.?(?:/|\z))++", ""), r"/\.\.?\z", "$0/"
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/.", acc)
            .when(segment == "/..", F.regexp_replace(acc, r"(?:\A|/)[^/]*\z", ""))
            .otherwise(F.concat(acc, segment))
        )

    segments = F.regexp_extract_all(prepared_path, F.lit("/[^/]*|[^/]+"), 0)
    normalized_url = F.concat(
        origin, F.aggregate(segments, F.lit(""), apply_segment), query
    )
    return F.when(url.rlike(r"[/:]\.\.?(?:[/?]|\z)"), normalized_url).otherwise(url)


def resolve_link(base: ColumnOrName, href: ColumnOrName) -> Column:
    """Resolve ``href`` against ``base`` to an absolute URL (RFC 3986), dropping the fragment."""
    origin, path, query = _split_url(base)
    scheme = F.regexp_extract(base, rf"\A{_SCHEME}", 0)
    base_dir = F.when(path == "", "/").otherwise(
        F.regexp_extract(path, r"(?s)\A.*/", 0)
    )

    def resolve(link: Column) -> Column:
        prefix = (
            F.when(link.startswith("//"), scheme)
            .when(link.startswith("/"), origin)
            .when(link.rlike(rf"\A{_SCHEME}"), "")
            .otherwise(F.concat(origin, base_dir))
        )
        return (
            F.when(link == "", F.concat(origin, path, query))
            .when(link.startswith("?"), F.concat(origin, path, link))
            .otherwise(bind(F.concat(prefix, link), _remove_dot_segments))
        )

    return bind(strip_fragment(href), resolve)
