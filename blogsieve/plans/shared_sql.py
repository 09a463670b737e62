"""DuckDB expressions shared by the ``*_sql`` modules.

Those modules restate what the jobs beside them return, in the plainest SQL and with no regard
for scale. The tests compare each job with its statement.
"""


def lower_case(text: str) -> str:
    """Full Unicode lower-casing, which DuckDB lacks for the dotted I and the final sigma."""
    final_sigma = rf"regexp_replace({text}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def words(text: str) -> str:
    """The list of a text's words."""
    return f"regexp_extract_all(coalesce({lower_case(text)}, ''), '[a-z0-9_]+')"


def keywords(text: str) -> str:
    """The words that are not in the list ``stop``."""
    return f"list_filter({words(text)}, lambda w: NOT list_contains(stop, w))"


def with_stop_words(table: str) -> str:
    """A table with the extra column ``stop``."""
    return f"(SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop FROM {table})"


def utc_timestamp(text: str) -> str:
    """A source date as a UTC timestamp, or null."""
    shape = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}"
    zone = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    hours = f"try_cast(substr({text}, 24, 3) AS INTEGER)"
    minutes = f"try_cast(substr({text}, 24, 1) || substr({text}, 28, 2) AS INTEGER)"
    return f"""CASE WHEN regexp_full_match({text}, '{shape}{zone}')
        THEN try_cast(substr({text}, 1, 23) AS TIMESTAMP)
             - to_minutes(coalesce({hours} * 60 + {minutes}, 0)) END"""


def epoch_seconds(text: str) -> str:
    """A source date in whole seconds."""
    return f"floor(epoch_ms({utc_timestamp(text)}) / 1000)::BIGINT"


def unescape_brackets(text: str) -> str:
    """The text with literal brackets."""
    return f"replace(replace({text}, '&gt;', '>'), '&lt;', '<')"


def strip_tags(text: str) -> str:
    """The text after one pass of tag removal for each of its opening brackets."""
    return f"""list_reduce(regexp_extract_all({text}, '<'),
        lambda rest, bracket: regexp_replace(rest, '<[^<>]*>', '', 'g'), {text})"""


def clean_text(text: str) -> str:
    """The text after simple cleaning."""
    block = "<(script|style)[^<>]*>[^<>]*</(script|style)>"
    return strip_tags(f"regexp_replace({unescape_brackets(text)}, '{block}', '', 'g')")
