"""Per-comment spam signals: links, blacklisted terms and anonymous authors."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from blogsieve.functions.columns import ColumnOrName, to_column, to_sql_literals

# Default blacklist of promotional terms. 'buy' and 'email' are listed twice and so count double.
BLACKLIST = tuple("""
    viagra pharmacy buy email credit report free money programm business internet work financial
    mail million emails email call phone card reports marketing cost opportunity income cash easy
    thousands mailing programs simply buy sell
    """.split())

# Display names that indicate an anonymous author.
AUTHOR_BLACKLIST = ("Anonymous",)


def count_occurrences(text: ColumnOrName, term: ColumnOrName) -> Column:
    """Count non-overlapping, case-sensitive substring matches of a non-empty term."""
    removed_bytes = F.octet_length(text) - F.octet_length(F.replace(text, term))
    return (removed_bytes / F.octet_length(term)).cast("long")


def count_links(text: ColumnOrName) -> Column:
    """Count the occurrences of ``http`` in the text."""
    return count_occurrences(text, F.lit("http"))


def find_blacklist_matches(text: ColumnOrName, blacklist: Sequence[str]) -> Column:
    """Return the blacklist entries found in the text, preserving duplicate entries."""
    if "" in blacklist:
        raise ValueError("A blacklist entry must not be empty.")
    entries = F.expr(f"array({to_sql_literals(blacklist)})").cast("array<string>")
    return F.filter(entries, lambda entry: F.contains(text, entry))


def count_blacklist_hits(
    text: ColumnOrName, blacklist: Sequence[str] = BLACKLIST
) -> Column:
    """Sum the occurrences of all blacklist entries. Entries may overlap: ``emails`` is four hits."""
    return F.aggregate(
        find_blacklist_matches(text, blacklist),
        F.lit(0).cast("long"),
        lambda total, entry: total + count_occurrences(text, entry),
    )


def is_blacklisted_author(
    author: ColumnOrName, names: Sequence[str] = AUTHOR_BLACKLIST
) -> Column:
    """Return whether the author exactly matches one of ``names``, or false if it is null."""
    return F.coalesce(to_column(author).isin(list(names)), F.lit(False))
