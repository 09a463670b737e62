"""Tokenization, stop word removal, n-grams and per-document term frequencies."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from blogsieve.functions.columns import ColumnOrName, to_column, bind, to_sql_literals

WORD_PATTERN = "[a-z0-9_]+"


def tokenize(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Split text into lowercase tokens, in order. Null text yields an empty array."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)


def remove_stop_words(tokens: ColumnOrName, stop_words: Sequence[str]) -> Column:
    """Remove stop words, preserving token order and duplicates."""
    if not stop_words:
        return to_column(tokens)
    is_keyword = F.expr(f"word -> word NOT IN ({to_sql_literals(stop_words)})")
    return F.call_function("filter", tokens, is_keyword)


def keywords(fields: Sequence[ColumnOrName], stop_words: Sequence[str]) -> Column:
    """Concatenate the text fields in order, tokenize them and remove stop words."""
    return remove_stop_words(tokenize(F.concat_ws(" ", *fields)), stop_words)


def ngrams(tokens: ColumnOrName, n: int) -> Column:
    """Return the space-joined n-grams, or an empty array if there are fewer than ``n`` tokens."""
    if n < 1:
        raise ValueError("An n-gram has at least one word.")

    def build_ngrams(items: Column) -> Column:
        # Fetch tokens by index, since each slice would copy the whole array.
        def build_ngram(first_token: Column, index: Column) -> Column:
            return F.concat_ws(
                " ",
                first_token,
                *[F.get(items, index + offset) for offset in range(1, n)],
            )

        n_ngrams = F.greatest(F.size(items) - (n - 1), F.lit(0))
        return F.transform(F.slice(items, 1, n_ngrams), build_ngram)

    return bind(tokens, build_ngrams)


def count_terms(terms: ColumnOrName) -> Column:
    """Return term frequencies as ``array<struct<term, tf>>``, sorted by term.

    Counting within the row avoids the shuffle that grouping by document and term would need.
    """

    def run_length_encode(sorted_terms: Column) -> Column:
        def index_if_run_end(term: Column, index: Column) -> Column:
            return F.when(~term.eqNullSafe(F.get(sorted_terms, index + 1)), index)

        def build_term_counts(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, run_index: F.struct(
                    F.get(sorted_terms, end).alias("term"),
                    (end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1)))
                    .cast("long")
                    .alias("tf"),
                ),
            )

        return bind(
            F.array_compact(F.transform(sorted_terms, index_if_run_end)),
            build_term_counts,
        )

    return bind(F.sort_array(terms), run_length_encode)
