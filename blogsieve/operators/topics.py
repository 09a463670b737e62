"""Keyword extraction, inverted indexes and keyword-based topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsieve.functions.columns import digest, round_for_comparison
from blogsieve.operators.ranking import top_per_group
from blogsieve.operators.skew import join_lookup
from blogsieve.session import materialize


def top_keywords(
    weights: DataFrame,
    id_col: str,
    k: int,
    weight_col: str = "weight",
    decimals: int = 9,
) -> DataFrame:
    """Return the top ``k`` positively weighted terms per id, with a 1-based ``keyword_rank``."""
    order_by = [round_for_comparison(weight_col, decimals).desc(), "term"]
    return top_per_group(
        weights.filter(F.col(weight_col) > 0), [id_col], order_by, k, "keyword_rank"
    )


def build_inverted_index(
    postings: DataFrame, id_col: str, *passthrough_cols: str
) -> DataFrame:
    """Return each ``term`` with its document count ``n`` and sorted document ``ids``.

    Each posting list must fit in a single row. Only packed ids are shuffled to build it. For terms
    that occur in many millions of documents, use the postings table directly as the index.
    """
    return postings.groupBy("term", *passthrough_cols).agg(
        F.count("*").alias("n"), F.sort_array(F.collect_list(id_col)).alias("ids")
    )


def merge_keywords_into_topics(postings: DataFrame, id_col: str) -> DataFrame:
    """Group ``terms`` that have exactly the same set of ``size`` documents into topics.

    Document sets are compared by size and a 128-bit XOR fingerprint, which supports partial
    aggregation. ``term`` is the topic's first term in sort order.
    """
    hash_halves = [F.xxhash64(F.substring("hashed", start, 16)) for start in (1, 17)]
    return materialize(
        postings.withColumn("hashed", digest(id_col))
        .groupBy("term")
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.bit_xor, hash_halves)).alias("fingerprint"),
        )
        .groupBy("size", "fingerprint")
        # Each document has only a few top keywords, which bounds the collected list of terms.
        .agg(
            F.min("term").alias("term"),
            F.sort_array(F.collect_list("term")).alias("terms"),
        )
        .drop("fingerprint")
    )


def attach_topic_documents(
    topics: DataFrame, postings: DataFrame, id_col: str
) -> DataFrame:
    """Return topics with their document count ``n`` and ``ids``, building one list per topic."""
    members = join_lookup(
        postings, topics, ["term"], loads=topics, load="size", spread_by=[id_col]
    )
    return build_inverted_index(members, id_col, "terms")
