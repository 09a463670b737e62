"""Find candidate blacklist terms and count how often blacklisted terms match."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsieve.functions.columns import round_for_comparison
from blogsieve.functions.spam_signals import find_blacklist_matches, count_occurrences
from blogsieve.functions.text import tokenize
from blogsieve.operators.ranking import top_per_group, top_rows
from blogsieve.operators.skew import broadcast_if_small
from blogsieve.session import materialize, create_small_df

# A frequent-items sketch of this size has a maximum error of 0.0054% of the total word count.
TRACKED_WORDS = 49_152
SKETCHES_PER_MERGE = 256


def _words(min_length: int) -> Column:
    return tokenize("comment_content", f"[a-z0-9_]{{{max(min_length, 1)},}}")


def explode_comment_words(
    comments: DataFrame, min_length: int, *keep_cols: str
) -> DataFrame:
    """Return one row per occurrence of a word with at least ``min_length`` characters."""
    return comments.select(*keep_cols, F.explode(_words(min_length)).alias("term"))


def most_frequent_words(
    comments: DataFrame, size: int = 100, min_length: int = 3
) -> DataFrame:
    """Return the ``size`` most frequent words as ``(term, term_rank, n)``, with exact counts."""
    counts = (
        explode_comment_words(comments, min_length)
        .groupBy("term")
        .agg(F.count("*").alias("n"))
    )
    ranked = top_rows(counts, [F.desc("n"), "term"], size, "term_rank")
    return ranked.select("term", "term_rank", "n")


def most_discriminative_words(
    comments: DataFrame, size: int = 100, min_length: int = 3
) -> DataFrame:
    """Return the ``size`` words that best separate known spam from crawled comments.

    Words get a ``term_rank`` by their ``score``, p ln(p / q), where p and q are the add-one
    smoothed fractions of distinct known and crawled texts that contain the word. The score is high
    for words that are both common in spam and rare elsewhere.
    """
    texts = comments.select("comment_content", "is_known").distinct()
    # Append a null sentinel to each text's words so the same aggregation also counts the texts.
    words = F.array_append(F.array_distinct(_words(min_length)), F.lit(None))
    counts = materialize(
        texts.select("is_known", F.explode(words).alias("term"))
        .groupBy("term")
        .agg(
            F.count_if("is_known").alias("known_texts"),
            F.count_if(~F.col("is_known")).alias("crawled_texts"),
        )
    )
    n_known, n_crawled = counts.filter("term IS NULL").drop("term").first() or (0, 0)
    p_known = (F.col("known_texts") + 1) / (n_known + 2)
    p_crawled = (F.col("crawled_texts") + 1) / (n_crawled + 2)
    scored = counts.withColumn("score", p_known * F.log(p_known / p_crawled))
    candidates = scored.filter("term IS NOT NULL AND known_texts > 0 AND score > 0")
    return top_rows(
        candidates, [round_for_comparison("score").desc(), "term"], size, "term_rank"
    )


def estimate_frequent_words(
    comments: DataFrame, group_col: str, size: int = 100, min_length: int = 3
) -> DataFrame:
    """Estimate the ``size`` most frequent words per ``group_col`` value without shuffling words.

    Each task builds one fixed-size sketch per group. Sketches are merged in two stages, so no
    single task has to merge them all. A sketch only reports words whose counts exceed its error
    bound; groups with too few such words fall back to exact counts.
    """
    merge_expr = f"approx_top_k_combine(sketch, {TRACKED_WORDS})"
    merge_group = F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
    summaries = materialize(
        explode_comment_words(
            comments.withColumn("bundle", merge_group), min_length, group_col, "bundle"
        )
        .groupBy(group_col, "bundle")
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {TRACKED_WORDS})").alias("sketch"),
            F.count("*").alias("words"),
        )
        .groupBy(group_col)
        .agg(
            F.expr(f"approx_top_k_estimate({merge_expr}, {size})").alias("top"),
            F.sum("words").alias("total_words"),
        )
    )
    is_complete = F.size("top") == size
    top_terms = F.inline("top").alias("term", "n")
    estimates = summaries.filter(is_complete).select(
        group_col, top_terms, "total_words"
    )
    incomplete_groups = summaries.filter(~is_complete).drop("top")
    if incomplete_groups.isEmpty():
        return estimates
    fallback_comments = comments.join(broadcast_if_small(incomplete_groups), group_col)
    words = explode_comment_words(
        fallback_comments, min_length, group_col, "total_words"
    )
    counts = words.groupBy(group_col, "total_words", "term").agg(
        F.count("*").alias("n")
    )
    exact = top_per_group(counts, [group_col], [F.desc("n"), "term"], size, "rank")
    return estimates.unionByName(exact.drop("rank"))


def count_term_hits(comments: DataFrame, blacklist: Sequence[str]) -> DataFrame:
    """Count hits and matching rows per distinct blacklist term, for crawled and known comments."""
    term_counts = Counter(blacklist)
    matches = find_blacklist_matches("comment_content", list(term_counts))
    hits = comments.select(
        "is_known", "comment_content", F.explode(matches).alias("term")
    ).select(
        "term", "is_known", count_occurrences("comment_content", "term").alias("hits")
    )
    terms_df = create_small_df(
        comments.sparkSession, term_counts.items(), "term string, n_listed int"
    )
    aggs = [F.max("n_listed").alias("n_listed")]
    for source, is_source in (
        ("crawled", ~F.col("is_known")),
        ("known", F.col("is_known")),
    ):
        aggs.append(
            F.sum(F.when(is_source, F.col("hits")).otherwise(0)).alias(f"{source}_hits")
        )
        aggs.append(F.count_if(is_source).alias(f"{source}_rows"))
    return (
        hits.unionByName(terms_df, allowMissingColumns=True).groupBy("term").agg(*aggs)
    )
