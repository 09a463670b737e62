"""Reports on spam authors, targeted blogs, linked hosts and spam-indicative terms.

Unless stated otherwise they read ``blog_comments`` and ``known_spam``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsieve.functions.columns import digest
from blogsieve.functions.dates import parse_source_date, utc_month
from blogsieve.functions.spam_signals import BLACKLIST, is_blacklisted_author
from blogsieve.functions.text import count_terms
from blogsieve.functions.urls import extract_link_hosts
from blogsieve.operators.blacklist import (
    estimate_frequent_words,
    most_frequent_words,
    most_discriminative_words,
    count_term_hits,
)
from blogsieve.operators.skew import join_lookup
from blogsieve.operators.spam_score import FEATURES, SPAM_QUANTILE, score_groups
from blogsieve.plans.spam import load_all_comments, build_comment_groups
from blogsieve.sources.tables import Inputs, Tables


def _load_comments_with_content(tables: Tables) -> DataFrame:
    return tables.spread("blog_comments").filter("comment_content IS NOT NULL")


def learn_blacklist(
    spark: SparkSession, inputs: Inputs, *, size: int = 100, min_length: int = 3
) -> DataFrame:
    """List the most frequent words in ``known_spam``, for use as a blacklist."""
    return most_frequent_words(
        Tables(spark, inputs).spread("known_spam"), size, min_length
    )


def blacklist_candidates(
    spark: SparkSession,
    inputs: Inputs,
    *,
    size: int = 100,
    min_length: int = 3,
    blacklist: Sequence[str] = BLACKLIST,
) -> DataFrame:
    """Rank blacklist candidates by how well they distinguish known spam from crawled comments.

    Ranking by frequency alone would include stop words like "the". ``is_listed`` marks the
    candidates that are already in ``blacklist``.
    """
    words = most_discriminative_words(
        load_all_comments(Tables(spark, inputs)), size, min_length
    )
    return words.withColumn("is_listed", F.col("term").isin(list(blacklist)))


def approx_frequent_comment_words(
    spark: SparkSession, inputs: Inputs, *, size: int = 100, min_length: int = 3
) -> DataFrame:
    """Estimate the most frequent words per source, to separate spam words from common ones."""
    tables = Tables(spark, inputs)
    comments = load_all_comments(tables, tables.spread("blog_comments"))
    return estimate_frequent_words(comments, "is_known", size, min_length)


def blacklist_term_hits(
    spark: SparkSession, inputs: Inputs, *, blacklist: Sequence[str] = BLACKLIST
) -> DataFrame:
    """Count the matches of each blacklist term per source, for tuning the blacklist."""
    tables = Tables(spark, inputs)
    return count_term_hits(
        load_all_comments(tables, tables.spread("blog_comments")), blacklist
    )


def repeated_comment_texts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List duplicate comment texts with their distinct author and blog counts."""
    tables = Tables(spark, inputs)
    duplicates = (
        load_all_comments(tables)
        .groupBy("comment_content")
        .agg(F.count("*").alias("repeats"), F.count_if("is_known").alias("n_known"))
        .filter("repeats > 1")
        .withColumn("text_key", digest("comment_content"))
    )
    # Distinct counts shuffle every row several times, so group by a hash instead of the full text.
    distinct_counts = (
        _load_comments_with_content(tables)
        .select(digest("comment_content").alias("text_key"), "author", "blog_id")
        .groupBy("text_key")
        .agg(
            F.count_distinct("author").alias("n_authors"),
            F.count_distinct("blog_id").alias("n_blogs"),
        )
    )
    return (
        duplicates.join(distinct_counts, "text_key", "left").drop("text_key").fillna(0)
    )


def blog_spam_trend(
    spark: SparkSession, inputs: Inputs, *, quantile: float = SPAM_QUANTILE
) -> DataFrame:
    """Compute the share of flagged comments per blog and UTC month of publication."""
    tables = Tables(spark, inputs)
    group_key = digest("comment_content", "author").alias("group_key")
    scored = score_groups(
        build_comment_groups(tables).select(group_key, "is_known", *FEATURES), quantile
    )
    flagged = scored.filter("spam AND NOT is_known").select("group_key", "repeats")
    month = utc_month(parse_source_date("published_date")).alias("published_month")
    comment_counts = (
        _load_comments_with_content(tables).groupBy(group_key, "blog_id", month).count()
    )
    salting_options = {
        "loads": flagged,
        "load": "repeats",
        "spread_by": ["blog_id", "published_month"],
    }
    return (
        join_lookup(comment_counts, flagged, ["group_key"], "left", **salting_options)
        .groupBy("blog_id", "published_month")
        .agg(
            F.sum("count").alias("n_comments"),
            F.expr("sum(if(repeats IS NULL, 0, count))").alias("n_spam"),
        )
        .withColumn("spam_share", F.col("n_spam") / F.col("n_comments"))
    )


def author_spam_profile(
    spark: SparkSession, inputs: Inputs, *, quantile: float = SPAM_QUANTILE
) -> DataFrame:
    """Aggregate comment, blog and spam counts per author, to find authors to blacklist."""
    tables = Tables(spark, inputs)
    scored = score_groups(
        build_comment_groups(tables).select("author", "is_known", *FEATURES), quantile
    )
    author_texts = scored.filter("NOT is_known").select(
        "author", "repeats", "spam", "spam_factor"
    )
    comments = tables.read("blog_comments").filter("comment_content IS NOT NULL")
    author_blogs = comments.select("author", "blog_id").distinct()
    return (
        author_texts.unionByName(author_blogs, allowMissingColumns=True)
        .groupBy("author")
        .agg(
            is_blacklisted_author("author").alias("is_anonymous"),
            F.sum("repeats").alias("n_comments"),
            F.count("repeats").alias("n_texts"),
            F.count("blog_id").alias("n_blogs"),
            F.expr("sum(if(spam, repeats, 0))").alias("n_spam"),
            F.max("spam_factor").alias("top_spam_factor"),
        )
    )


def spam_link_hosts(
    spark: SparkSession, inputs: Inputs, *, quantile: float = SPAM_QUANTILE
) -> DataFrame:
    """List the hosts that comments link to, with the share of linking groups labelled as spam."""
    host_counts = count_terms(extract_link_hosts("comment_content")).alias("hosts")
    groups = build_comment_groups(Tables(spark, inputs)).select(
        host_counts, "is_known", *FEATURES
    )
    return (
        score_groups(groups, quantile)
        .select("label", "repeats", F.inline("hosts").alias("host", "links"))
        .groupBy("host")
        .agg(
            F.count("*").alias("n_groups"),
            F.sum("label").alias("n_spam_groups"),
            F.avg("label").alias("spam_share"),
            F.sum(F.col("links") * F.col("repeats")).alias("n_links"),
        )
    )
