"""Jobs that parse stored feed responses into records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsieve.functions.markup import strip_markup
from blogsieve.operators.crawl import seed_coverage, seed_urls
from blogsieve.operators.ranking import latest_per_key
from blogsieve.schemas import COMMENT_FIELDS, POST_FIELDS
from blogsieve.session import materialize
from blogsieve.sources.feeds import (
    entries,
    extract_comments,
    extract_posts,
    filter_invalid_responses,
)
from blogsieve.sources.sinks import Output, write_json_arrays, write_json_lines
from blogsieve.sources.tables import Inputs, Tables

# Feed URL templates; {} is the placeholder for the blog ID.
POST_FEED_URL = "https://feeds.example/feeds/{}/posts/default?max-results=4000"
COMMENT_FEED_URL = "https://feeds.example/feeds/{}/comments/default?max-results=4000"


def extract_clean_posts(responses: DataFrame) -> DataFrame:
    """Extract posts and strip their markup. Entities are decoded only once, by the feed parser."""
    return extract_posts(responses).withColumn(
        "post_content", strip_markup("post_content")
    )


def latest_entries(posts: DataFrame) -> DataFrame:
    """Return the latest record for each ``entry_tag``, dropping rows where it is null."""
    tagged_posts = posts.filter("entry_tag IS NOT NULL")
    return latest_per_key(
        tagged_posts, ["entry_tag"], ["fetched_at", "fetch_id", "pos"]
    )


def quarantine_invalid_responses(extracted_df: DataFrame, out: Output) -> DataFrame:
    """Write failed and malformed responses to ``quarantine`` and return the parsed entries."""
    extracted_df = materialize(extracted_df)
    out.write("quarantine", filter_invalid_responses(extracted_df))
    return entries(extracted_df)


def post_feed_export(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Export every entry of the stored post feeds as a post record.

    Reads ``post_feeds``. Writes JSON arrays to ``posts`` and invalid responses to ``quarantine``.
    """
    tables = Tables(spark, inputs)
    out = Output(tables, output, "post_feed_export")
    posts = quarantine_invalid_responses(
        extract_posts(tables.spread("post_feeds")), out
    )
    out.write("posts", posts.select(*POST_FIELDS), write_json_arrays)
    return posts.select("fetch_id", "pos", *POST_FIELDS)


def comment_feed_export(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Export every entry of the stored comment feeds as a comment record.

    Reads ``comment_feeds``. Writes JSON arrays to ``comments`` and invalid responses to
    ``quarantine``.
    """
    tables = Tables(spark, inputs)
    out = Output(tables, output, "comment_feed_export")
    comments = quarantine_invalid_responses(
        extract_comments(tables.spread("comment_feeds")), out
    )
    out.write("comments", comments.select(*COMMENT_FIELDS), write_json_arrays)
    return comments.select("fetch_id", "pos", *COMMENT_FIELDS)


def feeds_to_clean_corpus(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Build a markup-free corpus for the text and similarity jobs.

    Reads ``post_feeds``. Writes JSON Lines to ``corpus`` and invalid responses to
    ``quarantine``. Rerunning an interrupted job completes the same output.
    """
    tables = Tables(spark, inputs)
    out = Output(tables, output, "feeds_to_clean_corpus")
    posts = quarantine_invalid_responses(
        extract_clean_posts(tables.spread("post_feeds")), out
    )
    corpus = posts.select("fetch_id", "pos", *POST_FIELDS)
    out.write("corpus", corpus, write_json_lines)
    return corpus


def feed_seed_coverage(
    spark: SparkSession,
    inputs: Inputs,
    *,
    post_feed_url: str = POST_FEED_URL,
    post_ids: tuple[int, int] = (7_007_001, 7_008_000),
    comment_feed_url: str = COMMENT_FEED_URL,
    comment_ids: tuple[int, int] = (9_000_001, 9_000_100),
) -> DataFrame:
    """Report the crawl state of each feed URL: done, failed or missing (never fetched).

    Seed URLs are generated from half-open ranges of blog IDs. Reads both feed tables, but not the
    response bodies.
    """
    tables = Tables(spark, inputs)

    def get_coverage(
        kind: str, table: str, template: str, id_range: tuple[int, int]
    ) -> DataFrame:
        crawl_states = seed_coverage(
            seed_urls(spark, template, *id_range), tables.read(table)
        )
        return crawl_states.select(F.lit(kind).alias("kind"), "*")

    posts = get_coverage("posts", "post_feeds", post_feed_url, post_ids)
    return posts.unionByName(
        get_coverage("comments", "comment_feeds", comment_feed_url, comment_ids)
    )
