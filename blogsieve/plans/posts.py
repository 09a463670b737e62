"""Jobs that clean crawled posts, normalise their metadata and upsert them into the post table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsieve.functions.dates import source_date_to_epoch
from blogsieve.functions.markup import clean_content
from blogsieve.functions.urls import url_host
from blogsieve.operators.ranking import index_by_first_seen, index_by_frequency
from blogsieve.schemas import TABLE_SCHEMAS
from blogsieve.sources.folders import Folder
from blogsieve.sources.merge_table import MergeTable
from blogsieve.sources.sinks import Output
from blogsieve.sources.tables import Inputs, Tables


def clean_posts(
    spark: SparkSession, inputs: Inputs, *, mode: str = "simple"
) -> DataFrame:
    """Remove literal and escaped markup from every post's content. Reads ``raw_posts``."""
    posts = Tables(spark, inputs).spread("raw_posts")
    return posts.withColumn("post_content", clean_content("post_content", mode))


def clean_posts_robust(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Remove markup, including all script and style blocks.

    Reads ``raw_posts``. ``differs`` flags posts where simple cleaning gives a different result.
    """
    posts = Tables(spark, inputs).spread("raw_posts")
    cleaned_df = posts.withColumn("robust", clean_content("post_content", "robust"))
    differs = ~F.col("robust").eqNullSafe(clean_content("post_content"))
    return cleaned_df.select(
        "entry_id",
        "crawled_at",
        F.col("robust").alias("post_content"),
        differs.alias("differs"),
    )


def post_metadata(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each post's lower-cased author, creation time and host. Reads ``blog_posts``."""
    posts = Tables(spark, inputs).read("blog_posts")
    return posts.select(
        "post_id",
        F.lower("author").alias("author"),
        source_date_to_epoch("date_created").alias("created_epoch"),
        url_host("post_url").alias("host"),
    )


def author_index(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Index the lower-cased authors by frequency and by first post. Reads ``blog_posts``."""
    posts = (
        Tables(spark, inputs).read("blog_posts").withColumn("author", F.lower("author"))
    )
    authors = index_by_first_seen(posts, "author", "post_id", "first_seen_index")
    return index_by_frequency(authors, "author", "frequency_index").selectExpr(
        "author",
        "n AS n_posts",
        "first_seen AS first_post_id",
        "frequency_index",
        "first_seen_index",
    )


def _get_latest_versions(posts: DataFrame) -> DataFrame:
    value_cols = [
        name for name in posts.columns if name not in ("entry_id", "first_crawled_at")
    ]
    return (
        posts.groupBy("entry_id")
        .agg(
            F.max_by(F.struct(*value_cols), "crawled_at").alias("newest"),
            F.min("first_crawled_at").alias("first_crawled_at"),
        )
        .select("entry_id", "newest.*", "first_crawled_at")
    )


def get_post_corpus(folder: Folder) -> MergeTable:
    """Return the merge table holding each post's latest cleaned version and first crawl time."""
    schema = f"{TABLE_SCHEMAS['raw_posts']}, first_crawled_at timestamp"
    return MergeTable(folder, schema, _get_latest_versions)


def upsert_posts(corpus: MergeTable, raw_posts: DataFrame) -> None:
    """Clean and upsert a crawl batch. Stale and duplicate rows never replace the latest version.

    Each batch is identified by a fingerprint of its ``(entry_id, crawled_at)`` pairs, so a
    replayed batch is skipped without being written.
    """
    row_hash = F.xxhash64("entry_id", "crawled_at").cast("decimal(38, 0)")
    n_rows, hash_sum = raw_posts.agg(F.count("*"), F.sum(row_hash)).first()
    if not n_rows:
        return
    cleaned_df = raw_posts.withColumn("post_content", clean_content("post_content"))
    fingerprint = f"{n_rows}_{int(hash_sum) % 2**64:016x}"
    corpus.merge(
        cleaned_df.withColumn("first_crawled_at", F.col("crawled_at")), fingerprint
    )


def post_corpus_upsert(
    spark: SparkSession, inputs: Inputs, output: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Incrementally upsert crawled posts into the ``posts`` table.

    Reads ``raw_posts`` in ``batches`` equal crawl-time intervals and commits each separately, so
    an interrupted backfill can resume. The table is published only after all batches are merged.
    """
    if batches < 1:
        raise ValueError("There must be at least one batch.")
    tables = Tables(spark, inputs)
    corpus = get_post_corpus(
        Output(tables, output, "post_corpus_upsert").folder / "posts"
    )
    crawl_micros = F.unix_micros("crawled_at")
    min_ts, max_ts = (
        tables.read("raw_posts").agg(F.min(crawl_micros), F.max(crawl_micros)).first()
    )
    if min_ts is not None:
        raw_posts = tables.spread("raw_posts")
        interval = (max_ts - min_ts) // batches + 1
        for start in range(min_ts, min_ts + interval * batches, interval):
            bounds = [
                F.timestamp_micros(F.lit(ts)) for ts in (start, start + interval - 1)
            ]
            upsert_posts(corpus, raw_posts.filter(F.col("crawled_at").between(*bounds)))
    return corpus.publish()
