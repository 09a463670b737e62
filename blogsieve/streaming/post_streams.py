"""Streaming jobs over posts. No watermarks are used, so late rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsieve.functions.text import keywords
from blogsieve.operators import tfidf
from blogsieve.operators.similarity import MASK_COSINE, rank_matches
from blogsieve.operators.skew import broadcast_if_small
from blogsieve.operators.tfidf import WeightedCorpus
from blogsieve.operators.vector_search import VectorIndex
from blogsieve.operators.vectors import DistinctVectors
from blogsieve.plans.feeds import extract_clean_posts, latest_entries
from blogsieve.plans.text import TEXT_FIELDS, build_post_documents, raw_post_keywords
from blogsieve.schemas import POST_FIELDS
from blogsieve.session import materialize
from blogsieve.sources.folders import Folder
from blogsieve.sources.merge_table import BatchLog, MergeTable
from blogsieve.sources.sinks import Output
from blogsieve.sources.tables import Inputs, Tables
from blogsieve.streaming.runner import (
    FILES_PER_BATCH,
    for_each_batch,
    quarantine_corrupt_lines,
)


def stream_feeds_to_corpus(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest cleaned version of each ``post_feeds`` entry into the ``posts`` table.

    Invalid responses and entries without an id are written to ``quarantine`` with a reason.
    """
    tables = Tables(spark, inputs)
    folder = Output(tables, output, "stream_feeds_to_corpus").folder
    reason = F.coalesce("reason", F.when(F.isnull("entry_tag"), "missing_entry_id"))
    stream = extract_clean_posts(tables.stream("post_feeds", files_per_batch))
    stream = stream.withColumn("reason", reason)
    columns = ["entry_tag", *POST_FIELDS, "fetch_id", "fetched_at", "pos"]
    posts = MergeTable(folder / "posts", stream.select(*columns).schema, latest_entries)
    quarantine = BatchLog(folder / "quarantine", stream.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        quarantine.merge(batch_df.filter("reason IS NOT NULL"), batch_id)
        posts.merge(batch_df.filter("reason IS NULL").select(*columns), batch_id)

    for_each_batch(stream, folder, write_batch)
    quarantine_corrupt_lines(tables, folder)
    return posts.publish(lambda df: df.drop("pos"))


def _sum_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(
        F.sum("df").alias("df"),
        F.sum("cf").alias("cf"),
        F.min("first_crawled_at").alias("first_crawled_at"),
    )


def _sum_post_counts(counts: DataFrame) -> DataFrame:
    return counts.agg(F.zeroifnull(F.sum("n_posts")).alias("n_posts"))


def stream_document_frequency(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the vocabulary of streamed ``blog_posts`` without reprocessing posts.

    Each batch is merged into the ``term_counts`` and ``post_count`` tables. A new post changes
    every term's ``idf``, so it is computed at read time.
    """
    tables = Tables(spark, inputs)
    folder = Output(tables, output, "stream_document_frequency").folder
    terms = keywords(TEXT_FIELDS, tables.stop_words()).alias("keywords")
    term_schema = "term string, df bigint, cf bigint, first_crawled_at timestamp"
    term_counts = MergeTable(folder / "term_counts", term_schema, _sum_term_counts)
    post_count = MergeTable(folder / "post_count", "n_posts bigint", _sum_post_counts)

    def write_batch(posts: DataFrame, batch_id: int) -> None:
        counts = tfidf.term_frequency(posts.select("crawled_at", terms))
        counts = counts.selectExpr(
            "term", "1L AS df", "tf AS cf", "crawled_at AS first_crawled_at"
        )
        term_counts.merge(counts, batch_id)
        post_count.merge(posts.selectExpr("1L AS n_posts"), batch_id)

    stream = tables.stream("blog_posts", files_per_batch).select(
        "crawled_at", *TEXT_FIELDS
    )
    for_each_batch(stream, folder, write_batch)
    quarantine_corrupt_lines(tables, folder)
    idf = tfidf.idf(post_count.publish().first().n_posts)
    return term_counts.publish().select(
        "term", "df", "cf", idf.alias("idf"), "first_crawled_at"
    )


def stream_nearest_post(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    mask: float = MASK_COSINE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append the nearest neighbour in ``blog_posts`` of each ``raw_posts`` record to ``matches``.

    Records are deduplicated on ``entry_id`` and ``crawled_at``. The first run saves the weighted
    corpus as ``corpus``, and later runs match against that snapshot.
    """
    tables = Tables(spark, inputs)
    folder = Output(tables, output, "stream_nearest_post").folder

    def write_corpus(staging_dir: Folder) -> None:
        weighted_corpus = WeightedCorpus.of(build_post_documents(tables), "post_id")
        weighted_corpus.terms.write.parquet((staging_dir / "terms").path)
        DistinctVectors.of(weighted_corpus).nonzero.write.parquet(
            (staging_dir / "vectors").path
        )

    corpus_dir = folder.publish("corpus", write_corpus)
    corpus_terms = spark.read.parquet((corpus_dir / "terms").path)
    index = VectorIndex.build(spark.read.parquet((corpus_dir / "vectors").path))
    schema = "entry_id bigint, crawled_at timestamp, post_id bigint, cosine double"
    matches = BatchLog(folder / "matches", schema)
    dedup_keys = ["entry_id", "crawled_at"]
    terms = raw_post_keywords(tables)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if matches.has(batch_id):
            return
        # Duplicates can only fall within the batch's time range, so older files are skipped.
        time_range = batch_df.agg(
            *[F.unix_micros(agg("crawled_at")) for agg in (F.min, F.max)]
        ).first()
        bounds = [
            F.timestamp_micros(F.lit(micros).cast("long")) for micros in time_range
        ]
        existing_df = matches.read().filter(F.col("crawled_at").between(*bounds))
        existing_df = existing_df.join(
            broadcast_if_small(batch_df.select(*dedup_keys)), dedup_keys, "left_semi"
        )
        # Unlike stateful streaming deduplication, this drops duplicates before the shuffle.
        new_df = batch_df.dropDuplicates(dedup_keys).join(
            existing_df, dedup_keys, "left_anti"
        )
        documents = new_df.select(F.struct(*dedup_keys).alias("sighting"), terms)
        query_vectors = DistinctVectors.of(
            WeightedCorpus.against(documents, "sighting", corpus_terms)
        )
        nearest_df = query_vectors.to_documents(
            rank_matches(index.best(query_vectors.nonzero, 1, mask), 1), "left"
        )
        matches.merge(
            nearest_df.selectExpr("id.*", "other_id AS post_id", "cosine"), batch_id
        )

    stream = tables.stream("raw_posts", files_per_batch).select(
        *dedup_keys, *TEXT_FIELDS
    )
    for_each_batch(stream, folder, write_batch)
    quarantine_corrupt_lines(tables, folder)
    return matches.read()
