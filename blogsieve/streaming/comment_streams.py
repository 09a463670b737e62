"""Streaming jobs over comments. No watermarks are used, so late rows are never dropped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsieve.functions.dates import parse_source_date, utc_day
from blogsieve.functions.spam_signals import (
    count_blacklist_hits,
    count_links,
    is_blacklisted_author,
)
from blogsieve.operators.spam_score import (
    FEATURES,
    SPAM_QUANTILE,
    Calibration,
    count_groups_by_features,
    compute_group_features,
)
from blogsieve.plans.exports import exported_comments
from blogsieve.plans.spam import build_comment_groups
from blogsieve.schemas import COMMENT_FIELDS
from blogsieve.sources.exports import parse_lines, rejection_reason
from blogsieve.sources.merge_table import BatchLog, MergeTable
from blogsieve.sources.sinks import Output, load_model
from blogsieve.sources.tables import Inputs, Tables
from blogsieve.streaming.runner import (
    FILES_PER_BATCH,
    run_available_now,
    for_each_batch,
    quarantine_corrupt_lines,
    upsert_stream_aggregates,
)

_TEXT_AND_AUTHOR = ["comment_content", "author"]
_MICROS_PER_HOUR = 3_600_000_000


def stream_comment_ingest(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append the lines of new ``comment_exports`` files to the ``comments`` table.

    The table is partitioned by ``outcome``, either ``accepted`` or the quarantine reason, so a
    single commit covers both accepted and quarantined rows. Returns the accepted comments.
    """
    tables = Tables(spark, inputs)
    folder = Output(tables, output, "stream_comment_ingest").folder
    reason = rejection_reason(required="comment_content")
    lines = tables.stream_lines("comment_exports", files_per_batch)
    parsed_df = parse_lines(lines, COMMENT_FIELDS).select(
        "file_name",
        *COMMENT_FIELDS,
        parse_source_date("published_date").alias("published_at"),
        F.when(reason.isNotNull(), F.col("line")).alias("line"),
        F.coalesce(reason, F.lit("accepted")).alias("outcome"),
    )
    path = (folder / "comments").path
    run_available_now(
        parsed_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", path),
        folder,
    )
    ingested_df = spark.read.schema(parsed_df.schema).parquet(path)
    return ingested_df.filter("outcome = 'accepted'").drop("line", "outcome")


def _aggregate_crawl_stats(
    sightings: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return sightings.groupBy(*keys).agg(
        F.sum("repeats").alias("repeats"),
        *extra_aggs,
        F.min("first_crawled_at").alias("first_crawled_at"),
        F.max("last_crawled_at").alias("last_crawled_at"),
    )


def _aggregate_by_comment(sightings: DataFrame) -> DataFrame:
    return _aggregate_crawl_stats(sightings, [*_TEXT_AND_AUTHOR, "comment_id"])


def _find_repeated_texts(comments: DataFrame) -> DataFrame:
    n_comments = F.count("comment_id").alias("n_comments")
    return _aggregate_crawl_stats(comments, _TEXT_AND_AUTHOR, n_comments).filter(
        "repeats > 1"
    )


def stream_comment_repeats(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the ``repeats`` table of duplicate (text, author) pairs in ``blog_comments``.

    ``repeats`` counts all occurrences and ``n_comments`` counts distinct comment ids.
    Each batch appends its counts per comment id to the table's log, so the stream is stateless.
    """
    tables = Tables(spark, inputs)
    folder = Output(tables, output, "stream_comment_repeats").folder
    comments = tables.stream("blog_comments", files_per_batch).filter(
        "comment_content IS NOT NULL"
    )
    occurrences_df = comments.selectExpr(
        *_TEXT_AND_AUTHOR,
        "comment_id",
        "1L AS repeats",
        "crawled_at AS first_crawled_at",
        "crawled_at AS last_crawled_at",
    )
    table = MergeTable(folder / "repeats", occurrences_df.schema, _aggregate_by_comment)
    for_each_batch(occurrences_df, folder, table.merge)
    quarantine_corrupt_lines(tables, folder)
    return table.publish(_find_repeated_texts)


def stream_spam_alerts(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    quantile: float = SPAM_QUANTILE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the ``alerts`` table of streamed ``blog_comments`` that reach the spam threshold.

    The first run fits the feature ranges and threshold on ``comment_exports`` and ``known_spam``
    and saves them as ``calibration``. Scores never decrease as duplicates arrive, so alerts are
    never retracted.
    """
    tables = Tables(spark, inputs)
    sink = Output(tables, output, "stream_spam_alerts", quantile=quantile)
    calibration_dir = sink.folder / "calibration"
    if not calibration_dir.exists():
        feature_counts = count_groups_by_features(
            build_comment_groups(tables, exported_comments(tables))
        )
        sink.save_model(
            "calibration", Calibration.fit(feature_counts, quantile).to_dict()
        )
    calibration = Calibration.from_dict(load_model(spark, calibration_dir.path))

    groups = compute_group_features(
        tables.stream("blog_comments", files_per_batch), _TEXT_AND_AUTHOR
    )
    flagged_df = calibration.score(groups).filter("spam")
    alerts = flagged_df.select(*_TEXT_AND_AUTHOR, *FEATURES, "spam_factor")
    current_alerts = upsert_stream_aggregates(
        alerts, _TEXT_AND_AUTHOR, sink.folder, "alerts"
    )
    quarantine_corrupt_lines(tables, sink.folder)
    return current_alerts


def stream_daily_comment_signals(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    late_after_hours: int = 48,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate ``blog_comments`` by blog and UTC publication date into ``daily_signals``.

    All signals are additive, so each batch is merged into the table and the stream is stateless.
    Late comments update the totals for their publication date. Comments without a valid date are
    written to ``quarantine``.
    """
    tables = Tables(spark, inputs)
    folder = Output(tables, output, "stream_daily_comment_signals").folder
    stream = tables.stream("blog_comments", files_per_batch)
    published_at = parse_source_date("published_date")
    delay_micros = F.unix_micros("crawled_at") - F.unix_micros("published_at")
    signals = {
        "n_comments": F.lit(1),
        "n_anonymous": is_blacklisted_author("author"),
        "num_of_links": count_links("comment_content"),
        "blacklist_count": count_blacklist_hits("comment_content"),
        "n_late": delay_micros > late_after_hours * _MICROS_PER_HOUR,
    }

    def compute_signals(comments: DataFrame) -> DataFrame:
        return (
            comments.withColumn("published_at", published_at)
            .filter("comment_content IS NOT NULL AND published_at IS NOT NULL")
            .select(
                "blog_id",
                utc_day("published_at").alias("published_day"),
                *[value.cast("long").alias(name) for name, value in signals.items()],
            )
        )

    def sum_daily_signals(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in signals]
        return df.groupBy("blog_id", "published_day").agg(*sums)

    daily_table = MergeTable(
        folder / "daily_signals", compute_signals(stream).schema, sum_daily_signals
    )
    quarantine = BatchLog(folder / "quarantine", stream.schema)

    def write_batch(comments: DataFrame, batch_id: int) -> None:
        quarantine.merge(comments.filter(published_at.isNull()), batch_id)
        daily_table.merge(compute_signals(comments), batch_id)

    for_each_batch(stream, folder, write_batch)
    quarantine_corrupt_lines(tables, folder)
    return daily_table.publish()
