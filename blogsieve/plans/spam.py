"""Jobs that compute spam features, scores and flags for comments.

Unless stated otherwise they read ``blog_comments`` and ``known_spam``, and return one row per
*group*: a distinct combination of text, author and source.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsieve.functions.columns import digest
from blogsieve.functions.spam_signals import AUTHOR_BLACKLIST, BLACKLIST
from blogsieve.operators.blacklist import most_frequent_words
from blogsieve.operators.crawl import crawl_archive_comments
from blogsieve.operators.quantiles import exact_quantiles
from blogsieve.operators.skew import join_lookup
from blogsieve.operators.spam_score import (
    FEATURES,
    FIXED_SPAM_LIMIT,
    FORMULAS,
    GROUP_KEY,
    SCALED_FEATURES,
    SPAM_QUANTILE,
    Calibration,
    count_groups_by_features,
    compute_group_features,
    rank_by_features,
    score_groups,
    top_spam,
    union_comment_sources,
)
from blogsieve.plans.exports import exported_comments
from blogsieve.schemas import COMMENT_FIELDS
from blogsieve.session import materialize, create_small_df
from blogsieve.sources.exports import rejection_reason, recover_records
from blogsieve.sources.feeds import entries, extract_comments
from blogsieve.sources.sinks import Output, write_json_lines
from blogsieve.sources.tables import Inputs, Tables

PERCENTILES = (50, 75, 90, 95, 98, 99)

_SPAM_RESULT_COLUMNS = (*GROUP_KEY, *FEATURES, "spam_factor", "spam")


def load_all_comments(tables: Tables, crawled_df: DataFrame | None = None) -> DataFrame:
    """Union the crawled comments (``blog_comments`` by default) with ``known_spam``."""
    crawled_df = tables.read("blog_comments") if crawled_df is None else crawled_df
    return union_comment_sources(crawled_df, tables.read("known_spam"))


def build_comment_groups(
    tables: Tables, crawled_df: DataFrame | None = None
) -> DataFrame:
    """Group the rows of ``load_all_comments`` and compute features with the default blacklists."""
    return compute_group_features(load_all_comments(tables, crawled_df))


def comment_spam_features(
    spark: SparkSession,
    inputs: Inputs,
    *,
    blacklist: Sequence[str] = BLACKLIST,
    author_blacklist: Sequence[str] = AUTHOR_BLACKLIST,
) -> DataFrame:
    """Deduplicate comments and count their repeats, links and blacklisted words."""
    comments = load_all_comments(Tables(spark, inputs))
    return compute_group_features(comments, GROUP_KEY, blacklist, author_blacklist)


def spam_score_comments(
    spark: SparkSession,
    inputs: Inputs,
    *,
    blacklist: Sequence[str] = BLACKLIST,
    author_blacklist: Sequence[str] = AUTHOR_BLACKLIST,
    quantile: float = SPAM_QUANTILE,
    limit: float | None = None,
    formula: str = "weighted",
) -> DataFrame:
    """Score every group, and flag those at or above a quantile of all scores.

    ``limit`` sets a fixed threshold that overrides the quantile. The ``weighted`` formula gives
    blacklisted words double weight, while ``mean`` weights all three features equally.
    """
    comments = load_all_comments(Tables(spark, inputs))
    groups = compute_group_features(comments, GROUP_KEY, blacklist, author_blacklist)
    return score_groups(groups, quantile, limit, formula).select(
        *GROUP_KEY, "is_anonymous", *SCALED_FEATURES.values(), "spam_factor", "spam"
    )


def top_spam_comments(
    spark: SparkSession, inputs: Inputs, *, n: int = 20, quantile: float = SPAM_QUANTILE
) -> DataFrame:
    """Report the top ``n`` comments by spam score."""
    scored_df = score_groups(build_comment_groups(Tables(spark, inputs)), quantile)
    return top_spam(scored_df.select(*_SPAM_RESULT_COLUMNS), n)


def spam_report_from_exports(
    spark: SparkSession, inputs: Inputs, *, n: int = 20, quantile: float = SPAM_QUANTILE
) -> DataFrame:
    """Report the top ``n`` comments by spam score in the crawler exports, skipping corrupt lines.

    Reads ``comment_exports`` and ``known_spam``; either may be JSON files, given as ``json:PATH``.
    """
    tables = Tables(spark, inputs)
    scored_df = score_groups(
        build_comment_groups(tables, exported_comments(tables)), quantile
    )
    return top_spam(scored_df.select(*_SPAM_RESULT_COLUMNS), n)


def filter_comment_exports(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    limit: float = FIXED_SPAM_LIMIT,
    formula: str = "weighted",
) -> DataFrame:
    """Filter out exported comments whose ``formula`` score is at or above a fixed threshold.

    Reads ``comment_exports``, recovering records from malformed files, and ``known_spam``, which
    only widens the feature scaling ranges. Writes JSON Lines to ``kept`` and ``held_back``, and
    corrupt lines and records without content to ``quarantine``. Returns all records; those without
    content have null scores.
    """
    tables = Tables(spark, inputs)
    out = Output(tables, output, "filter_comment_exports", limit=limit, formula=formula)
    parsed_df = recover_records(tables.spread("comment_exports"), COMMENT_FIELDS)
    parsed_df = materialize(
        parsed_df.withColumn("reason", rejection_reason(required="comment_content"))
    )
    records = parsed_df.filter("corrupt_record IS NULL").drop(
        "corrupt_record", "reason"
    )

    group_key = digest("comment_content", "author").alias("group_key")
    groups = materialize(
        build_comment_groups(tables, records).select(group_key, "is_known", *FEATURES)
    )
    calibration = Calibration.with_limit(
        count_groups_by_features(groups), limit, formula
    )
    scores = groups.filter("NOT is_known").select(
        "group_key",
        calibration.spam_factor("weighted").alias("spam_factor"),
        calibration.spam_factor("mean").alias("mean_factor"),
        (calibration.spam_factor() >= limit).alias("spam"),
    )
    keyed_df = records.select("*", group_key)
    row_id_cols = ["file_name", "pos"]
    scored_df = join_lookup(
        keyed_df, scores, ["group_key"], "left", spread_by=row_id_cols
    )
    scored_df = materialize(scored_df.drop("group_key"))

    corrupt_dfs = [
        df.withColumn("reason", F.lit("corrupt_spam")) for df in tables.corrupt_lines
    ]
    rejected_df = parsed_df.filter("reason IS NOT NULL")
    out.write(
        "quarantine",
        reduce(lambda acc, df: acc.unionByName(df, True), corrupt_dfs, rejected_df),
    )
    out.write("kept", scored_df.filter("NOT spam"), write_json_lines)
    out.write("held_back", scored_df.filter("spam"), write_json_lines)
    return scored_df


def crawled_comment_spam_scores(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    quantile: float = SPAM_QUANTILE,
) -> DataFrame:
    """Score the comments from stored feeds and pages together with the known spam.

    Reads ``comment_feeds``, ``site_pages``, ``site_rules`` and ``known_spam``. Comments from pages
    have a null author. If ``output`` is set, the result is written to ``scores``.
    """
    tables = Tables(spark, inputs)
    feed_comments = entries(extract_comments(tables.spread("comment_feeds")))
    page_comments = crawl_archive_comments(
        tables.spread("site_pages"), tables.read("site_rules")
    )
    crawled_df = feed_comments.select("comment_content", "author").unionByName(
        page_comments.selectExpr("post_comment_content AS comment_content"),
        allowMissingColumns=True,
    )
    scored_df = score_groups(build_comment_groups(tables, crawled_df), quantile).select(
        *_SPAM_RESULT_COLUMNS
    )
    out = Output(tables, output, "crawled_comment_spam_scores", quantile=quantile)
    return out.deliver("scores", scored_df)


def spam_scores_learned_blacklist(
    spark: SparkSession,
    inputs: Inputs,
    *,
    size: int = 100,
    min_length: int = 3,
    quantile: float = SPAM_QUANTILE,
) -> DataFrame:
    """Score and flag every group using the ``size`` most frequent spam words as the blacklist."""
    tables = Tables(spark, inputs)
    top_terms = most_frequent_words(
        tables.spread("known_spam"), size, min_length
    ).collect()
    groups = compute_group_features(
        load_all_comments(tables), blacklist=[row.term for row in top_terms]
    )
    scored_df = score_groups(groups, quantile)
    return scored_df.select(*GROUP_KEY, "blacklist_count", "spam_factor", "spam")


def spam_weak_labels(
    spark: SparkSession, inputs: Inputs, *, quantile: float = SPAM_QUANTILE
) -> DataFrame:
    """Build the classifier's training set: scaled features, label 1 for known or flagged spam."""
    scored_df = score_groups(build_comment_groups(Tables(spark, inputs)), quantile)
    features = F.array(*SCALED_FEATURES.values()).alias("features")
    return scored_df.select(*GROUP_KEY, features, "spam_factor", "label")


def spam_feature_ranges(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each feature's minimum, maximum and mean over all groups."""
    stat_exprs = [
        f"struct('{name}' AS feature, count(*) AS n_groups, min({name}) AS min_value, "
        f"max({name}) AS max_value, avg({name}) AS mean_value)"
        for name in FEATURES
    ]
    groups = build_comment_groups(Tables(spark, inputs))
    return groups.selectExpr(f"inline(array({', '.join(stat_exprs)}))")


def spam_features_mean_normalized(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Mean-normalise each feature: subtract its mean and divide by its range."""
    groups = materialize(build_comment_groups(Tables(spark, inputs)))
    ranges = Calibration.with_limit(count_groups_by_features(groups)).ranges
    output_names = ("links_normalized", "blacklist_normalized", "repeats_normalized")
    normalized_cols = [ranges[feature].mean_normalize(feature) for feature in FEATURES]
    return groups.select(*GROUP_KEY, *normalized_cols).toDF(*GROUP_KEY, *output_names)


def spam_feature_ranking(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank all groups for moderation by links, then repeats, then blacklisted words."""
    ranked_df = rank_by_features(build_comment_groups(Tables(spark, inputs)))
    return ranked_df.select(*GROUP_KEY, *FEATURES, "feature_rank")


def spam_threshold_sweep(
    spark: SparkSession, inputs: Inputs, *, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Report the exact threshold and flagged group count per score formula and percentile."""
    histogram = count_groups_by_features(build_comment_groups(Tables(spark, inputs)))
    calibration = Calibration.with_limit(histogram)
    scores = histogram.withColumns(
        {formula: calibration.spam_factor(formula) for formula in FORMULAS}
    )
    quantiles = [pct / 100 for pct in percentiles]
    thresholds = [
        (formula, pct, threshold)
        for formula in FORMULAS
        for pct, threshold in zip(
            percentiles, exact_quantiles(scores, formula, quantiles, "n_groups")
        )
    ]
    thresholds = create_small_df(
        spark, thresholds, "formula string, pct int, threshold double"
    )
    return (
        scores.unpivot(["is_known", "n_groups"], list(FORMULAS), "formula", "score")
        .join(F.broadcast(thresholds), "formula")
        .filter("score >= threshold")
        .groupBy("formula", "pct", "threshold")
        .agg(
            F.sum("n_groups").alias("n_flagged"),
            F.expr("sum(if(is_known, n_groups, 0))").alias("n_known_flagged"),
        )
    )


def approx_spam_threshold(
    spark: SparkSession,
    inputs: Inputs,
    *,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate score thresholds with a fixed-size sketch (relative rank error 1/``accuracy``)."""
    features = materialize(
        build_comment_groups(Tables(spark, inputs)).select(*FEATURES)
    )
    score = Calibration.with_limit(
        features.withColumn("n_groups", F.lit(1))
    ).spam_factor()
    thresholds = F.percentile_approx(
        score, [pct / 100 for pct in percentiles], accuracy
    )
    return (
        features.agg(F.count("*").alias("n_groups"), thresholds.alias("threshold"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("n_groups", F.inline(F.arrays_zip("pct", "threshold")))
        .select("pct", "n_groups", "threshold")
    )
