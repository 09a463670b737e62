"""Rule-based spam scoring.

Duplicate comments are aggregated into *groups* with three count features: links, blacklisted
words and repeats. The features are min-max scaled and averaged into ``spam_factor``, and groups
at or above a high quantile of that score are flagged.

Groups with identical features also share every derived value. Ranges, thresholds and models are
therefore fitted on the *profile*, a histogram of groups per feature combination that stays small
regardless of the number of comments.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsieve.functions.spam_signals import (
    AUTHOR_BLACKLIST,
    BLACKLIST,
    count_blacklist_hits,
    count_links,
    is_blacklisted_author,
)
from blogsieve.operators.quantiles import exact_quantiles
from blogsieve.operators.ranking import top_rows, add_preceding_sum
from blogsieve.operators.scaling import FeatureRange, compute_feature_ranges
from blogsieve.operators.skew import join_lookup
from blogsieve.session import materialize

GROUP_KEY = ("comment_content", "author", "is_known")
SCALED_FEATURES = {
    "num_of_links": "links_scaled",
    "blacklist_count": "blacklist_scaled",
    "repeats": "repeats_scaled",
}
FEATURES = tuple(SCALED_FEATURES)

# Feature weights for each scoring formula, in summation order.
FORMULAS = {
    "weighted": {"num_of_links": 1, "repeats": 1, "blacklist_count": 2},
    "mean": {"num_of_links": 1, "repeats": 1, "blacklist_count": 1},
}
SPAM_QUANTILE = 0.98

# Score threshold for jobs that don't derive one from the data.
FIXED_SPAM_LIMIT = 0.006015550886152264


def union_comment_sources(crawled: DataFrame, known_spam: DataFrame) -> DataFrame:
    """Union both sources, dropping null content and flagging known spam with ``is_known``."""
    return (
        crawled.withColumn("is_known", F.lit(False))
        .unionByName(
            known_spam.withColumn("is_known", F.lit(True)), allowMissingColumns=True
        )
        .filter("comment_content IS NOT NULL")
    )


def compute_group_features(
    comments: DataFrame,
    keys: Sequence[str] = GROUP_KEY,
    blacklist: Sequence[str] = BLACKLIST,
    author_blacklist: Sequence[str] = AUTHOR_BLACKLIST,
) -> DataFrame:
    """Group comments by ``keys`` and compute features once per group. Supports streaming input."""
    return (
        comments.filter("comment_content IS NOT NULL")
        .groupBy(*keys)
        .agg(F.count("*").alias("repeats"))
        .select(
            *keys,
            is_blacklisted_author("author", author_blacklist).alias("is_anonymous"),
            count_links("comment_content").alias("num_of_links"),
            count_blacklist_hits("comment_content", blacklist).alias("blacklist_count"),
            "repeats",
        )
    )


def count_groups_by_features(groups: DataFrame, *extra_keys: str) -> DataFrame:
    """Build the profile: ``n_groups`` per source and feature combination."""
    grouped = groups.groupBy("is_known", *FEATURES, *extra_keys)
    return materialize(grouped.agg(F.count("*").alias("n_groups")))


@dataclass(frozen=True)
class Calibration:
    """Scoring parameters: the feature ranges, the score threshold (``limit``) and the formula."""

    ranges: dict[str, FeatureRange]
    limit: float | None = None
    formula: str = "weighted"

    def __post_init__(self):
        if self.formula not in FORMULAS:
            raise ValueError(
                f"Unknown formula {self.formula!r}; choose from {list(FORMULAS)}."
            )

    @classmethod
    def with_limit(
        cls,
        profile: DataFrame,
        threshold: float | None = None,
        formula: str = "weighted",
    ) -> "Calibration":
        """Fit feature ranges on a profile, with an optional fixed threshold."""
        return cls(
            compute_feature_ranges(profile, FEATURES, "n_groups"), threshold, formula
        )

    @classmethod
    def fit(
        cls,
        profile: DataFrame,
        quantile: float = SPAM_QUANTILE,
        formula: str = "weighted",
    ) -> "Calibration":
        """Fit feature ranges on a profile and set the threshold to an exact score quantile."""
        calibration = cls.with_limit(profile, formula=formula)
        (threshold,) = exact_quantiles(
            profile, calibration.spam_factor(), [quantile], "n_groups"
        )
        return cls(calibration.ranges, threshold, formula)

    def scaled(self, feature: str) -> Column:
        """Return the min-max scaled feature."""
        return self.ranges[feature].min_max_scale(feature)

    def spam_factor(self, formula: str | None = None) -> Column:
        """Return the weighted mean of the scaled features, using ``self.formula`` by default."""
        weights = FORMULAS[formula or self.formula]
        terms = [self.scaled(feature) * weight for feature, weight in weights.items()]
        return sum(terms[1:], terms[0]) / sum(weights.values())

    def score(self, groups: DataFrame) -> DataFrame:
        """Add the scaled features, ``spam_factor``, ``spam`` and ``label`` to groups or a profile.

        ``spam`` is true when the score is at or above the threshold. The weak ``label`` is added
        only if the input has ``is_known``, and is 1 for flagged rows and for all known spam.
        """
        is_spam = F.coalesce(F.col("spam_factor") >= F.lit(self.limit), F.lit(False))
        scored = groups.withColumns(
            {name: self.scaled(feature) for feature, name in SCALED_FEATURES.items()}
            | {"spam_factor": self.spam_factor()}
        ).withColumn("spam", is_spam)
        if "is_known" not in groups.columns:
            return scored
        return scored.withColumn(
            "label", (F.col("is_known") | F.col("spam")).cast("int")
        )

    def to_dict(self) -> dict:
        """Convert the calibration to a JSON-serializable dict."""
        ranges = {feature: stats._asdict() for feature, stats in self.ranges.items()}
        return {"ranges": ranges, "limit": self.limit, "formula": self.formula}

    @classmethod
    def from_dict(cls, data: dict) -> "Calibration":
        """Restore a calibration from the output of ``to_dict``."""
        ranges = {
            feature: FeatureRange(**stats) for feature, stats in data["ranges"].items()
        }
        return cls(**data | {"ranges": ranges})


def score_groups(
    groups: DataFrame,
    quantile: float = SPAM_QUANTILE,
    threshold: float | None = None,
    formula: str = "weighted",
) -> DataFrame:
    """Calibrate on ``groups`` and score them, using ``threshold`` if given, else ``quantile``."""
    groups = materialize(groups)
    profile = count_groups_by_features(groups)
    if threshold is None:
        return Calibration.fit(profile, quantile, formula).score(groups)
    return Calibration.with_limit(profile, threshold, formula).score(groups)


def top_spam(scored: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` groups by score with a 1-based ``spam_rank``, breaking ties by key."""
    return top_rows(scored, [F.desc("spam_factor"), *GROUP_KEY], n, "spam_rank")


def rank_by_features(groups: DataFrame) -> DataFrame:
    """Add and sort by ``feature_rank``: descending links, then repeats, then blacklisted words.

    Ranks are computed per feature combination and joined back. Most groups tie, so a hash serves
    as the secondary sort key, which lets one rank span many partitions.
    """
    groups = materialize(groups).withColumn("_scatter", F.xxhash64(*GROUP_KEY))
    counts = groups.groupBy(*FEATURES).agg(F.count("*").alias("n_groups"))
    order_by = [F.desc("num_of_links"), F.desc("repeats"), F.desc("blacklist_count")]
    counts = add_preceding_sum(counts, order_by, "n_groups", "ahead")
    ranks = counts.select(*FEATURES, (F.col("ahead") + 1).alias("feature_rank"))
    ranked = join_lookup(
        groups, ranks, FEATURES, loads=counts, load="n_groups", spread_by=["_scatter"]
    )
    return ranked.orderBy("feature_rank", "_scatter").drop("_scatter")
