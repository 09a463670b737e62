"""Logistic regression on numeric and text features, with train/test splitting and evaluation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsieve.functions.text import tokenize
from blogsieve.operators.linear import linear_predict
from blogsieve.session import create_small_df

TEST_SHARE = 0.2

# Fallback log-odds for single-class training data, where the optimal intercept is infinite.
CERTAIN_LOG_ODDS = 30.0

_SPLIT_BUCKETS = 1_000_000


def subset(keys: Sequence[str], seed: int, test_fraction: float = TEST_SHARE) -> Column:
    """Assign each row to ``'test'`` or ``'train'`` using a seeded hash of the key columns.

    Unlike ``randomSplit``, the assignment is deterministic regardless of partitioning and task
    retries.
    """
    # xxhash64 skips nulls, so add null flags to distinguish (null, 'a') from ('a', null).
    key_hash = F.xxhash64(
        F.lit(seed).cast("long"), *keys, *[F.isnull(key) for key in keys]
    )
    is_test = F.pmod(key_hash, F.lit(_SPLIT_BUCKETS)) < test_fraction * _SPLIT_BUCKETS
    return F.when(is_test, "test").otherwise("train")


def _with_prediction(df: DataFrame, probability: Column) -> DataFrame:
    return df.withColumn("probability", probability).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


@dataclass(frozen=True)
class LogisticModel:
    """Unregularised logistic regression, scored with native column expressions."""

    features: Sequence[str]
    intercept: float
    weights: Sequence[float]

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], weight_col: str
    ) -> "LogisticModel":
        """Fit to the binary ``label`` column, using ``weight_col`` as the sample weight."""
        labels = df.agg(F.collect_set("label")).first()[0]
        if len(labels) < 2:
            intercept = math.copysign(CERTAIN_LOG_ODDS, sum(labels) - 0.5)
            return cls(list(feature_cols), intercept, [0.0] * len(feature_cols))
        stages = [
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            LogisticRegression(weightCol=weight_col, maxIter=300, tol=1e-9),
        ]
        model = (
            Pipeline(stages=stages)
            .fit(df.select(*feature_cols, "label", weight_col))
            .stages[-1]
        )
        return cls(
            list(feature_cols), model.intercept, model.coefficients.toArray().tolist()
        )

    def _log_odds(self) -> Column:
        return linear_predict(self.features, [self.intercept, *self.weights])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and a binary ``prediction`` (1 if the probability exceeds 0.5)."""
        return _with_prediction(df, 1 / (1 + F.exp(-self._log_odds())))

    def log_loss(self) -> Column:
        """Return the per-row log loss against ``label``, numerically stable at extreme log-odds."""
        neg_margin = self._log_odds() * (1 - 2 * F.col("label"))
        return F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))


def with_word_features(
    df: DataFrame, text_col: str, num_features: int = 1 << 16
) -> DataFrame:
    """Add ``features``, an L2-normalised binary bag-of-words vector of the text.

    Feature hashing needs no fitted vocabulary and keeps the model size independent of the input.
    """
    hashing_tf = HashingTF(
        inputCol="_words", outputCol="_marks", numFeatures=num_features, binary=True
    )
    hashed_df = hashing_tf.transform(df.withColumn("_words", tokenize(text_col)))
    normalized_df = Normalizer(inputCol="_marks", outputCol="features").transform(
        hashed_df
    )
    return normalized_df.drop("_words", "_marks")


@dataclass(frozen=True)
class WordModel:
    """L2-regularised logistic regression on the vectors from ``with_word_features``."""

    regression: LogisticRegressionModel | None
    only_label: int = 0

    @classmethod
    def fit(cls, df: DataFrame, reg_param: float = 1e-5) -> "WordModel":
        """Fit to the binary ``label`` column."""
        labels = df.agg(F.collect_set("label")).first()[0]
        if len(labels) < 2:
            return cls(None, sum(labels))
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=40, tol=1e-4
        )
        return cls(estimator.fit(df.select("features", "label")))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and a binary ``prediction`` (1 if the probability exceeds 0.5)."""
        if self.regression is None:
            return _with_prediction(df, F.lit(float(self.only_label)))
        scored_df = self.regression.transform(df).select(*df.columns, "probability")
        return _with_prediction(scored_df, vector_to_array("probability")[1])


def confusion_matrix(df: DataFrame, **measures: Column) -> DataFrame:
    """Sum each measure by ``label`` and ``prediction``, always returning all four combinations.

    Defaults to a row count named ``n`` if no measures are given.
    """
    measures = measures or {"n": F.lit(1)}
    grid_df = create_small_df(
        df.sparkSession, product((0, 1), (0, 1)), "label int, prediction int"
    )
    return (
        df.select(
            "label",
            "prediction",
            *[value.alias(name) for name, value in measures.items()],
        )
        .unionByName(grid_df.withColumns(dict.fromkeys(measures, F.lit(0))))
        .groupBy("label", "prediction")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def precision_and_recall(
    scored_df: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute precision and recall at each ``probability`` threshold.

    ``n_flagged`` counts the rows above the threshold and ``n_caught`` the true positives among
    them. A metric is null if its denominator is zero.
    """
    is_positive = F.col("label") == 1

    def compute_metrics(threshold: float) -> Column:
        is_flagged = F.col("probability") > threshold
        n_flagged = F.count_if(is_flagged)
        true_positives = F.count_if(is_flagged & is_positive)
        return F.struct(
            F.lit(float(threshold)).alias("cutoff"),
            n_flagged.alias("n_flagged"),
            true_positives.alias("n_caught"),
            F.try_divide(true_positives, n_flagged).alias("precision"),
            F.try_divide(true_positives, F.count_if(is_positive)).alias("recall"),
        )

    return scored_df.agg(
        F.array(*map(compute_metrics, thresholds)).alias("rows")
    ).select(F.inline("rows"))
