"""Jobs that fit, evaluate and apply linear and logistic spam models.

Unless stated otherwise they read ``blog_comments`` and ``known_spam``.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsieve.operators.classification import (
    TEST_SHARE,
    LogisticModel,
    WordModel,
    confusion_matrix,
    precision_and_recall,
    subset,
    with_word_features,
)
from blogsieve.operators.linear import LEARNING_RATE, LeastSquares, linear_predict
from blogsieve.operators.spam_score import (
    FEATURES,
    FIXED_SPAM_LIMIT,
    GROUP_KEY,
    SCALED_FEATURES,
    SPAM_QUANTILE,
    Calibration,
    count_groups_by_features,
    compute_group_features,
)
from blogsieve.plans.spam import load_all_comments, build_comment_groups
from blogsieve.session import materialize, create_small_df
from blogsieve.sources.feeds import entries, extract_comments
from blogsieve.sources.sinks import Output, load_model
from blogsieve.sources.tables import Inputs, Tables

# Feature columns for coefficients c1 to c3, in order.
LINEAR_FEATURES = ("repeats_scaled", "blacklist_scaled", "links_scaled")
LOGISTIC_FEATURES = tuple(SCALED_FEATURES.values())

# Number of gradient descent steps when fitting on known spam only.
KNOWN_SPAM_STEPS = 163

SPLIT_SEED = 42
CUTOFFS = (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)

_LINEAR_MODEL_SCHEMA = "c0 double, c1 double, c2 double, c3 double, cost double"


def _build_scored_profile(
    tables: Tables, quantile: float
) -> tuple[DataFrame, Calibration]:
    profile = count_groups_by_features(build_comment_groups(tables))
    calibration = Calibration.fit(profile, quantile)
    return calibration.score(profile), calibration


def _fit_spam_flag_regression(scored_profile: DataFrame) -> LeastSquares | None:
    return LeastSquares.of(scored_profile, LINEAR_FEATURES, "spam", "n_groups")


def spam_linear_descent(
    spark: SparkSession,
    inputs: Inputs,
    *,
    learning_rate: float = LEARNING_RATE,
    tolerance: float = 1e-6,
    max_steps: int = 1000,
    quantile: float = SPAM_QUANTILE,
) -> DataFrame:
    """Fit a linear model to the spam flags by gradient descent, reporting the cost per step."""
    problem = _fit_spam_flag_regression(
        _build_scored_profile(Tables(spark, inputs), quantile)[0]
    )
    history = problem.descend(learning_rate, max_steps, tolerance) if problem else []
    rows = [(step, *model, problem.cost(model)) for step, model in enumerate(history)]
    return create_small_df(spark, rows, f"step int, {_LINEAR_MODEL_SCHEMA}")


def spam_linear_least_squares(
    spark: SparkSession, inputs: Inputs, *, quantile: float = SPAM_QUANTILE
) -> DataFrame:
    """Solve directly for the least-squares model that gradient descent converges to."""
    problem = _fit_spam_flag_regression(
        _build_scored_profile(Tables(spark, inputs), quantile)[0]
    )
    models = [problem.solve()] if problem else []
    rows = [(problem.n_rows, *model, problem.cost(model)) for model in models]
    return create_small_df(spark, rows, f"n_groups bigint, {_LINEAR_MODEL_SCHEMA}")


def spam_linear_residuals(
    spark: SparkSession,
    inputs: Inputs,
    *,
    learning_rate: float = LEARNING_RATE,
    tolerance: float = 1e-6,
    max_steps: int = 1000,
    quantile: float = SPAM_QUANTILE,
) -> DataFrame:
    """Compute each group's prediction and residual under the ``spam_linear_descent`` model."""
    groups = materialize(build_comment_groups(Tables(spark, inputs)))
    profile = count_groups_by_features(groups)
    calibration = Calibration.fit(profile, quantile)
    problem = _fit_spam_flag_regression(calibration.score(profile))
    *_, model = (
        problem.descend(learning_rate, max_steps, tolerance) if problem else [[0.0] * 4]
    )
    return (
        calibration.score(groups)
        .select(
            *GROUP_KEY,
            F.col("spam").cast("int").alias("y"),
            linear_predict(LINEAR_FEATURES, model).alias("predicted"),
        )
        .withColumn("residual", F.col("y") - F.col("predicted"))
    )


def known_spam_linear_descent(
    spark: SparkSession,
    inputs: Inputs,
    *,
    limit: float = FIXED_SPAM_LIMIT,
    learning_rate: float = LEARNING_RATE,
    steps: int = KNOWN_SPAM_STEPS,
) -> DataFrame:
    """Fit a linear model on ``known_spam`` only, with a fixed score threshold and step count."""
    known_spam = (
        Tables(spark, inputs).read("known_spam").withColumn("is_known", F.lit(True))
    )
    profile = count_groups_by_features(compute_group_features(known_spam))
    problem = _fit_spam_flag_regression(
        Calibration.with_limit(profile, limit).score(profile)
    )
    rows = []
    if problem:
        *_, model = problem.descend(learning_rate, steps, tolerance=0.0)
        n_flagged = round(problem.mean_yy * problem.n_rows)
        rows.append((problem.n_rows, n_flagged, *model, problem.cost(model)))
    return create_small_df(
        spark, rows, f"n_groups bigint, n_flagged bigint, {_LINEAR_MODEL_SCHEMA}"
    )


def spam_rule_confusion_matrix(
    spark: SparkSession, inputs: Inputs, *, quantile: float = SPAM_QUANTILE
) -> DataFrame:
    """Build the confusion matrix of the score-based flag vs. known spam, in groups and rows."""
    scored, _ = _build_scored_profile(Tables(spark, inputs), quantile)
    predictions = scored.selectExpr(
        "int(is_known) AS label", "int(spam) AS prediction", "n_groups", "repeats"
    )
    matrix = confusion_matrix(
        predictions, n=F.col("n_groups"), n_rows=F.expr("n_groups * repeats")
    )
    label_share = F.expr("try_divide(n, sum(n) OVER (PARTITION BY label))")
    return matrix.withColumn("share_of_label", label_share)


def spam_train_test_split(
    spark: SparkSession,
    inputs: Inputs,
    *,
    seed: int = SPLIT_SEED,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Assign each group to the training or test set, deterministically for a given seed."""
    groups = load_all_comments(Tables(spark, inputs)).select(*GROUP_KEY).distinct()
    return groups.withColumn("subset", subset(GROUP_KEY, seed, test_share))


def spam_classifier_evaluation(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    seed: int = SPLIT_SEED,
    test_share: float = TEST_SHARE,
    quantile: float = SPAM_QUANTILE,
) -> DataFrame:
    """Train the logistic classifier on weak labels and return its test set confusion matrix.

    The labels partly derive from the model's own features, so this is not real-world accuracy.
    If ``output`` is set, the result is written to ``confusion_matrix``.
    """
    tables = Tables(spark, inputs)
    groups = build_comment_groups(tables).withColumn(
        "subset", subset(GROUP_KEY, seed, test_share)
    )
    profile = count_groups_by_features(groups, "subset")
    labelled = Calibration.fit(profile, quantile).score(profile)
    model = LogisticModel.fit(
        labelled.filter("subset = 'train'"), LOGISTIC_FEATURES, "n_groups"
    )
    predictions = model.predict(labelled.filter("subset = 'test'"))
    settings = {"seed": seed, "test_share": test_share, "quantile": quantile}
    sink = Output(tables, output, "spam_classifier_evaluation", **settings)
    return sink.deliver(
        "confusion_matrix", confusion_matrix(predictions, n=F.col("n_groups"))
    )


def _train_and_save(
    tables: Tables, sink: Output, quantile: float
) -> tuple[str, DataFrame]:
    """Train on all groups, save the model, and return its path and the training profile."""
    labelled, calibration = _build_scored_profile(tables, quantile)
    model = LogisticModel.fit(labelled, LOGISTIC_FEATURES, "n_groups")
    artifact = {"calibration": calibration.to_dict(), "classifier": asdict(model)}
    return sink.save_model("model", artifact), labelled


def load_classifier(
    spark: SparkSession, path: str
) -> tuple[Calibration, LogisticModel]:
    """Load the calibration (feature ranges) and classifier saved by ``spam_logistic_model``."""
    artifact = load_model(spark, path)
    return Calibration.from_dict(artifact["calibration"]), LogisticModel(
        **artifact["classifier"]
    )


def spam_logistic_model(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    quantile: float = SPAM_QUANTILE,
) -> DataFrame:
    """Fit the logistic classifier to all groups, and report its coefficients and log loss.

    Saves the classifier to ``model``, along with the feature ranges needed for scaling.
    """
    tables = Tables(spark, inputs)
    sink = Output(tables, output, "spam_logistic_model", quantile=quantile)
    model_path, labelled = _train_and_save(tables, sink, quantile)
    _, model = load_classifier(spark, model_path)
    weights = zip(("w_links", "w_blacklist", "w_repeats"), model.weights)
    n_groups = F.col("n_groups")
    return labelled.agg(
        F.sum(n_groups).alias("n_groups"),
        F.sum(n_groups * F.col("label")).alias("n_positive"),
        F.lit(model.intercept).alias("intercept"),
        *[F.lit(value).alias(name) for name, value in weights],
        (F.sum(n_groups * model.log_loss()) / F.sum(n_groups)).alias("log_loss"),
    ).filter("n_groups > 0")


def spam_logistic_scoring(
    spark: SparkSession, inputs: Inputs, *, model: str = ""
) -> DataFrame:
    """Predict spam probabilities for the comments in ``comment_feeds`` with a saved classifier.

    ``model`` is the directory saved by ``spam_logistic_model``. If omitted, a model is first
    trained on ``blog_comments`` and ``known_spam``. The comments being scored never affect the
    model or its feature ranges.
    """
    tables = Tables(spark, inputs)
    if not model:
        temp_sink = Output(tables, None, "spam_logistic_model")
        model, _ = _train_and_save(tables, temp_sink, SPAM_QUANTILE)
    calibration, classifier = load_classifier(spark, model)
    keys = ["comment_content", "author"]
    groups = compute_group_features(
        entries(extract_comments(tables.spread("comment_feeds"))), keys
    )
    predictions = classifier.predict(calibration.score(groups))
    return predictions.select(*keys, *FEATURES, "probability", "prediction")


def spam_text_classifier(
    spark: SparkSession,
    inputs: Inputs,
    *,
    seed: int = SPLIT_SEED,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Fit a word-based classifier for known spam on the training set, and score every text."""
    texts = (
        load_all_comments(Tables(spark, inputs))
        .groupBy("comment_content")
        .agg(F.max("is_known").cast("int").alias("label"))
        .withColumn("subset", subset(["comment_content"], seed, test_share))
    )
    texts = materialize(with_word_features(texts, "comment_content"))
    return (
        WordModel.fit(texts.filter("subset = 'train'")).predict(texts).drop("features")
    )


def spam_cutoff_report(
    spark: SparkSession,
    inputs: Inputs,
    *,
    cutoffs: Sequence[float] = CUTOFFS,
    seed: int = SPLIT_SEED,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Report the text classifier's test precision and recall per cutoff, for threshold tuning.

    Only known spam is labelled positive, so spam detected among the crawled comments counts as a
    false positive and lowers precision.
    """
    scored = spam_text_classifier(spark, inputs, seed=seed, test_share=test_share)
    return precision_and_recall(scored.filter("subset = 'test'"), cutoffs)
