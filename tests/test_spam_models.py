"""Test the spam models against NumPy reference solutions and on held-out data."""

import math
from collections import Counter

import numpy as np
import pytest

from blogsieve.operators.classification import LogisticModel, confusion_matrix
from blogsieve.operators.linear import LeastSquares
from blogsieve.plans import spam_models, spam_sql
from blogsieve.session import create_small_df
from tests.plain import feeds as plain_feeds
from tests.support import (
    collect_dicts,
    assert_same_rows,
    select_columns,
    run_duckdb_query,
    read_rows,
    write_tables,
)

FEATURES = ["num_of_links", "blacklist_count", "repeats"]
GROUP_KEY = ["comment_content", "author", "is_known"]


def add_intercept(features) -> np.ndarray:
    return np.array([[1.0, *row] for row in features])


def load_training_set(tables) -> tuple[np.ndarray, np.ndarray]:
    rows = run_duckdb_query(tables, spam_sql.SPAM_WEAK_LABELS)
    return add_intercept(row["features"] for row in rows), np.array(
        [row["label"] for row in rows]
    )


def predict_proba(x: np.ndarray, weights) -> np.ndarray:
    return 1 / (1 + np.exp(-x @ weights))


def log_loss(x: np.ndarray, y: np.ndarray, weights) -> float:
    return np.logaddexp(0, (1 - 2 * y) * (x @ weights)).mean()


def newton_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(200):
        p = predict_proba(x, weights)
        weights -= 0.5 * np.linalg.solve((x.T * (p * (1 - p))) @ x, x.T @ (p - y))
    return weights


def test_cost_gradient_and_first_step(spark):
    problem = LeastSquares.of(
        create_small_df(spark, [(0, 0), (1, 1)], "x int, y int"), ["x"], "y"
    )
    assert problem.cost([0, 0]) == 0.25
    assert problem.gradient([0, 0]).tolist() == [-0.5, -0.5]
    assert list(problem.descend(max_steps=1)) == [[0, 0], [0.015, 0.015]]


def test_gradient_descent_stops_on_convergence(spark):
    problem = LeastSquares.of(
        create_small_df(spark, [(0, 1), (1, 3)], "x int, y int"), ["x"], "y"
    )
    iterates = list(problem.descend(learning_rate=0.5, tolerance=1e-9))
    assert len(iterates) < 1000
    assert iterates[-1] == pytest.approx([1, 2])


@pytest.mark.parametrize(
    "rows",
    [
        [(0, 0, 1), (1, 0, 3), (2, 0, 4)],
        [(0, 0, 1), (1, 2, 3), (2, 4, 4)],
        [(1, 1, 1)],
        [(0, 0, 0), (1, 0, 1), (0, 1e-7, 1), (1, 0, 0)],
    ],
    ids=["constant", "collinear", "one row", "tiny feature"],
)
def test_least_squares_returns_minimum_norm_solution(spark, rows):
    problem = LeastSquares.of(
        create_small_df(spark, rows, "a double, b double, y double"), ["a", "b"], "y"
    )
    expected = np.linalg.lstsq(
        add_intercept(row[:2] for row in rows), [row[2] for row in rows]
    )[0]
    assert problem.solve() == pytest.approx(expected, abs=1e-8)


def test_spam_least_squares(spark, tables):
    rows = run_duckdb_query(tables, spam_sql.SPAM_SCORE_COMMENTS)
    expected = []
    if rows:
        x = add_intercept(
            row.values() for row in select_columns(rows, *spam_models.LINEAR_FEATURES)
        )
        y = np.array([float(row["spam"]) for row in rows])
        weights = np.linalg.lstsq(x, y)[0]
        model = {f"c{i}": value for i, value in enumerate(weights.tolist())}
        expected = [
            model
            | {
                "n_groups": len(rows),
                "cost": float(((y - x @ weights) ** 2).mean() / 2),
            }
        ]
    assert_same_rows(spam_models.spam_linear_least_squares(spark, tables), expected)


def test_split_is_proportional_and_independent_of_row_order(
    spark, sample_tables, tmp_path
):
    split = collect_dicts(spam_models.spam_train_test_split(spark, sample_tables))
    assert_same_rows(
        select_columns(split, *GROUP_KEY),
        select_columns(
            run_duckdb_query(sample_tables, spam_sql.SPAM_WEAK_LABELS), *GROUP_KEY
        ),
    )
    for is_known_values in ([False], [True], [False, True]):
        is_test = [
            row["subset"] == "test"
            for row in split
            if row["is_known"] in is_known_values
        ]
        assert abs(sum(is_test) - 0.2 * len(is_test)) <= 2 * math.sqrt(len(is_test))

    reversed_tables = {
        name: read_rows(sample_tables, name)[::-1]
        for name in ("blog_comments", "known_spam")
    }
    assert_same_rows(
        spam_models.spam_train_test_split(
            spark, write_tables(tmp_path, **reversed_tables)
        ),
        split,
    )
    with pytest.raises(AssertionError):
        assert_same_rows(
            spam_models.spam_train_test_split(spark, sample_tables, seed=1), split
        )


def test_logistic_model_minimizes_log_loss(spark, tables, tmp_path):
    x, y = load_training_set(tables)
    reports = spam_models.spam_logistic_model(spark, tables, str(tmp_path)).collect()
    assert len(reports) == min(len(y), 1)
    for report in reports:
        weights = [
            report.intercept,
            report.w_links,
            report.w_blacklist,
            report.w_repeats,
        ]
        assert (report.n_groups, report.n_positive) == (len(y), y.sum())
        assert report.log_loss == pytest.approx(log_loss(x, y, weights), abs=1e-12)
        assert report.log_loss == pytest.approx(
            log_loss(x, y, newton_fit(x, y)), abs=1e-7
        )
        _, reloaded = spam_models.load_classifier(spark, str(tmp_path / "model"))
        assert [reloaded.intercept, *reloaded.weights] == weights


@pytest.mark.parametrize("labels", [(0, 0, 0), (1, 1, 1), (0, 0, 1)])
def test_logistic_weights_are_finite_when_labels_are_separable(spark, labels):
    rows = [(x / 2, 0.0, label, 5) for x, label in enumerate(labels)]
    df = create_small_df(spark, rows, "x double, constant double, label int, n bigint")
    model = LogisticModel.fit(df, ["x", "constant"], "n")
    assert np.isfinite([model.intercept, *model.weights]).all()
    assert max(loss for (loss,) in df.select(model.log_loss()).collect()) < 1e-3
    assert model.predict(df).filter("prediction != label").isEmpty()


def test_scoring_scales_features_with_training_min_max(spark, tables, tmp_path):
    comments = plain_feeds.comments(read_rows(tables, "comment_feeds"))
    new_rows = run_duckdb_query(
        write_tables(tmp_path, blog_comments=comments), spam_sql.COMMENT_SPAM_FEATURES
    )
    expected = select_columns(new_rows, "comment_content", "author", *FEATURES)
    if expected:
        train_rows = run_duckdb_query(tables, spam_sql.COMMENT_SPAM_FEATURES)
        x_train, x_new = (
            np.array([list(row.values()) for row in select_columns(rows, *FEATURES)])
            for rows in (train_rows, new_rows)
        )
        x_scaled = add_intercept(
            (x_new - x_train.min(axis=0)) / np.ptp(x_train, axis=0)
        )
        for row, p in zip(
            expected,
            predict_proba(x_scaled, newton_fit(*load_training_set(tables))).tolist(),
        ):
            row.update(probability=p, prediction=int(p > 0.5))
    assert_same_rows(
        spam_models.spam_logistic_scoring(spark, tables), expected, tolerance=1e-3
    )


def test_scoring_with_saved_model_needs_no_training_data(
    spark, awkward_tables, tmp_path
):
    spam_models.spam_logistic_model(spark, awkward_tables, str(tmp_path))
    feed_tables = {"comment_feeds": f"{awkward_tables}/comment_feeds.parquet"}
    scored = spam_models.spam_logistic_scoring(
        spark, feed_tables, model=str(tmp_path / "model")
    )
    retrained = spam_models.spam_logistic_scoring(spark, awkward_tables)
    assert_same_rows(scored, collect_dicts(retrained), tolerance=1e-6)


def test_evaluation_fits_on_train_split_and_scores_test_split(spark, tables):
    split = spam_models.spam_train_test_split(spark, tables).collect()
    is_test = {tuple(key): subset == "test" for *key, subset in split}
    rows = run_duckdb_query(tables, spam_sql.SPAM_WEAK_LABELS)
    counts = Counter()
    if rows:
        test_mask = np.array(
            [is_test[tuple(key.values())] for key in select_columns(rows, *GROUP_KEY)]
        )
        x = add_intercept(row["features"] for row in rows)
        y = np.array([row["label"] for row in rows])
        y_pred = (
            predict_proba(x[test_mask], newton_fit(x[~test_mask], y[~test_mask])) > 0.5
        )
        counts.update(zip(y[test_mask].tolist(), y_pred.tolist()))
    expected = [
        {"label": a, "prediction": b, "n": counts[a, b]} for a in (0, 1) for b in (0, 1)
    ]
    assert_same_rows(spam_models.spam_classifier_evaluation(spark, tables), expected)


def test_confusion_matrix_has_all_four_cells(spark):
    rows = [(0, 0)] * 4 + [(0, 1)] * 3 + [(1, 0)] * 2
    cells = confusion_matrix(create_small_df(spark, rows, "label int, prediction int"))
    assert sorted(cells.collect()) == [(0, 0, 4), (0, 1, 3), (1, 0, 2), (1, 1, 0)]


def test_text_classifier_scores_every_text(spark, tables):
    scored = collect_dicts(spam_models.spam_text_classifier(spark, tables))
    crawled, known = (
        {row["comment_content"] for row in read_rows(tables, name)} - {None}
        for name in ("blog_comments", "known_spam")
    )
    expected = [
        {"comment_content": text, "label": int(text in known)}
        for text in crawled | known
    ]
    assert_same_rows(select_columns(scored, "comment_content", "label"), expected)
    assert all(0 <= row["probability"] <= 1 for row in scored)
    assert all(row["prediction"] == (row["probability"] > 0.5) for row in scored)


def test_text_classifier_auc_on_held_out_texts(spark, sample_tables):
    held_out = (
        spam_models.spam_text_classifier(spark, sample_tables)
        .filter("subset = 'test'")
        .collect()
    )
    ham_scores, spam_scores = (
        np.array([row.probability for row in held_out if row.label == label])
        for label in (0, 1)
    )
    roc_auc = (np.sign(spam_scores[:, None] - ham_scores[None, :]).mean() + 1) / 2
    assert roc_auc > 0.85


def test_cutoff_report_computes_precision_and_recall_on_held_out_texts(spark, tables):
    scored = spam_models.spam_text_classifier(spark, tables).collect()
    held_out = [row for row in scored if row.subset == "test"]
    n_positive = sum(row.label for row in held_out)
    expected = []
    for cutoff in spam_models.CUTOFFS:
        flagged = [row.label for row in held_out if row.probability > cutoff]
        expected.append(
            {
                "cutoff": cutoff,
                "n_flagged": len(flagged),
                "n_caught": sum(flagged),
                "precision": sum(flagged) / len(flagged) if flagged else None,
                "recall": sum(flagged) / n_positive if n_positive else None,
            }
        )
    assert_same_rows(spam_models.spam_cutoff_report(spark, tables), expected)
