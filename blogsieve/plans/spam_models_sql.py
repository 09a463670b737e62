"""DuckDB reference queries for the deterministic spam model jobs.

Gradient descent is implemented as a recursive CTE over the training rows.
"""

from blogsieve.plans.spam_sql import features, scored_groups

_LINEAR_PREDICTION = (
    "(c0 + c1 * repeats_scaled + c2 * blacklist_scaled + c3 * links_scaled)"
)


def _gradient_descent_ctes(
    groups: str, label_expr: str, max_steps: int, tolerance: float
) -> str:
    """Build the CTEs ``training`` (rows weighted by group count ``n``) and ``path`` (all steps)."""
    gradient = ", ".join(
        f"0.03 * sum(n * {feature} * ({_LINEAR_PREDICTION} - y)) / sum(n) AS d{i}"
        for i, feature in enumerate(
            ["1", "repeats_scaled", "blacklist_scaled", "links_scaled"]
        )
    )
    return f"""
WITH RECURSIVE training AS MATERIALIZED (
    SELECT repeats_scaled, blacklist_scaled, links_scaled, ({label_expr})::INTEGER AS y, count(*) AS n
    FROM {scored_groups(groups)} GROUP BY ALL
), steps (step, c0, c1, c2, c3, moved) AS (
    SELECT 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 1::DOUBLE
    UNION ALL
    SELECT step + 1, c0 - d0, c1 - d1, c2 - d2, c3 - d3,
           greatest(abs(d0), abs(d1), abs(d2), abs(d3))
    FROM (SELECT step, c0, c1, c2, c3, {gradient} FROM steps, training
          WHERE step < {max_steps} AND moved >= {tolerance} GROUP BY step, c0, c1, c2, c3)
), path AS (
    SELECT step, c0, c1, c2, c3, sum(n * (y - {_LINEAR_PREDICTION}) ** 2) / sum(n) / 2 AS cost
    FROM steps, training GROUP BY step, c0, c1, c2, c3
)"""


SPAM_LINEAR_DESCENT = (
    f"{_gradient_descent_ctes(features(), 'spam', 1000, 1e-6)} SELECT * FROM path"
)

SPAM_LINEAR_RESIDUALS = f"""
{_gradient_descent_ctes(features(), "spam", 1000, 1e-6)}
SELECT comment_content, author, is_known, spam::INTEGER AS y, {_LINEAR_PREDICTION} AS predicted,
       spam::INTEGER - {_LINEAR_PREDICTION} AS residual
FROM {scored_groups()}, (SELECT * FROM path ORDER BY step DESC LIMIT 1)
"""

_KNOWN_GROUPS = f"(SELECT * FROM {features()} WHERE is_known)"

KNOWN_SPAM_LINEAR_DESCENT = f"""
{_gradient_descent_ctes(_KNOWN_GROUPS, "spam_factor >= 6.015550886152264e-3", 163, 0)}
SELECT n_groups, n_flagged, c0, c1, c2, c3, cost
FROM path, (SELECT sum(n)::BIGINT AS n_groups, sum(n * y)::BIGINT AS n_flagged FROM training)
WHERE step = 163
"""

SPAM_RULE_CONFUSION_MATRIX = f"""
SELECT label, prediction, count(repeats) AS n, coalesce(sum(repeats), 0)::BIGINT AS n_rows,
       count(repeats) / nullif(sum(count(repeats)) OVER (PARTITION BY label), 0) AS share_of_label
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells (label, prediction)
LEFT JOIN {scored_groups()} ON label = is_known::INTEGER AND prediction = spam::INTEGER
GROUP BY label, prediction
"""
