"""Linear regression by batch gradient descent or in closed form.

The squared-error cost depends on the data only through the mean products of the features and
the target. One distributed aggregation computes these sufficient statistics, so gradient steps
need no further passes over the data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNING_RATE = 0.03

_RANK_TOLERANCE = 1e-12


def linear_predict(features: Sequence[str], coefficients: Sequence[float]) -> Column:
    """Return ``c0 + c1 * x1 + c2 * x2 + ...``; the first coefficient is the intercept."""
    intercept, *slopes = map(float, coefficients)
    terms = (F.col(name) * slope for name, slope in zip(features, slopes, strict=True))
    return sum(terms, F.lit(intercept))


@dataclass(frozen=True)
class LeastSquares:
    """The cost ``mean((y - h)^2) / 2`` of a linear model ``h`` over a training table."""

    n_rows: int
    mean_xx: np.ndarray
    mean_xy: np.ndarray
    mean_yy: float

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        weight_col: str | None = None,
    ) -> "LeastSquares | None":
        """Aggregate ``df`` in one pass, weighting rows by ``weight_col``; ``None`` if empty."""
        value_exprs = ["1D", *(f"double(`{name}`)" for name in [*features, target])]
        weight_expr = f"`{weight_col}`" if weight_col else "1L"
        index_pairs = list(combinations_with_replacement(range(len(value_exprs)), 2))
        products = [
            f"sum({weight_expr} * {value_exprs[i]} * {value_exprs[j]})"
            for i, j in index_pairs
        ]
        n_rows, *sums = df.selectExpr(f"sum({weight_expr})", *products).first()
        if not n_rows:
            return None
        means = np.empty((len(value_exprs), len(value_exprs)))
        for (i, j), total in zip(index_pairs, sums):
            means[i, j] = means[j, i] = total / n_rows
        return cls(n_rows, means[:-1, :-1], means[:-1, -1], float(means[-1, -1]))

    def cost(self, coefficients: Sequence[float]) -> float:
        """Return half the mean squared error."""
        c = np.asarray(coefficients)
        return max(
            0.0, float(self.mean_yy - 2 * c @ self.mean_xy + c @ self.mean_xx @ c) / 2
        )

    def gradient(self, coefficients: Sequence[float]) -> np.ndarray:
        """Return ``mean(xj * (h - y))`` for each coefficient."""
        return self.mean_xx @ np.asarray(coefficients) - self.mean_xy

    def descend(
        self,
        learning_rate: float = LEARNING_RATE,
        max_steps: int = 1000,
        tolerance: float = 1e-6,
    ) -> Iterator[list[float]]:
        """Yield the initial zero coefficients, then the coefficients after each gradient step.

        Stops after the first step that changes every coefficient by less than ``tolerance``.
        """
        coefficients = np.zeros(len(self.mean_xy))
        yield coefficients.tolist()
        for _ in range(max_steps):
            update = learning_rate * self.gradient(coefficients)
            coefficients -= update
            yield coefficients.tolist()
            if np.abs(update).max() < tolerance:
                return

    def solve(self) -> list[float]:
        """Return the least-squares coefficients, or the minimum-norm solution if not unique."""
        # Determine rank at unit scale, so a feature that is almost always 0 is not discarded.
        scale = np.sqrt(np.diag(self.mean_xx))
        scale = np.where(scale > 0, scale, 1.0)
        eigenvalues, basis = np.linalg.eigh(self.mean_xx / np.outer(scale, scale))
        basis = basis / scale[:, None]
        is_nonzero = eigenvalues > _RANK_TOLERANCE * eigenvalues.max()
        solution = basis[:, is_nonzero] @ (
            basis[:, is_nonzero].T @ self.mean_xy / eigenvalues[is_nonzero]
        )
        null_space, _ = np.linalg.qr(basis[:, ~is_nonzero])
        return (solution - null_space @ (null_space.T @ solution)).tolist()
