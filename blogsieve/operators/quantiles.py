"""Exact quantiles that never collect an unbounded number of values on one node."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsieve.functions.columns import ColumnOrName, to_column
from blogsieve.operators.ranking import add_preceding_sum

MAX_COLLECTED_VALUES = 50_000


def _quantile_positions(quantiles: Sequence[float], total: int) -> list[int]:
    # Use exact arithmetic: in floating point, 0.07 * 100 is slightly greater than 7.
    return [
        max(1, math.ceil(Fraction(str(quantile)) * total)) for quantile in quantiles
    ]


def exact_quantiles(
    df: DataFrame,
    value: ColumnOrName,
    quantiles: Sequence[float],
    weight_col: str | None = None,
    max_collected: int = MAX_COLLECTED_VALUES,
) -> list:
    """Return the value at 1-based ascending position ceil(q * n) for each quantile q.

    Rows are weighted by ``weight_col``. Nulls are ignored; with no values, each result is ``None``.
    A small histogram is collected to the driver; a large one uses a distributed cumulative sum.
    """
    if not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError("Quantiles lie between 0 and 1.")
    histogram = (
        df.groupBy(to_column(value).alias("value"))
        .agg(F.sum(weight_col or F.lit(1)).alias("n"))
        .filter("value IS NOT NULL")
    )
    bins = sorted(histogram.take(max_collected + 1))
    if not bins:
        return [None] * len(quantiles)
    if len(bins) <= max_collected:
        cumulative = list(accumulate(row.n for row in bins))
        return [
            bins[bisect_left(cumulative, pos)].value
            for pos in _quantile_positions(quantiles, cumulative[-1])
        ]

    ranked = add_preceding_sum(histogram, ["value"], "n", "below")
    positions = _quantile_positions(quantiles, ranked.agg(F.sum("n")).first()[0])
    quantile_exprs = [
        F.max(F.when(F.col("below") < pos, F.col("value"))) for pos in positions
    ]
    return list(ranked.agg(*quantile_exprs).first())
