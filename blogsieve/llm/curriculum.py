"""Curriculum data mixing with source weights that change during training.

A source's weight is a piecewise linear function of the training position, which runs from 0 to 1.
Its integral determines how many words the source contributes in total. Normalised, the integral
up to a position is the fraction of those words scheduled by then (a CDF), so inverting it gives
each document's position.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsieve.llm.rows import (
    AliasedColumns,
    with_columns_evaluated_once,
    fetch_rows,
    row_key,
    text_or_empty,
)
from blogsieve.llm.storage import write_shared_table
from blogsieve.llm.words import split_words
from blogsieve.operators.ranking import add_row_number, add_preceding_sum
from blogsieve.operators.skew import join_lookup

# Takes one row per ``source`` and adds ``weights``, its weights at evenly spaced positions.
ScheduleAssigner = Callable[[DataFrame], DataFrame]


def _schedule_knots(weights: Sequence[float]) -> Column:
    if not weights or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "A schedule is one or more finite weights, none of them negative."
        )
    return F.lit(
        [float(weight) for weight in weights] * (2 if len(weights) == 1 else 1)
    )


def named_schedules(
    schedules: Mapping[str | None, Sequence[float]], default: Sequence[float] = (0,)
) -> ScheduleAssigner:
    """Assign schedules by source name. ``(2,)`` is constant; ``(0, 0, 4)`` ramps up from midway."""

    def assign(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), _schedule_knots(w))
            for name, w in schedules.items()
        ]
        return sources.withColumn(
            "weights", F.coalesce(*cases, _schedule_knots(default))
        )

    return assign


def round_robin_schedules(*schedules: Sequence[float]) -> ScheduleAssigner:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""

    def assign(sources: DataFrame) -> DataFrame:
        schedule_idx = (F.col("rank") % len(schedules)).cast("int")
        ranked = add_row_number(sources, [F.asc_nulls_last("source")], "rank")
        return ranked.withColumn(
            "weights", F.array(*map(_schedule_knots, schedules))[schedule_idx]
        ).drop("rank")

    return assign


def _cumulative_integrals(weights: Column) -> Column:
    """Integrate a schedule from position 0 to each of its knots using the trapezoidal rule."""

    def integrate_to_knot(weight: Column, knot_idx: Column) -> Column:
        total = F.aggregate(
            F.slice(weights, 1, knot_idx + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return (total - (weights[0] + weight) / 2) / (F.size(weights) - 1)

    return F.transform(weights, integrate_to_knot)


def _position_at_share(share: Column) -> Column:
    """Invert a source's schedule CDF at ``share`` by solving a quadratic within one segment."""
    weights = F.col("weights")
    integrals = F.col("integrals")
    n_segments = F.size(weights) - 1
    target_area = share * F.col("weight")
    segment = F.size(
        F.filter(F.slice(integrals, 2, n_segments - 1), lambda area: area < target_area)
    )
    remaining_area = (target_area - integrals[segment]) * n_segments
    start_weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    weight_at_target = F.sqrt(
        F.greatest(start_weight * start_weight + 2 * slope * remaining_area, F.lit(0.0))
    )
    offset = F.coalesce(
        F.try_divide(2 * remaining_area, start_weight + weight_at_target), F.lit(0.0)
    )
    return F.least((segment + offset) / n_segments, F.lit(1.0))


def _allocate_target_words(
    sources: DataFrame, volume: float, max_epochs: int
) -> Column:
    """Allocate the word budget by weight, redistributing any excess over a source's epoch cap."""
    cap = max_epochs * F.col("source_size").cast("double")
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= words_per_weight * weight)
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return F.least(cap, words_per_weight * weight)
        words_per_weight = max(
            words_per_weight, (volume * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame,
    assign_schedules: ScheduleAssigner,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan each document's training positions, for a budget of ``volume`` times the corpus words.

    Returns every row without its text, adding ``row_key``, ``size`` (in words), ``source_size``,
    the source's word ``target``, the ``positions`` at which the document is sampled and ``taken``,
    the words it contributes. Each source is sampled in a seeded random order for at most
    ``max_epochs`` epochs. Documents are never split, so a source misses its target by at most half
    a document. The result is deterministic.

    A null source is treated as a regular source. Null and blank texts have size 0 and are never
    sampled. Duplicate rows and ids count as separate documents. Empty input returns an empty
    result.
    """
    if volume < 0 or max_epochs < 1:
        raise ValueError("The volume is not negative, and there is at least one epoch.")
    passthrough = AliasedColumns(docs, without=["text"])
    doc_sizes = write_shared_table(
        docs.select(
            *passthrough.hidden,
            row_key("source").alias("row_key"),
            # Wrap the source in a struct so that null joins and sorts like any other value.
            F.struct("source").alias("origin"),
            F.size(split_words(text_or_empty())).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_sizes = add_preceding_sum(
        source_sizes, ["origin"], "source_size", "source_start"
    )
    sources = write_shared_table(
        assign_schedules(source_sizes.withColumn("source", F.col("origin.source")))
        .withColumn("integrals", _cumulative_integrals(F.col("weights")))
        .withColumn("weight", F.element_at("integrals", -1))
    )
    sources = sources.withColumn(
        "target", _allocate_target_words(sources, volume, max_epochs)
    )

    sample_order = ["origin", F.xxhash64("row_key", F.lit(seed)), "row_key", "serial"]
    with_offsets = add_preceding_sum(doc_sizes, sample_order, "size", "start")
    with_offsets = join_lookup(with_offsets, sources, ["origin"], spread_by=["serial"])
    midpoint = F.col("start") - F.col("source_start") + F.col("size") / 2
    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    midpoints = F.transform(
        epochs, lambda epoch: midpoint + epoch * F.col("source_size")
    )
    sampled_midpoints = F.filter(
        midpoints, lambda offset: (F.col("size") > 0) & (offset < F.col("target"))
    )
    plan = with_columns_evaluated_once(
        with_offsets,
        positions=F.transform(
            sampled_midpoints,
            lambda offset: _position_at_share(offset / F.col("target")),
        ),
    )
    plan = plan.withColumn("taken", F.size("positions") * F.col("size"))
    return passthrough.restore(
        plan, "row_key", "size", "source_size", "target", "taken", "positions"
    )


def assign_training_steps(plan: DataFrame) -> DataFrame:
    """Explode the plan to one row per sample, with its ``position`` and zero-based ``step``."""
    passthrough = AliasedColumns(plan, without=["positions"])
    samples = plan.select(
        *passthrough.hidden, "row_key", F.explode("positions").alias("position")
    )
    return passthrough.restore(
        add_row_number(samples, ["position", "row_key"], "step"), "position", "step"
    )


def mix_documents(
    docs: DataFrame,
    assign_schedules: ScheduleAssigner,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` once per sample in ``plan_mix``, range-sorted by ``position``."""
    plan = plan_mix(
        docs.select("doc_id", "text", "source"),
        assign_schedules,
        volume,
        max_epochs,
        seed,
    )
    samples = plan.select("row_key", F.explode("positions").alias("position"))
    return fetch_rows(docs, row_key("source"), samples).orderBy(
        "position", "doc_id", "source"
    )
