"""Top-k rows, ranks and dense ids, computed without sorting a whole table in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blogsieve.functions.columns import ColumnOrName
from blogsieve.operators.skew import join_lookup
from blogsieve.session import materialize, create_small_df


def top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task contributes at most ``k`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank_col), "*")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols``."""
    return top_per_group(
        df, keys, [F.desc(name) for name in version_cols], 1, "_age"
    ).drop("_age")


def _range_partition_with_offsets(
    df: DataFrame, order_by: Sequence[ColumnOrName], weight: Column
) -> DataFrame:
    """Range-partition and sort the rows, adding the total weight of all preceding partitions."""
    partitioned = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per shuffle partition, which bounds both the collect and the broadcast.
    totals = sorted(
        partitioned.groupBy("_range").agg(F.min("_serial"), F.sum(weight)).collect()
    )
    offsets = accumulate((total for _, _, total in totals), initial=0)
    partition_offsets = create_small_df(
        df.sparkSession,
        [
            (partition_id, first_serial, offset)
            for (partition_id, first_serial, _), offset in zip(totals, offsets)
        ],
        "_range int, _first_serial bigint, _offset bigint",
    )
    return partitioned.join(F.broadcast(partition_offsets), "_range")


def add_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 0. ``order_by`` must have no ties."""
    row_number = F.col("_offset") + F.col("_serial") - F.col("_first_serial")
    return _range_partition_with_offsets(df, order_by, F.lit(1)).select(
        *df.columns, row_number.alias(output_col)
    )


def add_preceding_sum(
    df: DataFrame, order_by: Sequence[ColumnOrName], weight_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer ``weight_col`` over preceding rows. ``order_by`` must have no ties."""
    window = Window.partitionBy("_range").orderBy("_serial")
    prefix_sum = F.col("_offset") + F.sum(weight_col).over(window) - F.col(weight_col)
    return _range_partition_with_offsets(df, order_by, F.col(weight_col)).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def value_counts(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return the distinct non-null values of a column with their row counts ``n``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n"), *extra_aggs)
    )


def index_by_frequency(counts: DataFrame, column: str, output_col: str) -> DataFrame:
    """Index the output of ``value_counts`` from 0 by descending frequency, breaking ties by value."""
    return add_row_number(counts, [F.desc("n"), column], output_col)


def index_by_first_seen(
    df: DataFrame, column: str, order_col: str, output_col: str
) -> DataFrame:
    """Return ``value_counts`` indexed by ``first_seen``, each value's minimum ``order_col``."""
    counts = value_counts(df, column, F.min(order_col).alias("first_seen"))
    return add_row_number(counts, ["first_seen", column], output_col)


def encode_by_frequency(df: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Return ``key`` and each column's frequency index under its new name, preserving nulls."""
    encoded = df.select(key, *columns)
    for column, output_col in columns.items():
        index = index_by_frequency(value_counts(df, column), column, output_col)
        encoded = join_lookup(
            encoded,
            index.drop("n"),
            [column],
            loads=index,
            load="n",
            spread_by=[key],
            how="left",
        ).drop(column)
    return encoded
