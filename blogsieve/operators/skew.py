"""Data skew handling: repartitioning of inputs with few files, and joins on hot keys."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructField

from blogsieve.functions.columns import ColumnOrName, to_column
from blogsieve.settings import BROADCAST_BYTES, ROWS_PER_SALT

# Caps the broadcast list of hot keys. Any key left out has under 1/50,000 of all rows.
MAX_HOT_KEYS = 50_000

# Maximum tasks per stage. Beyond this, each task processes several units of work sequentially.
MAX_TASKS = 100_000

# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_core_count(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def is_small_scan(df: DataFrame) -> bool:
    """Return whether the input files total less than one row group per two cores."""
    file_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return file_bytes < _ROW_GROUP_BYTES * get_core_count(df) / 2


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input with few files across all cores before expensive per-row work.

    An input that already has enough splits is not shuffled.
    """
    if is_small_scan(df) and len(df.inputFiles()) < get_core_count(df):
        return df.repartition(get_core_count(df))
    return df


def _field_size_sql(field: StructField) -> str:
    data_type = field.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24L + 8L * coalesce(array_size(`{field.name}`), 0)"
    if isinstance(data_type, NumericType):
        return "8L"
    return f"16L + coalesce(octet_length(string(`{field.name}`)), 0)"


def _total_bytes(df: DataFrame) -> Column:
    return F.sum(F.expr(" + ".join(["16L", *map(_field_size_sql, df.schema)])))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to estimate its size and return whether it is within the broadcast threshold."""
    return (df.agg(_total_bytes(df)).first()[0] or 0) <= BROADCAST_BYTES.of(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, or a sort-merge join hint otherwise."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def salt_count(df: DataFrame, load: ColumnOrName) -> Column:
    """Return the number of salt buckets for a key that produces ``load`` joined rows."""
    required_salts = F.ceil(to_column(load) / ROWS_PER_SALT.of(df))
    return F.least(required_salts, F.lit(4 * get_shuffle_partitions(df))).cast("int")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    loads: DataFrame | None = None,
    load: ColumnOrName = "count",
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left shuffle join, salting the hot keys of ``rows``.

    ``loads`` has one row per join key, with ``load`` estimating that key's joined row count. If it
    is omitted, the keys of ``rows`` are counted. Rows with a hot key are salted by a hash of
    ``spread_by``, and the matching ``lookup`` rows are replicated for each salt. AQE skew handling
    is not a substitute: it skips joins adjacent to an aggregation and cannot detect join fan-out.
    """
    loads = rows.groupBy(*on).count() if loads is None else loads
    key_aliases = [f"_key{i}" for i in range(len(on))]
    hot_keys = (
        loads.select(*on, to_column(load), salt_count(rows, load))
        .toDF(*key_aliases, "_load", "_salts")
        .filter("_salts > 1")
        .orderBy(F.desc("_load"), *key_aliases)
        .limit(MAX_HOT_KEYS)
    )
    is_hot_key = [F.col(name) == F.col(alias) for name, alias in zip(on, key_aliases)]

    def add_salt(df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys), is_hot_key, "left")
        return joined.select(
            *df.columns, salt_fn(F.coalesce("_salts", F.lit(1))).alias("_salt")
        )

    # Rows with a null join key never match, so they can go to any partition.
    row_hash = F.hash(*spread_by)
    has_key = F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in on))
    salted = add_salt(
        rows, lambda n: F.when(has_key, F.pmod(row_hash, n)).otherwise(row_hash)
    )
    replicated = add_salt(lookup, lambda n: F.explode(F.sequence(F.lit(0), n - 1)))
    salted_key = [*on, "_salt"]
    return (
        salted.repartition(get_shuffle_partitions(rows), *salted_key)
        .join(replicated.hint("merge"), salted_key, how)
        .drop("_salt")
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    **salt_options,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, and ``salted_join`` otherwise.

    The size check scans ``lookup``, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how=how, **salt_options)


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    frequency_col: str,
    how: str = "inner",
    deal: Callable[[DataFrame], DataFrame] | None = None,
    **salt_options,
) -> DataFrame:
    """Join to a lookup table, such as a vocabulary, where a few frequent keys match most rows.

    ``lookup`` has one row per key, with a positive ``frequency_col``. The most frequent keys are
    broadcast, up to the broadcast threshold, and only the unmatched rows are shuffled. Both tables
    are scanned more than once.

    ``deal`` is the function, if any, that was used to repartition ``rows``. It is reapplied to the
    shuffled rows so that the result has the same partitioning as ``rows``.
    """
    freq_bucket = F.floor(F.log2(frequency_col))
    sizes = sorted(
        lookup.groupBy(freq_bucket).agg(_total_bytes(lookup)).collect(), reverse=True
    )
    limit = BROADCAST_BYTES.of(lookup)
    cumulative_sizes = accumulate(size for _, size in sizes)
    tail_bins = [
        bucket for (bucket, _), total in zip(sizes, cumulative_sizes) if total > limit
    ]
    if not tail_bins:
        return rows.join(F.broadcast(lookup), list(on), how)

    head = lookup.filter(freq_bucket > tail_bins[0])
    tail = lookup.filter(freq_bucket <= tail_bins[0])
    unmatched = rows.join(F.broadcast(head), list(on), "left_anti")
    shuffled = salted_join(unmatched, tail, on, how=how, **salt_options)
    return rows.join(F.broadcast(head), list(on)).unionByName(
        deal(shuffled) if deal else shuffled
    )
