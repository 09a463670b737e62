"""Spark session configuration and helpers for fault-tolerant intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("blogsieve")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's part of the shared folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if not base_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(base_dir or tempfile.mkdtemp(prefix="blogsieve-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so later steps reuse it without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_partitioned(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and preserve its partitioning, so joins on that key don't shuffle it.

    A checkpoint only retains its partitioning when adaptive query execution is disabled.
    """
    conf = df.sparkSession.conf
    original_value = conf.get(_ADAPTIVE_SETTING)
    conf.set(_ADAPTIVE_SETTING, "false")
    try:
        return materialize(df)
    finally:
        conf.set(_ADAPTIVE_SETTING, original_value)


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which gives the optimizer accurate size statistics."""
    spark = df.sparkSession
    path = new_shared_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_iteration(df: DataFrame, iteration: int) -> DataFrame:
    """Truncate the lineage of a loop's state after the given 1-based iteration.

    A checkpoint is fast but retains the optimizer's size estimate, whose digit count doubles
    with every self-join. Writing Parquet every fifth iteration resets the estimate.
    """
    return materialize(df) if iteration % 5 else materialize_as_table(df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed.

    Unlike a checkpoint, the cache keeps its partitioning, so joins on that key don't shuffle it.
    """
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as coefficients or statistics."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
