"""Size thresholds at which operators switch execution plans. They do not affect exact results."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Setting(NamedTuple):
    """An integer setting that can be overridden by name in the Spark session config."""

    name: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.name, str(self.default)))


# Maximum measured size of a table to broadcast. Larger tables are shuffled.
BROADCAST_BYTES = Setting("spark.blogsieve.broadcastBytes", 64 << 20)

# Maximum joined rows per key in a single task. Keys above this threshold are salted.
ROWS_PER_SALT = Setting("spark.blogsieve.rowsPerSalt", 100_000)

# Maximum rows one vector may generate in a prefix join. Vectors above this use the index.
ROWS_PER_VECTOR = Setting("spark.blogsieve.rowsPerVector", 10_000)

# Number of term entries per vector index shard and per query batch.
SHARD_ENTRIES = Setting("spark.blogsieve.shardEntries", 2_000_000)
