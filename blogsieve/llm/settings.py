"""Size limits that bound per-task memory. Their values do not affect results."""

from blogsieve.settings import Setting

# Bytes of text whose keys a task pre-aggregates before the shuffle.
CHUNK_BYTES = Setting("spark.blogsieve.llm.chunkBytes", 6 << 20)

# Keys per shard. A task sorts each shard in memory.
SHARD_KEYS = Setting("spark.blogsieve.llm.shardKeys", 1_000_000)

# Maximum packets per chunk, up to 65,536. Higher shard counts use a multi-stage shuffle.
FAN_OUT = Setting("spark.blogsieve.llm.fanOut", 1024)

# Texts per block in a similarity join. Long texts count as several.
BLOCK_TEXTS = Setting("spark.blogsieve.llm.blockTexts", 1024)

# Largest language model that every worker memory-maps in full. Above this, a task maps one shard.
MAPPED_BYTES = Setting("spark.blogsieve.llm.mappedBytes", 8 << 30)
