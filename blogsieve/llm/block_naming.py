"""Exact duplicates by deterministic naming (Karp, Miller and Rosenberg, 1972), in plain SQL.

Texts are cut into blocks of a fixed size, and sorting gives equal blocks the same integer name.
Adjacent pairs of names are then named in the same way, which halves every text, until one name is
left. Names come from comparing contents, so different texts can never share an identity.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blogsieve.functions.columns import ASCII_SPACE
from blogsieve.llm.rows import (
    AliasedColumns,
    with_columns_evaluated_once,
    fetch_rows,
    id_sort_key,
    row_key,
    text_or_empty,
)
from blogsieve.llm.storage import Store, scratch_tables, write_shared_table
from blogsieve.operators.ranking import top_rows
from blogsieve.operators.skew import join_lookup, get_shuffle_partitions
from blogsieve.settings import ROWS_PER_SALT

# Values are sorted within so many buckets, and a name is the bucket with the rank in it.
_BUCKETS = 1 << 20

# Bounds the broadcast of hot values. With 2 kB blocks it holds the 16,384 most frequent ones.
_HOT_BYTES = 32 << 20

# How often a hot value is expected to appear among the documents that are read to find it.
_HOT_MIN_OCCURRENCES = 30

# No text has more than 2**63 blocks.
_MAX_LEVELS = 64


def remove_whitespace(text: Column) -> Column:
    """The text with all ASCII white space deleted."""
    return reduce(lambda rest, space: F.replace(rest, F.lit(space)), ASCII_SPACE, text)


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Each block as ``value`` with its ``place`` and its text's ``width``, which is at least 1."""
    texts = with_columns_evaluated_once(
        docs.select(row_key().alias("row_key"), text_or_empty().alias("text")),
        content=remove_whitespace(F.col("text")).cast("binary"),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("content"), F.lit(1)), F.lit(block_bytes)
    )
    blocks = F.transform(
        starts, lambda start: F.substring("content", start, block_bytes)
    )
    return texts.select("row_key", F.size(starts).alias("width"), "content").select(
        "row_key", "width", F.posexplode(blocks).alias("place", "value")
    )


def _find_hot_values(values: DataFrame, n_rows: int, most: int) -> DataFrame:
    """Number the values that outweigh a task's share. Missing one costs time, never correctness."""
    limit = min(
        max(n_rows // get_shuffle_partitions(values), _HOT_MIN_OCCURRENCES),
        ROWS_PER_SALT.of(values),
    )
    step = max(limit // _HOT_MIN_OCCURRENCES, 1)
    sighted = values.filter(F.pmod(F.xxhash64("row_key"), F.lit(step)) == 0)
    counts = sighted.groupBy("value").count().filter(F.col("count") * step > limit)
    return top_rows(counts, [F.desc("count"), "value"], most, "hot_rank").drop("count")


def _assign_block_names(values: DataFrame, hot: DataFrame) -> DataFrame:
    """Replace ``value`` by ``name``. Hot values get negative names ahead of the sort."""
    is_cold = F.col("hot_rank").isNull()
    scatter = F.when(is_cold, F.xxhash64("value")).otherwise(
        F.xxhash64("row_key", "place")
    )
    bucketed = values.join(F.broadcast(hot), "value", "left").withColumns(
        {
            "bucket": F.pmod(scatter, F.lit(_BUCKETS)),
            "value": F.when(is_cold, F.col("value")),
        }
    )
    rank = F.dense_rank().over(
        Window.partitionBy("bucket").orderBy(F.asc_nulls_last("value"))
    )
    name = F.coalesce(
        -F.col("hot_rank"), rank.cast("long") * _BUCKETS + F.col("bucket")
    )
    return bucketed.select("row_key", "width", "place", name.alias("name"))


def _pair_adjacent_names(names: DataFrame) -> DataFrame:
    """Adjacent names as one ``value``. The last of an odd number has null to its right."""
    is_left = F.col("place") % 2 == 0
    left, right = (F.max(F.when(side, F.col("name"))) for side in (is_left, ~is_left))
    return names.groupBy(
        "row_key", "width", F.shiftright("place", 1).alias("place")
    ).agg(F.struct(left.alias("left"), right.alias("right")).alias("value"))


def _compute_identities(docs: DataFrame, block_bytes: int, keep: Store) -> DataFrame:
    """Each ``row_key`` with its ``identity``: its last name and the level at which it got it."""
    values = _split_into_blocks(docs, block_bytes)
    n_rows = docs.count()
    finished = []
    most_hot = _HOT_BYTES // max(block_bytes, 1024) + 1
    for level in range(_MAX_LEVELS):
        pairs = keep(
            _pair_adjacent_names(
                _assign_block_names(values, _find_hot_values(values, n_rows, most_hot))
            )
        )
        identity = F.col("value.left") * _MAX_LEVELS + level
        finished.append(
            pairs.filter("width = 1").select("row_key", identity.alias("identity"))
        )
        values = pairs.filter("width > 1").withColumn(
            "width", F.shiftright(F.col("width") + 1, 1)
        )
        if not (n_rows := values.count()):
            break
    return reduce(DataFrame.unionByName, finished)


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Group the texts that are equal apart from ASCII white space, and choose one row of each.

    Returns every row without its text, and with ``row_key``, ``identity``, ``group_size``,
    ``keep_id`` and ``kept``. The row with the most code points stays, then the one with the
    smallest id, null last. Of repeated rows exactly one stays. Null, empty and blank texts form
    one group. A longer text only takes more levels, and no rows give none.
    """
    if block_bytes < 1:
        raise ValueError("A block has at least one byte.")
    carried = AliasedColumns(docs, without=["text"])
    rows = docs.select(
        *carried.hidden,
        row_key().alias("row_key"),
        F.length(text_or_empty()).alias("length"),
    )
    with scratch_tables(docs.sparkSession) as keep:
        named = rows.join(_compute_identities(docs, block_bytes, keep), "row_key")
        members = write_shared_table(
            named.withColumn("serial", F.monotonically_increasing_id())
        )

    preference = F.struct(-F.col("length"), id_sort_key().alias("id"), "serial")
    groups = members.groupBy("identity").agg(
        F.count("*").alias("copies"), F.min(preference).alias("best")
    )
    copied = groups.filter("copies > 1").select(
        "identity",
        "copies",
        "best.id.row_key.doc_id",
        F.col("best.serial").alias("best"),
    )
    grouped = join_lookup(
        members, write_shared_table(copied), ["identity"], "left", spread_by=["serial"]
    )
    is_single = F.col("copies").isNull()
    verdicts = {
        "group_size": F.coalesce("copies", F.lit(1)),
        "keep_id": F.when(is_single, F.col("row_key.doc_id")).otherwise(
            F.col("doc_id")
        ),
        "kept": is_single | (F.col("serial") == F.col("best")),
    }
    return carried.restore(
        grouped.withColumns(verdicts), "row_key", "identity", *verdicts
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """The rows that ``find_exact_duplicates`` keeps, unchanged."""
    kept = find_exact_duplicates(docs.select("doc_id", "text"), block_bytes).filter(
        "kept"
    )
    return fetch_rows(docs, row_key(), kept.select("row_key"))
