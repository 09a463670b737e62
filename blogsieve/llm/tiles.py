"""Blocked pairwise matching within cells, with bounded tasks and no row per candidate pair.

A cell is a bucket of items that share a signature. Large cells are split into blocks, and each task
compares a block with itself or with another block. Such a block pair is called a tile. A task
returns only the smallest item in each item's connected component.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsieve.llm.arrays import rebatch_by_group
from blogsieve.llm.settings import BLOCK_TEXTS
from blogsieve.llm.storage import Store
from blogsieve.operators.components import connected_components
from blogsieve.operators.ranking import top_per_group
from blogsieve.operators.skew import join_lookup, get_shuffle_partitions

# Takes complete tiles and their offsets, and yields matching pairs as two arrays of row indices.
# Two rows in a tile should be compared if their ``side`` values sum to 0.
Matcher = Callable[[pa.Table, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]]

_TILE_KEYS = ["cell", "low", "high"]

# When sizing blocks, an item counts as one extra text per this many bytes.
_BYTES_PER_TEXT = 4096


def with_load(members: DataFrame, item_bytes: Column) -> DataFrame:
    """Add a size-based ``load`` weight to each item, capped at the capacity of one block."""
    load = (1 + item_bytes / _BYTES_PER_TEXT).cast("long")
    return members.withColumn("load", F.least(load, F.lit(BLOCK_TEXTS.of(members))))


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge new edges into ``roots``, which maps each row to the lowest row in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _compare_blocks(
    blocked_df: DataFrame, partner_blocks: Column, match: Matcher
) -> DataFrame:
    """Compare each ``block`` with its partner blocks. ``links`` sums the matches' ``copies``."""

    def match_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, offsets in rebatch_by_group(batches, _TILE_KEYS):
            items = tiles["item"].to_numpy()
            copies = tiles["copies"].to_numpy()
            roots = np.arange(len(tiles))
            links = np.zeros(len(tiles), np.int64)
            for left, right in match(tiles, offsets):
                np.add.at(links, left, copies[right])
                np.add.at(links, right, copies[left])
                _union_components(roots, left, right)
            matched = np.flatnonzero(links)
            yield pa.record_batch(
                {
                    "node": items[matched],
                    "label": items[roots[matched]],
                    "links": links[matched],
                }
            )

    tiled_df = blocked_df.withColumn("partner", F.explode(partner_blocks)).withColumns(
        {
            "low": F.least("block", "partner"),
            "high": F.greatest("block", "partner"),
            "side": F.signum(F.col("block") - F.col("partner")).cast("int"),
        }
    )
    return (
        tiled_df.repartition(get_shuffle_partitions(blocked_df), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "item")
        .mapInArrow(match_tiles, "node bigint, label bigint, links bigint")
    )


def _block_count(df: DataFrame, load: Column) -> Column:
    return F.ceil(load / BLOCK_TEXTS.of(df))


def _random_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("item"), num_blocks)


def _assign_blocks(members: DataFrame, keep: Store) -> tuple[DataFrame, bool]:
    """Add ``block`` and the per-cell ``blocks`` count, and report whether any cell was split."""
    cell_sizes = members.groupBy("cell").agg(
        _block_count(members, F.sum("load")).alias("blocks")
    )
    large_cells = keep(cell_sizes.filter("blocks > 1"))
    sized_df = join_lookup(
        members, large_cells, ["cell"], "left", spread_by=["item"]
    ).fillna({"blocks": 1})
    return (
        sized_df.withColumn("block", _random_block(F.col("blocks"))),
        not large_cells.isEmpty(),
    )


def _link_remaining_members(
    members: DataFrame, components: DataFrame, match: Matcher, keep: Store
) -> DataFrame:
    """Compare all pairs in each cell, skipping pairs within the cell's largest component."""
    labelled_df = members.join(
        components.withColumnRenamed("node", "item"), "item", "left"
    ).withColumn("component", F.coalesce("component", "item"))
    component_loads = labelled_df.groupBy("cell", "component").agg(
        F.sum("load").alias("main_load")
    )
    largest = top_per_group(
        component_loads, ["cell"], [F.desc("main_load"), "component"], 1, "rank"
    )
    cell_loads = members.groupBy("cell").agg(F.sum("load").alias("total"))
    cells = largest.join(cell_loads, "cell").select(
        "cell",
        F.col("component").alias("main"),
        _block_count(members, F.col("total") - F.col("main_load")).alias(
            "stray_blocks"
        ),
        _block_count(members, F.col("main_load")).alias("main_blocks"),
    )
    unresolved_cells = keep(cells.filter("stray_blocks > 0"))
    unresolved_df = join_lookup(
        labelled_df, unresolved_cells, ["cell"], spread_by=["item"]
    )
    is_outside_main = F.col("component") != F.col("main")
    other_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    block = F.when(is_outside_main, _random_block(other_blocks)).otherwise(
        other_blocks + _random_block(main_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_outside_main, other_blocks + main_blocks).otherwise(other_blocks) - 1,
    )
    return _compare_blocks(
        unresolved_df.withColumn("block", block), partner_blocks, match
    )


def link_components(members: DataFrame, match: Matcher, keep: Store) -> DataFrame:
    """Return each matched ``item`` with its ``component``, the smallest item connected to it.

    ``members`` must have ``cell``, ``item``, ``copies``, ``load`` and any columns ``match`` needs.
    A cell's blocks are first compared along the edges of a binary tree, which connects a cluster of
    near-duplicates in linear time. Only members left outside it are then compared with all blocks.
    """
    blocked_df, has_large_cells = _assign_blocks(members, keep)
    block = F.col("block")
    tree_neighbours = F.array(
        block, F.shiftright(block - 1, 1), 2 * block + 1, 2 * block + 2
    )
    partner_blocks = F.filter(
        tree_neighbours, lambda other: other.between(0, F.col("blocks") - 1)
    )
    components = connected_components(
        _compare_blocks(blocked_df, partner_blocks, match), keep
    )
    if has_large_cells:
        # The tree already covers every tile of a cell with fewer than three blocks.
        large_cell_members = blocked_df.filter("blocks > 2").select(*members.columns)
        extra_edges = _link_remaining_members(
            large_cell_members, components, match, keep
        ).select("node", "label")
        components = connected_components(extra_edges.union(components), keep)
    return components.withColumnRenamed("node", "item")


def count_links(members: DataFrame, match: Matcher, keep: Store) -> DataFrame:
    """Like ``link_components``, but also count each item's ``links`` by comparing every tile.

    If a pair occurs in several cells, ``match`` must emit it in only one of them.
    """
    blocked_df, _ = _assign_blocks(members, keep)
    edges = keep(
        _compare_blocks(blocked_df, F.sequence(F.lit(0), F.col("blocks") - 1), match)
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        connected_components(edges, keep)
        .join(link_counts, "node")
        .withColumnRenamed("node", "item")
    )
