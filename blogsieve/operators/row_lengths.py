"""Squared row norms of the similarity matrix, computed in time linear in the number of documents.

For unit vectors, the sum of x's squared cosines with all others is x' G x, where G is the term Gram
matrix: for any two terms, the product of their weights summed over all documents. A term's row of
G, from the diagonal on, is computed from the *suffixes* of the vectors that contain it: their
entries from that term to the most common one.

Each task accumulates a row and applies it immediately, so G is never stored. The total size of a
vector's suffixes is quadratic in its length, so tasks slice them from blocks that are written once
and memory-mapped. The suffixes of a *hot* term do not fit in memory and are read block by block in
two passes.

If the shared directory is not mounted, the suffixes are shuffled to the tasks instead, and the rows
of hot terms are aggregated with a shuffle and joined back.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsieve.operators.blocks import (
    Arrays,
    Block,
    Blocks,
    map_task_per_number,
    ranges,
    run_starts,
    scratch_blocks,
)
from blogsieve.operators.skew import (
    MAX_HOT_KEYS,
    MAX_TASKS,
    get_core_count,
    skew_aware_join,
)
from blogsieve.operators.vectors import postings
from blogsieve.session import materialize, create_small_df
from blogsieve.settings import SHARD_ENTRIES

# Term ids start at multiples of a large power of two. A prime modulus distributes them evenly.
_ID_MODULUS = 1_000_000_007

# Every task memory-maps every block. Above this many blocks, the suffixes are shuffled instead.
_MAX_BLOCKS = 1024

_SQUARE_SUM_SCHEMA = "vector bigint, square_sum double"


class _Suffixes(NamedTuple):
    """A batch of suffixes, one per vector, with terms and normalized weights in flat arrays."""

    vectors: np.ndarray
    copies: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_rows(cls, table: pa.Table) -> "_Suffixes":
        lengths = pc.list_value_length(table["terms"]).to_numpy()
        terms, weights = (
            pc.list_flatten(table[name]).to_numpy() for name in ("terms", "weights")
        )
        weights = weights / table["norm"].to_numpy().repeat(lengths)
        return cls(
            table["vector"].to_numpy(),
            table["copies"].to_numpy(),
            lengths,
            terms,
            weights,
        )

    @classmethod
    def of_block(cls, block: Block, tile: int) -> "_Suffixes":
        tile_slice = slice(
            *block.tiles.searchsorted(np.array([tile, tile + 1], block.tiles.dtype))
        )
        rows = block.rows[tile_slice]
        starts = block.starts[tile_slice]
        lengths = block.ends[rows] - starts
        entries = ranges(starts, lengths)
        terms = block.terms[entries]
        weights = block.weights[entries]
        return cls(block.vectors[rows], block.copies[rows], lengths, terms, weights)


class _TermTiling(NamedTuple):
    """Partitions terms into ``n_tiles`` tiles, plus one tile for each of the sorted ``hot_terms``."""

    n_tiles: int
    hot_terms: np.ndarray

    def of(self, terms: np.ndarray) -> np.ndarray:
        tiles = terms % _ID_MODULUS % self.n_tiles
        is_hot = np.isin(terms, self.hot_terms)
        tiles[is_hot] = self.n_tiles + self.hot_terms.searchsorted(terms[is_hot])
        return tiles.astype(np.int32)


def _factorize_terms(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the terms, returning the distinct values and each input's index."""
    encoded = pa.array(terms).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _hot_term_square_sums(vectors: DataFrame, hot_terms: list[int]) -> DataFrame:
    hot_terms_df = create_small_df(vectors.sparkSession, zip(hot_terms), "term bigint")
    suffix_template = "slice({}, place + 1, size(terms))"
    suffix = F.arrays_zip(
        F.expr(suffix_template.format("terms")),
        F.expr(suffix_template.format("weights")),
    )
    pair_cols = ["term", "other_term"]
    products = (
        postings(vectors, "vector", "copies", "norm", "terms", "weights")
        .join(F.broadcast(hot_terms_df), "term")
        .select("*", F.inline(suffix).alias("other_term", "other_weight"))
        .selectExpr(
            "vector",
            "copies",
            *pair_cols,
            "weight * other_weight / (norm * norm) AS product",
        )
    )
    gram_entries = materialize(
        products.groupBy(*pair_cols)
        .agg(
            F.expr("sum(copies * product)").alias("total"),
            F.count("*").alias("holders"),
        )
        .filter("holders > 1")
    )
    salting = {"loads": gram_entries, "load": "holders", "spread_by": ["vector"]}
    return skew_aware_join(
        products, gram_entries, pair_cols, "holders", **salting
    ).selectExpr(
        "vector",
        "if(term = other_term, 1, 2) * product * (total - copies * product) AS square_sum",
    )


def _tile_square_sums(
    suffixes: _Suffixes, tiling: _TermTiling, tile: int
) -> pa.RecordBatch:
    weights = suffixes.weights
    ends = suffixes.lengths.cumsum()
    terms, columns = _factorize_terms(suffixes.terms)
    term_counts = np.bincount(columns)
    is_shared_in_tile = (tiling.of(terms) == tile) & (term_counts > 1)
    suffix_starts = np.flatnonzero(is_shared_in_tile[columns])
    suffix_starts = suffix_starts[np.argsort(columns[suffix_starts])]
    suffix_rows = ends.searchsorted(suffix_starts, "right")

    sums = np.zeros(len(ends))
    gram_row = np.zeros(len(terms))
    for lo, hi in pairwise([0, *term_counts[is_shared_in_tile].cumsum()]):
        starts = suffix_starts[lo:hi]
        rows = suffix_rows[lo:hi]
        sizes = ends[rows] - starts
        offsets = sizes.cumsum() - sizes
        entries = ranges(starts, sizes)
        suffix_columns = columns[entries]
        values = weights[entries]
        contributions = (weights[starts] * suffixes.copies[rows]).repeat(sizes) * values
        np.add.at(gram_row, suffix_columns, contributions)
        products = (gram_row[suffix_columns] - contributions) * values
        gram_row[suffix_columns] = 0
        symmetric_sums = 2 * np.add.reduceat(products, offsets) - products[offsets]
        sums[rows] += weights[starts] * symmetric_sums
    return pa.record_batch(
        {"vector": suffixes.vectors[sums != 0], "square_sum": sums[sums != 0]}
    )


def _hot_tile_square_sums(
    blocks: Sequence[Block], tile: int
) -> Iterator[pa.RecordBatch]:
    def iter_batches() -> Iterator[tuple[_Suffixes, np.ndarray, np.ndarray]]:
        for batch in (_Suffixes.of_block(block, tile) for block in blocks):
            offsets = batch.lengths.cumsum() - batch.lengths
            hot_term_weights = (batch.weights[offsets] * batch.copies).repeat(
                batch.lengths
            )
            yield batch, offsets, hot_term_weights * batch.weights

    # The Gram row is small, since it only has terms that are at least as common as the hot term.
    terms = np.empty(0, np.int64)
    gram_row = np.empty(0)
    for batch, _, contributions in iter_batches():
        terms, columns = _factorize_terms(np.concatenate([terms, batch.terms]))
        gram_row = np.bincount(columns, np.concatenate([gram_row, contributions]))
    for batch, offsets, contributions in iter_batches():
        columns = pc.index_in(batch.terms, pa.array(terms)).to_numpy()
        products = (gram_row[columns] - contributions) * batch.weights
        sums = batch.weights[offsets] * (
            2 * np.add.reduceat(products, offsets) - products[offsets]
        )
        yield pa.record_batch({"vector": batch.vectors, "square_sum": sums})


def _pack_vectors(tiling: _TermTiling, vectors: pa.Table) -> Arrays:
    """Pack full vectors into arrays, with an index of suffix ``starts`` sorted by ``tiles``."""
    full_vectors = _Suffixes.of_rows(vectors)
    terms, columns = _factorize_terms(full_vectors.terms)
    tiles = tiling.of(terms)[columns]
    rows = np.arange(len(vectors), dtype=np.int32).repeat(full_vectors.lengths)
    order = tiles.argsort(kind="stable").astype(np.int32)
    starts = order[run_starts(tiles[order] * np.int64(len(vectors)) + rows[order])]
    index = {"tiles": tiles[starts], "rows": rows[starts], "starts": starts}
    return {**full_vectors._asdict(), "ends": full_vectors.lengths.cumsum(), **index}


def _map_side_square_sums(
    vectors: DataFrame, tiling: _TermTiling, block_store: Blocks, n_blocks: int
) -> DataFrame:
    block_id = F.pmod(F.xxhash64("vector"), F.lit(n_blocks)).cast("int").alias("block")
    rows = vectors.select("vector", "copies", "norm", "terms", "weights", block_id)
    stored = block_store.fill(rows, n_blocks, partial(_pack_vectors, tiling))
    n_tasks = get_core_count(vectors) * math.ceil(n_blocks / get_core_count(vectors))

    def compute_square_sums(task_id: int) -> Iterator[pa.RecordBatch]:
        blocks = [stored.read(number) for number in stored.numbers]
        for tile in range(task_id, tiling.n_tiles + len(tiling.hot_terms), n_tasks):
            if tile < tiling.n_tiles:
                batches = (_Suffixes.of_block(block, tile) for block in blocks)
                yield _tile_square_sums(
                    _Suffixes(*map(np.concatenate, zip(*batches))), tiling, tile
                )
            else:
                yield from _hot_tile_square_sums(blocks, tile)

    partial_sums = map_task_per_number(
        vectors.sparkSession, range(n_tasks), compute_square_sums, _SQUARE_SUM_SCHEMA
    )
    return materialize(
        partial_sums.groupBy("vector").agg(F.sum("square_sum").alias("square_sum"))
    )


def _shuffled_square_sums(vectors: DataFrame, tiling: _TermTiling) -> DataFrame:
    def compute_square_sums(key, table):
        return pa.table(
            _tile_square_sums(_Suffixes.of_rows(table), tiling, key[0].as_py())
        )

    n_tiles = tiling.n_tiles
    hot_terms = tiling.hot_terms.tolist()
    tiles = F.transform(
        "terms", lambda term: (term % _ID_MODULUS % n_tiles).cast("int")
    )
    suffix_expr = (
        "slice({0}, int(array_position(tiles, tile)), size({0})) AS {0}".format
    )
    tile_sums = (
        vectors.withColumn("tiles", tiles)
        .withColumn("tile", F.explode(F.array_distinct("tiles")))
        .selectExpr(
            "tile",
            "vector",
            "copies",
            "norm",
            suffix_expr("terms"),
            suffix_expr("weights"),
        )
        .repartitionById(min(n_tiles, MAX_TASKS), "tile")
        .groupBy("tile")
        .applyInArrow(compute_square_sums, _SQUARE_SUM_SCHEMA)
    )
    return (
        tile_sums.union(_hot_term_square_sums(vectors, hot_terms))
        if hot_terms
        else tile_sums
    )


def squared_row_norms(vectors: DataFrame) -> DataFrame:
    """Sum each non-zero ``vector``'s squared cosines with all documents except its own duplicates.

    Returns partial sums in ``square_sum``, which the caller must aggregate per vector.
    """
    max_entries = SHARD_ENTRIES.of(vectors)
    suffixes = vectors.selectExpr(
        "size(terms) AS size", "posexplode(terms) AS (at, term)"
    )
    term_loads = suffixes.rollup("term").agg(
        F.expr("sum(size - at)").alias("load"), F.count("*").alias("entries")
    )
    # The first row is the rollup's grand total.
    top_loads = term_loads.filter(f"term IS NULL OR load > {max_entries}").orderBy(
        F.desc("load"), "term"
    )
    (_, total_load, n_entries), *hot_rows = top_loads.take(MAX_HOT_KEYS) or [
        (None, 0, 0)
    ]
    if not n_entries:
        return create_small_df(vectors.sparkSession, [], _SQUARE_SUM_SCHEMA)

    # A tile receives each vector at most once, and no more entries than its terms' suffixes hold.
    cold_load = total_load - sum(row.load for row in hot_rows)
    n_tiles = max(
        get_core_count(vectors),
        math.ceil(cold_load / max_entries) if n_entries > max_entries else 1,
    )
    tiling = _TermTiling(
        n_tiles, np.array(sorted(row.term for row in hot_rows), np.int64)
    )
    with scratch_blocks(vectors.sparkSession) as scratch:
        block_store = scratch.new()
        n_blocks = math.ceil(n_entries / max_entries)
        if block_store.is_mounted and n_blocks <= _MAX_BLOCKS:
            return _map_side_square_sums(vectors, tiling, block_store, n_blocks)
    return _shuffled_square_sums(vectors, tiling)
