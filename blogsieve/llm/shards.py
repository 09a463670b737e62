"""Compact shuffling of small integer records, one per corpus word, at a few bytes each.

As Spark rows, these records would be several times larger than the text. Each task therefore
pre-aggregates them and emits its records for a shard as one row: a packet of compressed columns.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsieve.llm.arrays import (
    counts_to_offsets,
    run_starts,
    slice_by_text_bytes,
    rebatch_by_group,
)
from blogsieve.llm.settings import CHUNK_BYTES, FAN_OUT, SHARD_KEYS
from blogsieve.operators.skew import get_core_count

PACKET_SCHEMA = "route bigint, payload binary"
_PACKET_ARROW_SCHEMA = pa.schema([("route", pa.int64()), ("payload", pa.binary())])

Records = Mapping[str, np.ndarray]

# Maximum number of shards whose compressed packets one task may buffer to avoid another shuffle.
_SHARDS_PER_TASK = 8


def _compress(table: pa.Table) -> bytes:
    encodings = dict.fromkeys(table.column_names, "BYTE_STREAM_SPLIT")
    encodings[table.column_names[0]] = "DELTA_BINARY_PACKED"
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        column_encoding=encodings,
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def unpack_packets(packets: pa.Table) -> dict[str, np.ndarray]:
    """Decode packets into one array per column. Columns missing from a packet are zero-filled."""
    tables = [
        pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(use_threads=False)
        for payload in packets["payload"].drop_null()
    ]
    offsets = counts_to_offsets([len(table) for table in tables])
    records = defaultdict(lambda: np.zeros(offsets[-1], np.int64))
    for table, (start, end) in zip(tables, pairwise(offsets)):
        for name, column in zip(table.column_names, table.columns):
            records[name][start:end] = column.to_numpy()
    return dict(records)


def _downcast(values: np.ndarray) -> np.ndarray:
    fits_int32 = 0 <= values.min() and values.max() < 1 << 31
    return values.astype(np.int32 if fits_int32 else np.int64, copy=False)


def _pack_records(shard_ids: np.ndarray, records: Records, span: int) -> pa.Table:
    """Pack records into one packet per range of ``span`` shards."""
    if not len(shard_ids):
        return _PACKET_ARROW_SCHEMA.empty_table()
    routes = shard_ids.astype(np.int64) // span
    order = np.argsort((routes - routes.min()).astype(np.uint16), kind="stable")
    columns = {**records, "shard": shard_ids} if span > 1 else records
    table = pa.table(
        {name: _downcast(values)[order] for name, values in columns.items()}
    )
    starts = run_starts(routes[order])
    payloads = [
        _compress(table[start:end]) for start, end in pairwise([*starts, len(table)])
    ]
    return pa.table([routes[order[starts]], payloads], schema=_PACKET_ARROW_SCHEMA)


def _repack_batches(
    batches: Iterable[pa.RecordBatch], span: int, max_records: int
) -> Iterator[pa.RecordBatch]:
    """Merge and re-split packets into ranges of ``span`` shards, about ``max_records`` at a time."""

    def repack(payloads: list[bytes]) -> list[pa.RecordBatch]:
        records = unpack_packets(pa.table({"payload": payloads}))
        return _pack_records(records.pop("shard"), records, span).to_batches()

    buffer, buffered_records = [], 0
    for payload in (
        payload for batch in batches for payload in batch["payload"].drop_null()
    ):
        buffer.append(payload.as_py())
        buffered_records += pq.read_metadata(
            pa.BufferReader(payload.as_buffer())
        ).num_rows
        if buffered_records >= max_records:
            yield from repack(buffer)
            buffer, buffered_records = [], 0
    if buffer:
        yield from repack(buffer)


class Shards(NamedTuple):
    """A sharding scheme: the number of shards and how packets are routed to them."""

    count: int
    fan_out: int
    # Number of records that a task unpacks at once while routing.
    room: int = SHARD_KEYS.default

    @classmethod
    def for_keys(cls, df: DataFrame, num_keys: int) -> "Shards":
        """Choose a shard count for ``num_keys`` keys, still spreading modest inputs across cores."""
        min_shards = num_keys / SHARD_KEYS.of(df)
        count = math.ceil(max(min_shards, min(16 * min_shards, get_core_count(df)), 1))
        return cls(count, FAN_OUT.of(df), SHARD_KEYS.of(df))

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id of each 64-bit hash."""
        return (hashes - hashes // self.count * self.count).astype(np.int64)

    def _spans(self) -> list[int]:
        spans = (
            [1]
            if self.count <= self.fan_out
            else [min(_SHARDS_PER_TASK, self.fan_out), 1]
        )
        while spans[0] * self.fan_out < self.count:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def pack(self, shard_ids: np.ndarray, records: Records) -> pa.Table:
        """Pack records into packets by shard. They compress best if the first column is sorted."""
        return _pack_records(shard_ids, records, self._spans()[0])

    def _narrow(self, packets: DataFrame, spans: list[int]) -> DataFrame:
        for input_span, output_span in pairwise(spans):
            # A retried task may split its packets differently, so the salt must not depend on them.
            salted = packets.withColumn("salt", F.spark_partition_id() % input_span)
            repack = _make_repacker(output_span, self.room)
            packets = salted.groupBy("route", "salt").applyInArrow(
                repack, PACKET_SCHEMA
            )
        return packets

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Repack packets until each ``route`` is a single shard.

        With very many shards, per-shard packets would be nearly empty. Packets then start out
        covering a range of shards, and are merged and re-split into narrower ranges.
        """
        return self._narrow(packets, self._spans())

    def reduce(
        self,
        packets: DataFrame,
        reducer: Callable[[int, Records], pa.Table],
        schema: str = PACKET_SCHEMA,
    ) -> DataFrame:
        """Call ``reducer`` with the id and records of every shard, including empty shards.

        The narrowest ranges are not shuffled again: a task processes their few shards sequentially.
        """
        spans = self._spans()[:-1] or [1]
        span = spans[-1]

        def reduce_shards(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            buffered = list(
                _repack_batches(batches, 1, self.room) if span > 1 else batches
            )
            first_shard = key[0].as_py() * span
            local_packets = (
                pa.Table.from_batches(buffered) if buffered else empty_packets()
            )
            for shard in range(first_shard, min(first_shard + span, self.count)):
                yield from reducer(
                    shard, unpack_packets(_filter_by_route(local_packets, shard))
                ).to_batches()

        routes = packets.sparkSession.range(
            math.ceil(self.count / span), numPartitions=1
        )
        return (
            self._narrow(packets, spans)
            .unionByName(routes.toDF("route"), allowMissingColumns=True)
            .groupBy("route")
            .applyInArrow(reduce_shards, schema)
        )


def _filter_by_route(packets: pa.Table, route: int) -> pa.Table:
    return packets.filter(packets["route"].to_numpy() == route)


def _make_repacker(span: int, max_records: int) -> Callable:
    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _repack_batches(batches, span, max_records)

    return repack


def empty_packets() -> pa.Table:
    """Return an empty packet table, for tasks with no records to emit."""
    return _PACKET_ARROW_SCHEMA.empty_table()


class ChunkedTexts(NamedTuple):
    """A materialized table of ``item`` and ``text``, chunked for batched lookups against shards."""

    table: DataFrame
    chunks: Shards
    rows: int
    text_bytes: int

    @classmethod
    def of(cls, texts: DataFrame) -> "ChunkedTexts":
        """Measure and chunk the texts. ``item`` must come from ``monotonically_increasing_id``."""
        num_rows, text_bytes = texts.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        chunks = Shards(
            (text_bytes or 0) // CHUNK_BYTES.of(texts) + 1, FAN_OUT.of(texts)
        )
        item_range = F.expr(f"item div {num_rows // chunks.count + 1}")
        # Over-allocate chunk ids so that several item ranges rarely hash to the same chunk.
        chunks = chunks._replace(count=4 * chunks.count)
        chunk_id = F.pmod(F.xxhash64(item_range), F.lit(chunks.count))
        return cls(
            texts.withColumn("chunk", chunk_id), chunks, num_rows, text_bytes or 0
        )

    def consult(
        self,
        shards: Shards,
        build_requests: Callable[[pa.Table], tuple[np.ndarray, Records]],
        handle_requests: Callable[[int, Records], tuple[np.ndarray, Records]],
        finalize: Callable[[pa.Table, Records], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Join the texts' keys against sharded data without creating a Spark row per key.

        ``build_requests`` returns the shard ids and distinct requests for a batch of texts, so a
        key present in every text reaches its shard once per chunk. ``handle_requests`` returns
        which of a shard's requests get a response, along with those responses. ``finalize``
        receives a batch of texts and the responses for its chunk.
        """
        max_bytes = 2 * CHUNK_BYTES.of(self.table)
        chunks = self.chunks

        def split_texts(texts: pa.Table) -> Iterator[pa.Table]:
            return (
                texts[part] for part in slice_by_text_bytes(texts["text"], max_bytes)
            )

        def send_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table, offsets in rebatch_by_group(batches, ["chunk"]):
                for start, end in pairwise(offsets):
                    for shard_ids, requests in map(
                        build_requests, split_texts(table[start:end])
                    ):
                        chunk_ids = np.full(
                            len(shard_ids), table["chunk"][start].as_py()
                        )
                        yield from shards.pack(
                            shard_ids, {**requests, "chunk": chunk_ids}
                        ).to_batches()

        def send_responses(shard: int, requests: Records) -> pa.Table:
            if not requests:
                return empty_packets()
            request_indices, responses = handle_requests(shard, requests)
            return chunks.pack(requests["chunk"][request_indices], responses)

        def receive_responses(texts, packets):
            responses = unpack_packets(packets)
            return pa.concat_tables(
                finalize(part, responses) for part in split_texts(texts)
            )

        response_packets = chunks.deliver(
            shards.reduce(
                self.table.mapInArrow(send_requests, PACKET_SCHEMA), send_responses
            )
        )
        cogrouped = self.table.groupBy("chunk").cogroup(
            response_packets.groupBy("route")
        )
        return cogrouped.applyInArrow(receive_responses, schema)
