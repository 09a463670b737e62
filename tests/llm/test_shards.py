"""Tests for packet routing when the shard count exceeds the per-chunk fan-out."""

import numpy as np
import pyarrow as pa
import pytest

from blogsieve.llm.shards import PACKET_SCHEMA, Shards, unpack_packets
from tests.support import physical_plan, session_settings

SMALL_SHARDS_CONF = {
    "spark.blogsieve.llm.shardKeys": "500",
    "spark.blogsieve.llm.fanOut": "4",
}


def make_chunk_packets(spark, n_shards: int):
    """Return the shards and packets for 50 chunks, each with values 0-39 for all but the last shard."""
    with session_settings(spark, SMALL_SHARDS_CONF):
        shards = Shards.for_keys(spark.range(0), 500 * n_shards)._replace(
            count=n_shards
        )
    shard_ids, values = np.divmod(np.arange(40 * (n_shards - 1)), 40)
    packets = pa.concat_tables([shards.pack(shard_ids, {"value": values})] * 50)
    return shards, spark.createDataFrame(packets, PACKET_SCHEMA)


def test_routing_hop_bounds_merged_packet_size(spark):
    shards, packets_df = make_chunk_packets(spark, 6)
    delivered = shards.deliver(packets_df.coalesce(1)).toArrow()
    sizes = [
        len(unpack_packets(delivered[i : i + 1])["value"])
        for i in range(len(delivered))
    ]
    assert sum(sizes) == 50 * 40 * 5
    assert max(sizes) < 500 + 40


@pytest.mark.parametrize(("n_shards", "n_shuffles"), [(3, 1), (9, 1), (18, 2)])
def test_smallest_shard_ranges_are_reduced_without_extra_shuffle(
    spark, n_shards, n_shuffles
):
    def sum_values(shard, records):
        return pa.table(
            {"shard": [shard], "total": [int(sum(records.get("value", ())))]}
        )

    shards, packets_df = make_chunk_packets(spark, n_shards)
    totals_df = shards.reduce(packets_df, sum_values, "shard bigint, total bigint")
    assert physical_plan(totals_df).count(") Exchange") == n_shuffles
    assert sorted(totals_df.collect()) == list(
        enumerate([50 * 780] * (n_shards - 1) + [0])
    )
