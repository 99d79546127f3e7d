"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam 2018).

Each shard has many virtual nodes on a hash ring, and a key maps to the next node clockwise. If that
node's shard is full, the key overflows to the following nodes. No shard exceeds its capacity, and
changing the number of shards or rows reassigns few keys.

All keys in an arc (the ring segment before a node) share the same probe sequence. Routing therefore
depends only on the row count per arc, and each row only needs its rank within its arc.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    element_at,
    from_json,
    get,
    length,
    lit,
    pmod,
    to_json,
    when,
    xxhash64,
)

from clickloom.llm.corpus import doc_id, read_table, text_or_empty, row_struct
from clickloom.operators.joins import repeat_rows
from clickloom.operators.ranking import with_cumulative_weight
from clickloom.sources.folders import materialize

SHARDS = 40
VIRTUAL_NODES = 256
RECORD_HEADER_BYTES = 16

# Cap the ring size, because every task holds the ring and its routing table in memory.
MAX_RING_NODES = 1 << 18

# Arcs are split into bands of about this many rows, which can be ranked in separate tasks.
BAND_ROWS = 500_000


class Route(NamedTuple):
    """Maps an arc's rows from `rank` onward to consecutive slots in `shard`, starting at `slot`."""

    rank: int
    shard: int
    slot: int
    hops: int


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Assign each row a `shard`, a contiguous `slot` in it, and its `hops` past full shards.

    Without `slack`, shard row counts differ by at most one. With it, a shard may exceed the mean
    by that fraction, and fewer keys are reassigned. Null is a valid key. Rows that share a key,
    including duplicates, each get their own slot and overflow normally. Existing `shard`, `slot`
    and `hops` columns are overwritten.
    """
    if not 0 < shards * virtual_nodes <= MAX_RING_NODES or slack < 0:
        raise ValueError(
            f"The ring needs 1 to {MAX_RING_NODES} nodes and no negative slack"
        )
    positions, node_shards = _build_hash_ring(df.sparkSession, shards, virtual_nodes)

    # Collapse duplicates into one row with a count before ranking, so they can't overload a task.
    arc_rows = materialize(
        df.select(row_struct(df), xxhash64(key).alias("position"))
        .groupBy("row", "position")
        .agg(F.count("*").alias("copies"))
        .select(
            "row",
            "copies",
            _find_successor_node(col("position"), positions).alias("arc"),
            xxhash64("position", to_json("row")).alias("priority"),
        )
    )
    loads = dict(arc_rows.groupBy("arc").agg(F.sum("copies")).collect())
    routes = route_arcs(
        loads, node_shards, compute_shard_capacities(sum(loads.values()), shards, slack)
    )

    band = pmod("priority", lit(max(loads.values(), default=0) // BAND_ROWS + 1))
    ranked = with_cumulative_weight(
        arc_rows, ["arc"], band, ["priority"], col("copies")
    )
    route_table = _large_literal(
        [[route._asdict() for route in arc_routes] for arc_routes in routes],
        "array<array<struct<rank:bigint, shard:int, slot:bigint, hops:int>>>",
    )
    candidate_routes = F.filter(
        route_table[col("arc")], lambda route: route.rank <= col("rank")
    )
    routed = (
        repeat_rows(ranked, col("copies"))
        .withColumn("rank", col("weight_before") + col("copy_number") - 1)
        .withColumn("route", element_at(candidate_routes, -1))
    )
    output_row = (
        col("row")
        .withField("shard", col("route.shard"))
        .withField("slot", col("route.slot") + col("rank") - col("route.rank"))
        .withField("hops", col("route.hops"))
    )
    return routed.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new Parquet directory, partitioned by `shard` and sorted by `slot`."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def compute_shard_capacities(num_rows: int, shards: int, slack: float) -> list[int]:
    """Return the maximum row count for each shard."""
    if slack:
        return [math.ceil((1 + slack) * num_rows / shards)] * shards
    return [num_rows // shards + (shard < num_rows % shards) for shard in range(shards)]


def route_arcs(
    loads: Mapping[int, int], node_shards: Sequence[int], capacities: Sequence[int]
) -> list[list[Route]]:
    """Build each arc's routes by probing clockwise, one node per step, until all rows are assigned.

    A shard that cannot fit all incoming rows in a step accepts the same fraction from each arc.
    """
    routes: list[list[Route]] = [[] for _ in node_shards]
    shard_loads, pending, hops = [0] * len(capacities), dict(sorted(loads.items())), 0
    while pending:
        arcs_by_shard = defaultdict(list)
        for arc in pending:
            arcs_by_shard[node_shards[(arc + hops) % len(node_shards)]].append(arc)
        for shard, arcs in arcs_by_shard.items():
            incoming = sum(pending[arc] for arc in arcs)
            for arc in arcs:
                accepted = min(
                    pending[arc],
                    (capacities[shard] - shard_loads[shard]) * pending[arc] // incoming,
                )
                if accepted:
                    routes[arc].append(
                        Route(
                            loads[arc] - pending[arc], shard, shard_loads[shard], hops
                        )
                    )
                incoming -= pending[arc]
                pending[arc] -= accepted
                shard_loads[shard] += accepted
        pending, hops = {
            arc: count for arc, count in pending.items() if count
        }, hops + 1
    return routes


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute all documents across 40 shards balanced by row count and return the assignments.

    `law` names the balancing guarantee. `grown_shard` is null because assignment depends on shard
    loads as well as the key, so it cannot be guaranteed.
    """
    content = text_or_empty().cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        doc_id(),
        (length(content).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(records, SHARDS).select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "hops",
    )


def _build_hash_ring(
    spark: SparkSession, shards: int, virtual_nodes: int
) -> tuple[list[int], list[int]]:
    """Return sorted node positions and their shards. Adding shards never moves existing nodes."""
    nodes = spark.range(shards * virtual_nodes, numPartitions=1)
    ring = sorted(
        nodes.selectExpr("xxhash64('node', id)", f"id DIV {virtual_nodes}").collect()
    )
    return [position for position, _ in ring], [shard for _, shard in ring]


def _find_successor_node(position: Column, positions: Sequence[int]) -> Column:
    """Return the index of the first node at or after `position`, using binary search."""
    ring = _large_literal(positions, "array<bigint>")
    steps = lit([1 << bit for bit in reversed(range(len(positions).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        is_before_position = get(ring, index + step - 1) < position
        return when(is_before_position, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance) % len(positions)


def _large_literal(value: Sequence, data_type: str) -> Column:
    """Build a large literal from JSON, which Spark parses once during query planning."""
    return from_json(lit(json.dumps(value)), data_type)
