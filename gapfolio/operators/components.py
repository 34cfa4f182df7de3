"""Connected components by iterative graph contraction.

Each pass partitions the edges into fixed-size blocks, spreading a high-degree node's edges across tasks.
Each task finds its block's local components, every node takes its lowest-hash leader across all blocks, and
the edges are rewritten between leaders. The hash is reseeded on every pass, which shrinks the graph
by a constant factor regardless of topology, so long chains take a logarithmic number of passes.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfolio.operators.relational import join_skewed
from gapfolio.sources.storage import (
    materialize,
    materialize_with_count,
    release_scratch_tables,
)

BLOCK_EDGES = 250_000


def build_star_edges(memberships: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Build an edge from each group's minimum ``node`` to every node in the group, avoiding all-pairs edges."""
    centres = memberships.groupBy(*group_keys).agg(F.min("node").alias("src"))
    return join_skewed(memberships, centres, group_keys).select(
        "src", F.col("node").alias("dst")
    )


def with_component(
    nodes: DataFrame, edges: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Add ``component``, an arbitrary ``node`` that identifies each connected component of the ``src``-``dst`` graph."""
    leaders = _find_component_roots(edges, block_edges, depth=0)
    return nodes.join(leaders, "node", "left").select(
        *nodes.columns, F.coalesce("leader", "node").alias("component")
    )


def _find_component_roots(edges: DataFrame, block_edges: int, depth: int) -> DataFrame:
    """Return the component root, as ``leader``, of every ``node`` that has an edge to another node."""
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    edges, edge_count = materialize_with_count(
        edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()
    )
    num_blocks = max(1, math.ceil(edge_count / block_edges))
    node_type = edges.schema["src"].dataType.simpleString()
    partitioned = (
        edges.repartitionByRange(num_blocks, "src", "dst")
        if num_blocks > 1
        else edges.coalesce(1)
    )
    hashed = partitioned.withColumns(
        {
            f"{endpoint}_lot": F.xxhash64(F.lit(depth), endpoint)
            for endpoint in ("src", "dst")
        }
    )
    local_leaders = hashed.mapInArrow(
        _merge_block, f"node {node_type}, leader {node_type}, lot BIGINT"
    )
    leaders = materialize(
        local_leaders.groupBy("node").agg(F.min_by("leader", "lot").alias("leader"))
    )
    if num_blocks == 1:
        release_scratch_tables(edges)
        return leaders

    contracted = edges.join(leaders.toDF("src", "new_src"), "src").join(
        leaders.toDF("dst", "new_dst"), "dst"
    )
    contracted_roots = _find_component_roots(
        contracted.select("new_src", "new_dst").toDF("src", "dst"),
        block_edges,
        depth + 1,
    )
    merged = leaders.join(contracted_roots.toDF("leader", "final"), "leader", "left")
    roots = materialize(
        merged.select("node", F.coalesce("final", "leader").alias("leader"))
    )
    release_scratch_tables(edges, leaders, contracted_roots)
    return roots


def _merge_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a block to the node with the lowest hash (``lot``) in its local component."""
    if not (batch_list := list(batches)):
        return
    block = pa.Table.from_batches(batch_list)
    endpoints = pa.concat_arrays(
        block["src"].chunks + block["dst"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate(
        [block["src_lot"].to_numpy(), block["dst_lot"].to_numpy()]
    )

    hash_order = np.argsort(hashes)
    src, dst = np.split(np.argsort(hash_order)[codes], 2)
    root = np.arange(len(hash_order))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]

    leader = hash_order[root]
    nodes = endpoints.dictionary
    yield pa.record_batch(
        {
            "node": nodes.take(hash_order),
            "leader": nodes.take(leader),
            "lot": hashes[leader],
        }
    )
