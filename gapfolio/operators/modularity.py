"""Louvain community detection for nodes that share works (Blondel et al., 2008).

Each shared work adds the product of two nodes' masses to their edge weight. Edges are never materialized:
each iteration sums mass per work and community, then derives each node's gain from moving to any adjacent
community. Once the remaining gain is small, the communities are contracted into the nodes of the next level.
The algorithm stops at a level where no move improves modularity. Every step is a join or an integer
aggregation, so the result is independent of the partitioning and the cluster.

Modularity is computed from those sums alone. To limit skew when evaluating moves, the members of a large work
are split into slices that are joined to the work's communities in separate tasks.
"""

from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfolio.operators.relational import (
    join_skewed,
    number_rows,
    zero_if_null,
    spread,
    union_all,
    with_total,
)
from gapfolio.sources.storage import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

# Advance to the next level once the total modularity gain of all remaining moves is at most this.
_CONVERGENCE_TOLERANCE = 0.01
SLICE_MEMBERS = 256


class _MoveEvaluation(NamedTuple):
    """Each node's best move. Scores and gains are modularity scaled by the squared total weight."""

    nodes: DataFrame
    score: int
    open_gain: int
    best_mover: int | None


@dataclass(frozen=True)
class Graph:
    """Materialized non-isolated nodes (``node``, numeric ``id``, degree ``weight``) and their work memberships."""

    nodes: DataFrame
    memberships: DataFrame
    total_weight: int
    has_slices: bool

    @classmethod
    def of(cls, memberships: DataFrame, slice_members: int = SLICE_MEMBERS) -> "Graph":
        """Build a graph from materialized, distinct ``work_id`` and ``node`` rows with a positive integer ``mass``."""
        num_slices = F.ceil(F.count("*") / slice_members).alias("slices")
        works = memberships.groupBy("work_id").agg(
            F.sum("mass").alias("size"), num_slices
        )
        shared_memberships = join_skewed(memberships, works, ["work_id"]).filter(
            F.col("size") > F.col("mass")
        )
        node_stats = shared_memberships.groupBy("node").agg(
            F.sum(F.col("mass") * (F.col("size") - F.col("mass"))).alias("weight"),
            F.max(F.struct("size", "work_id"))["work_id"].alias("largest_work"),
        )
        nodes, (total_weight,) = materialize_with_metrics(
            number_rows(node_stats, ["node"], "id"), zero_if_null(F.sum("weight"))
        )
        indexed = shared_memberships.join(nodes, "node").select(
            "work_id", "slices", "id", "mass"
        )
        graph_memberships, (sliced_row_count,) = materialize_with_metrics(
            indexed, F.count_if(F.col("slices") > 1)
        )
        return cls(nodes, graph_memberships, total_weight, sliced_row_count > 0)

    def modularity(self, assignments: DataFrame) -> float:
        """Compute the modularity of community assignments, given as (node, label) rows.

        A community's internal edge weight on a work is its squared total mass minus its members' squared masses.
        """

        def square(value: Column) -> Column:
            return value.cast("decimal(18)") * value.cast("decimal(18)")

        labelled = self.nodes.join(assignments.toDF("node", "label"), "node")
        internal_weight = square(F.sum("mass")) - F.sum(square(F.col("mass")))
        observed_weights = (
            self.memberships.join(labelled, "id")
            .groupBy("work_id", "label")
            .agg(internal_weight.alias("inside"))
        )
        expected_weights = labelled.groupBy("label").agg(
            square(F.sum("weight")).alias("by_chance")
        )
        totals = (
            union_all([observed_weights, expected_weights])
            .agg(zero_if_null(F.sum("inside")), zero_if_null(F.sum("by_chance")))
            .first()
        )
        return (int(totals[0]) * self.total_weight - int(totals[1])) / max(
            self.total_weight, 1
        ) ** 2

    def communities(self, initial_assignments: DataFrame | None = None) -> DataFrame:
        """Assign a positive ``community`` ID to each non-isolated ``node``.

        The resulting modularity is never lower than that of ``initial_assignments``. By default, nodes with the
        same largest work start in one community. With singleton communities, each member of a very large work
        would have every other member as a candidate move.
        """
        nodes = self._seated(
            self.nodes.select("node", "largest_work")
            if initial_assignments is None
            else initial_assignments
        )
        assignments = self.nodes.select("node", "id")
        memberships = self.memberships.select("*")
        for level in count():
            moved_nodes, has_improved = _run_local_moves(nodes, memberships, self)
            if level and not has_improved:
                release_scratch_tables(moved_nodes, nodes, memberships)
                return assignments.toDF("node", "community")
            stale_tables = assignments, nodes, memberships, moved_nodes
            assignments = materialize(
                join_skewed(assignments, moved_nodes, ["id"]).select(
                    "node", F.col("community").alias("id")
                )
            )
            nodes, memberships = _contract_graph(moved_nodes, memberships)
            release_scratch_tables(*stale_tables)

    def _seated(self, assignments: DataFrame) -> DataFrame:
        labelled = self.nodes.join(assignments.toDF("node", "label"), "node")
        community_ids = labelled.groupBy("label").agg(F.min("id").alias("community"))
        return materialize(
            join_skewed(labelled, community_ids, ["label"]).select(
                "id", "weight", "community"
            )
        )


def _run_local_moves(
    nodes: DataFrame, memberships: DataFrame, graph: Graph
) -> tuple[DataFrame, bool]:
    """Run the local moving phase and return the updated nodes and whether modularity improved.

    Simultaneous moves can cancel each other's gains, so a singleton only joins a higher-weight community
    and other nodes move in one direction along a pseudo-random ordering of the communities. An iteration that
    does not improve modularity is rolled back and retried with fewer nodes, down to only the node with the
    highest gain, whose move is guaranteed to improve it.
    """
    state = _evaluate_moves(nodes, memberships, graph)
    sample_modulus = 1
    has_improved = False
    for iteration in count():
        if state.open_gain <= (
            _CONVERGENCE_TOLERANCE * graph.total_weight**2 if has_improved else 0
        ):
            return state.nodes, has_improved
        source_hash, target_hash = (
            F.xxhash64(F.lit(iteration // 2), name) for name in ("community", "target")
        )
        is_allowed = F.when(F.col("alone"), F.col("upward")).otherwise(
            (source_hash < target_hash) == (iteration % 2 == 0)
        )
        is_sampled = is_allowed & (
            F.xxhash64(F.lit(iteration), "id") % sample_modulus == 0
        )
        should_move = (F.col("gain") > 0) & (
            is_sampled | ((F.col("id") == state.best_mover) & (sample_modulus > 1))
        )
        community = (
            F.when(should_move, F.col("target"))
            .otherwise(F.col("community"))
            .alias("community")
        )
        trial = _evaluate_moves(
            state.nodes.select("id", "weight", community), memberships, graph
        )
        if trial.score > state.score:
            state, trial, sample_modulus, has_improved = (
                trial,
                state,
                max(1, sample_modulus // 2),
                True,
            )
        else:
            sample_modulus *= 4
        release_scratch_tables(trial.nodes)


def _evaluate_moves(
    nodes: DataFrame, memberships: DataFrame, graph: Graph
) -> _MoveEvaluation:
    members = memberships.join(nodes, "id").withColumn(
        "slice_no", F.pmod(F.xxhash64("id"), "slices")
    )
    work_communities = members.groupBy(
        "work_id", "slices", F.col("community").alias("target")
    ).agg(F.sum("mass").alias("team"))
    work_communities = work_communities.withColumn(
        "slice_no", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    if graph.has_slices:
        members, work_communities = (
            spread(df, "work_id", "slice_no").hint("merge")
            for df in (members, work_communities)
        )
    is_own_community = F.col("target") == F.col("community")
    edge_weight = F.col("mass") * (
        F.col("team") - F.when(is_own_community, F.col("mass")).otherwise(0)
    )
    contributions = members.join(work_communities, ["work_id", "slice_no"]).select(
        *nodes.columns, "target", edge_weight.alias("pull")
    )
    candidate_moves = (
        union_all([contributions, nodes.withColumn("target", F.col("community"))])
        .groupBy(*nodes.columns, "target")
        .agg(zero_if_null(F.sum("pull")).alias("pull"))
    )
    community_weights = nodes.groupBy(F.col("community").alias("target")).agg(
        F.sum("weight").alias("size")
    )

    def compute_excess_weight(community_weight: Column) -> Column:
        """Return a node's observed minus expected edge weight to a community, scaled by the total weight."""
        return (
            F.col("pull").cast("decimal(18)") * graph.total_weight
            - F.col("weight").cast("decimal(18)") * community_weight
        )

    best_moves = (
        join_skewed(candidate_moves, community_weights, ["target"])
        .groupBy(*nodes.columns)
        .agg(
            F.max(F.when(is_own_community, compute_excess_weight(F.col("size")))).alias(
                "score"
            ),
            F.max(
                F.when(
                    is_own_community,
                    compute_excess_weight(F.col("size") - F.col("weight")),
                )
            ).alias("stay"),
            F.max(
                F.when(
                    ~is_own_community,
                    F.struct(
                        compute_excess_weight(F.col("size")).alias("excess"),
                        "size",
                        "target",
                    ),
                )
            ).alias("best"),
            F.bool_or(is_own_community & (F.col("size") == F.col("weight"))).alias(
                "alone"
            ),
        )
    )
    is_target_larger = (
        F.array("best.size", "best.target") > F.array("weight", "community")
    ).alias("upward")
    gain = F.greatest(2 * (F.col("best.excess") - F.col("stay")), F.lit(0)).alias(
        "gain"
    )
    evaluated_nodes, (score, remaining_gain, best_node_id) = materialize_with_metrics(
        best_moves.select(
            *nodes.columns, "score", "best.target", gain, "alone", is_target_larger
        ),
        zero_if_null(F.sum("score")),
        zero_if_null(F.sum("gain")),
        F.max(F.struct("gain", "id"))["id"],
    )
    return _MoveEvaluation(
        evaluated_nodes, int(score), int(remaining_gain), best_node_id
    )


def _contract_graph(
    nodes: DataFrame, memberships: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Contract each community into a single node, keeping only works that span multiple communities."""
    communities = nodes.groupBy("community").agg(F.sum("weight").alias("weight"))
    work_communities = (
        memberships.join(nodes, "id")
        .groupBy("work_id", "slices", "community")
        .agg(F.sum("mass").alias("mass"))
    )
    cross_community = with_total(
        work_communities, ["work_id"], F.lit(1), "teams"
    ).filter(F.col("teams") > 1)
    node_id = F.col("community").alias("id")
    contracted_memberships = cross_community.select(
        "work_id", "slices", node_id, "mass"
    )
    return materialize(communities.select(node_id, "weight", "community")), materialize(
        contracted_memberships
    )
