"""PageRank on a graph given as cliques: rows whose distinct ``members`` are all connected to each other.

Small cliques are expanded into edges. Large cliques are not, because their edge count is quadratic in their size.
Instead, nodes in exactly the same large cliques form a membership group (``circle``), and aggregated contributions
pass between groups. A group receives the total of its largest clique (``home``) and has edges only from neighbouring
groups outside that clique. Each neighbour is therefore counted exactly once, and two overlapping cliques of any size
reduce to three groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.joins import join_lookup
from reelpulse.sources.scratch import Workspace, stage

LARGE_TEAM_THRESHOLD = 64
# Adjacency lists are split into shards of about this many edges to spread high-degree nodes across tasks.
EDGES_PER_SHARD = 2_000
ITERATIONS_PER_STAGE = 5


def page_rank(
    cliques: DataFrame,
    iterations: int,
    damping: float,
    large_clique_size: int = LARGE_TEAM_THRESHOLD,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``degree`` and its ``score`` after a fixed number of iterations."""
    with Workspace() as workspace:
        distinct = (
            cliques.filter(F.size("members") > 1)
            .select(F.sort_array("members").alias("members"))
            .distinct()
        )
        cliques = workspace.stage(
            distinct.withColumns(
                {"team": F.monotonically_increasing_id(), "size": F.size("members")}
            )
        )
        large = cliques.filter(F.col("size") >= large_clique_size)
        small = cliques.filter(F.col("size") < large_clique_size)
        groups = None if large.isEmpty() else _MembershipGroups(large, workspace)
        pairs = small.withColumn("node", F.explode("members")).select(
            "node", F.explode("members").alias("giver")
        )
        edges = pairs.filter("node != giver").distinct()
        edges = workspace.stage(groups.strangers(edges) if groups else edges)

        neighbour_counts = edges.select(
            "node", F.lit(1.0).alias("gift"), F.lit(1).alias("givers")
        )
        if groups:
            neighbour_counts = neighbour_counts.union(
                groups.received(
                    groups.members.select("node", F.lit(1.0).alias("gift")), workspace
                )
            )
        degrees = workspace.stage(
            neighbour_counts.groupBy("node").agg(F.sum("givers").alias("degree"))
        )
        num_shards = F.ceil(F.col("degree") / edges_per_shard)
        adjacency = workspace.stage(
            join_lookup(edges.toDF("taker", "node"), degrees, ["node"], "degree")
            .groupBy("node", F.pmod(F.xxhash64("taker"), num_shards).alias("shard"))
            .agg(F.collect_list("taker").alias("takers"))
        )

        uniform_score = 1 / max(degrees.count(), 1)
        shard_id = F.explode(F.sequence(F.lit(0), num_shards - 1))
        message_cols = [
            F.explode("takers").alias("node"),
            "gift",
            F.lit(1).alias("givers"),
        ]
        next_score = (1 - damping) * uniform_score + damping * F.sum("gift")
        agg_exprs = [F.sum("givers").alias("degree"), next_score.alias("score")]
        scores = checkpoint = degrees.withColumn("score", F.lit(uniform_score))
        for iteration in range(1, iterations + 1):
            contributions = scores.withColumn("gift", F.col("score") / F.col("degree"))
            messages = (
                contributions.withColumn("shard", shard_id)
                .join(adjacency, ["node", "shard"])
                .select(*message_cols)
            )
            with Workspace() as iteration_workspace:
                if groups:
                    messages = messages.union(
                        groups.received(contributions, iteration_workspace)
                    )
                scores = messages.groupBy("node").agg(*agg_exprs)
                # With membership groups, each iteration reads the scores three times and would triple the plan size.
                if (
                    groups
                    or iteration % ITERATIONS_PER_STAGE == 0
                    and iteration < iterations
                ):
                    previous_checkpoint, checkpoint = checkpoint, workspace.stage(
                        scores
                    )
                    workspace.free(previous_checkpoint)
                    scores = checkpoint
        return stage(scores)


class _MembershipGroups:
    """The ``members`` of large cliques, grouped by identical clique membership, and the edges between those groups."""

    def __init__(self, cliques: DataFrame, workspace: Workspace) -> None:
        memberships = cliques.select("team", "size", F.explode("members").alias("node"))
        # The group id is a 128-bit hash of its cliques, which avoids collecting a long list for high-degree nodes.
        group_id = F.struct(
            *[
                F.bit_xor(F.xxhash64("team", F.lit(half))).alias(half)
                for half in ("high", "low")
            ]
        )
        largest_clique = F.max(F.struct("size", "team"))["team"]
        self.members = workspace.stage(
            memberships.groupBy("node").agg(
                group_id.alias("circle"), largest_clique.alias("home")
            )
        )
        self._seats = workspace.stage(
            memberships.join(self.members, "node")
            .select("team", "circle", "home")
            .distinct()
        )

        secondary_cliques = self._seats.filter(F.col("team") != F.col("home"))
        external_groups = (
            secondary_cliques.select("team", "home")
            .distinct()
            .join(self._givers("team"), "team")
            .join(self._givers("home"), ["home", "giving_circle"], "left_anti")
        )
        self._edges = workspace.stage(
            secondary_cliques.join(external_groups, ["team", "home"])
            .select("circle", "giving_circle")
            .distinct()
        )

    def strangers(self, edges: DataFrame) -> DataFrame:
        """Return the edges whose endpoints, ``node`` and ``giver``, have no large clique in common."""
        source_nodes = self.members.select(
            F.col("node").alias("giver"), F.col("circle").alias("giving_circle")
        )
        return (
            edges.join(self.members, "node", "left")
            .join(source_nodes, "giver", "left")
            .join(self._givers("home"), ["home", "giving_circle"], "left_anti")
            .join(self._edges, ["circle", "giving_circle"], "left_anti")
            .select("node", "giver")
        )

    def received(self, contributions: DataFrame, workspace: Workspace) -> DataFrame:
        """Return the sum and count of contributions (``gift``) each member gets from its large-clique neighbours."""
        agg_exprs = F.sum("pool").alias("pool"), F.sum("givers").alias("givers")
        member_contributions = self.members.join(
            contributions.select("node", "gift"), "node"
        )
        group_totals = workspace.stage(
            member_contributions.groupBy("circle").agg(
                F.sum("gift").alias("pool"), F.count("*").alias("givers")
            )
        )
        clique_totals = (
            self._seats.join(group_totals, "circle")
            .groupBy(F.col("team").alias("home"))
            .agg(*agg_exprs)
        )
        primary_messages = self._seats.filter(F.col("team") == F.col("home")).join(
            clique_totals, "home"
        )
        external_messages = self._edges.join(
            group_totals.withColumnRenamed("circle", "giving_circle"), "giving_circle"
        )
        messages = primary_messages.select(*group_totals.columns).union(
            external_messages.select(*group_totals.columns)
        )
        incoming_totals = messages.groupBy("circle").agg(*agg_exprs)
        group_lookup = workspace.stage(
            incoming_totals.join(
                group_totals.select("circle", F.col("givers").alias("size")), "circle"
            )
        )
        member_totals = join_lookup(
            member_contributions, group_lookup, ["circle"], "size"
        )
        return member_totals.select(
            "node", F.col("pool") - F.col("gift"), F.col("givers") - 1
        )

    def _givers(self, clique_alias: str) -> DataFrame:
        return self._seats.select(
            F.col("team").alias(clique_alias), F.col("circle").alias("giving_circle")
        )
