"""Community detection by local search on modularity, applying multiple moves per iteration.

Modularity is the sum over communities of ``inside / m - resolution * (volume / 2m)^2``. Here ``m`` is the total
edge weight, ``inside`` the community's internal edge weight, and ``volume`` the sum of its nodes' degrees.

In each iteration, every node proposes its best move and every community its best merge. Applying all proposals
at once could oscillate, so only a non-conflicting subset is accepted. That subset always includes the
highest-priority proposal and gains at least as much as that proposal alone, which guarantees termination.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    create_map,
    explode,
    first,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    log2,
    struct,
    when,
    xxhash64,
)

from starmill.sources.scratch import materialize


def find_communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 1e-4
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``community``, labelled by the community's smallest node id.

    Edges are treated as undirected and self-loops are dropped. In the result, neither moving one node nor merging
    two communities would increase modularity by more than ``tolerance``.
    """
    both_directions = explode(create_map("source", "target", "target", "source")).alias(
        "node", "neighbour"
    )
    adjacency = materialize(
        edges.filter(col("source") != col("target"))
        .select(both_directions, "weight")
        .groupBy("node", "neighbour")
        .agg(F.sum("weight").alias("weight"))
    )
    degrees = adjacency.groupBy("node").agg(F.sum("weight").alias("degree"))
    members = materialize(
        degrees.withColumns(
            {"community": col("node").cast("long"), "volume": col("degree")}
        )
    )
    total_weight = (members.agg(F.sum("degree")).first()[0] or 2) / 2
    # Gains are in units of edge weight. Merging volumes a and b reduces the gain by a * b * penalty.
    penalty = resolution / (2 * total_weight)

    for step in count(1):
        proposals = _propose_moves(adjacency, members, penalty, step).filter(
            col("gain") >= tolerance * total_weight
        )
        accepted_moves = materialize(_select_compatible_moves(proposals, penalty))
        if accepted_moves.isEmpty():
            break
        members = materialize(_apply_moves(members, accepted_moves))

    labels = members.groupBy("community").agg(F.min("node").alias("name"))
    return members.join(labels, "community").select(
        "node", "degree", col("name").alias("community")
    )


def _propose_moves(
    adjacency: DataFrame, members: DataFrame, penalty: float, step: int
) -> DataFrame:
    """Return the best ``destination`` for each ``node``, or for the whole ``home`` community where ``node`` is null."""
    neighbours = members.select("node", "community", "volume").toDF(
        "neighbour", "destination", "volume_there"
    )
    edges = adjacency.join(members.withColumnRenamed("community", "home"), "node").join(
        neighbours, "neighbour"
    )
    node = col("node")
    degree = col("degree")
    volume = col("volume")
    # Only the smaller of two communities proposes their merge, and a singleton proposes only a node move.
    may_merge = (volume > degree) & (
        array("volume", "home") < array("volume_there", "destination")
    )
    candidates = array(
        struct(node, degree), struct(lit(None).alias("node"), volume.alias("degree"))
    )
    candidate_cols = ["home", "volume", "node", "degree"]
    weights = (
        edges.withColumn("may_merge", may_merge)
        .select(
            "home",
            volume,
            "destination",
            "volume_there",
            "weight",
            "may_merge",
            inline(candidates),
        )
        .filter(node.isNotNull() | col("may_merge"))
        .groupBy(*candidate_cols, "destination", "volume_there")
        .agg(F.sum("weight").alias("weight"))
    )

    is_internal = col("destination") == col("home")
    insertion_gain = col("weight") - penalty * degree * col("volume_there")
    best_external = F.max(
        when(~is_internal, struct(insertion_gain.alias("pull"), "destination"))
    )
    new_singleton = struct(
        lit(0.0).alias("pull"), xxhash64(node, lit(step)).alias("destination")
    )
    removal_cost = F.sum(
        when(is_internal, col("weight")).otherwise(0)
    ) - penalty * degree * (volume - degree)
    return (
        weights.groupBy(*candidate_cols)
        .agg(
            greatest(best_external, new_singleton).alias("best"),
            removal_cost.alias("hold"),
        )
        .select(
            "home",
            node,
            degree,
            "best.destination",
            (col("best.pull") - col("hold")).alias("gain"),
        )
    )


def _select_compatible_moves(proposals: DataFrame, penalty: float) -> DataFrame:
    """Select the proposals that can be applied together without cancelling each other's gain.

    A community's highest-priority proposal sets its only role: losing nodes, receiving nodes or merging into
    another. This stops a node from moving towards a neighbour that is itself leaving. A proposal's gain must also
    stay positive after the higher-priority moves in both its source and destination communities.

    A gain is at most ``1 + resolution`` times the degree being moved, so the tolerance bounds the number of
    proposals, and therefore the window partition sizes, regardless of graph size.
    """
    source_role = when(isnull("node"), "dissolves").otherwise("gives")
    endpoints = explode(
        create_map(source_role, "home", lit("takes"), "destination")
    ).alias("role", "community")
    # Order similar gains by hash. Ordered strictly by gain, a chain of proposals would advance one edge per iteration.
    priority = [
        floor(log2("gain")).desc(),
        xxhash64(*proposals.columns),
        "home",
        "node",
    ]
    priority_window = Window.partitionBy("community").orderBy(*priority)
    running_window = priority_window.rowsBetween(Window.unboundedPreceding, 0)
    moved_volume = when(col("fits"), col("degree")).otherwise(0)
    return (
        proposals.select("*", endpoints)
        .withColumn("fits", col("role") == first("role").over(running_window))
        .withColumn(
            "moved_before", F.sum(moved_volume).over(running_window) - moved_volume
        )
        .groupBy(*proposals.columns)
        .agg(
            bool_and("fits").alias("fits"), F.sum("moved_before").alias("moved_before")
        )
        .filter(
            col("fits") & (col("gain") > penalty * col("degree") * col("moved_before"))
        )
        .select("home", "node", "destination")
    )


def _apply_moves(members: DataFrame, accepted_moves: DataFrame) -> DataFrame:
    node_moves = accepted_moves.select("node", col("destination").alias("moves_to"))
    merges = (
        accepted_moves.filter(isnull("node"))
        .select("home", "destination")
        .toDF("community", "merges_into")
    )
    updated = (
        members.join(node_moves, "node", "left")
        .join(merges, "community", "left")
        .select(
            "node",
            "degree",
            coalesce("moves_to", "merges_into", "community").alias("community"),
        )
    )
    return updated.join(
        updated.groupBy("community").agg(F.sum("degree").alias("volume")), "community"
    )
