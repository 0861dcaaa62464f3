"""Iterative graph algorithms on an edge table with ``source``, ``target`` and ``weight`` columns.

Each iteration is a join and an aggregation. State is checkpointed to shared storage every few iterations,
which truncates the lineage and limits recomputation after an executor failure.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    when,
)

from starmill.operators.joins import broadcast_if_small
from starmill.operators.shaping import with_constants
from starmill.sources.parquet import create_literal_df
from starmill.sources.scratch import materialize

_MAX_STEPS_PER_CHECKPOINT = 20
_INITIAL_PATH_STEPS = 4
_JUMPS_PER_CHECKPOINT = 4


def get_distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` that is the source or target of an edge."""
    return edges.select(explode(array("source", "target")).alias("node")).distinct()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``: its stationary probability under a random walk.

    With probability ``damping`` the walk follows an edge, chosen by weight. Otherwise, and always at a
    dangling node, it teleports to a random node. Iteration stops once no score has a relative change above
    ``tolerance`` over twenty steps.
    """
    edges = materialize(edges)
    outflows = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    score, outflow = col("score"), col("outflow")
    state = materialize(
        with_constants(
            get_distinct_nodes(edges).join(outflows, "node", "left"),
            score=1.0,
            before=0.0,
        )
    )
    transitions = edges.join(state, col("source") == col("node")).select(
        "node", "target", (damping * col("weight") / outflow).alias("share")
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = state.select(
        "node", col("node").alias("target"), lit(0.0).alias("share")
    )
    links = broadcast_if_small(materialize(transitions.unionByName(self_loops)))
    target = col("target").alias("node")
    inflow = (F.sum(score * col("share")) + (1 - damping)).alias("score")

    while True:
        num_nodes, total_mass, dangling_mass, max_change = state.agg(
            count("*"),
            F.sum(score),
            F.sum(when(outflow.isNull(), score).otherwise(0)),
            F.max(F.abs(1 - col("before") / score)),
        ).first()
        if not num_nodes or max_change <= tolerance:
            return state.select("node", (score / lit(total_mass)).alias("score"))
        # Rescale so that teleportation adds 1 - damping to each node, avoiding a global sum per iteration.
        scale = (
            num_nodes
            * (1 - damping)
            / ((1 - damping) * total_mass + damping * dangling_mass)
        )
        scores = start_scores = state.select(
            "node", outflow, (score * scale).alias("score")
        )
        for _ in range(_MAX_STEPS_PER_CHECKPOINT):
            scores = scores.join(links, "node").groupBy(target).agg(inflow)
        state = materialize(
            scores.join(start_scores.withColumnRenamed("score", "before"), "node")
        )


def shortest_paths(edges: DataFrame, origins: list[int]) -> DataFrame:
    """Find the minimum ``cost`` from each ``origin`` to every other reachable ``node``.

    Ties are broken by the fewest ``hops``. Weights must be non-negative integers. Only paths that improved
    in one iteration are extended in the next.
    """
    edges = materialize(edges)
    out_edges = edges.select(
        col("source").alias("node"), "target", "weight", lit(True).alias("moves")
    )
    # Zero-cost self-loops carry the known paths forward in the same join.
    self_loops = get_distinct_nodes(edges).select(
        "node",
        col("node").alias("target"),
        lit(0).alias("weight"),
        lit(False).alias("moves"),
    )
    links = broadcast_if_small(materialize(out_edges.unionByName(self_loops)))
    paths = create_literal_df(
        edges.sparkSession,
        [(origin, origin, 0, 0, True) for origin in origins],
        "origin int, node int, cost long, hops int, improved boolean",
    )
    extended_path = struct(
        (col("cost") + col("weight")).alias("cost"),
        (col("hops") + col("moves").cast("int")).alias("hops"),
        col("moves").alias("improved"),
    )
    is_candidate = col("improved") | ~col("moves")
    target = col("target").alias("node")
    steps = _INITIAL_PATH_STEPS
    while not paths.filter("improved").isEmpty():
        for _ in range(steps):
            candidates = paths.join(links, "node").filter(is_candidate)
            best_paths = candidates.groupBy("origin", target).agg(
                F.min(extended_path).alias("path")
            )
            paths = best_paths.select("origin", "node", "path.*")
        # Most graphs converge quickly. Those that don't are likely to be deep, so widen the checkpoint interval.
        paths = materialize(paths)
        steps = min(2 * steps, _MAX_STEPS_PER_CHECKPOINT)
    return paths.filter(col("origin") != col("node")).drop("improved")


def find_connected_components(successors: DataFrame) -> DataFrame:
    """Find the connected components of a graph in which each ``node`` has one nullable ``successor``.

    Returns each ``node`` with its ``component``, identified by its smallest node, and the component's ``size``.

    Every component leads into a single cycle. Pointer jumping advances each node to that cycle in a
    logarithmic number of steps, even on long chains, while tracking the cycle's smallest node.
    """
    state = materialize(
        successors.select(
            "node",
            coalesce("successor", "node").alias("ahead"),
            col("node").alias("lowest"),
        )
    )
    num_nodes, hops_covered = state.count(), 1
    while hops_covered < num_nodes:
        jumps = state.toDF("ahead", "further", "lowest_further")
        for _ in range(_JUMPS_PER_CHECKPOINT):
            state = state.join(jumps, "ahead").select(
                "node",
                col("further").alias("ahead"),
                least("lowest", "lowest_further").alias("lowest"),
            )
        state = materialize(state)
        hops_covered = hops_covered * (1 + _JUMPS_PER_CHECKPOINT)
    cycles = state.select(col("node").alias("ahead"), col("lowest").alias("cycle"))
    members = state.join(cycles, "ahead").select("node", "cycle")
    components = members.groupBy("cycle").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return members.join(components, "cycle").drop("cycle")
