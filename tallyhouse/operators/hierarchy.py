"""Depths, roots, cycles and subtree totals of a parent-pointer hierarchy, computed by pointer doubling.

Each node stores a ``jump`` pointer to its ancestor 2^k levels up. Following every pointer once doubles that
distance, so a hierarchy of depth d takes about log2(d) joins with one row per node. The transitive closure,
which grows quadratically with chain length, is never built.

Jump pointers are skewed towards the few nodes near the root. They are always on the left of a left join, the
side that adaptive query execution can split. Node ids must be unique. A node is a root if its parent is null,
unknown or the node itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_safe_lookup
from tallyhouse.operators.rows import append
from tallyhouse.runtime import materialise

# When only finding roots, each iteration follows this many jump pointers using one shuffle of the nodes.
HOPS_PER_STEP = 3


def _with_first_jump(nodes: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    return nodes.withColumns(
        {"node": F.col(id_column), "jump": F.nullif(parent_column, id_column)}
    )


def _join_jump_target(nodes: DataFrame, targets: DataFrame, *columns: str) -> DataFrame:
    """Add an ``above`` struct with the ``jump`` pointer and the given columns of each node's jump target."""
    ancestors = targets.select(
        F.col("node").alias("landing"), F.struct("jump", *columns).alias("above")
    )
    # Nodes without a jump pointer join on their own id to avoid skew on the null key.
    joined_df = skew_safe_lookup(
        nodes.withColumn("landing", F.coalesce("jump", "node")), ancestors, ["landing"]
    )
    return joined_df.withColumn(
        "above", F.when(F.col("jump").isNotNull(), F.col("above"))
    ).drop("landing")


def find_roots(nodes: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    """Add ``top_id`` (the root), ``depth`` and ``looped``. The first two are null for nodes in or below a cycle."""
    # While jump is non-null, top_id and depth refer to the last node on the path before the jump target.
    active_df = _with_first_jump(nodes, id_column, parent_column).selectExpr(
        "*", "node AS top_id", "0L AS depth"
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        all_nodes = append([*resolved_dfs, active_df])
        for _ in range(HOPS_PER_STEP):
            active_df = _join_jump_target(
                active_df, all_nodes, "top_id", "depth"
            ).selectExpr(
                *nodes.columns,
                "node",
                "above.jump",
                "coalesce(above.top_id, top_id) AS top_id",
                "depth + coalesce(above.depth + 1, 0) AS depth",
            )
        step_df = materialise(active_df, "hierarchy")
        active_count, resolved_count = step_df.selectExpr(
            "count(jump)", "count_if(jump IS NULL)"
        ).first()
        # Depths are contiguous, so if no node reaches a root in this iteration, the rest never will.
        if not active_count or not resolved_count:
            break
        resolved_dfs.append(step_df.filter("jump IS NULL"))
        active_df = step_df.filter("jump IS NOT NULL")
    return append([*resolved_dfs, step_df]).selectExpr(
        *nodes.columns,
        "if(jump IS NULL, top_id, null) AS top_id",
        "int(if(jump IS NULL, depth, null)) AS depth",
        "jump IS NOT NULL AS looped",
    )


def _propagate_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run one pointer-doubling step, adding each node's totals to those of its jump target.

    The measures cover a node and its descendants closer than the jump distance. ``lowest`` is the minimum id
    on the path before the jump target. ``reached`` is true if the node was the target of any jump.
    """
    contributions = nodes.filter("jump IS NOT NULL").groupBy(
        F.col("jump").alias("node")
    )
    contributions = contributions.agg(
        F.struct(*[F.sum(name).alias(name) for name in measures]).alias("below")
    )
    return _join_jump_target(
        nodes.join(contributions, "node", "left"), nodes, "lowest"
    ).selectExpr(
        "node",
        "own",
        "above.jump",
        "least(lowest, above.lowest) AS lowest",
        "above.lowest < lowest AS lowered",
        "below IS NOT NULL AS reached",
        *[f"{name} + coalesce(below.{name}, 0) AS {name}" for name in measures],
    )


def _subtree_totals(active_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Repeat pointer doubling until only cycles remain, excluding resolved nodes from later joins.

    In the result, ``jump`` is null unless the node is in or below a cycle, ``reached`` marks cycle members,
    and ``lowest`` is the same for all members of a cycle.
    """
    is_active = F.expr("jump IS NOT NULL OR reached")
    resolved_dfs, previous_reached_count = [], None
    while True:
        step_df = materialise(_propagate_totals(active_df, measures), "hierarchy")
        reached_count, lowered_count = (
            step_df.filter("reached").agg(F.count("*"), F.count_if("lowered")).first()
        )
        # Outside cycles, the set of reached nodes shrinks on every iteration until it is empty.
        if reached_count == 0 or (
            reached_count == previous_reached_count and lowered_count == 0
        ):
            return append([*resolved_dfs, step_df])
        resolved_dfs.append(step_df.filter(~is_active))
        active_df = step_df.filter(is_active)
        previous_reached_count = reached_count


def descendant_totals(
    nodes: DataFrame, id_column: str, parent_column: str, measures: Sequence[str]
) -> DataFrame:
    """Sum the non-null measures over each node's descendants, excluding the node itself.

    The descendants of a cycle member are the rest of the cycle and every node below the cycle.
    """
    initial_df = _with_first_jump(nodes, id_column, parent_column).select(
        "node",
        "jump",
        F.col("node").alias("lowest"),
        *measures,
        F.struct(*measures).alias("own"),
    )
    totals = _subtree_totals(materialise(initial_df, "hierarchy"), measures)
    cycle_members = totals.filter("reached").select("node", "lowest", "own")
    # Pointer doubling traverses cycles repeatedly and overcounts, so recompute their totals. At this point
    # every node in or below a cycle points to one of its members.
    cycle_totals = (
        totals.groupBy(F.col("jump").alias("node"))
        .agg(*[F.sum(f"own.{name}").alias(name) for name in measures])
        .join(cycle_members.drop("own"), "node")
        .groupBy("lowest")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    output_exprs = [
        f"node AS {id_column}",
        *(f"{name} - own.{name} AS {name}" for name in measures),
    ]
    tree_nodes = totals.filter("NOT reached")
    cycle_nodes = skew_safe_lookup(cycle_members, cycle_totals, ["lowest"])
    return append(df.selectExpr(*output_exprs) for df in (tree_nodes, cycle_nodes))
