"""Totals over all descendants in a hierarchy that may have cycles and multi-parent nodes.

Listing every node's ancestors would be quadratic in the length of a chain. Instead, the parent
edges of *forks* (multi-parent nodes, plus one node of each remaining cycle) are handled separately.
The other edges form a forest, whose totals propagate upward in a logarithmic number of iterations
with one row per node. Only forks are paired with their ancestors, and each fork contributes its
tree's totals once per ancestor.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from cancelmart.operators.graph import (
    double_walks,
    find_cycle_leaders,
    find_shortest_paths,
    start_walks,
)
from cancelmart.operators.joins import semi_join, join_on, union_all
from cancelmart.storage import Scratch, materialize


def roll_up(edges: DataFrame, leaves: DataFrame) -> DataFrame:
    """Aggregate the distinct (`node`, `weight`) leaves under each node of (`node`, `parent`) edges.

    Returns `node`, the number of `leaves`, their total `weight`, and `depth`, the shortest-path
    distance to the farthest leaf. A leaf counts toward its own totals and must not be a parent.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.save(edges.distinct())
        parents = edges.groupBy("node").agg(count("*"), F.min("parent"))
        parents = parents.toDF("node", "n", "parent")
        single_parent = scratch.save(parents.filter(col("n") == 1).drop("n"))
        forest = scratch.save(
            single_parent.join(find_cycle_leaders(single_parent), "node", "left_anti")
        )
        fork_edges = join_on(edges, forest.select("node"), ["node"], "left_anti")

        propagated, walks = _propagate_to_ancestors(forest, leaves, fork_edges, scratch)
        subtree_totals = propagated.filter(col("fork").isNull()).select(
            "node", "leaves", "weight", "farthest.*"
        )
        subtree_totals = scratch.save(_with_root_and_level(subtree_totals, walks))
        direct_paths = propagated.filter(col("fork").isNotNull()).select(
            "fork", "node", "nearest"
        )
        fork_paths = _with_root_and_level(_compute_fork_distances(direct_paths), walks)
        contributions = subtree_totals.unionByName(
            _compute_fork_contributions(subtree_totals, fork_paths),
            allowMissingColumns=True,
        )
        return materialize(
            contributions.groupBy("node").agg(
                *_sum_aggregates(), F.max("depth").alias("depth")
            )
        )


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("leaves", "weight")]


def _propagate_to_ancestors(
    forest: DataFrame, leaves: DataFrame, fork_edges: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Propagate leaf totals and the distance from each `fork` to all ancestors in the forest.

    After k iterations, a node has aggregated all descendants fewer than 2^k levels below it, and
    sends the result exactly 2^k levels up. Also returns the finished walks, which end at the roots.
    """
    zero, one = (lit(number).cast("bigint") for number in (0, 1))
    farthest = struct(zero.alias("depth"), col("node").alias("deepest"))
    state = leaves.withColumns({"leaves": one, "farthest": farthest}).unionByName(
        fork_edges.toDF("fork", "node").withColumn("nearest", one),
        allowMissingColumns=True,
    )
    state = scratch.save(state)
    walks = start_walks(forest)
    stride = 1
    while not (jumps := walks.filter(col("depth") == stride)).isEmpty():
        next_farthest = col("farthest").withField(
            "depth", col("farthest.depth") + stride
        )
        messages = join_on(state, jumps, ["node"]).withColumns(
            {
                "node": col("ancestor"),
                "farthest": next_farthest,
                "nearest": col("nearest") + stride,
            }
        )
        state = scratch.save(
            state.unionByName(messages.select(*state.columns))
            .groupBy("node", "fork")
            .agg(
                *_sum_aggregates(),
                F.max("farthest").alias("farthest"),
                F.min("nearest").alias("nearest"),
            )
        )
        walks = scratch.save(double_walks(walks))
        stride = 2 * stride
    return state, walks


def _with_root_and_level(df: DataFrame, walks: DataFrame) -> DataFrame:
    """Add the `root` of each `node`'s tree and the node's `level` below that root."""
    node_roots = walks.select("node", "ancestor", "depth").toDF("node", "root", "level")
    return join_on(df, node_roots, ["node"], "left").withColumns(
        {"root": coalesce("root", "node"), "level": coalesce("level", lit(0))}
    )


def _compute_fork_distances(direct_paths: DataFrame) -> DataFrame:
    """Compute the shortest `fork`-to-`node` distances from paths that cross no other fork."""
    direct_paths = direct_paths.toDF("start", "end", "distance")
    fork_to_fork = find_shortest_paths(
        semi_join(direct_paths, direct_paths.select(col("start").alias("end")), ["end"])
    )
    indirect_paths = join_on(
        fork_to_fork.select(
            "start", col("end").alias("via"), col("distance").alias("before")
        ),
        direct_paths.withColumnRenamed("start", "via"),
        ["via"],
    ).select("start", "end", (col("before") + col("distance")).alias("distance"))
    shortest = (
        union_all([direct_paths, indirect_paths])
        .groupBy("start", "end")
        .agg(F.min("distance"))
    )
    return shortest.toDF("fork", "node", "distance")


def _compute_fork_contributions(
    subtree_totals: DataFrame, fork_paths: DataFrame
) -> DataFrame:
    """Compute the totals that each fork's tree contributes to the nodes reachable from the fork.

    In a cycle, a fork reaches nodes in its own tree. To avoid double counting, it contributes only
    the leaves outside each such node's subtree.
    """
    totals = struct("leaves", "weight", "depth", "deepest")
    trees = subtree_totals.filter(col("level") == 0).select(
        "root", totals.alias("tree")
    )
    fork_paths = join_on(fork_paths, trees.withColumnRenamed("root", "fork"), ["fork"])
    is_same_tree = col("root") == col("fork")
    cross_tree = fork_paths.filter(~is_same_tree).select(
        "node", "tree.leaves", "tree.weight", expr("tree.depth + distance AS depth")
    )
    trees_in_cycles = semi_join(trees, fork_paths.filter(is_same_tree), ["root"])
    remaining_totals = _totals_excluding_subtree(
        join_on(subtree_totals, trees_in_cycles, ["root"])
    )
    same_tree = join_on(
        fork_paths.filter(is_same_tree), remaining_totals, ["node"], "left"
    ).select(
        "node",
        "distance",
        coalesce("rest", col("tree").dropFields("deepest")).alias("rest"),
    )
    return cross_tree.unionByName(
        same_tree.selectExpr(
            "node", "rest.leaves", "rest.weight", "rest.depth + distance AS depth"
        )
    )


def _totals_excluding_subtree(nodes: DataFrame) -> DataFrame:
    """Compute each `node`'s `tree` totals excluding its subtree, with depth measured from the root.

    The depth equals the tree's depth unless the node is on the path from the deepest leaf to the
    root. In that case it is the maximum depth of the branches that leave the path above the node.
    """
    on_deepest_path = col("deepest") == col("tree.deepest")
    branch_depth = F.max(when(~on_deepest_path, col("depth") + col("level")))
    running_max_depth = F.max("branch").over(
        Window.partitionBy("root").orderBy("level")
    )
    levels = (
        nodes.groupBy("root", "level")
        .agg(branch_depth.alias("branch"))
        .withColumn("above", running_max_depth)
    )
    remaining_totals = struct(
        *(
            (col(f"tree.{name}") - col(name)).alias(name)
            for name in ("leaves", "weight")
        ),
        when(on_deepest_path, col("above")).otherwise(col("tree.depth")).alias("depth"),
    )
    return join_on(nodes, levels, ["root", "level"]).select(
        "node", remaining_totals.alias("rest")
    )
