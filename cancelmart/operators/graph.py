"""Join-based graph algorithms. Each runs to convergence in a logarithmic number of iterations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from cancelmart.operators.joins import join_on
from cancelmart.storage import Scratch, materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each node, given one (`node`, `parent`) edge per node.

    Returns `node`, `root` and `depth` per edge; the last two are null if the path enters a cycle.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor.
    While any unresolved node has a root, every iteration resolves at least one, so once an
    iteration makes no progress, all remaining paths lead into cycles.
    """
    walks = start_walks(edges)
    with Scratch(edges.sparkSession) as scratch:
        previous_count = None
        while True:
            walks = scratch.save(double_walks(walks))
            unresolved_count = walks.filter(~col("arrived")).count()
            if unresolved_count in (0, previous_count):
                break
            previous_count = unresolved_count
        return materialize(
            walks.select(
                "node",
                when(col("arrived"), col("ancestor")).alias("root"),
                when(col("arrived"), col("depth")).alias("depth"),
            )
        )


def start_walks(edges: DataFrame) -> DataFrame:
    """Initialize a walk from each `node` to its parent (`ancestor`), with `depth` 1.

    `arrived` marks walks that are known to end at a root, and starts as false.
    """
    return edges.select(
        "node",
        col("parent").alias("ancestor"),
        lit(1).cast("bigint").alias("depth"),
        lit(False).alias("arrived"),
    )


def double_walks(walks: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, extending each unfinished walk with its ancestor's walk."""
    ancestor_walks = walks.select(
        col("node").alias("ancestor"),
        struct("ancestor", "depth", "arrived").alias("onward"),
    )
    doubled = join_on(
        walks.filter(~col("arrived")), ancestor_walks, ["ancestor"], "left"
    ).select(
        "node",
        coalesce("onward.ancestor", "ancestor").alias("ancestor"),
        (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
        coalesce("onward.arrived", lit(True)).alias("arrived"),
    )
    return doubled.unionByName(walks.filter("arrived"))


def find_cycle_leaders(edges: DataFrame) -> DataFrame:
    """Return the minimum `node` of each cycle, given one (`node`, `parent`) edge per node.

    Each iteration doubles the walks, tracks the minimum node visited and drops walks that reach a
    root. At convergence, the leaders are the nodes that equal the minimum of their own walk.
    """
    walks = edges.select(
        "node", col("parent").alias("ancestor"), col("parent").alias("least")
    )
    with Scratch(edges.sparkSession) as scratch:
        while True:
            joined = join_on(
                walks, walks.toDF("ancestor", "onward", "later"), ["ancestor"], "left"
            )
            joined = scratch.save(joined)
            walks = joined.filter(col("onward").isNotNull()).select(
                "node",
                col("onward").alias("ancestor"),
                least("least", "later").alias("least"),
            )
            if joined.filter(
                col("onward").isNull() | (col("later") < col("least"))
            ).isEmpty():
                return materialize(
                    walks.filter(col("node") == col("least")).select("node")
                )


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest `distance` for each (`start`, `end`) pair connected by one or more edges.

    Each iteration self-joins the known paths, doubling the number of edges they can span.
    """
    with Scratch(edges.sparkSession) as scratch:
        paths, previous_state = scratch.save(
            edges.select("start", "end", "distance")
        ), (0, None)
        while (
            state := tuple(paths.agg(count("*"), F.sum("distance")).first())
        ) != previous_state:
            halves = paths.toDF("start", "via", "first"), paths.toDF(
                "via", "end", "second"
            )
            extended = join_on(*halves, ["via"]).selectExpr(
                "start", "end", "first + second"
            )
            grouped = paths.union(extended).groupBy("start", "end")
            paths, previous_state = (
                scratch.save(grouped.agg(F.min("distance").alias("distance"))),
                state,
            )
        return materialize(paths)


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected (`node`, `other`) edges, ignoring self-loops.

    Each `node` is labeled with a `component`: an arbitrary representative shared by all members.

    Each iteration merges every node into a nearby node with a low hash and contracts the edges
    accordingly. The graph shrinks by a constant factor in expectation, so the total cost is a small
    multiple of the first iteration's (based on Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    with Scratch(edges.sparkSession) as scratch:
        merges = []
        edges = scratch.save(_symmetrize_edges(edges))
        while not merges or not edges.isEmpty():
            merges.append(scratch.save(_find_merge_targets(edges, seed=len(merges))))
            edges = scratch.save(_symmetrize_edges(_contract_edges(edges, merges[-1])))

        labels = merges.pop()
        for merge_targets in reversed(merges):
            final_labels = labels.toDF("component", "final")
            labels = join_on(merge_targets, final_labels, ["component"], "left").select(
                "node", coalesce("final", "component").alias("component")
            )
        return materialize(labels)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "other")
    backward = struct(col("other").alias("node"), col("node").alias("other"))
    without_self_loops = edges.filter(col("node") != col("other"))
    return without_self_loops.select(inline(array(forward, backward))).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Choose the `component` that each node merges into.

    The target is the node's min-hash neighbour or that neighbour's own, whichever hashes lower.
    Looking two hops ahead contracts a star in one iteration, regardless of its center's hash.
    """

    def hash_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("id")
        )

    # Spark would add this filter to one side of the join only, and then shuffle the edges twice.
    edges = edges.filter(col("node").isNotNull())
    min_neighbours = edges.groupBy("node").agg(
        F.min(hash_sort_key("other"))["id"].alias("near")
    )
    two_hop = join_on(min_neighbours, min_neighbours.toDF("near", "far"), ["near"])
    return two_hop.select(
        "node",
        least(hash_sort_key("near"), hash_sort_key("far"))["id"].alias("component"),
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    for endpoint in ("node", "other"):
        edges = join_on(edges, targets.toDF(endpoint, f"new_{endpoint}"), [endpoint])
    return edges.select("new_node", "new_other").toDF("node", "other")
