"""Tests for the generic operators against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby
from math import ceil

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cancelmart.operators import graph, ordered
from cancelmart.operators.allocation import allocate
from cancelmart.operators.diff import union_versions, find_changed_keys
from cancelmart.operators.joins import (
    FILTER_WORDS_SETTING,
    KeyBloomFilter,
    join_on,
    with_group_totals,
)
from cancelmart.operators.percentiles import exact_percentiles
from cancelmart.operators.rollup import roll_up
from cancelmart.storage import Scratch
from tests.support import ALWAYS_SKEWED, settings, values


@pytest.fixture
def frame(spark):
    def create_df(rows, schema):
        with settings(spark, {"spark.sql.execution.arrow.pyspark.enabled": "true"}):
            return spark.createDataFrame(pd.DataFrame(list(rows), dtype=object), schema)

    return create_df


@pytest.fixture(params=[{}, ALWAYS_SKEWED], ids=["whole groups", "sliced groups"])
def either_way(request, spark):
    with settings(spark, request.param):
        yield


def shortest_distances(adjacency, start):
    """Return the BFS distance from `start` to each node reachable by at least one edge."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            other for node in frontier for other in adjacency[node]
        } - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return distances


def test_find_roots_handles_long_chains_and_cycles(frame):
    chain = [(node, node - 1) for node in range(1, 70)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    result = graph.find_roots(frame(chain + cycles, "node int, parent int"))
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycles
    ]
    assert values(result, "node", "root", "depth") == expected


def test_roll_up_counts_each_leaf_once_at_min_depth_with_cycles_and_multiple_parents(
    frame,
):
    rng = random.Random(1)
    parents = defaultdict(set)
    weights = {}
    for start in range(0, 3000, 30):
        inner_nodes = range(start, start + rng.randint(1, 20))
        for node in inner_nodes:
            parents[node].update(
                rng.choices(inner_nodes, k=rng.choice([0, 1, 1, 1, 1, 1, 1, 2]))
            )
        for leaf in range(start + 20, start + rng.randint(21, 30)):
            parents[leaf].update(rng.choices(inner_nodes, k=rng.choice([1, 1, 1, 2])))
            weights[leaf] = rng.randrange(5)
    leaf_depths = defaultdict(dict)
    for leaf in weights:
        for node, depth in (shortest_distances(parents, leaf) | {leaf: 0}).items():
            leaf_depths[node][leaf] = depth

    edges = [(node, parent) for node in parents for parent in parents[node]] * 2
    leaves = frame(weights.items(), "node int, weight int")
    result = roll_up(frame(edges, "node int, parent int"), leaves)
    assert values(result, "node", "leaves", "weight", "depth") == [
        (node, len(depths), sum(map(weights.get, depths)), max(depths.values()))
        for node, depths in sorted(leaf_depths.items())
    ]


def test_roll_up_uses_linear_space_for_long_chains_and_cycles(spark, monkeypatch):
    chain_len = 20_000
    cycle_len = 3000
    row_counts = []
    original_save = Scratch.save

    def save_and_count_rows(scratch, df):
        saved = original_save(scratch, df)
        row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in saved.inputFiles())
        )
        return saved

    monkeypatch.setattr(Scratch, "save", save_and_count_rows)
    nodes = spark.range(-cycle_len, chain_len)
    edges = nodes.selectExpr(
        "id AS node", f"if(id = -1, {-cycle_len}, id + 1) AS parent"
    )
    leaves = nodes.selectExpr("id + 100000 AS node", "id AS parent")
    result = roll_up(edges.union(leaves), leaves.selectExpr("node", "2 AS weight"))
    assert values(
        result.where(f"node <= {chain_len}"), "node", "leaves", "weight", "depth"
    ) == [
        *((node, cycle_len, 2 * cycle_len, cycle_len) for node in range(-cycle_len, 0)),
        *((node, node + 1, 2 * node + 2, node + 1) for node in range(chain_len)),
        (chain_len, chain_len, 2 * chain_len, chain_len + 1),
    ]
    assert max(row_counts) < 3 * (chain_len + cycle_len)


def test_connected_components_of_chain_star_and_random_edges(frame):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(200)] + [
        (300, node) for node in range(301, 400)
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    edges += [(900, 900)]
    adjacency = defaultdict(set)
    for node, other in edges:
        if node != other:
            adjacency[node].add(other)
            adjacency[other].add(node)

    result = graph.connected_components(frame(edges, "node int, other int"))
    members = defaultdict(list)
    for node, component in result.collect():
        members[component].append(node)
    expected = {
        tuple(sorted(shortest_distances(adjacency, node))) for node in list(adjacency)
    }
    assert {tuple(sorted(nodes)) for nodes in members.values()} == expected


def test_ordered_group_scans_match_reference(frame, either_way):
    rng = random.Random(3)
    keys = [None] * 60 + ["hot"] * 200 + ["one"] + ["small"] * 5
    rows = [(key, pos, rng.choice([None, None, 1, 5])) for pos, key in enumerate(keys)]
    rows[80:230] = [(key, pos, None) for key, pos, _ in rows[80:230]]
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        for _, pos, current in group:
            before = [
                value for _, other_pos, value in group if other_pos < pos and value
            ]
            after = [
                value for _, other_pos, value in group if other_pos > pos and value
            ]
            total = sum([*before, current or 0, *after]) or None
            expected.append(
                (pos, sum(before), total, [None, *before][-1], [*after, None][0])
            )

    ordering = ordered.OrderedGroups(["key"], ["place"])
    scans = {
        "before": ordered.sum_before("value"),
        "total": ordered.group_sum("value"),
        "previous": ordered.previous_non_null("value"),
        "following": ordered.next_non_null("value"),
    }
    result = ordering.scan(
        ordering.split(frame(rows, "key string, place int, value int")), **scans
    )
    assert values(result, "place", *scans) == expected


def test_allocation_preserves_totals_to_the_cent(frame, either_way):
    cases = {
        "thirds": ("1.00", ["1", "1", "1"], ["0.34", "0.33", "0.33"]),
        "largest remainder": ("0.10", ["1", "2", "4"], ["0.01", "0.03", "0.06"]),
        "negative": ("-0.05", ["1", "1"], ["-0.03", "-0.02"]),
        "no weights": ("0.03", ["0", "0"], ["0.02", "0.01"]),
        "one weightless": ("0.01", ["0", "0.01"], ["0.00", "0.01"]),
        "huge": (
            "99999999999999.99",
            ["1e14", "2e14"],
            ["33333333333333.33", "66666666666666.66"],
        ),
    }
    rows = [
        (name, member, Decimal(amount), Decimal(weight), Decimal(shares[member]))
        for name, (amount, weights, shares) in cases.items()
        for member, weight in enumerate(weights)
    ]
    rows.append(("unknown", 0, None, Decimal(1), None))
    schema = "name string, item int, amount decimal(19,2), weight decimal(38,2), due decimal(19,2)"
    items = frame(rows, schema)
    result = allocate(
        items,
        group="name",
        member="item",
        amount="amount",
        weight="weight",
        share="share",
    )
    assert values(result.where("NOT share <=> due"), "name", "share") == []
    assert result.count() == len(rows)


def test_percentiles_are_exact_across_buckets_and_signs(frame):
    rng = random.Random(4)
    groups = {
        "wide": [rng.randrange(-(10**7), 10**7) for _ in range(500)],
        "edges": [4095, 4096, -1, 0] * 25,
        None: [7],
    }
    counts = Counter((key, value) for key, data in groups.items() for value in data)
    percents = {f"p{percent}": percent for percent in (1, 25, 50, 99, 100)}
    result = exact_percentiles(
        frame(
            ((*pair, count) for pair, count in counts.items()),
            "key string, value long, n long",
        ),
        ["key"],
        value="value",
        count="n",
        percents=percents,
        sums={},
    )
    assert {row.key: list(row[1:]) for row in result.collect()} == {
        key: [
            sorted(data)[ceil(len(data) * percent / 100) - 1]
            for percent in percents.values()
        ]
        for key, data in groups.items()
    }


def test_diff_detects_duplicate_null_and_microsecond_changes(spark):
    def make_version(rows_sql):
        df = spark.sql(f"VALUES {rows_sql}").toDF("key", "a", "b", "time")
        return df.withColumn("time", col("time").cast("timestamp_ntz"))

    old = make_version("""
        ('same', 'x', NULL, '2024-01-01'), ('moved', 'x', NULL, NULL), ('gone', '', '', NULL),
        ('copy', '', '', NULL), ('tick', '', '', '2024-01-01')
    """)
    new = make_version("""
        ('same', 'x', NULL, '2024-01-01'), ('moved', NULL, 'x', NULL), ('copy', '', '', NULL),
        ('copy', '', '', NULL), ('tick', '', '', '2024-01-01 00:00:00.000001')
    """)
    changes = find_changed_keys(union_versions(old, new), "key")
    assert values(changes, "key", "change_type", "rows_removed", "rows_added") == [
        ("copy", "changed", 0, 1),
        ("gone", "removed", 1, 0),
        ("moved", "changed", 1, 1),
        ("tick", "changed", 1, 1),
    ]


def test_null_safe_key_matching_is_opt_in(frame):
    df = frame([(None, 1), (None, 2), ("", 4)], "key string, value int")
    assert values(join_on(df, df.select("key").distinct(), ["key"]), "value") == [4]
    assert values(with_group_totals(df, ["key"], total=F.sum("value")), "total") == [
        3,
        3,
        4,
    ]


def test_join_rejects_mismatched_key_types_because_hashes_differ(spark):
    with pytest.raises(TypeError, match="join key id is bigint and int"):
        join_on(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize(("words", "most_candidates"), [("1", 1000), ("64", 140)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_candidates
):
    with settings(spark, {FILTER_WORDS_SETTING: words}):
        bloom = KeyBloomFilter(spark.range(128))
        df = spark.range(1000)
    candidates = values(bloom.candidates(df), "id")
    rejected = values(bloom.others(df), "id")
    assert candidates[:128] == list(range(128)) and len(candidates) <= most_candidates
    assert sorted(candidates + rejected) == list(range(1000))
