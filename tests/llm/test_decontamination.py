"""Tests that suffix-array search matches a brute-force sliding-window comparison."""

import random
import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cancelmart import sql_specs
from cancelmart.llm.decontamination import (
    SearchConfig,
    decontaminate,
    find_longest_matches,
    with_contamination,
)
from cancelmart.llm.queries import benchmark_contamination
from cancelmart.llm.suffix_array import sort_suffixes
from tests.llm.support import (
    LONG_TEXT,
    assert_passed_through,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, values


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text, items, window_words):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        size = min(window_words, len(item))
        windows = (
            [item[n : n + size] for n in range(len(item) - size + 1)] if item else []
        )
        for start in range(len(words)):
            if words[start : start + size] in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def random_texts(seed, count, max_words):
    rng = random.Random(seed)
    fragments = ["a ", "A, ", "b\n", "c_", "é ", "É-"]
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_words)))
        for _ in range(count)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_sort_suffixes_matches_naive_sort(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert sort_suffixes(np.array(symbols)).tolist() == expected


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(window_words=5),
        SearchConfig(window_words=5, shard_bytes=300, block_bytes=200),
    ],
)
def test_contamination_matches_brute_force_reference(spark, search):
    texts = random_texts(1, 80, 60)
    items = list(enumerate(random_texts(3, 16, 25)))
    rows = collect_sorted_by_id(
        with_contamination(
            make_documents(spark, texts), make_benchmark(spark, items), search
        )
    )
    actual = [(row.n_words, row.n_hit, row.item_ids, row.contaminated) for row in rows]
    assert actual == [reference_contamination(text, items, 5) for text in texts]


def test_finds_longest_matches_and_offsets_across_shards(spark):
    texts = random_texts(4, 40, 40)
    items = list(enumerate(random_texts(5, 6, 20)))
    search = SearchConfig(shard_bytes=200, block_bytes=90)
    rows = find_longest_matches(
        make_documents(spark, texts), make_benchmark(spark, items), 1, search
    ).collect()
    assert len(rows) == sum(len(split_words(item)) for _, item in items)
    normalized_texts = [b" ".join([b"", *split_words(text), b""]) for text in texts]
    for row in rows:
        suffix = split_words(items[int(row.item_id)][1])[row.item_start :]
        assert (
            split_words(texts[row.doc_id])[row.doc_start :][: row.n_words]
            == suffix[: row.n_words]
        )
        extended_match = b" ".join([b"", *suffix[: row.n_words + 1], b""])
        assert row.n_words == len(suffix) or not any(
            extended_match in text for text in normalized_texts
        )


def test_threshold_is_five_percent_and_matches_do_not_span_documents(spark):
    item = [f"t{n}" for n in range(13)]
    texts = [item + ["x"] * 247, item + ["x"] * 248, item[:12], item[12:]]
    docs = make_documents(spark, map(" ".join, texts)).coalesce(1)
    clean_docs = decontaminate(docs, make_benchmark(spark, [(1, " ".join(item))]))
    assert values(clean_docs, "doc_id") == [1, 2, 3]


def test_handles_edge_case_rows(spark):
    items = [(1, LONG_TEXT), (2, None), (3, "?"), (None, "ONE id")]
    items += [(4, "same row"), (4, "row twice")]
    docs = make_edge_case_documents(spark, "n_hit", "Matches")
    rows = collect_sorted_by_id(with_contamination(docs, make_benchmark(spark, items)))
    assert_passed_through(rows)
    assert [
        (row.doc_id, row.n_hit, row.item_ids) for row in rows if row.contaminated
    ] == [
        (5, 3, ["4"]),
        (5, 3, ["4"]),
        (6, 2, []),
        (7, 60_000, ["1"]),
    ]


def test_handles_empty_inputs(spark):
    docs = make_documents(spark, ["a b", None])
    items = make_benchmark(spark, [(1, "a")])
    assert decontaminate(docs, items.limit(0)).count() == 2
    assert with_contamination(docs.limit(0), items).collect() == []
    assert find_longest_matches(docs, items.limit(0)).collect() == []


def test_benchmark_contamination_matches_sql_spec(spark, corpus):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
        expected = connection.sql(
            sql_specs.build_statement("benchmark_contamination")
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, corpus).toArrow(), expected)
