"""Tests for SimHash fingerprints, similar pairs and groups against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from cancelmart.llm.queries import read_table, simhash_groups
from cancelmart.llm.simhash import (
    SimHashConfig,
    find_similar_pairs,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from tests.llm.support import (
    LONG_TEXT,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
)
from tests.support import values


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64(" ".join(s), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \v",
        "One",
        "a\fb",
        "a b c",
        "a b c d",
        "É x Y\x1cz",
        "a " * 70_000,
    ]
    texts.append(LONG_TEXT)
    rows = collect_sorted_by_id(
        make_documents(spark, texts).withColumn("bits", fingerprint(col("text")))
    )
    assert [row.bits % 2**64 for row in rows] == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(bucket_size=32),
        SimHashConfig(max_distance=2, key_blocks=1),
    ],
)
def test_finds_all_similar_pairs_in_dense_clusters(spark, settings):
    rng, fingerprints = random.Random(1), set()
    for centre in [rng.getrandbits(64)] * 400 + [
        rng.getrandbits(64) for _ in range(30)
    ] * 3:
        fingerprints.add(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    fingerprints = sorted(value - 2**63 for value in fingerprints)
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    ).coalesce(2)
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= settings.max_distance
    ]
    assert values(find_similar_pairs(df, settings), "node", "other") == expected


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "component_id")
    assert values(group_near_duplicates(docs), "doc_id", "component_id") == [
        *[(None, None), (1, 1), (2, 2), (3, 2), (4, 2)],
        *[(5, 5), (5, 5), (6, 6), (6, 6), (7, 7)],
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [None, 1, 2, 5, 6, 6, 7]


def test_deduplication_breaks_ties_and_ranks_null_ids_last(spark):
    rows = [
        (None, "a b c", "x"),
        (4, "a b c", "z"),
        (4, "a b c", "y"),
        (9, "A  B c", "x"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, source string"
    ).coalesce(2)
    assert [tuple(row) for row in drop_near_duplicates(docs).collect()] == [
        (4, "a b c", "y")
    ]
    assert group_near_duplicates(docs.limit(0)).collect() == []


def test_simhash_groups_match_reference_on_sample_corpus(spark, corpus):
    fingerprints = {
        doc.doc_id: reference_fingerprint(doc.text)
        for doc in collect_sorted_by_id(read_table(spark, corpus, "documents"))
    }
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if distance(fingerprints[left_id], fingerprints[right_id]) <= 3:
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        (doc_id, f"{bits:016x}", min(groups[doc_id]))
        for doc_id, bits in fingerprints.items()
    ]
    assert [
        tuple(row) for row in collect_sorted_by_id(simhash_groups(spark, corpus))
    ] == expected
