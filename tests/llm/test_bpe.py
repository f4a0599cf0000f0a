"""Tests that chunked BPE encoding matches whole-text encoding and that decoding round-trips."""

import hashlib
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cancelmart.llm import bpe
from cancelmart.llm.codec import Codec, get_default_tokenizer_path
from cancelmart.llm.queries import bpe_round_trip, read_table
from tests.llm.support import (
    assert_passed_through,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
)

TRICKY_FRAGMENTS = [
    *["'ll", "'s", "re", "  ", "\r\n", "the", " the", "12", *"'l \n\t.,0"],
    *[
        "中文",
        "<|endoftext|>",
        "<|",
        "a" * 150,
        " " * 130,
        *"é😀\xa0\N{IDEOGRAPHIC SPACE}\x1c\x00",
    ],
]
tricky_texts = st.lists(st.sampled_from(TRICKY_FRAGMENTS), max_size=200).map("".join)


@pytest.fixture(scope="module")
def codec():
    return Codec(Path(get_default_tokenizer_path()).read_text(encoding="utf-8"))


def packed_ids(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def assert_encodes(codec, tokenizer, texts):
    encoded = codec.encode(
        pa.array([text.encode() for text in texts], pa.large_binary())
    )
    assert encoded.to_pylist() == [packed_ids(tokenizer, text) for text in texts]


@settings(deadline=None, database=None)
@given(st.lists(tricky_texts, min_size=1, max_size=6))
def test_cached_chunk_encoding_matches_reference_tokenizer(codec, tokenizer, texts):
    assert_encodes(codec, tokenizer, texts)


def test_whitespace_runs_are_not_split(codec, tokenizer):
    whitespace_chars = filter(str.isspace, map(chr, range(sys.maxunicode)))
    assert_encodes(
        codec,
        tokenizer,
        [f"ab {ws} {ws} {ws}{ws}\n\n{ws}  c" for ws in whitespace_chars],
    )


def test_cache_overflow_does_not_change_token_ids(codec, tokenizer, monkeypatch):
    monkeypatch.setattr("cancelmart.llm.codec._CACHE_BYTES", 500)
    for start in range(0, 400, 50):
        assert_encodes(
            codec, tokenizer, [" ".join(f"w{n}" for n in range(start, start + 100))]
        )


def test_concatenate_matches_whole_text_encoding_at_any_split(codec, tokenizer):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(rng.sample(TRICKY_FRAGMENTS, 5), k=400)) for _ in range(150)
    ]
    for text in [
        *texts,
        "a" * 9001,
        "ab" * 3000,
        "=" * 30_001,
        "😀" * 999,
        "\n" * 1001 + "x",
    ]:
        split_at = rng.randrange(len(text))
        left, right = (
            codec.encode_one(chunk.encode())
            for chunk in (text[:split_at], text[split_at:])
        )
        assert bpe.concatenate(codec, left, right).tobytes() == packed_ids(
            tokenizer, text
        )


def test_tree_merge_of_many_leaves_matches_reference_tokenizer(spark, tokenizer):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(TRICKY_FRAGMENTS, k=size)) for size in (1, 5, 50, 300)
    ] * 2
    encoded = bpe.encode(make_documents(spark, texts), leaf_bytes=40)
    rows = collect_sorted_by_id(
        encoded.withColumn("numbers", bpe.unpack_ids(col("ids")))
    )
    assert [row.numbers for row in rows] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_round_trips_edge_case_rows(spark, tokenizer):
    docs = make_edge_case_documents(spark, "ids", "n_tokens", "decoded")
    rows = bpe.decode(bpe.encode(docs)).collect()
    assert_passed_through(rows)
    for row in rows:
        assert (row.ids, row.decoded) == (
            packed_ids(tokenizer, row.text),
            row.text or "",
        )
        assert 4 * row.n_tokens == len(row.ids)
    assert bpe.decode(bpe.encode(docs.limit(0))).collect() == []


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, tokenizer):
    id_lists = [
        np.random.default_rng(id_limit).integers(0, id_limit, 500)
        for id_limit in (300, 51_000)
    ] + [[50256]]
    rows = [(n, np.array(ids, "<u4").tobytes()) for n, ids in enumerate(id_lists)] + [
        (9, None)
    ]
    decoded = collect_sorted_by_id(
        bpe.decode(spark.createDataFrame(rows, "doc_id int, ids binary").coalesce(1))
    )
    expected = [
        tokenizer.decode(list(ids), skip_special_tokens=False) for ids in id_lists
    ]
    assert [row.decoded for row in decoded] == [*expected, ""]


def test_rejects_non_byte_level_tokenizer(spark):
    word_tokenizer_path = Path(get_default_tokenizer_path()).with_name(
        "word_bpe_49k.json"
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_documents(spark, ["a"]), str(word_tokenizer_path))


def test_bpe_round_trip_on_sample_corpus(spark, corpus, tokenizer):
    docs = collect_sorted_by_id(read_table(spark, corpus, "documents"))
    for doc, row in zip(
        docs, collect_sorted_by_id(bpe_round_trip(spark, corpus)), strict=True
    ):
        assert (
            row.ids_sha256
            == hashlib.sha256(packed_ids(tokenizer, doc.text)).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(doc.text.encode()).hexdigest()
